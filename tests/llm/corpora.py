"""Small test corpora. All text is synthetic."""

import random

import duckdb

from staycast.sources.tables import create_small_df

SYLLABLES = "ba ko ri tel mu shan or pi dé lö vex ta nu gri es ña".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash row row_id salt score kept start offset fingerprint recipe owner n_rows other_doc_id".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Different seeds share vocabulary but not passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_text = generate_text("copied", 150)
    long_text = generate_text("long", 40_000)
    return [
        *[(doc_id, generate_text(doc_id, 20 + 7 * doc_id)) for doc_id in range(10)],
        (10, None),
        (11, ""),
        (12, " \t\n"),
        (13, duplicate_text),
        (14, duplicate_text),
        (15, duplicate_text + " and more"),
        (16, long_text),
        (17, "x" * 20_000),
        (
            18,
            "Tab\tand  two,\u00a0no-break \u2003 ÀÉ ΣΑΣ 中文字 🙂 don't <|endoftext|>\n\n<|endoftext|> 12.5",
        ),
        *[(19, generate_text("repeated", 120))] * 2,
        (20, generate_text("one of two", 30)),
        (20, generate_text("other of two", 30)),
        (None, generate_text("nameless", 30)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "first"),
        (2**63 - 1, "last"),
    ]


def make_documents_df(spark, rows, clashing=False):
    """Build a multi-partition DataFrame of IDs and texts. If ``clashing``, add columns with conflicting names."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_cols = [f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS] + [
        "map(1, 2) AS `odd.name`"
    ]
    return df.selectExpr("*", *extra_cols) if clashing else df


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples in a null-safe sort order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def run_corpus_sql(sql, corpus_dir, table_name="documents"):
    """Run a DuckDB query against one table in ``corpus_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{corpus_dir}/{table_name}.parquet'"
        )
        return conn.sql(sql).to_arrow_table()
