"""Tests for exact deduplication against a reference that groups by full text."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col

from staycast.llm import jobs, jobs_sql
from staycast.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_dictionary,
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

COLLISION_PRONE_CHUNKING = ChunkingConfig(
    average_bytes=256, max_bytes=300, fingerprint_bits=2
)


def expected_groups(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), COLLISION_PRONE_CHUNKING],
    ids=["production", "colliding fingerprints"],
)
def test_duplicate_groups_match_full_text_grouping(awkward, chunking):
    actual = collect_sorted_tuples(
        find_exact_duplicates(awkward, chunking),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )
    assert actual == sort_rows(expected_groups(make_edge_case_rows()))


def test_chunk_recipe_reconstructs_text_despite_fingerprint_collisions(awkward):
    chunks = {
        (row.fingerprint, row.variant): row.chunk
        for row in build_chunk_dictionary(awkward, COLLISION_PRONE_CHUNKING).collect()
    }
    assert (
        max(variant for _, variant in chunks) > 10
        and max(map(len, chunks.values())) == COLLISION_PRONE_CHUNKING.max_bytes
    )
    for row in build_chunk_recipes(awkward, COLLISION_PRONE_CHUNKING).collect():
        assert (
            sha256(
                b"".join(chunks[tuple(chunk_ref)] for chunk_ref in row.recipe)
            ).hexdigest()
            == row.text_sha256
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(0, 8_000)
    chunks_df = make_documents_df(
        spark, [(0, text), (1, "Something new. " + text)]
    ).select(ChunkingConfig().chunks(col("text")))
    before, after = (set(map(bytes, row[0])) for row in chunks_df.collect())
    assert len(before) > 10 and len(before ^ after) <= 3


def test_distinguishes_order_case_and_invalid_utf8(spark):
    texts = [
        "'a.b.'",
        "'b.a.'",
        "'A.b.'",
        "'a.b. '",
        "string(X'61FF')",
        "string(X'61FE')",
    ]
    docs_df = spark.sql(
        f"SELECT posexplode(array({', '.join(texts)})) AS (doc_id, text)"
    )
    assert {
        row.group_size
        for row in find_exact_duplicates(
            docs_df, ChunkingConfig(average_bytes=1)
        ).collect()
    } == {1}


def test_keeps_one_row_per_text_and_preserves_columns(awkward):
    deduplicated_df = drop_exact_duplicates(awkward)
    expected_rows = {
        row
        for row, group in zip(
            make_edge_case_rows(), expected_groups(make_edge_case_rows())
        )
        if group[3]
    }
    assert deduplicated_df.dtypes == awkward.dtypes
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "kept"
    ) == sort_rows((*row, "theirs") for row in expected_rows)


def test_empty_input_returns_empty_result(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(jobs_sql.EXACT_DEDUP_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_dedup(spark, sample_dir).toArrow(), expected)
