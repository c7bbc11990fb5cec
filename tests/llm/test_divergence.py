"""Tests for the source divergence audit against a brute-force reference over all terms and source pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from staycast.llm import iceberg, jobs, jobs_sql, sieve
from staycast.llm.divergence import AuditConfig, audit_sources
from staycast.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    run_corpus_sql,
    collect_sorted_tuples,
)


def make_corpus_df(spark, rows):
    df = create_small_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *[
            f"'theirs' AS {name}"
            for name in ("term", "prefix", "part", "value", "group")
        ],
    )


def extract_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_audit(rows, config):
    docs = [
        (lang or "", source or "", extract_terms(text)) for lang, source, text in rows
    ]
    for lang in {doc[0] for doc in docs}:
        lang_docs = [
            (source, terms) for doc_lang, source, terms in docs if doc_lang == lang
        ]
        vocabulary = {
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= config.min_docs
        }
        counts = {
            name: Counter(
                t
                for source, ts in lang_docs
                if source == name
                for t in ts
                if t in vocabulary
            )
            for name, _ in lang_docs
        }
        distributions = {
            name: {
                term: 1
                + 10**9 * (count[term] + 2) // (count.total() + 2 * len(vocabulary))
                for term in vocabulary
            }
            for name, count in {**counts, None: sum(counts.values(), Counter())}.items()
        }
        for source, p in ((source, distributions[source]) for source in counts):
            divergences = {
                name: {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary}
                for name, q in distributions.items()
            }
            pairs = {
                other: sum(divergences[other].values())
                for other in counts
                if other != source
            }
            overrepresented = {
                term: divergences[None][term]
                for term in counts[source]
                if p[term] > distributions[None][term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", overrepresented, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                )


def make_mixed_rows():
    rng = random.Random(0)
    texts = [text for _, text in make_edge_case_rows()] + [
        generate_text(seed, 40) for seed in range(60)
    ]
    rows = [
        (
            rng.choice(["en", None, ""]),
            rng.choice([None, "", "a", "B", "é", "🙂", "ｚ"]),
            text,
        )
        for text in texts
    ]
    # Cover term lengths at and around each level's prefix length, and long terms that differ only in the last letter.
    boundary_terms = " ".join("q" * length for length in (3, 4, 5, 7, 8, 9, 16, 100))
    rows += [
        ("en", "edges", f"{boundary_terms} {'w' * 70}{letter} A_b@C[d`e{{f\x7fg1h")
        for letter in "xyz"
    ]
    return (
        rows
        + [
            ("en", "silent", "123 ..."),
            ("rare", "a", "once"),
            ("rare", "b", None),
            ("alone", "a", "x"),
        ]
        * 2
    )


@pytest.mark.parametrize(
    "audit",
    [AuditConfig(3), AuditConfig(3, tile_sources=3, tile_terms=20, broadcast_bytes=1)],
    ids=["as if small", "as if large"],
)
def test_audit_matches_reference_on_edge_cases(spark, audit):
    assert collect_sorted_tuples(
        audit_sources(make_corpus_df(spark, make_mixed_rows()), audit)
    ) == sort_rows(reference_audit(make_mixed_rows(), audit))


def test_breaks_term_ties_by_byte_order_within_and_across_tiles(spark):
    tied_terms = " ".join(
        first + second for first in "abzéｚ🙂" for second in "abcdefgh"
    )
    rows = [
        ("en", "a", tied_terms),
        ("en", "b", "other " * 200),
        ("en", "c", tied_terms),
        ("en", "d", None),
    ]
    config = AuditConfig(min_docs=1, top_terms=3, tile_sources=2, tile_terms=16)
    assert collect_sorted_tuples(
        audit_sources(make_corpus_df(spark, rows), config)
    ) == sort_rows(reference_audit(rows, config))


@pytest.mark.parametrize(
    "max_words", [sieve.MAX_WORDS, 1], ids=["roomy sieve", "full sieve"]
)
def test_prunes_rare_prefixes_and_saturated_bloom_filter_preserves_results(
    spark, monkeypatch, max_words
):
    original_count_level = iceberg._count_level
    level_counts = []

    def spy_count_level(*args):
        level_counts.append(original_count_level(*args))
        return level_counts[-1]

    monkeypatch.setattr(iceberg, "_count_level", spy_count_level)
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    rng = random.Random(0)
    random_terms = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3_300)
    ]
    rows = [
        ("en", "a", " ".join(random_terms[:300] + random_terms[300 + i :: 3]))
        for i in range(3)
    ]
    vocabulary_df, _ = iceberg.find_frequent_terms(
        make_corpus_df(spark, rows), min_docs=3
    )
    assert collect_sorted_tuples(vocabulary_df, "term", "n_docs") == sort_rows(
        (term.encode(), 3) for term in random_terms[:300]
    )
    assert (level_counts[1].count() < 400) == (max_words > 1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    match_mask = sieve.BloomFilter.of(
        hashes_df.where("id < 1000").drop("id"), 1_000
    ).passes(np.asarray(hashes_df.toArrow()["hash"]))
    assert match_mask[:1_000].all() and match_mask[1_000:].mean() < 0.03


def test_term_share_is_exact_for_large_counts(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**13
    share_df = spark.sql(
        f"SELECT {count} AS n, {total} AS total, 5L AS n_terms"
    ).select(AuditConfig().share("n", "total"))
    assert share_df.first()[0] == 1 + 10**9 * (count + 2) // (total + 10)


def test_empty_input_returns_empty_result(spark):
    assert audit_sources(make_corpus_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(jobs_sql.SOURCE_DIVERGENCE_SQL, sample_dir)
    assert_same_rows(jobs.source_divergence(spark, sample_dir).toArrow(), expected)
