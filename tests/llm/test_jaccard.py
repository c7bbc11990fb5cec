"""Test the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jaccard, jobs, jobs_sql, sieve
from staycast.llm.arrays import RaggedArray
from staycast.llm.incidence import SPARSE_COLUMN_THRESHOLD, overlap_counts
from staycast.llm.jaccard import JaccardJoinConfig, find_similar_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    run_corpus_sql,
    collect_sorted_tuples,
)

SET_LISTS_STRATEGY = st.lists(st.sets(st.integers(-5, 5)), max_size=8)


def shingle_set(text, length):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def expected_groups(rows, join):
    shingle_sets = [shingle_set(text, join.shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, other_shingles in enumerate(shingle_sets[:i]):
            if shingles and 100 * len(
                shingles & other_shingles
            ) >= join.min_percent * len(shingles | other_shingles):
                merged = groups[i] | groups[j]
                groups = [
                    merged if index in merged else group
                    for index, group in enumerate(groups)
                ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingles), min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        ), len(group)


def assert_join_matches_reference(docs, rows, join):
    assert collect_sorted_tuples(find_similar_documents(docs, join)) == sort_rows(
        expected_groups(rows, join)
    )


def words(prefix, count, start=0):
    return [f"{prefix}{number}" for number in range(start, start + count)]


@settings(deadline=None)
@given(
    SET_LISTS_STRATEGY,
    SET_LISTS_STRATEGY,
    st.sampled_from([1, SPARSE_COLUMN_THRESHOLD // 2]),
)
def test_overlap_counts_handles_sparse_and_dense_columns(left, right, copies):
    counts = overlap_counts(
        RaggedArray.of_lists(left, np.int64),
        RaggedArray.of_lists(right * copies, np.int64),
    )
    assert counts.tolist() == [
        [len(left_set & right_set) for right_set in right * copies] for left_set in left
    ]


def test_overlap_counts_accumulates_across_panels():
    rows = [range(start, 5_000 + start) for start in range(2 * SPARSE_COLUMN_THRESHOLD)]
    block = RaggedArray.of_lists(rows, np.int64)
    assert overlap_counts(block, block).tolist() == [
        [5_000 - abs(a.start - b.start) for b in rows] for a in rows
    ]


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    long_text = make_edge_case_rows()[16][1]
    # 17 of 20 shingles are exactly 85%, and 16 of 19 are just below.
    boundary_texts = [
        " ".join(words(prefix, count))
        for prefix, count in (("a", 23), ("A", 20), ("b", 22), ("b", 19))
    ]
    short_texts = [
        "Too few",
        "too\x0b FEW ",
        "too",
        "É",
        "é",
        "no break",
        "no break",
        "go on " * 50,
        "on go " * 9,
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [*boundary_texts, *short_texts, long_text[: len(long_text) * 9 // 10]],
            start=100,
        )
    )
    assert_join_matches_reference(
        make_documents_df(spark, rows, clashing=True), rows, JaccardJoinConfig(4, 85)
    )


@pytest.mark.parametrize("room", [1 << 18, 1], ids=["as if small", "as if large"])
def test_loose_clusters_and_chains_stay_connected_across_blocks(
    spark, monkeypatch, room
):
    monkeypatch.setattr(sieve, "MAX_WORDS", room)
    config = JaccardJoinConfig(1, 70, block_rows=6, broadcast_rows=room)
    rng, texts = random.Random(0), []
    for vocab_size, doc_length in ((22, 15), (26, 16), (30, 20), (12, 10)):
        texts += [
            rng.sample(
                words(f"p{vocab_size}-", vocab_size), doc_length + rng.randint(-2, 2)
            )
            for _ in range(50)
        ]
    texts += [words("chain", 20, start) for start in range(0, 120, 3)]
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    assert (
        10
        < len({group for _, _, group, _ in expected_groups(rows, config)})
        < len(rows) / 2
    )
    assert_join_matches_reference(make_documents_df(spark, rows), rows, config)


def test_work_is_linear_for_near_duplicates_and_shared_boilerplate(spark, monkeypatch):
    original_multiply_blocks = jaccard.multiply_blocks
    row_counts = []

    def multiply_blocks_spy(blocks, *args):
        row_counts.append(blocks.count())
        return original_multiply_blocks(blocks, *args)

    monkeypatch.setattr(jaccard, "multiply_blocks", multiply_blocks_spy)
    near_duplicates = [[*words("same", 60), f"own{number}"] for number in range(400)]
    templated = [
        words("menu", 45) + words(f"page{number}-", 15) for number in range(400)
    ]
    rows = list(enumerate(map(" ".join, near_duplicates + templated)))
    assert_join_matches_reference(
        make_documents_df(spark, rows), rows, JaccardJoinConfig(block_rows=10)
    )
    assert sum(row_counts) < 2 * len(near_duplicates)


def test_empty_input_and_invalid_config(no_documents):
    assert find_similar_documents(no_documents).isEmpty()
    with pytest.raises(ValueError, match="min_percent"):
        JaccardJoinConfig(min_percent=101)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(jobs_sql.JACCARD_JOIN_SQL, sample_dir)
    assert_same_rows(jobs.jaccard_join(spark, sample_dir).toArrow(), expected)


def test_more_frequent_shingles_pass_more_frequency_filters(spark):
    shingle_sets = spark.range(60).selectExpr(
        "array(xxhash64(0), xxhash64(1, id DIV 15), xxhash64(2, id DIV 3)) AS shingles"
    )
    shingles = np.array(shingle_sets.first().shingles)
    assert sum(
        frequency_filter.passes(shingles).astype(int)
        for frequency_filter in jaccard._build_frequency_filters(shingle_sets)
    ).tolist() == [3, 2, 1]
