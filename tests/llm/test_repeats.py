"""Test repeated-passage removal against a brute-force count of every sliding window."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jobs
from staycast.llm.arrays import RaggedArray
from staycast.llm.repeats import RepeatSearchConfig, cut_fragments, remove_repeats
from staycast.llm.run_index import RunIndex
from staycast.session import session_settings
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~repeat_mask
        ].tobytes()


def assert_removes_repeats(docs, rows, search):
    result = remove_repeats(docs, search).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        reference_remove_repeats(rows, search.min_length)
    )


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    expected_lengths = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:index] + suffixes[index + 1 :]
            ),
            default=0,
        )
        for index, suffix in enumerate(suffixes)
    ]
    assert (
        RunIndex(RaggedArray.of_lists(strings, np.uint8)).matching_statistics().tolist()
        == expected_lengths
    )


def test_duplicate_texts_add_only_separators_to_index():
    text = generate_text(0, 300).encode()
    single_copy_index, multi_copy_index = (
        RunIndex(RaggedArray.of_lists([text] * copies, np.uint8)) for copies in (1, 50)
    )
    assert len(multi_copy_index.heads) == len(single_copy_index.heads) + 49


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 8), st.integers(0, 7))
def test_equal_windows_share_seed_and_each_window_is_in_one_fragment(
    strings, seed_length, extra_length
):
    window_length = seed_length + extra_length
    seed_by_window = {}
    window_positions = []
    fragments = cut_fragments(
        RaggedArray.of_lists(strings, np.uint8), window_length, seed_length
    )
    for doc_index, fragment_start, length, seed in zip(
        fragments["owner"], fragments["start"], fragments["length"], fragments["seed"]
    ):
        for start in range(fragment_start, fragment_start + length - window_length + 1):
            assert (
                seed_by_window.setdefault(
                    strings[doc_index][start : start + window_length], seed
                )
                == seed
            )
            window_positions.append((doc_index, start))
    assert window_positions == [
        (doc_index, start)
        for doc_index, text in enumerate(strings)
        for start in range(len(text) - window_length + 1)
    ]


def test_handles_edge_case_rows(awkward):
    assert_removes_repeats(awkward, make_edge_case_rows(), RepeatSearchConfig())


def test_repeats_at_min_length_within_and_across_documents(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=2_400))
    at_min_length = passage[:400]
    too_short = passage[400:799]
    intra_doc_repeat = passage[800:1300]
    split_passage = passage[1300:1900]
    texts = [
        f"1{at_min_length}2",
        f"é{at_min_length}4",
        f"5{too_short}6",
        f"7{too_short}8",
        f"{intra_doc_repeat}|{intra_doc_repeat}",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                split_passage[:300],
                split_passage[300:],
                split_passage,
                "y" * 400,
                "z" * 401,
                "uv" * 201,
            ]
        )
    )
    assert_removes_repeats(make_documents_df(spark, rows), rows, RepeatSearchConfig())


def test_finds_all_repeats_with_skewed_seeds(spark):
    rng = random.Random(0)
    shared_passage = generate_text("common", 8)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    rows = [
        (doc_id, generate_noise() + shared_passage + generate_noise())
        for doc_id in range(300)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_removes_repeats(
            make_documents_df(spark, rows),
            rows,
            RepeatSearchConfig(min_length=30, index_bytes=300),
        )


def test_empty_input_and_invalid_config(no_documents):
    assert remove_repeats(no_documents).isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        RepeatSearchConfig(min_length=0)


def test_job_summary_matches_reference(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
            bool(spans),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(rows, 400)
    ]
    assert collect_sorted_tuples(jobs.repeated_passages(spark, tiny_dir)) == sort_rows(
        expected
    )
