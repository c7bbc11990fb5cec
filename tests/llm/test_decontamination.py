"""Tests for benchmark contamination detection. All questions and answers are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from staycast.llm import jobs, wand
from staycast.llm.arrays import RaggedArray
from staycast.llm.decontamination import (
    LeakSearchConfig,
    score_contamination,
    drop_contaminated,
    find_leaks,
)
from staycast.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEXT_ITEM_SCHEMA = "item_id bigint, text string"
QA_ITEM_SCHEMA = "item_id bigint, question string, answer string"


def reference_bm25_ratios(entries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield {term: weight / sum(weights.values()) for term, weight in weights.items()}


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "_STEP", 500)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 500).tolist() for _ in range(150)]
    queries = [set((rng.zipf(1.3, size) % 500).tolist()) for size in range(80)] + list(
        map(set, entries[:20])
    )
    doc_freq = Counter(term for entry in entries for term in set(entry))
    statistics = wand.CorpusStatistics(
        150, np.mean(list(map(len, entries))), *map(np.array, zip(*doc_freq.items()))
    )
    index = wand.Bm25Index(RaggedArray.of_lists(entries, np.int64), statistics)

    query_term_ids = [
        sorted(set(index.term_numbers(np.array(list(query), np.int64))) - {-1})
        for query in queries
    ]
    matches = [
        match
        for batch in index.search(
            RaggedArray.of_lists(query_term_ids, np.int64), threshold
        )
        for match in zip(*batch)
    ]
    scores = {
        (query_id, entry_id): sum(weights.get(term, 0) for term in query)
        for entry_id, weights in enumerate(reference_bm25_ratios(entries))
        for query_id, query in enumerate(queries)
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert len(matches) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in matches
    } == pytest.approx(expected)


def test_detects_modified_copies_without_false_positives(spark):
    question = generate_text("question", 24)
    answer = generate_text("answer", 8)
    long_question = generate_text("long question", 300)
    edited_words = question.split()
    edited_words[11] = "changed"
    leaked = {
        "whole": f"{question} {answer}",
        "restyled": f"Q: {question.upper().replace(' ', '  ')}\nThe answer is “{answer}”",
        "edited": f"{' '.join(edited_words)} {answer}",
        "question alone": question,
        "long": f"{long_question} 42",
        "unspaced": "前言长城是哪个朝代开始修建的？秦朝。后记",
    }
    clean = {
        "shuffled": " ".join(sorted(f"{question} {answer}".split())),
        "a phrase": " ".join(question.split()[:7]),
        "answer alone": answer,
    }
    texts = [
        f"{generate_text(name, 45)} {text} {generate_text(text, 70)}"
        for name, text in (leaked | clean).items()
    ]
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "42"),
        (3, "长城是哪个朝代开始修建的", "秦朝"),
        (4, None, ""),
    ]
    items = create_small_df(spark, items, "item_id int, question string, answer string")
    docs_df = make_documents_df(spark, list(enumerate(texts)))

    leaks_df = find_leaks(docs_df, items)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
    ]
    assert collect_sorted_tuples(
        leaks_df.where("doc_id IN (2, 3)"), "question_overlap", "answer_overlap"
    ) == [(23 / 24, 1), (1, 0)]
    assert collect_sorted_tuples(
        find_leaks(docs_df, items, LeakSearchConfig(index_words=10))
    ) == collect_sorted_tuples(leaks_df)


def test_detects_item_at_any_offset(spark):
    item = generate_text("item", 41)
    filler = generate_text("filler", 70).split()
    rows = [(n, " ".join([*filler[:n], item, *filler[: n % 3]])) for n in range(70)]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        create_small_df(spark, [(0, item)], TEXT_ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "score") == sort_rows(
        (n, 1.0) for n in range(70)
    )


def test_reports_very_long_item_once(spark):
    item = generate_text("very long item", 20_000)
    leaks_df = find_leaks(
        make_documents_df(spark, [(0, f"Before. {item}")]),
        create_small_df(spark, [(7, item)], TEXT_ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(leaks_df) == [(0, 7, 1.0, 1.0, 1.0)]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(index_words=70)],
    ids=["one index", "several passes"],
)
def test_handles_edge_case_rows(spark, awkward, search):
    passages = [
        generate_text("long", 40_000)[-300:],
        generate_text("repeated", 120)[:300],
    ]
    passages += [generate_text("nameless", 30), generate_text("one of two", 30)]
    items_df = create_small_df(
        spark, [*zip([1, 2, None, 4], passages), (5, None), (6, "?!")], TEXT_ITEM_SCHEMA
    )
    expected_flags = [
        (doc_id, any(passage in (text or "") for passage in passages))
        for doc_id, text in make_edge_case_rows()
    ]
    actual = collect_sorted_tuples(
        score_contamination(awkward, items_df, search),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert actual == sort_rows(
        (doc_id, leaked, int(leaked)) for doc_id, leaked in expected_flags
    )
    clean_df = drop_contaminated(awkward, items_df, search)
    assert clean_df.dtypes == awkward.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, leaked in expected_flags if not leaked
    )


def test_handles_empty_inputs(spark, awkward, no_documents):
    assert score_contamination(
        no_documents,
        create_small_df(spark, [(0, generate_text(0, 20))], TEXT_ITEM_SCHEMA),
    ).isEmpty()
    flags = collect_sorted_tuples(
        score_contamination(awkward, create_small_df(spark, [], TEXT_ITEM_SCHEMA)),
        "contaminated",
    )
    assert flags == [(False,)] * len(make_edge_case_rows())


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.lower().split()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        (
            row["doc_id"],
            any(
                " ".join(item) in " ".join(row["text"].lower().split())
                for item in items
            ),
        )
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert any(leaked for _, leaked in expected)
    assert collect_sorted_tuples(
        jobs.decontamination(spark, sample_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)


def test_detects_short_question_without_its_long_answer(spark):
    question = generate_text("short question", 13)
    answer = generate_text("long answer", 60)
    items_df = create_small_df(spark, [(0, question, answer)], QA_ITEM_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, [(0, f"Before. {question} After.")]), items_df
    )
    assert collect_sorted_tuples(leaks_df, "question_overlap", "answer_overlap") == [
        (1, 0)
    ]


def test_ignores_shared_instruction_but_detects_item_specific_text(spark):
    instruction = generate_text("instruction", 16)
    questions = [generate_text(f"question {n}", 6 + n).split() for n in range(50)]
    items_df = create_small_df(
        spark,
        [
            (n, " ".join([instruction, *question]))
            for n, question in enumerate(questions)
        ],
        TEXT_ITEM_SCHEMA,
    )
    excerpts = [
        [instruction],
        [instruction, *questions[30][:3]],
        questions[40][20:33],
        [instruction, *questions[0]],
    ]
    texts = [
        f"{generate_text(n, 45)} {' '.join(words)} after"
        for n, words in enumerate(excerpts)
    ]
    assert collect_sorted_tuples(
        find_leaks(make_documents_df(spark, list(enumerate(texts))), items_df),
        "doc_id",
        "item_id",
    ) == [(2, 40), (3, 0)]


@pytest.mark.parametrize("stock_entries", [10, 9], ids=["own opening", "stock opening"])
def test_retrieval_matches_brute_force_verification(spark, stock_entries):
    rng = np.random.default_rng(0)
    config = LeakSearchConfig(stock_entries=stock_entries)

    def sample_tokens(count):
        return (rng.zipf(1.2, count) % 2_000).tolist()

    def perturb(tokens):
        start = rng.integers(len(tokens) // 2 + 1) * rng.integers(2)
        insert_at = rng.integers(len(tokens) + 1)
        return (
            tokens[start:insert_at]
            + sample_tokens(rng.choice([0, 1, 60]))
            + tokens[max(start, insert_at) :]
        )

    shared_prefix = sample_tokens(9)
    sizes = [
        (13, 60),
        (14, 18),
        (60, 13),
        (20, 1),
        (3, 2),
        (2, 30),
        (4, 0),
        (0, 15),
        (90, 90),
    ]
    items = [
        (prefix + sample_tokens(n), sample_tokens(m))
        for n, m in sizes
        for prefix in ([], shared_prefix)
    ]
    texts = [
        sample_tokens(rng.integers(70))
        + perturb(question) * has_question
        + sample_tokens(gap)
        + perturb(answer) * has_answer
        for question, answer in items
        for has_question, gap, has_answer in [
            (1, 0, 0),
            (0, 0, 1),
            (1, 0, 1),
            (1, 50, 1),
            (1, 130, 1),
        ]
        * 2
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, (question, answer) in enumerate(items):
            item_length = len(question + answer)
            windows = [
                text[max(0, start - item_length) : start + 64 + item_length]
                for start in range(0, max(1, len(text) - 32), 32)
            ]
            item_specific_mask = np.arange(item_length) >= (
                9
                if question[:9] == shared_prefix and stock_entries <= len(sizes)
                else 0
            )
            if overlaps := list(
                filter(
                    None,
                    (
                        config.overlaps(question, answer, window, item_specific_mask)
                        for window in windows
                    ),
                )
            ):
                expected.append((doc_id, item_id, *max(overlaps)))

    def to_text(tokens):
        return " ".join(map(str, tokens))

    docs_df = make_documents_df(spark, list(enumerate(map(to_text, texts))))
    items_df = create_small_df(
        spark,
        [(n, *map(to_text, item)) for n, item in enumerate(items)],
        QA_ITEM_SCHEMA,
    )
    leaks = collect_sorted_tuples(
        find_leaks(docs_df, items_df, config),
        "doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
    )
    assert len(expected) > 50 and leaks == sort_rows(expected)


def test_detects_excerpt_regardless_of_item_length(spark):
    short_item = generate_text("short item", 59).split()
    long_item = generate_text("long item", 300).split()
    leaked = [
        short_item[7:44],
        long_item[31:224],
        long_item[:13],
        long_item[144:157],
        long_item[-13:],
    ]
    clean = [
        long_item[144:156],
        [*long_item[:12], "gap", *long_item[12:24]],
        [*long_item[:12], "gap", *long_item[8:20]],
    ]
    texts = [
        f"{generate_text(n, 45)} before {' '.join(words)} after"
        for n, words in enumerate(leaked + clean)
    ]
    items_df = create_small_df(
        spark, [(0, " ".join(short_item)), (1, " ".join(long_item))], TEXT_ITEM_SCHEMA
    )
    leaks_df = find_leaks(make_documents_df(spark, list(enumerate(texts))), items_df)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
