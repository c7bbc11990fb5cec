"""Detect benchmark test items that have leaked into training documents.

Items are stored in a BM25 index of word n-grams, which is queried with every passage of every document. Each
candidate item is then verified by the exact overlap of its question and answer with the text around a passage.
An entry's retrieval threshold is derived from the minimum overlap that counts as a leak, so retrieval has no
false negatives. Documents are scanned once per index without a shuffle, and a task holds at most one index.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from staycast.functions.columns import union_by_name
from staycast.llm.arrays import RaggedArray, SpanHasher, concat_ranges
from staycast.llm.batches import Columns, map_batches, apply_text_udf
from staycast.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_text,
    null_safe_join,
    null_to_empty,
    exclude_documents,
)
from staycast.llm.wand import Bm25Index, CorpusStatistics
from staycast.llm.words import TokenizedTexts
from staycast.operators.ranking import with_offset
from staycast.sources.outputs import materialize

_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying leaked benchmark items.

    Items are indexed as entries of up to ``entry_words`` consecutive n-grams. Passages are twice as long and
    overlap by half, so a copied entry is fully contained in one passage, which then scores 1. An item is verified
    against a passage extended on both sides by the item's length in words.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of length
    ``run_words`` that also occur in the document. An item has leaked if both parts reach ``joint_overlap``, or if
    either reaches ``sole_overlap`` with at least ``sole_words`` matched words. Empty parts are ignored. An item
    of any length has also leaked if the document contains any ``excerpt_words`` consecutive words from it.

    Words in an n-gram that occurs in at least ``stock_entries`` entries, such as a shared instruction prefix, are
    treated as boilerplate and excluded from these checks. A part that is entirely boilerplate must still pass the
    joint check, and an item that is entirely boilerplate is matched on all its words.

    Each broadcast index holds ``index_words`` words plus at most one extra item. Larger benchmarks are sharded
    into several indexes, each searched in a separate pass whose output is materialized and joined. Sharding does
    not change the result.
    """

    entry_words: int = 32
    run_words: int = 5
    joint_overlap: float = 0.5
    sole_overlap: float = 0.8
    sole_words: int = 13
    excerpt_words: int = 13
    stock_entries: int = 10
    index_words: int = 1 << 20

    def __post_init__(self) -> None:
        sizes = (
            self.entry_words,
            self.run_words,
            self.sole_words,
            self.excerpt_words,
            self.index_words,
        )
        if min(*sizes, self.stock_entries) < 1 or self.joint_overlap <= 0:
            raise ValueError(
                "A search needs positive sizes and a joint_overlap above 0."
            )

    def run_lengths(self, n_words: np.ndarray, n_question: np.ndarray) -> np.ndarray:
        """Return the n-gram length used to index each item."""
        max_part_length = np.maximum(n_question, n_words - n_question)
        return np.minimum(
            max_part_length, min(self.run_words, self.sole_words, self.excerpt_words)
        )

    def own_words(self, spreads: np.ndarray) -> np.ndarray:
        """Return a mask of an item's non-boilerplate words, or of all its words if it is entirely boilerplate.

        ``spreads`` holds, for each word, the entry frequency of the most frequent n-gram that covers it.
        """
        return _select_all_if_none(spreads < self.stock_entries)

    def spread_limit(self, spreads: np.ndarray, n_question: int) -> int:
        """Return an upper bound on the entry frequency of the rarest n-gram in a leak.

        More frequent n-grams cover too few of the scored words to form a leak by themselves.
        """
        part_masks = list(
            map(_select_all_if_none, np.split(self.own_words(spreads), [n_question]))
        )
        min_joint_words = math.ceil(
            min(self.joint_overlap, 1) * max(part_masks, key=len).sum()
        )
        return np.sort(spreads[np.concatenate(part_masks)])[
            -min(min_joint_words, self.sole_words, self.excerpt_words)
        ]

    def overlaps(
        self,
        question: list[int],
        answer: list[int],
        context: list[int],
        content_mask: np.ndarray | None = None,
    ) -> list[float | None] | None:
        """Return the question and answer overlaps with ``context``, or None if the item has not leaked into it."""
        content_mask = (
            np.ones(len(question + answer), bool)
            if content_mask is None
            else content_mask
        )
        overlaps = []
        joint_match = True
        single_match = False
        for part, part_mask in zip(
            (question, answer), np.split(content_mask, [len(question)])
        ):
            matched = self._is_shared(part, context)[_select_all_if_none(part_mask)]
            n_matched = int(matched.sum())
            n_words = len(matched)
            overlaps.append(n_matched / n_words if n_words else None)
            joint_match &= n_matched >= self.joint_overlap * n_words
            single_match |= part_mask.any() and n_matched >= max(
                self.sole_overlap * n_words, self.sole_words
            )
        return (
            overlaps
            if joint_match
            or single_match
            or self._has_excerpt(question + answer, content_mask, context)
            else None
        )

    def _has_excerpt(
        self, item: list[int], content_mask: np.ndarray, context: list[int]
    ) -> bool:
        masked_words = [
            word if is_content else None
            for word, is_content in zip(item, content_mask.tolist())
        ]
        return not set(_runs(masked_words, self.excerpt_words)).isdisjoint(
            _runs(context, self.excerpt_words)
        )

    def _is_shared(self, part: list[int], context: list[int]) -> np.ndarray:
        length = min(self.run_words, len(part))
        matched = np.zeros(len(part), bool)
        context_ngrams = set(_runs(context, length))
        starts = np.flatnonzero(
            [ngram in context_ngrams for ngram in _runs(part, length)]
        )
        matched[starts[:, None] + np.arange(length)] = True
        return matched


class ItemIndex:
    """A shard of benchmark items and the BM25 index of their entries, broadcast to the executors."""

    def __init__(
        self, items: pa.Table, statistics: CorpusStatistics, search: LeakSearchConfig
    ) -> None:
        entries = items["entries"].combine_chunks()
        self._search = search
        self._item_ids = items["item_id"].to_pylist()
        self._words = RaggedArray.of_arrow(items["words"].combine_chunks())
        self._n_question = items["n_question"].to_numpy()
        self._item_of_entry = np.repeat(np.arange(len(items)), entries.value_lengths())
        lengths = search.run_lengths(self._words.lengths, self._n_question)
        self._run_lengths = np.unique(lengths).tolist()
        ngrams = _ngram_hashes(self._words, lengths)
        terms = RaggedArray.of_arrow(entries.flatten())
        frequencies = list(
            map(
                _max_ngram_frequency_per_word,
                RaggedArray(statistics.spread(ngrams.values), ngrams.offsets),
                lengths,
            )
        )
        self._own = RaggedArray(
            np.concatenate(list(map(search.own_words, frequencies))),
            self._words.offsets,
        )
        frequency_limits = np.array(
            list(map(search.spread_limit, frequencies, self._n_question))
        )
        is_sufficient = (
            statistics.spread(terms.values)
            <= frequency_limits[self._item_of_entry[terms.owners]]
        )
        self._index = Bm25Index(terms, statistics, is_sufficient)

    def leaks(self, texts: RaggedArray) -> list[list[tuple]]:
        """Return the ids of the items leaked into each text, with the best score and overlaps across passages."""
        words = TokenizedTexts(texts).hashes()
        candidates = defaultdict(list)
        matches = [[] for _ in texts]
        for text_index, start, item_index, score in self._retrieve(words):
            candidates[text_index, item_index].append((round(score, 9), start))
        for (text_index, item_index), passages in candidates.items():
            scores, starts = zip(*sorted(passages, reverse=True))
            if overlaps := self._verify(item_index, words[text_index], starts):
                matches[text_index].append(
                    (self._item_ids[item_index], scores[0], *overlaps)
                )
        return matches

    def _verify(
        self, item_index: int, text: np.ndarray, starts: tuple[int, ...]
    ) -> list[float | None]:
        """Return an item's best overlaps among passages at or near ``starts``, or an empty list if there is no leak."""
        item_words = self._words[item_index].tolist()
        n_question = self._n_question[item_index]
        stride = self._search.entry_words

        def compute_overlaps(first_start: int, last_start: int) -> list[float | None]:
            context = text[
                max(0, first_start - len(item_words)) : last_start
                + 2 * stride
                + len(item_words)
            ]
            return (
                self._search.overlaps(
                    item_words[:n_question],
                    item_words[n_question:],
                    context.tolist(),
                    self._own[item_index],
                )
                or []
            )

        radius = (len(item_words) // stride + 2) * stride
        # The overlap of the full span is an upper bound for any passage, so most items exit after one or two checks.
        upper_bound = compute_overlaps(min(starts) - radius, max(starts) + radius)
        best = []
        shifts = sorted(range(-radius, radius + 1, stride), key=abs)
        seen = set()
        for start in (start + shift for shift in shifts for start in starts):
            if best == upper_bound:
                break
            if 0 <= start < max(1, len(text) - stride) and start not in seen:
                seen.add(start)
                best = max(best, compute_overlaps(start, start))
        return best

    def _retrieve(self, words: RaggedArray) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with every passage and yield (text index, passage start, item index, score) per hit."""
        stride = self._search.entry_words
        n_passages = np.maximum(1, -(-words.lengths // stride) - 1)
        text_indices = np.repeat(np.arange(len(words)), n_passages)
        starts = stride * concat_ranges(np.zeros_like(n_passages), n_passages)
        flat_starts = words.offsets[text_indices] + starts
        flat_ends = np.minimum(
            flat_starts + 2 * stride, words.offsets[text_indices + 1]
        )

        terms = np.full((len(words.values), len(self._run_lengths)), -1)
        for column, length in enumerate(self._run_lengths):
            ngrams = _ngram_hashes(words, np.full(len(words), length))
            terms[concat_ranges(words.offsets[:-1], ngrams.lengths), column] = (
                self._index.term_numbers(ngrams.values)
            )
        term_offsets = np.concatenate([[0], np.cumsum((terms >= 0).sum(axis=1))])
        sizes = term_offsets[flat_ends] - term_offsets[flat_starts]
        queries, _ = RaggedArray.of_lengths(
            terms[terms >= 0][concat_ranges(term_offsets[flat_starts], sizes)], sizes
        ).frequencies()
        for passages, entries, scores in self._index.search(queries, 1):
            normalised_scores = scores * self._index.units[entries]
            hits = (
                text_indices[passages],
                starts[passages],
                self._item_of_entry[entries],
                normalised_scores,
            )
            yield from zip(*(column.tolist() for column in hits))


class Benchmark:
    """Materialized benchmark items, with the global statistics needed to index each shard independently."""

    def __init__(self, items: DataFrame, search: LeakSearchConfig) -> None:
        self._search = search
        self._items = _prepare_items(items, search)
        entries = self._items.select("shard", explode("entries").alias("entry"))
        shard_stats = (
            entries.groupBy("shard")
            .agg(count("*").alias("n"), F.sum(size("entry")).alias("words"))
            .collect()
        )
        self.shards = sorted(row.shard for row in shard_stats)
        self._n_entries = sum(row.n for row in shard_stats)
        self._n_words = sum(row.words for row in shard_stats)
        entry_terms = entries.select(
            "shard", explode(array_distinct("entry")).alias("term")
        )
        self._terms = materialize(
            entry_terms.groupBy("term").agg(
                count("*").alias("n"), collect_set("shard").alias("shards")
            )
        )

    @property
    def fits_one_index(self) -> bool:
        """Whether all items can be searched in a single pass."""
        return len(self.shards) <= 1

    def leaks_in_place(self) -> Column:
        """Return an array column of the items leaked into each row's text. Requires ``fits_one_index``."""
        if not self.shards:
            return array().cast(_LEAKS_SCHEMA)
        (shard,) = self.shards
        return self._leaks_from(self._index(shard))

    def leaks_by_passes(self, docs: DataFrame) -> DataFrame:
        """Search one shard at a time and return one row per contaminated document, with its ``leaks``.

        Each broadcast index is destroyed before the next one is built.
        """
        shard_results = []
        for shard in self.shards:
            index = self._index(shard)
            matches = select_keyed_text(docs).select(
                *DOCUMENT_KEYS, self._leaks_from(index).alias("leaks")
            )
            shard_results.append(
                materialize(
                    matches.where(size("leaks") > 0).dropDuplicates(DOCUMENT_KEYS)
                )
            )
            index.destroy()
        return (
            union_by_name(shard_results)
            .groupBy(*DOCUMENT_KEYS)
            .agg(flatten(collect_list("leaks")).alias("leaks"))
        )

    def _index(self, shard: int) -> Broadcast:
        terms = (
            self._terms.where(array_contains("shards", shard))
            .select("term", "n")
            .toArrow()
        )
        mean_length = self._n_words / self._n_entries
        statistics = CorpusStatistics(
            self._n_entries,
            mean_length,
            terms["term"].to_numpy(),
            terms["n"].to_numpy(),
        )
        index = ItemIndex(
            self._items.where(col("shard") == shard).toArrow(), statistics, self._search
        )
        return self._items.sparkSession.sparkContext.broadcast(index)

    def _leaks_from(self, index: Broadcast) -> Column:
        return apply_text_udf(
            self._items.sparkSession,
            null_to_empty("text"),
            lambda texts: index.value.leaks(texts),
            _LEAKS_SCHEMA,
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each pair of input row and leaked item.

    The output columns are ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``.

    ``items`` must have an ``item_id`` and either ``question`` and ``answer`` columns or a ``text`` column. A text
    is split in half into question and answer, unless it is shorter than twice the n-gram length. Matching ignores
    case, punctuation and whitespace. Items without words never match, and items are deduplicated.
    """
    return _find_leaks_per_document(docs, Benchmark(items, search)).select(
        "doc_id", inline("leaks")
    )


def score_contamination(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, count of distinct leaked item ids and maximum overlaps.

    ``n_items`` and the overlaps are 0 for clean documents, for null or empty texts, and for all rows if the
    benchmark is empty. Long texts and items are not truncated. Duplicate rows and null ids are scored like any
    other row, extra columns are ignored, and empty input produces empty output.
    """
    overlap_columns = "question_overlap", "answer_overlap"
    return _find_leaks_per_document(docs, Benchmark(items, search)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).alias("n_items"),
        *[
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in overlap_columns
        ],
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked items, preserving all columns."""
    benchmark = Benchmark(items, search)
    if benchmark.fits_one_index:
        return docs.where(size(benchmark.leaks_in_place()) == 0)
    return exclude_documents(docs, benchmark.leaks_by_passes(docs))


def _find_leaks_per_document(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the ``doc_id`` and ``leaks`` array for each input row."""
    if benchmark.fits_one_index:
        return docs.select("doc_id", benchmark.leaks_in_place().alias("leaks"))
    joined = null_safe_join(
        select_keyed_text(docs).drop("text"),
        benchmark.leaks_by_passes(docs),
        DOCUMENT_KEYS,
        "left",
    )
    return joined.select(
        "doc_id", coalesce("leaks", array().cast(_LEAKS_SCHEMA)).alias("leaks")
    )


def _max_ngram_frequency_per_word(spreads: np.ndarray, run_length: int) -> np.ndarray:
    """Given each n-gram's entry frequency in ``spreads``, return the maximum over the n-grams covering each word."""
    return sliding_window_view(np.pad(spreads, run_length - 1), run_length).max(axis=1)


def _select_all_if_none(chosen: np.ndarray) -> np.ndarray:
    return chosen if chosen.any() else ~chosen


def _prepare_items(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Tokenize and deduplicate items, returning their hashed ``words``, index ``entries`` and assigned ``shard``."""
    has_qa_columns = {"question", "answer"} <= set(items.columns)
    question, answer = (
        (null_to_empty("question"), null_to_empty("answer"))
        if has_qa_columns
        else (null_to_empty("text"), lit(""))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parts = {
                name: TokenizedTexts(RaggedArray.of_arrow(batch[name]))
                .hashes()
                .to_lists()
                for name in ("question", "answer")
            }
            yield {"item_id": batch["item_id"], **parts}

    def add_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = RaggedArray.of_arrow(batch["words"])
            lengths = search.run_lengths(words.lengths, batch["n_question"].to_numpy())
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "runs": _ngram_hashes(words, lengths).to_lists(),
            }

    texts = items.select(
        col("item_id").cast("bigint"),
        question.alias("question"),
        answer.alias("answer"),
    )
    hashed = map_batches(
        texts, tokenize, "item_id bigint, question array<bigint>, answer array<bigint>"
    )
    n_question = size("question")
    if not has_qa_columns:
        n_question = when(
            n_question >= 2 * search.run_words, ceil(n_question / 2)
        ).otherwise(n_question)
    item_words = hashed.select(
        "item_id",
        n_question.alias("n_question"),
        concat("question", "answer").alias("words"),
    )
    deduplicated = (
        item_words.where(size("words") > 0)
        .distinct()
        .withColumn("slice", pmod(F.hash("words"), lit(256)))
    )
    items_with_offsets = with_offset(
        materialize(deduplicated), [], "slice", item_words.columns, size("words")
    )
    shard = expr(f"offset div {search.index_words}").alias("shard")
    sharded = items_with_offsets.select(*item_words.columns, shard)
    with_ngrams = map_batches(
        sharded, add_ngrams, f"{sharded.schema.toDDL()}, runs array<bigint>"
    )
    return materialize(
        with_ngrams.select(
            *sharded.columns, _entries(col("runs"), search.entry_words).alias("entries")
        )
    )


def _entries(ngrams: Column, length: int) -> Column:
    """Split an item's n-grams into chunks of ``length``. The last overlaps the previous one if it would be short."""
    starts = sequence(lit(0), size(ngrams) - 1, lit(length))
    max_start = greatest(size(ngrams) - length, lit(0))
    return transform(
        starts, lambda start: F.slice(ngrams, least(start, max_start) + 1, length)
    )


def _ngram_hashes(words: RaggedArray, lengths: np.ndarray) -> RaggedArray:
    """Hash every n-gram in each row of word hashes, using that row's n-gram length from ``lengths``."""
    counts = np.maximum(words.lengths - lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = SpanHasher(words.values.view(np.uint64))(
        starts, starts + np.repeat(lengths, counts)
    )
    return RaggedArray.of_lengths(hashes.view(np.int64), counts)


def _runs(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))
