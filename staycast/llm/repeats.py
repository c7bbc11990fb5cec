"""Exact substring deduplication: remove long repeated passages from a corpus using run-length indexes.

A window is any ``min_length`` consecutive bytes of a text. The corpus is too large to index on one machine, so
windows are partitioned by seed, their lowest-hash substring (a minimizer). Identical windows have the same seed
and therefore land in the same index. Consecutive windows that share a seed are grouped into a fragment.

Fragments are first shuffled as digests. Bytes are fetched only for seeds that occur more than once, from at most two
locations per distinct fragment. Each task builds run-length indexes over these bytes, computes their matching
statistics, and flags the windows whose match is long enough. Digests are only used to propagate those matches to the
remaining copies. If a seed has too many fragments for one index, they are split again using longer seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    least,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from staycast.llm.arrays import (
    RaggedArray,
    SpanHasher,
    batch_ranges,
    concat_ranges,
    run_start_mask,
)
from staycast.llm.batches import Columns, map_batches, map_texts
from staycast.llm.corpus import DOCUMENT_KEYS, select_keyed_text, null_safe_join
from staycast.llm.run_index import MAX_SYMBOLS, RunIndex
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

_POSITION_KEYS = (*DOCUMENT_KEYS, "start")
_SOURCE_KEYS = (*DOCUMENT_KEYS, "origin")
_RANGES_SCHEMA = "doc_id bigint, text_hash bigint, origin int, start int, end int"
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class RepeatSearchConfig:
    """``min_length`` is the minimum repeat length in bytes. ``index_bytes`` affects index size but not results."""

    min_length: int = 400
    index_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if not 1 <= self.min_length <= self.index_bytes <= MAX_SYMBOLS // 3:
            raise ValueError(
                f"A search needs 1 <= min_length <= index_bytes <= {MAX_SYMBOLS // 3}."
            )

    @property
    def seed_lengths(self) -> list[int]:
        """Increasing seed lengths for splitting skewed seeds. The last is the full window, which cannot be skewed."""
        window = self.min_length
        return sorted({math.ceil(window / 3), window + 1 - math.isqrt(window), window})


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the maximal ``[start, end)`` byte ranges covered by repeated windows in each document."""
    texts = select_keyed_text(docs).select(
        *DOCUMENT_KEYS, lit(0).alias("origin"), col("text").cast("binary")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(col("start") > prev_max_end, lit(True))
    return (
        materialize(
            _find_covered_ranges(texts, search, search.seed_lengths).drop("origin")
        )
        .withColumn("opens_span", is_span_start)
        .withColumn("span", count_if("opens_span").over(doc_window))
        .groupBy(*DOCUMENT_KEYS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the concatenated ``kept`` bytes for each row.

    Every occurrence of a repeated window is removed, including the first, whether it repeats within or across texts.
    Matches never cross document boundaries. Offsets are in UTF-8 bytes, so a span may split a character. Null, empty
    and short texts have nothing removed, and very long texts are searched in full. Duplicate rows count as repeats,
    null ids are treated like any other id, other columns are ignored, and empty input produces empty output.
    """
    doc_spans = find_repeated_spans(docs, search).groupBy(*DOCUMENT_KEYS)
    doc_spans = doc_spans.agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    texts = select_keyed_text(docs).withColumn("text", col("text").cast("binary"))
    with_spans = null_safe_join(texts, doc_spans, DOCUMENT_KEYS, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    kept_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("text")),
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    kept_bytes = array_join(kept_segments, "").cast("binary")
    return with_spans.select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


def cut_fragments(texts: RaggedArray, window: int, seed_length: int) -> Columns:
    """Split texts into fragments that cover every window exactly once, each with a ``seed`` and content ``digest``.

    ``occurrences`` is 2 if the seed recurs within the fragment, indicating a possible internal repeat, and 1 otherwise.
    """
    seeds_per_window = window - seed_length + 1
    n_windows = np.maximum(texts.lengths - window + 1, 0)
    n_seeds = max(len(texts.values) - seed_length + 1, 0)
    hashes = SpanHasher(texts.values)(
        slice(0, n_seeds), slice(seed_length, seed_length + n_seeds)
    )
    rolling_min = hashes << 32 | np.arange(n_seeds, dtype=np.uint64)
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    window_starts = concat_ranges(texts.offsets[:-1], n_windows)
    seed_positions = rolling_min[window_starts].view(np.int64) & 0xFFFFFFFF
    seeds = hashes[seed_positions]
    is_run_start = run_start_mask(seeds)
    is_run_start[(np.cumsum(n_windows) - n_windows)[n_windows > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    # Split long runs, since periodic text can keep the same seed indefinitely.
    n_fragments = -(-np.diff(run_starts, append=len(window_starts)) // seeds_per_window)
    first_windows = np.repeat(
        run_starts, n_fragments
    ) + seeds_per_window * concat_ranges(np.zeros_like(n_fragments), n_fragments)
    window_counts = np.diff(first_windows, append=len(window_starts))

    starts = window_starts[first_windows]
    lengths = window_counts + window - 1
    data = memoryview(texts.values)
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return {
        "owner": text_indices,
        "start": starts - texts.offsets[text_indices],
        "length": lengths,
        "seed": seeds[first_windows].view(np.int64),
        "occurrences": 1
        + (
            seed_positions[first_windows]
            != seed_positions[first_windows + window_counts - 1]
        ),
        "digest": [
            sha256(data[start:end]).digest()[:_DIGEST_BYTES] for start, end in bounds
        ],
    }


def _find_covered_ranges(
    texts: DataFrame, search: RepeatSearchConfig, seed_lengths: Sequence[int]
) -> DataFrame:
    """Return possibly overlapping ranges covered by repeated windows. ``origin`` is a text's offset in its document."""
    fragments = _fragments_with_shared_seeds(texts, search.min_length, seed_lengths[0])
    location = struct(*_SOURCE_KEYS, "start", "length")
    sample_locations = F.slice(
        array(F.min(location), F.max(location)),
        1,
        least(count("*"), lit(2)).cast("int"),
    )
    distinct_fragments = materialize(
        fragments.groupBy("seed", "digest").agg(sample_locations.alias("places"))
    )

    representatives = _extract_representative_fragments(texts, distinct_fragments)
    is_skewed = (
        col("seed_bytes") > search.index_bytes if seed_lengths[1:] else lit(False)
    )
    by_seed = (
        representatives.where(~is_skewed)
        .repartition("seed")
        .sortWithinPartitions("seed", "text")
    )
    matches = materialize(
        map_batches(by_seed, partial(_find_long_matches, search=search), _RANGES_SCHEMA)
    )
    skewed_fragments = representatives.where(is_skewed).select(*texts.columns)
    if not skewed_fragments.isEmpty():
        matches = matches.union(
            _find_covered_ranges(skewed_fragments, search, seed_lengths[1:])
        )

    first_locations = distinct_fragments.select(
        "digest", col("places")[0].alias("first")
    ).select("digest", "first.*")
    with_digests = null_safe_join(
        matches,
        first_locations.select("digest", *DOCUMENT_KEYS, col("start").alias("origin")),
        _SOURCE_KEYS,
    )
    relative_ranges = with_digests.selectExpr(
        "digest", "start - origin AS since", "end - origin AS until"
    )
    propagated = salted_join(
        fragments.select(*_SOURCE_KEYS, "start", "digest"),
        relative_ranges,
        "digest",
        _POSITION_KEYS,
        "inner",
    )
    return propagated.selectExpr(
        *_SOURCE_KEYS, "start + since AS start", "start + until AS end"
    )


def _fragments_with_shared_seeds(
    texts: DataFrame, window: int, seed_length: int
) -> DataFrame:
    schema = "start int, length int, seed bigint, occurrences int, digest binary"
    fragments = map_texts(
        texts, partial(cut_fragments, window=window, seed_length=seed_length), schema
    )
    fragments = materialize(fragments.withColumn("start", col("origin") + col("start")))
    shared_seeds = (
        fragments.groupBy("seed")
        .agg(F.sum("occurrences").alias("n"))
        .where("n > 1")
        .select("seed")
    )
    return materialize(
        salted_join(
            fragments.drop("occurrences"), shared_seeds, "seed", _POSITION_KEYS, "inner"
        )
    )


def _extract_representative_fragments(
    texts: DataFrame, distinct_fragments: DataFrame
) -> DataFrame:
    """Extract the bytes at each distinct fragment's ``places`` as text rows, with the per-seed total ``seed_bytes``."""
    locations = distinct_fragments.select("seed", inline("places"))
    seed_sizes = locations.groupBy("seed").agg(
        F.sum(col("length") + 1).alias("seed_bytes")
    )
    by_source = salted_join(
        locations, seed_sizes, "seed", _POSITION_KEYS, "inner"
    ).groupBy(*_SOURCE_KEYS)
    slices = by_source.agg(
        collect_list(struct("start", "length", "seed", "seed_bytes")).alias("all")
    )
    # Deduplicate the source rows so each fragment is extracted only once.
    joined = (
        null_safe_join(texts, slices, _SOURCE_KEYS)
        .dropDuplicates(_SOURCE_KEYS)
        .select(*_SOURCE_KEYS, "text", inline("all"))
    )
    fragment = substring("text", col("start") - col("origin") + 1, col("length")).alias(
        "text"
    )
    return materialize(
        joined.select(
            *DOCUMENT_KEYS, col("start").alias("origin"), fragment, "seed", "seed_bytes"
        )
    )


def _find_long_matches(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[Columns]:
    for batch in _rebatch_by_seed(batches, search.index_bytes):
        fragments = RaggedArray.of_arrow(batch["text"])
        positions = np.flatnonzero(
            RunIndex(fragments).matching_statistics() >= search.min_length
        )
        row_indices = np.searchsorted(fragments.offsets, positions, side="right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(positions - np.arange(len(positions)))
            | run_start_mask(row_indices)
        )
        sources = batch.drop_columns("text").take(row_indices[run_starts])
        starts = (
            sources["origin"].to_numpy()
            + (positions - fragments.offsets[row_indices])[run_starts]
        )
        ends = (
            starts + np.diff(run_starts, append=len(positions)) + search.min_length - 1
        )
        yield {
            **{column: sources[column] for column in _SOURCE_KEYS},
            "start": starts,
            "end": ends,
        }


def _rebatch_by_seed(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup seed-sorted fragments into batches of about ``target_bytes``, keeping each seed in a single batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        seed_offsets = np.append(
            np.flatnonzero(run_start_mask(rows["seed"].to_numpy())), len(rows)
        )
        seed_sizes = rows["seed_bytes"].to_numpy()[seed_offsets[:-1]]
        chunks = [
            rows[seed_offsets[start] : seed_offsets[end]]
            for start, end in batch_ranges(seed_sizes, target_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
