"""Find the terms that meet a minimum document frequency per language, using iterative byte-prefix pruning.

A term's document frequency cannot exceed that of any of its prefixes. Each level therefore doubles the prefix
length and counts distinct documents only for prefixes that extend a frequent one. Terms are space-terminated,
so a prefix that ends in a space is a complete term. The long tail of rare terms is pruned at the shortest
infrequent prefix, which avoids shuffling those terms in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from staycast.llm.arrays import RaggedArray, run_start_mask, unique_counts
from staycast.llm.batches import Columns, split_batches, map_batches
from staycast.llm.corpus import null_to_empty
from staycast.llm.sieve import BloomFilter
from staycast.llm.words import tokenize_bytes
from staycast.sources.outputs import materialize

GROUP = ["lang", "source"]
INITIAL_PREFIX_LENGTH = 4
# Byte translation table: lower-case ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_BATCH_BYTES = 4 << 20
# Once candidate terms fall below this fraction of the input, materialize them so later levels scan only those.
_REWRITE_SHARE = 1 / 8


class FrequentTerms(NamedTuple):
    """Frequent terms, with one row per (lang, term) in ``vocabulary`` and per (lang, source, term) in ``counts``.

    Both include the binary ``term`` and its ``lang_occurrences``. ``vocabulary`` adds ``n_docs``, and ``counts``
    adds the per-source ``occurrences``.
    """

    vocabulary: DataFrame
    counts: DataFrame


@dataclass(frozen=True)
class Frontier:
    """A Bloom filter of the frequent prefixes of ``length`` bytes that are not yet complete terms."""

    length: int
    sieve: BloomFilter

    @classmethod
    def of(cls, prefixes: DataFrame, n_prefixes: int, length: int) -> Frontier:
        """Build a frontier from a DataFrame with ``lang`` and ``prefix`` columns."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_batches(batches, "prefix", _BATCH_BYTES):
                yield {
                    "key": _hash_prefixes(
                        batch["prefix"], batch["lang"], np.arange(len(batch))
                    )
                }

        return cls(
            length,
            BloomFilter.of(
                map_batches(
                    prefixes.select("lang", "prefix"), hash_batches, "key bigint"
                ),
                n_prefixes,
            ),
        )


def find_frequent_terms(
    docs: DataFrame, min_docs: int, initial_length: int = INITIAL_PREFIX_LENGTH
) -> FrequentTerms:
    """Return the terms found in at least ``min_docs`` rows of their ``lang``, with occurrence counts per ``source``.

    A term is a run of lower-cased ASCII letters and non-ASCII bytes, of any length. Nulls are treated as empty.
    Bloom filter false positives do not affect the result, because the next level's count prunes them again.
    """
    if min_docs < 1 or initial_length < 1:
        raise ValueError("A vocabulary needs min_docs and first_length of at least 1.")
    texts = docs.select(
        *[null_to_empty(name).alias(name) for name in GROUP],
        null_to_empty("text").cast("binary").alias("text"),
    )
    levels = []
    frontier = None
    n_scanned = None
    length = initial_length
    while True:
        frequent_prefixes = materialize(
            _filter_frequent_prefixes(_count_level(texts, frontier, length), min_docs)
        )
        levels.append(_select_complete_terms(frequent_prefixes))

        incomplete = frequent_prefixes.where("source IS NULL")
        n_incomplete, n_candidates = incomplete.agg(
            count("*"), F.sum("lang_occurrences")
        ).first()
        if not n_incomplete:
            return FrequentTerms(
                *(reduce(DataFrame.union, tables) for tables in zip(*levels))
            )
        frontier = Frontier.of(incomplete, n_incomplete, length)
        n_scanned = n_scanned or n_candidates
        length = 2 * length
        if n_candidates < _REWRITE_SHARE * n_scanned:
            texts = materialize(
                map_batches(
                    texts, partial(_prune_texts, frontier=frontier), texts.schema
                )
            )
            n_scanned = n_candidates


def _count_level(texts: DataFrame, frontier: Frontier | None, length: int) -> DataFrame:
    """Count ``n_docs`` and ``occurrences`` per candidate prefix and ``source``, which is null for incomplete terms."""
    schema = (
        "lang string, source string, prefix binary, n_docs bigint, occurrences bigint"
    )
    partial_counts = map_batches(
        texts, partial(_count_prefixes, frontier=frontier, length=length), schema
    )
    totals = [F.sum(name).alias(name) for name in ("n_docs", "occurrences")]
    return partial_counts.groupBy(*GROUP, "prefix").agg(*totals)


def _filter_frequent_prefixes(counts: DataFrame, min_docs: int) -> DataFrame:
    """Keep prefixes in at least ``min_docs`` documents, with per-language ``n_docs`` and ``lang_occurrences``.

    Within a language, each prefix has at most one row per source, and ``is_first`` flags one of those rows.
    """
    # Put the prefix first: Spark sorts fastest when the leading key has high cardinality.
    prefix_window = Window.partitionBy("prefix", "lang")
    totals = {
        "n_docs": F.sum("n_docs").over(prefix_window),
        "lang_occurrences": F.sum("occurrences").over(prefix_window),
        "is_first": col("source") == F.min("source").over(prefix_window),
    }
    return counts.withColumns(totals).where(col("n_docs") >= min_docs)


def _select_complete_terms(prefixes: DataFrame) -> FrequentTerms:
    terms = prefixes.where("source IS NOT NULL").withColumn(
        "term", expr("substring(prefix, 1, length(prefix) - 1)")
    )
    vocabulary = terms.where("is_first").select(
        "lang", "term", "n_docs", "lang_occurrences"
    )
    return FrequentTerms(
        vocabulary, terms.select(*GROUP, "term", "occurrences", "lang_occurrences")
    )


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], frontier: Frontier | None, length: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        batch = batch.sort_by([(column, "ascending") for column in GROUP])
        terms, row_indices = _extract_candidate_terms(batch, frontier)
        prefixes = pc.binary_slice(terms, 0, length).dictionary_encode()
        pairs, occurrences = unique_counts(
            prefixes.indices.to_numpy().astype(np.int64) << 32 | row_indices
        )
        prefix_ids, pair_rows = pairs >> 32, pairs & 0xFFFFFFFF
        is_complete = pc.ends_with(prefixes.dictionary, " ").to_numpy(
            zero_copy_only=False
        )[prefix_ids]
        langs, sources = (
            batch[column].dictionary_encode().indices.to_numpy()[pair_rows]
            for column in GROUP
        )
        group_starts = np.flatnonzero(
            run_start_mask(prefix_ids)
            | run_start_mask(langs)
            | run_start_mask(sources) & is_complete
        )
        yield {
            "lang": batch["lang"].take(pair_rows[group_starts]),
            "source": batch["source"].take(
                pa.array(pair_rows[group_starts], mask=~is_complete[group_starts])
            ),
            "prefix": prefixes.dictionary.take(prefix_ids[group_starts]),
            "n_docs": np.diff(group_starts, append=len(pairs)),
            "occurrences": np.add.reduceat(occurrences, group_starts),
        }


def _prune_texts(
    batches: Iterator[pa.RecordBatch], frontier: Frontier
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        terms, row_indices = _extract_candidate_terms(batch, frontier)
        if len(terms):
            term_bytes, row_starts = RaggedArray.of_arrow(terms), np.flatnonzero(
                run_start_mask(row_indices)
            )
            texts = RaggedArray(
                term_bytes.values,
                term_bytes.offsets[np.append(row_starts, len(row_indices))],
            )
            yield {
                **{
                    column: batch[column].take(row_indices[row_starts])
                    for column in GROUP
                },
                "text": texts.to_binary(),
            }


def _extract_candidate_terms(
    batch: pa.RecordBatch, frontier: Frontier | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that extend a frontier prefix (all terms if there is no frontier) and their row indices."""
    terms, row_indices = tokenize_bytes(
        RaggedArray.of_arrow(batch["text"]), _NORMALISATION_TABLE
    )
    if frontier is None:
        return terms.to_binary(), row_indices
    is_longer = terms.lengths > frontier.length
    terms = terms.to_binary().filter(is_longer)
    row_indices = row_indices[is_longer]
    is_candidate = frontier.sieve.passes(
        _hash_prefixes(
            pc.binary_slice(terms, 0, frontier.length), batch["lang"], row_indices
        )
    )
    return terms.filter(is_candidate), row_indices[is_candidate]


def _hash_prefixes(
    prefixes: pa.Array, langs: pa.Array, row_indices: np.ndarray
) -> np.ndarray:
    """Hash each prefix together with the language of its row."""
    return (
        RaggedArray.of_arrow(prefixes).hashes()
        + 3 * RaggedArray.of_arrow(langs).hashes()[row_indices]
    ).view(np.int64)
