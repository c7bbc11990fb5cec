"""Audit how frequent-term distributions differ between the sources of a corpus, per language.

Term shares are fixed-point integers scaled by 1e9 and all arithmetic is integer, so results are identical on any
cluster. The divergence between a term's shares p and q is (p - q)^2 / (p + q), its contribution to the triangular
discrimination.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from staycast.llm.batches import Columns, map_groups
from staycast.llm.corpus import null_to_empty
from staycast.llm.iceberg import GROUP, find_frequent_terms
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

SCALE = 1_000_000_000
_TILE_KEYS = ["slice", "lang", "left", "right"]
# Estimated hash table overhead per group, excluding its key strings.
_GROUP_BYTES = 128


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    The vocabulary contains terms found in at least ``min_docs`` documents of a language. ``smoothing`` is added
    to each term count, and up to ``top_terms`` terms are reported per source.

    Sources are compared in tiles of about ``tile_sources`` sources per side and ``tile_terms`` terms. Source totals
    use a broadcast join up to ``broadcast_bytes`` and a salted join above it. These three settings affect only
    performance, never the result.
    """

    min_docs: int = 10
    smoothing: int = 2
    top_terms: int = 10
    tile_sources: int = 64
    tile_terms: int = 8_192
    broadcast_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("All settings of an audit must be at least 1.")

    def share(self, count: str, total: str) -> Column:
        """Return ``count / total``, scaled and smoothed over ``n_terms``, using decimals to avoid 64-bit overflow."""
        numerator = f"({count} + {self.smoothing}L)"
        denominator = f"greatest({total} + {self.smoothing} * n_terms, 1)"
        long_expr, decimal_expr = (
            f"{SCALE} * {operand} div {denominator}"
            for operand in (numerator, f"CAST({numerator} AS DECIMAL(20))")
        )
        return expr(
            f"1 + if({numerator} < {2**63 // SCALE}, {long_expr}, {decimal_expr})"
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` per ``lang`` and ``source``, distinguished by ``part``.

    'pair' rows list every other source in the language, with the divergence summed over the vocabulary. 'term' rows
    list the source's most overrepresented terms relative to its language, among those it contains. Ties are broken
    by the item's UTF-8 bytes.

    Null texts, languages and sources are treated as empty strings. A source with no terms is compared using its
    smoothed shares, and all pairs score 0 in a language with an empty vocabulary. Texts and terms are never
    truncated. Every row counts as a document, including duplicates. IDs and other columns are ignored, and empty
    input produces empty output.
    """
    vocabulary, counts = find_frequent_terms(docs, config.min_docs)
    group_totals = materialize(_compute_group_totals(docs, vocabulary, counts))
    shares = {
        "p": config.share("occurrences", "total"),
        "q": config.share("lang_occurrences", "lang_total"),
    }
    tiles = _build_tiles(
        _with_totals(counts, group_totals, config).withColumns(shares),
        group_totals,
        config,
    )
    schema = "lang string, source string, part string, item binary, value bigint"
    scores = materialize(
        map_groups(
            tiles, _TILE_KEYS, partial(_audit_tile, top_terms=config.top_terms), schema
        )
    )

    pairs = (
        scores.where("part = 'pair'")
        .groupBy(*GROUP, "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    return _with_rank(pairs).union(
        _with_rank(scores.where("part = 'term'")).where(col("rank") <= config.top_terms)
    )


def _compute_group_totals(
    docs: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each group's term ``total``, with its language's ``lang_total``, ``n_terms`` and ``n_sources``."""
    zero_counts = docs.select(
        *[null_to_empty(column).alias(column) for column in GROUP],
        lit(0).alias("occurrences"),
    )
    totals = (
        zero_counts.union(counts.select(zero_counts.columns))
        .groupBy(GROUP)
        .agg(F.sum("occurrences").alias("total"))
    )
    totals = materialize(totals)
    stat_cols = "lang_total", "n_terms", "n_sources"
    increments = vocabulary.selectExpr("lang", "lang_occurrences", "1", "0").union(
        totals.selectExpr("lang", "0", "0", "1")
    )
    lang_stats = (
        increments.toDF("lang", *stat_cols)
        .groupBy("lang")
        .agg(*[F.sum(name).alias(name) for name in stat_cols])
    )
    return salted_join(totals, lang_stats, "lang", ["source"], "inner")


def _with_totals(
    counts: DataFrame, group_totals: DataFrame, config: AuditConfig
) -> DataFrame:
    (estimated_bytes,) = group_totals.agg(
        F.sum(octet_length("lang") + octet_length("source") + _GROUP_BYTES)
    ).first()
    if (estimated_bytes or 0) <= config.broadcast_bytes:
        return counts.join(broadcast(group_totals), GROUP)
    counts, group_totals = (
        df.withColumn("group", struct(*GROUP)) for df in (counts, group_totals)
    )
    return salted_join(counts.drop(*GROUP), group_totals, "group", ["term"], "inner")


def _build_tiles(
    term_shares: DataFrame, group_totals: DataFrame, config: AuditConfig
) -> DataFrame:
    """Partition source shares ``p`` and language shares ``q`` into tiles of bounded size.

    A tile covers two blocks of sources and one slice of terms. Tiles are sparse: a source has rows only for the
    terms it contains, plus one null-term row per slice holding its default share for all other terms.
    """
    n_slices = greatest(ceil(col("n_terms") / config.tile_terms), lit(1))
    n_blocks = ceil(col("n_sources") / config.tile_sources)
    observed = term_shares.select(*GROUP, "term", "p", "q", "n_terms", "n_sources")
    observed = observed.withColumn("slice", pmod(xxhash64("term"), n_slices))
    default_share = config.share("0", "total")
    defaults = group_totals.withColumns(
        {"term": lit(None).cast("binary"), "p": default_share, "q": default_share}
    )
    defaults = defaults.withColumn(
        "slice", explode(sequence(lit(0), n_slices - 1))
    ).select(observed.columns)
    blocked = observed.union(defaults).withColumn(
        "block", pmod(xxhash64("source"), n_blocks)
    )
    blocked = blocked.withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    block_pair = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return blocked.withColumns(block_pair).drop("partner", "n_sources")


def _audit_tile(tile: pa.RecordBatch, top_terms: int) -> Columns:
    """Score a tile's pairs and terms. Only diagonal tiles emit terms, since each share is in exactly one of them."""
    batches = {"pair": _tile_divergences(tile)}
    if tile["left"][0] == tile["right"][0]:
        batches["term"] = _top_overused_terms(tile, top_terms)
    rows = pa.concat_batches(list(batches.values()))
    return {
        "lang": pa.repeat(tile["lang"][0], len(rows)),
        "part": [part for part, batch in batches.items() for _ in range(len(batch))],
        **dict(zip(rows.column_names, rows.columns)),
    }


def _top_overused_terms(tile: pa.RecordBatch, top_terms: int) -> pa.RecordBatch:
    """Return each source's ``top_terms`` most overrepresented terms within a tile."""
    p, q = tile["p"].to_numpy(), tile["q"].to_numpy()
    overused = _items(tile["source"], tile["term"], (p - q) ** 2 // (p + q)).filter(
        p > q
    )
    overused = overused.append_column(
        "owner", overused["source"].dictionary_encode().indices
    )
    ordered = overused.sort_by(
        [("owner", "ascending"), ("value", "descending"), ("item", "ascending")]
    )
    source_ids = ordered["owner"].to_numpy()
    return ordered.drop_columns("owner").filter(
        np.arange(len(source_ids)) - np.searchsorted(source_ids, source_ids) < top_terms
    )


def _tile_divergences(tile: pa.RecordBatch) -> pa.RecordBatch:
    """Compute pairwise divergences between a tile's left and right sources, summed over the tile's terms."""
    metadata = tile.slice(0, 1).to_pylist()[0]
    p = tile["p"].to_numpy()
    sources = tile["source"].dictionary_encode()
    terms = tile["term"].dictionary_encode()
    rows = sources.indices.to_numpy()
    n_present = len(terms.dictionary)
    columns = terms.indices.fill_null(n_present).to_numpy()
    shares = np.zeros((len(sources.dictionary), n_present + 1), np.int64)
    blocks = np.zeros(len(sources.dictionary))
    shares[rows[columns == n_present]] = p[columns == n_present, None]
    shares[rows, columns], blocks[rows] = p, tile["block"].to_numpy()
    # The last column represents terms absent from both sources. Slice 0 weights it by the full
    # vocabulary size, and every slice subtracts its own term count to avoid double counting.
    weights = np.append(
        np.ones(n_present, np.int64),
        metadata["n_terms"] * (metadata["slice"] == 0) - n_present,
    )

    pair_mask = np.triu(
        (blocks[:, None] != blocks) | (metadata["left"] == metadata["right"]), 1
    )
    divergences = np.zeros(pair_mask.shape, np.int64)
    for row_shares, row_mask, row_divergences in zip(shares, pair_mask, divergences):
        row_divergences[row_mask] = (
            (row_shares - shares[row_mask]) ** 2
            // (row_shares + shares[row_mask])
            @ weights
        )
    left_ids, right_ids = np.nonzero(pair_mask | pair_mask.T)
    names = sources.dictionary
    return _items(
        names.take(left_ids),
        names.take(right_ids),
        (divergences + divergences.T)[left_ids, right_ids],
    )


def _items(sources: pa.Array, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"source": sources, "item": items.cast(pa.binary()), "value": values}
    )


def _with_rank(scores: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy(GROUP).orderBy(desc("value"), "item"))
    return scores.withColumn("rank", rank).withColumn(
        "item", col("item").cast("string")
    )
