"""Exact Jaccard similarity self-join on word n-grams, computed as a blocked product of the incidence matrix.

The matrix has one row (node) per distinct shingle set and one column per shingle. Multiplying it by its
transpose gives the overlap of every pair of rows. Bounds derived from set sizes alone determine which blocks of
that product can contain a match, and only those are computed:

1. Matching rows share some of their smallest shingle hashes. Rows with too few of those in other rows are pruned.
2. Matching rows share one of their rarest shingles (prefix filtering: Xiao et al., "Efficient similarity joins for
   near duplicate detection", 2008). Each such shingle gets a leader, and its rows join that leader's candidate group.
3. Each group is hash-partitioned into bounded blocks, each multiplied with itself and the leader. Cross-block
   products cover only the rows still unconnected, so a very large group of near-duplicates takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from staycast.llm.arrays import RaggedArray, SpanHasher, concat_ranges, run_start_mask
from staycast.llm.batches import Columns, map_batches, map_groups, map_texts
from staycast.llm.components import connected_components, local_connected_components
from staycast.llm.corpus import DOCUMENT_KEYS, select_keyed_text, null_safe_join
from staycast.llm.incidence import overlap_counts
from staycast.llm.sieve import BloomFilter
from staycast.llm.words import tokenize_bytes
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize

_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
# A row's probe extends the shortest prefix guaranteed to overlap a match's by one in this many of its shingles.
_SAMPLE_STRIDE = 10
# Shingles in fewer than _COMMON_FROM rows rank as equally rare. Each frequency grade needs _GRADE_STEP times more rows.
_COMMON_FROM, _GRADE_STEP = 3, 4


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Texts match if their ``shingle_words``-grams have a Jaccard similarity of at least ``min_percent``.

    A block holds about ``block_rows`` rows or ``block_cells`` entries, and narrow lookup tables are broadcast
    up to ``broadcast_rows`` rows. These three settings affect performance only, never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 1_024
    block_cells: int = 1 << 19
    broadcast_rows: int = 1 << 18

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(
                "A Jaccard join needs positive settings and a min_percent of at most 100."
            )

    def shingles(self, texts: RaggedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields one shingle.
        """
        tokens, row_indices = tokenize_bytes(texts, _NORMALISATION_TABLE)
        encoded = tokens.to_binary().dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        words = RaggedArray.of_owners(
            vocab_hashes[encoded.indices.to_numpy()], row_indices, len(texts)
        )
        widths = np.clip(words.lengths, 1, self.shingle_words)
        counts = words.lengths - widths + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = SpanHasher(words.values)(
            starts, starts + np.repeat(widths, counts)
        ).view(np.int64)
        return [
            ordered[run_start_mask(ordered)]
            for ordered in map(np.sort, RaggedArray.of_lengths(hashes, counts))
        ]

    def least_partner(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` shingles and any set that matches it."""
        return -(-self.min_percent * size // 100)

    def least_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum overlap required for two sets of these sizes to match."""
        return -(-self.min_percent * (size + other_size) // (100 + self.min_percent))

    def look_up(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a narrow lookup table on a possibly skewed ``key``, by broadcast or by salting on ``node``."""
        if lookup.count() <= self.broadcast_rows:
            return rows.join(broadcast(lookup), key, how)
        return salted_join(rows, lookup, key, ["node"], how)


def find_similar_documents(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Each connected component of the similarity graph is identified by its smallest non-null id. Texts that are
    null, empty or without words have no shingles and form singleton components. Texts are never truncated, and
    shingles are compared by 64-bit hash. Duplicate rows count as exact duplicates, null ids are treated like
    any other id, extra columns are ignored, and empty input gives empty output.
    """
    schema = "n_shingles bigint, digest binary, probe array<bigint>, n_witnesses bigint"
    signatures = map_texts(
        select_keyed_text(docs), partial(_compute_signatures, join=join), schema
    )
    signatures = materialize(
        signatures.withColumn("node", monotonically_increasing_id())
    )
    non_empty = signatures.where("n_shingles > 0")
    aggregates = (
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_rows"),
    )
    digest_groups = materialize(non_empty.groupBy("digest").agg(*aggregates))

    duplicate_digests = digest_groups.where("n_rows > 1").select(
        "digest", col("node").alias("original")
    )
    duplicates = join.look_up(
        non_empty.select("digest", "node"), duplicate_digests, "digest"
    )
    deduplicated = non_empty.join(
        materialize(duplicates.where("node <> original").select("node")),
        "node",
        "left_anti",
    )
    components = find_linked_components(
        _build_shingle_sets(docs, _find_candidates(deduplicated), join), join
    )

    labelled = digest_groups.join(components, "node", "left").where(
        "component IS NOT NULL OR n_rows > 1"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("n_rows").alias("group_size")
    )
    assignments = join.look_up(
        labelled.select("digest", "node", "component"), groups, "component"
    )
    rows = signatures.select("doc_id", "n_shingles", "digest", "node")
    return join.look_up(
        rows, materialize(assignments.drop("node")), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("group_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
    )


def find_linked_components(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a match, given each node's sorted ``shingles``."""
    candidate_groups = _build_candidate_groups(sets, join)
    sizes = materialize(
        candidate_groups.groupBy("leader").agg(
            ceil(F.sum("weight") / join.block_cells).alias("n_blocks")
        )
    )
    members = join.look_up(candidate_groups, sizes, "leader")
    blocks = when(col("node") == col("leader"), _index_sequence("n_blocks")).otherwise(
        array(_assign_block("n_blocks"))
    )
    diagonal = members.withColumn("block", explode(blocks)).withColumn(
        "partner", col("block")
    )
    components = connected_components(multiply_blocks(diagonal, sets, join))

    multi_block_groups = sizes.where("n_blocks > 1").select("leader")
    if multi_block_groups.isEmpty():
        return components
    unresolved = _unresolved_block_pairs(
        join.look_up(candidate_groups, multi_block_groups, "leader"), components, join
    )
    new_edges = materialize(multiply_blocks(unresolved, sets, join))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def multiply_blocks(
    placed: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Multiply the given block pairs and return (``left``, ``right``) edges that connect the matching nodes.

    ``placed`` has one row per ``node`` in a ``leader``'s ``block`` and per ``partner`` block to multiply it with.
    Each block pair emits a spanning forest of its matches, so even a dense pair emits no more edges than rows.
    """
    block_pair = least("block", "partner").alias("upper"), greatest(
        "block", "partner"
    ).alias("lower")
    tiles = placed.select("leader", "node", "block", *block_pair).join(sets, "node")
    return map_groups(
        tiles,
        ["leader", "upper", "lower"],
        partial(_find_tile_edges, join=join),
        "left bigint, right bigint",
    )


def _compute_signatures(texts: RaggedArray, join: JaccardJoinConfig) -> Columns:
    """Compute each set's size, digest, probe (smallest shingle hashes) and minimum probe overlap with any match.

    The k smallest shingles two sets share are among the k + d smallest of each, where d is its most unshared shingles.
    """
    sets = join.shingles(texts)
    sizes = np.array(list(map(len, sets)))
    probe_lengths = sizes - join.least_partner(sizes) - (-sizes // _SAMPLE_STRIDE)
    return {
        "n_shingles": sizes,
        "digest": list(map(xxh3_128_digest, sets)),
        "probe": [shingles[:length] for shingles, length in zip(sets, probe_lengths)],
        "n_witnesses": -(-join.least_partner(sizes) // _SAMPLE_STRIDE),
    }


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return the nodes, with their document keys, whose probes may overlap other probes enough for a match."""
    probes = signatures.select("node", col("probe").alias("shingles"))
    common = _common_shingles(probes, 2)
    bloom_filter = BloomFilter.of(common.select("shingle"), common.count())
    hits = _filter_shingles(probes, bloom_filter)
    # A few false positives only add a few candidates, so an exact join pays off only if the Bloom filter is saturated.
    if bloom_filter.is_full:
        hits = salted_join(materialize(hits), common, "shingle", ["node"], "inner")
    hit_counts = hits.groupBy("node").count()
    candidates = signatures.select(*DOCUMENT_KEYS, "node", "n_witnesses").join(
        hit_counts, "node"
    )
    return materialize(
        candidates.where("count >= n_witnesses").select(*DOCUMENT_KEYS, "node")
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Compute each node's ``shingles``. A Bloom filter on the document keys prunes texts before the shuffle."""
    key = xxhash64(*DOCUMENT_KEYS)
    bloom_filter = BloomFilter.of(nodes.select(key), nodes.count())

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(keys.to_numpy()))

    texts = null_safe_join(
        select_keyed_text(docs).where(might_contain(key)), nodes, DOCUMENT_KEYS
    ).select("node", "text")
    sets = map_texts(
        texts,
        lambda batch: {"shingles": join.shingles(batch)},
        "shingles array<bigint>",
    )
    # Duplicate input rows each produce the same set, so keep one per node.
    return materialize(sets.dropDuplicates(["node"]))


def _common_shingles(sets: DataFrame, min_nodes: int) -> DataFrame:
    """Return each ``shingle`` found in at least ``min_nodes`` nodes, with its count as ``n_nodes``."""
    counts = (
        sets.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_nodes"))
    )
    return materialize(counts.where(col("n_nodes") >= min_nodes))


def _build_frequency_filters(sets: DataFrame) -> list[BloomFilter]:
    """Build Bloom filters at increasing frequency thresholds. The number a shingle passes ranks it without a join.

    A false positive overstates a shingle's frequency equally in all sets, and any global order finds every match.
    """
    common = _common_shingles(sets, _COMMON_FROM)
    graded = common.withColumn(
        "grade", floor(log(float(_GRADE_STEP), col("n_nodes") / _COMMON_FROM))
    )
    sizes = dict(graded.groupBy("grade").count().collect())
    return [
        BloomFilter.of(
            graded.where(col("grade") >= grade).select("shingle"),
            sum(sizes[g] for g in sizes if g >= grade),
        )
        for grade in sorted(sizes)
    ]


def _filter_shingles(sets: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Return one (``node``, ``shingle``) row for each of a node's shingles that passes the Bloom filter."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = RaggedArray.of_arrow(batch["shingles"])
            hits = shingles.where(bloom_filter.passes(shingles.values))
            yield {"node": batch["node"].take(hits.owners), "shingle": hits.values}

    return map_batches(sets, filter_batches, "node bigint, shingle bigint")


def _build_candidate_groups(sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each ``node`` and its block ``weight`` once per ``leader``, such that matching nodes share a leader.

    A matching pair's rarest shared shingle is in both prefixes, and in the smaller set's shorter indexing prefix (head).
    A shingle's leader is the most typical node with it in its head, so near-duplicates share the same few leaders.
    """
    min_weight = -(-join.block_cells // join.block_rows)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles = RaggedArray.of_arrow(batch["shingles"])
            grades = np.zeros(len(shingles.values), np.int8)
            hits = np.arange(len(shingles.values))
            for bloom_filter in frequency_filters:
                hits = hits[bloom_filter.passes(shingles.values[hits])]
                grades[hits] += 1
            ranked = map(
                partial(_select_prefix, join=join),
                shingles,
                RaggedArray.of_lengths(grades, shingles.lengths),
            )
            prefixes, typicality = zip(*ranked)
            prefixes = RaggedArray.of_lengths(
                np.concatenate(prefixes), list(map(len, prefixes))
            )
            sizes = shingles.lengths
            row_indices = prefixes.owners
            head_lengths = sizes - join.least_overlap(sizes, sizes) + 1
            yield {
                "shingle": prefixes.values,
                "node": batch["node"].take(row_indices),
                "weight": np.maximum(sizes, min_weight)[row_indices],
                "typicality": np.array(typicality)[row_indices],
                "in_head": np.arange(len(row_indices)) - prefixes.offsets[row_indices]
                < head_lengths[row_indices],
            }

    frequency_filters = _build_frequency_filters(sets)
    schema = (
        "shingle bigint, node bigint, weight bigint, typicality double, in_head boolean"
    )
    entries = materialize(
        map_batches(sets.select("node", "shingles"), extract_prefixes, schema)
    )

    leader = F.max(when(col("in_head"), struct("typicality", "node")))["node"].alias(
        "leader"
    )
    leaders = (
        entries.groupBy("shingle")
        .agg(leader, count("*").alias("n"))
        .where("n > 1 AND leader IS NOT NULL")
    )
    leaders = materialize(leaders)
    members = entries.select("shingle", "node", "weight")
    # Salting costs three extra shuffles, so use it only for hot keys that would overload a task.
    is_hot_key = col("n") > join.block_rows
    hot_joined = join.look_up(
        members, leaders.where(is_hot_key).drop("n"), "shingle", "left"
    )
    cold_joined = (
        hot_joined.where("leader IS NULL")
        .drop("leader")
        .join(leaders.where(~is_hot_key).drop("n"), "shingle")
    )
    return materialize(
        hot_joined.where("leader IS NOT NULL")
        .unionByName(cold_joined)
        .drop("shingle")
        .distinct()
    )


def _select_prefix(
    shingles: np.ndarray, grades: np.ndarray, join: JaccardJoinConfig
) -> tuple[np.ndarray, float]:
    """Return the rarest-first prefix that any match must overlap, and the set's typicality (mean frequency grade)."""
    rarest = np.argsort(grades, kind="stable")[
        : len(shingles) - join.least_partner(len(shingles)) + 1
    ]
    return shingles[rarest], grades.mean()


def _unresolved_block_pairs(
    groups: DataFrame, components: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return block pairs that compare each node outside its group's largest component with the rest of the group."""
    labelled = materialize(
        groups.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    weights = labelled.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / join.block_cells).alias("n_outer"),
        ceil(F.max("weight") / join.block_cells).alias("n_inner"),
    )
    members = join.look_up(labelled, layouts.where("n_outer > 0"), "leader")
    in_largest = col("component") == col("largest")
    block = when(in_largest, col("n_outer") + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    partner_blocks = when(in_largest, _index_sequence("n_outer")).otherwise(
        _index_sequence("n_outer + n_inner")
    )
    return members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )


def _find_tile_edges(tile: pa.RecordBatch, join: JaccardJoinConfig) -> Columns:
    """Return a spanning forest of the matches between two blocks, skipping rows whose size rules out any match."""
    sets = RaggedArray.of_arrow(tile["shingles"])
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    upper, lower = (
        np.flatnonzero(blocks == tile[side].to_numpy()) for side in ("upper", "lower")
    )
    sizes = sets.lengths[upper, None]
    other_sizes = sets.lengths[lower]
    min_overlap = join.least_overlap(sizes, other_sizes)
    is_candidate = (min_overlap <= np.minimum(sizes, other_sizes)) & (
        upper[:, None] != lower
    )
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    upper = upper[row_mask]
    lower = lower[column_mask]
    min_overlap = min_overlap[row_mask][:, column_mask]
    upper_matches, lower_matches = np.nonzero(
        overlap_counts(sets.take(upper), sets.take(lower)) >= min_overlap
    )
    roots = nodes[
        local_connected_components(
            len(nodes), upper[upper_matches], lower[lower_matches]
        )
    ]
    return {"left": nodes[roots != nodes], "right": roots[roots != nodes]}


def _assign_block(count_expr: str) -> Column:
    """Hash a row's node into one of ``count_expr`` blocks."""
    return expr(f"pmod(xxhash64(node), {count_expr})")


def _index_sequence(count_expr: str) -> Column:
    return expr(f"sequence(0, {count_expr} - 1)")
