"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and an exact, tiled Hamming distance search.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. The Hamming distance between
two fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ by more than
the radius are pruned. The remaining pairs are compared exhaustively using XOR and popcount.

To keep the cost from growing quadratically with the corpus, tiles are built within buckets (``lane``) of roughly
constant size. Buckets are assigned so that any two fingerprints within the radius share at least one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import Columns, map_batches, map_texts
from staycast.llm.components import connected_components, local_connected_components
from staycast.llm.corpus import DOCUMENT_KEYS, select_keyed_text, select_kept_documents
from staycast.operators.joins import salted_join
from staycast.sources.outputs import materialize


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle and a maximum Hamming distance of ``radius`` bits.

    ``tile_size`` and ``lane_size`` (the bucket size) count fingerprints. They affect performance but not results.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 512
    lane_size: int = 8_192

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "SimHash needs shingles of a word or more, and a radius from 0 to 63."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in more than half of the text's shingle hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single
        shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def lane_masks(radius: int, n_buckets: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The 64 bits are split into blocks, of which at most ``radius`` can differ, so each mask omits one combination of
    that many blocks (Manku, Jain and Das Sarma, 2007). More blocks give more masks but make each more selective, so
    the block count is chosen to minimize estimated cost. A single bucket needs one empty mask: an all-pairs search.
    """

    def estimate_cost(n_blocks: int) -> float:
        return math.comb(n_blocks, radius) / min(
            n_buckets, 2 ** (64 // n_blocks * (n_blocks - radius))
        )

    n_blocks = min(range(max(1, radius), 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def compute_fingerprints(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each row."""

    def fingerprint_batch(texts: RaggedArray) -> Columns:
        return {"fingerprint": [settings.fingerprint(text.tobytes()) for text in texts]}

    return map_texts(select_keyed_text(docs), fingerprint_batch, "fingerprint bigint")


def build_tiles(distinct_fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return each ``tile`` with its bucket (``lane``), ``members`` and popcount range (``fewest`` to ``most``).

    Fingerprints are range-partitioned, so a skewed bucket produces more tiles rather than a larger task.
    """
    n_buckets = max(1, math.ceil(distinct_fingerprints.count() / settings.lane_size))
    bucket_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_buckets))
        + mask_index * n_buckets
        for mask_index, mask in enumerate(lane_masks(settings.radius, n_buckets))
    ]
    sorted_fingerprints = (
        distinct_fingerprints.withColumn("lane", explode(array(bucket_ids)))
        .withColumn("ones", bit_count("fingerprint"))
        .repartitionByRange("lane", "ones", "fingerprint")
        .sortWithinPartitions("lane", "ones", "fingerprint")
        .withColumn("place", monotonically_increasing_id())
    )
    tiles = sorted_fingerprints.groupBy(
        "lane", expr(f"place div {settings.tile_size}")
    ).agg(
        F.min("place").alias("tile"),
        F.min("ones").alias("fewest"),
        F.max("ones").alias("most"),
        collect_list("fingerprint").alias("members"),
    )
    return materialize(tiles.select("tile", "lane", "fewest", "most", "members"))


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the (``left``, ``right``) tile pairs in each bucket whose popcount ranges are at most ``radius`` apart."""
    left_tiles = tiles.select("lane", col("tile").alias("left"), "most")
    right_tiles = tiles.select("lane", col("tile").alias("right"), "fewest")
    is_candidate = (col("left") <= col("right")) & (
        col("fewest") - col("most") <= radius
    )
    return (
        left_tiles.join(right_tiles, "lane").where(is_candidate).select("left", "right")
    )


def find_similarity_edges(
    distinct_fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return (``left``, ``right``) edges that give the same connected components as all pairs within the radius.

    Each tile pair emits a spanning forest of its matches, so its output stays linear in the size of a dense cluster.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for left, right in zip(
                RaggedArray.of_arrow(batch["left"]),
                RaggedArray.of_arrow(batch["right"]),
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(
                        left.view(np.uint64)[:, None] ^ right.view(np.uint64)
                    )
                    <= settings.radius
                )
                nodes, node_ids = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                rows, columns = np.divmod(matches, len(right))
                roots = nodes[
                    local_connected_components(
                        len(nodes), node_ids[rows], node_ids[len(left) + columns]
                    )
                ]
                if (is_non_root := roots != nodes).any():
                    yield {"left": nodes[is_non_root], "right": roots[is_non_root]}

    tiles = build_tiles(distinct_fingerprints, settings)
    pairs = find_candidate_tile_pairs(tiles, settings.radius)
    for side in ("left", "right"):
        tile_members = tiles.select(col("tile").alias(side), "members")
        pairs = (
            pairs.join(tile_members, side).drop(side).withColumnRenamed("members", side)
        )
    return map_batches(pairs, compare_tiles, "left bigint, right bigint").distinct()


def find_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` flag.

    Near-duplicates are grouped into connected components. Each is labelled with its smallest id, whose document is
    kept; null ids sort last, and ties are broken by text hash. Null and empty texts have fingerprint 0 and are
    matched like any other. Duplicate rows get the same result, very long texts are not truncated, other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, settings))
    components = connected_components(
        find_similarity_edges(
            materialize(fingerprints.select("fingerprint").distinct()), settings
        )
    )
    labelled = salted_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        "fingerprint",
        DOCUMENT_KEYS,
        "left",
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEYS)
    component_stats = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    canonical_key = coalesce("first", sort_key)
    return salted_join(
        labelled,
        component_stats.where("n_rows > 1"),
        "component",
        DOCUMENT_KEYS,
        "left",
    ).select(
        *DOCUMENT_KEYS,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Deduplicate ``docs`` to the one row per component that ``find_near_duplicates`` keeps, preserving all columns."""
    return select_kept_documents(docs, find_near_duplicates(docs, settings))
