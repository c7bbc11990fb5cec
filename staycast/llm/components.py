"""Distributed connected components using iterative graph contraction.

See Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, stack

from staycast.llm.arrays import splitmix64_mix
from staycast.llm.batches import Columns, map_batches
from staycast.sources.outputs import materialize

# Maximum number of Arrow batches of edges that a task merges at once.
_MAX_BUFFERED_BATCHES = 32


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for a small in-memory graph with ids starting at 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with a representative node of its ``component``.

    In each round, a node merges into the node with the lowest random priority reachable within its task, whose
    priority is at most that of any neighbour. This converges in a logarithmic number of rounds, even for a long
    chain. Each round is materialized, so join inputs are plain table scans and adaptive query execution can split
    skewed keys.
    """
    rounds = []
    edges = materialize(edges.select("left", "right"))
    while not rounds or not edges.isEmpty():
        rounds.append(materialize(_compute_merges(edges, len(rounds))))
        for endpoint in ("left", "right"):
            mapping = rounds[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(mapping, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = materialize(edges.where(col("left") != col("right")).distinct())

    labels = rounds.pop()
    for merges in reversed(rounds):
        joined = merges.join(labels.toDF("component", "final"), "component", "left")
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _compute_merges(edges: DataFrame, round_number: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffered in batched(batches, _MAX_BUFFERED_BATCHES):
            nodes = np.concatenate(
                [
                    batch[endpoint].to_numpy()
                    for endpoint in ("left", "right")
                    for batch in buffered
                ]
            )
            hashes = splitmix64_mix(
                splitmix64_mix(nodes.view(np.uint64)) + round_number
            ).view(np.int64)
            priorities, first_indices, local_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = local_connected_components(
                len(first_indices), *np.split(local_ids, 2)
            )
            yield {
                "node": nodes[first_indices],
                "root": nodes[first_indices[roots]],
                "priority": priorities[roots],
            }

    symmetric_edges = edges.select(
        stack(lit(2), "left", "right", "right", "left").alias("left", "right")
    )
    neighbourhoods = symmetric_edges.hint("rebalance", "left").sortWithinPartitions(
        "left"
    )
    candidates = map_batches(
        neighbourhoods, contract_partition, "node bigint, root bigint, priority bigint"
    )
    return candidates.groupBy("node").agg(min_by("root", "priority").alias("component"))
