"""Distributed factorization machine training by iterative parameter averaging.

The examples are partitioned into shards that each fit in one task. In every round, each shard runs gradient
descent on its own rows from a shared state, and Spark averages the resulting states (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010). The driver holds only the averaged state,
whose size depends on the number of features, not the number of examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from staycast.llm.arrays import RaggedArray
from staycast.llm.batches import Columns, map_batches, map_groups
from staycast.llm.factorization import MiniBatchTrainer, FactorizationMachine
from staycast.session import materialize

# States are averaged in this many chunks so that no single task receives every shard's full state.
_STATE_CHUNKS = 16


def fit_on_shards(
    examples_df: DataFrame, n_values: int, trainer: MiniBatchTrainer
) -> FactorizationMachine:
    """Fit on rows with a hash ``key``, a ``label`` and byte-encoded ``features``, at most ``n_values`` in total.

    Key and label identify a row and determine its shard and order, so the model is independent of input partitioning.
    """
    config, state = trainer.fitting, trainer.start()
    if trainer.n_features:
        n_shards = max(1, math.ceil(n_values / config.shard_values))
        sharded_df = _partition_by_shard(examples_df, n_shards)
        # A single shard needs no synchronization, so it runs all steps in one round.
        sync_steps = np.linspace(
            0, config.steps, 1 + (config.rounds if n_shards > 1 else 1), dtype=int
        )
        for start, end in pairwise(sync_steps.tolist()):
            state = _run_averaging_round(sharded_df, trainer, state, range(start, end))
    return trainer.machine(state)


def _partition_by_shard(examples_df: DataFrame, n_shards: int) -> DataFrame:
    """Materialize one sorted partition per shard, so training rounds can read them without a shuffle.

    Shards are not packed into single values, because executors retain off-heap buffers several times the size
    of the largest value they have transferred.
    """
    sharded_df = examples_df.withColumn("shard", pmod("key", lit(n_shards)).cast("int"))
    return materialize(
        sharded_df.repartitionById(n_shards, "shard")
        .sortWithinPartitions("key", "label")
        .drop("key")
    )


def _load_shard(
    batches: Iterable[pa.RecordBatch], index_dtype: np.dtype
) -> tuple[RaggedArray, np.ndarray]:
    """Load a shard's feature indices and labels, holding only one input batch in memory at a time."""
    values, lengths, labels = bytearray(), [], []
    for batch in batches:
        features = RaggedArray.of_arrow(batch["features"], index_dtype)
        values += features.values.tobytes()
        lengths.append(features.lengths)
        labels.append(np.asarray(batch["label"]))
    return RaggedArray.of_lengths(
        np.frombuffer(values, index_dtype), np.concatenate(lengths)
    ), np.concatenate(labels)


def _run_averaging_round(
    sharded_df: DataFrame, trainer: MiniBatchTrainer, state: np.ndarray, steps: range
) -> np.ndarray:
    """Train each shard from ``state`` and return the average of the resulting states, weighted by row count."""
    broadcast_state = sharded_df.sparkSession.sparkContext.broadcast(state)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            features, labels = _load_shard(shard_batches, trainer.number_type)
            shard_state = trainer.advance(
                broadcast_state.value, features, labels, steps, shard
            )
            for chunk_id, chunk in enumerate(
                np.array_split(shard_state.ravel(), _STATE_CHUNKS)
            ):
                yield {
                    "piece": [chunk_id],
                    "shard": [shard],
                    "n_rows": [len(features)],
                    "state": [chunk.tobytes()],
                }

    def average_chunks(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("shard")
        chunks = np.array(list(map(np.frombuffer, group["state"].to_pylist())))
        n_rows = group["n_rows"].to_numpy()
        return {
            "piece": group["piece"][:1],
            "state": [np.average(chunks, axis=0, weights=n_rows).tobytes()],
        }

    states_df = map_batches(
        sharded_df, train_shards, "piece int, shard int, n_rows bigint, state binary"
    )
    averaged_chunks = sorted(
        map_groups(
            states_df, ["piece"], average_chunks, "piece int, state binary"
        ).collect()
    )
    broadcast_state.destroy()
    return np.frombuffer(b"".join(chunk.state for chunk in averaged_chunks)).reshape(
        state.shape
    )
