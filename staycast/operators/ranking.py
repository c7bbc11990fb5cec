"""Exact ranks and quantiles within groups that are too large for one task.

A window partitioned by survival class would sort nearly half of all rows in a single task. Instead, each
group is range-partitioned into slices that are sorted independently. Adding the cumulative size of the
preceding slices converts a position within a slice to a position within the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from staycast.functions.columns import named
from staycast.session import materialize

SEED = 42
# Random ranking splits each group into 2**12 slices, which also bounds the window over a group's slice sizes.
SLICE_BITS = 12


def shuffle_key(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a deterministic pseudo-random sort key by hashing each row's ``keys``.

    Unlike ``rand``, it is stable across repartitioning and task retries. Different ``salt`` values
    produce independent orderings.
    """
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def with_offset(
    df: DataFrame,
    group_keys: Sequence[str],
    slice_column: str,
    sort_keys: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``offset``, the cumulative ``weight`` of preceding rows in the group, and the total ``group_weight``.

    ``slice_column`` must be non-decreasing when rows are ordered by ``sort_keys``.
    """
    slice_keys = [*group_keys, slice_column]
    group_window = Window.partitionBy(*group_keys)

    def sum_preceding(window: WindowSpec, weights: Column | str) -> Column:
        return coalesce(
            F.sum(weights).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    slice_sizes = df.groupBy(*slice_keys).agg(F.sum(weight).alias("size"))
    slice_offsets = slice_sizes.select(
        *slice_keys,
        sum_preceding(group_window.orderBy(slice_column), "size").alias("slice_start"),
        F.sum("size").over(group_window).alias("group_weight"),
    )
    offset = col("slice_start") + sum_preceding(
        Window.partitionBy(*slice_keys).orderBy(*sort_keys), weight
    )
    return df.join(slice_offsets, slice_keys).select(
        *df.columns, offset.alias("offset"), "group_weight"
    )


def with_random_rank(
    df: DataFrame, keys: Sequence[str], group_keys: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add a zero-based pseudo-random ``rank`` within each group. ``keys`` must uniquely identify a row."""
    hashed = df.withColumn("shuffle_key", shuffle_key(keys, seed, salt))
    sliced = hashed.withColumn("slice", shiftright("shuffle_key", 64 - SLICE_BITS))
    ranked = with_offset(sliced, group_keys, "slice", ["shuffle_key", *keys], lit(1))
    return ranked.select(*df.columns, col("offset").alias("rank"))


def sorted_value_counts(
    df: DataFrame, group_keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return each distinct ``value`` per group with its count as ``weight``, range-partitioned into slices.

    Each row counts once unless a ``weight`` expression is given. Equal values are aggregated first, so a frequent
    value cannot skew a slice. Range boundaries are sampled, so the result is materialised to keep the slices
    consistent across later passes.
    """
    value_counts = df.groupBy(*group_keys, "value").agg(
        (count("*") if weight is None else F.sum(weight)).alias("weight")
    )
    return materialize(
        value_counts.repartitionByRange(*group_keys, "value").withColumn(
            "slice", spark_partition_id()
        )
    )


def exact_quantiles(
    value_counts: DataFrame, group_keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and linearly interpolated quantiles per group from ``sorted_value_counts`` output."""
    with_offsets = with_offset(
        value_counts, group_keys, "slice", ["value"], col("weight")
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("offset") <= position, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("group_weight") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    columns = {
        name: interpolate_quantile(probability)
        for name, probability in quantiles.items()
    }
    return with_offsets.groupBy(*group_keys, col("group_weight").alias("n_values")).agg(
        *named(columns)
    )
