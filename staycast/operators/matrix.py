"""Feature matrices that store hundreds of features in one column, as a dense array or a sparse map."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    get,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from staycast.functions.columns import array_literal, let, quoted
from staycast.session import materialize

# Number of dense matrix cells a task processes per chunk, small enough to fit in the CPU cache.
CHUNK_CELLS = 1 << 16


class MissingFeatureError(LookupError):
    """Raised when requested features are missing from a feature table."""


@dataclass(frozen=True)
class NamedFeatures:
    """A DataFrame of key columns and a ``features`` column, plus the feature name for each position.

    Spark plans and compiles a few columns far faster than 1,500. Because the names are data rather than
    identifiers, they may contain any character and differ only in case, as category values do.
    """

    rows: DataFrame
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        duplicates = [name for name, count in Counter(self.names).items() if count > 1]
        if duplicates:
            raise ValueError(f"Feature names must be unique: {duplicates}")

    @property
    def keys(self) -> list[str]:
        """The names of all columns except ``features``."""
        return [column for column in self.rows.columns if column != "features"]

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the position of each of ``names`` in the feature vector."""
        position_by_name = {name: position for position, name in enumerate(self.names)}
        missing = [name for name in names if name not in position_by_name]
        if missing:
            raise MissingFeatureError(f"The feature table lacks {missing}")
        return [position_by_name[name] for name in names]

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def materialized(self) -> Self:
        """Materialise the matrix so that multiple consumers do not recompute it."""
        return replace(self, rows=materialize(self.rows))


class SparseMatrix(NamedFeatures):
    """A sparse matrix whose ``features`` column maps positions to non-zero values.

    Most features are rare categories, so this format is used for shuffles and intermediate storage.
    """

    def value(self, name: str) -> Column:
        """Return one feature as a column expression on ``rows``."""
        return coalesce(
            try_element_at("features", lit(self.positions([name])[0])), lit(0.0)
        )

    def extend(self, names: Sequence[str], entries: Column) -> SparseMatrix:
        """Append features from ``entries``, each with a ``key`` (a zero-based index into ``names``) and a ``value``."""
        nonzero_entries = F.filter(
            entries, lambda entry: entry["key"].isNotNull() & (entry["value"] != 0)
        )
        shifted_entries = transform(
            nonzero_entries,
            lambda entry: sparse_entry(entry["key"] + len(self.names), entry["value"]),
        )
        features = map_concat("features", map_from_entries(shifted_entries))
        return SparseMatrix(
            self.rows.withColumn("features", features), (*self.names, *names)
        )

    def dense(self) -> FeatureMatrix:
        """Convert to a dense matrix, filling missing entries with zeros."""
        features = to_dense_array(col("features"), len(self.names))
        return FeatureMatrix(self.rows.withColumn("features", features), self.names)

    def to_long(self, start: int = 0) -> DataFrame:
        """Unpivot to one row per key and non-zero feature from position ``start`` on, with its name in ``feature``."""
        exploded = self.rows.select(
            *self.keys, explode_outer("features").alias("position", "feature_value")
        )
        feature = feature_name(self.names).alias("feature")
        return exploded.where(col("position") >= start).select(
            *self.keys, feature, "feature_value"
        )


class FeatureMatrix(NamedFeatures):
    """A dense matrix whose ``features`` column is an array of doubles, one per feature name."""

    def value(self, name: str) -> Column:
        """Return one feature as a column expression on ``rows``."""
        return col("features")[self.positions([name])[0]]

    def values(self, names: Sequence[str]) -> Column:
        """Return the named features as an array column expression on ``rows``."""
        positions = array_literal(self.positions(names), "int")
        return let(
            col("features"),
            lambda features: transform(positions, lambda position: features[position]),
        )

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the named features in the given order."""
        if tuple(names) == self.names:
            return self
        return FeatureMatrix(
            self.rows.withColumn("features", self.values(names)), tuple(names)
        )

    def extend(self, names: Sequence[str], values: Column) -> FeatureMatrix:
        """Append the features ``names``, given as an array of doubles."""
        return FeatureMatrix(
            self.rows.withColumn("features", concat("features", values)),
            (*self.names, *names),
        )

    def join_weeks(self, account_weeks: DataFrame) -> DataFrame:
        """Join the rows to a narrow DataFrame on ``acc_id`` and ``week``."""
        return self.rows.join(account_weeks.hint("shuffle_hash"), ["acc_id", "week"])

    def sparse(self) -> SparseMatrix:
        """Convert to a sparse matrix, dropping zeros."""
        nonzero_entries = F.filter(
            to_sparse_entries(col("features")), lambda entry: entry["value"] != 0
        )
        return SparseMatrix(
            self.rows.withColumn("features", map_from_entries(nonzero_entries)),
            self.names,
        )

    def cells(self) -> DataFrame:
        """Explode to one row per key and feature, with its ``position`` and ``feature_value``."""
        return self.rows.select(
            *self.keys, posexplode_outer("features").alias("position", "feature_value")
        )

    def to_long(self, keep_zeros: bool = False) -> DataFrame:
        """Unpivot to one row per key and ``feature`` name, dropping zeros unless ``keep_zeros`` is set."""
        exploded = self.cells().where(
            "feature_value IS NOT NULL" if keep_zeros else "feature_value <> 0"
        )
        return exploded.select(
            *self.keys, feature_name(self.names).alias("feature"), "feature_value"
        )

    def to_wide(self) -> DataFrame:
        """Convert to wide format, with one column per feature."""
        columns = [
            f"features[{position}] AS {quoted(name)}"
            for position, name in enumerate(self.names)
        ]
        return self.rows.selectExpr(*self.keys, *columns)


def feature_name(names: Sequence[str]) -> Column:
    """Look up the feature name for a row's ``position``."""
    return array_literal(names, "string")[col("position")]


def sparse_entry(key: Column, value: Column) -> Column:
    """Build a key-value struct for one entry of a sparse row."""
    return struct(key.alias("key"), value.alias("value"))


def to_sparse_entries(values: Column, offset: Column | int = 0) -> Column:
    """Convert an array to key-value entries, with keys starting at ``offset``."""
    return transform(
        values, lambda value, position: sparse_entry(position + offset, value)
    )


def to_dense_array(sparse: Column, width: int) -> Column:
    """Convert a map of positions to doubles into a dense array, filling missing positions with zeros."""

    def fill_gaps(keys: Column, values: Column) -> Column:
        def pad_with_zeros(value: Column, index: Column) -> Column:
            gap = keys[index] - coalesce(get(keys, index - 1), lit(-1)) - 1
            return array_append(array_repeat(lit(0.0), gap), value)

        return F.slice(flatten(transform(values, pad_with_zeros)), 1, width)

    entries = array_append(
        sort_array(map_entries(sparse)), sparse_entry(lit(width), lit(0.0))
    )
    return let(
        entries,
        lambda sorted_entries: let(
            sorted_entries["key"], lambda keys: fill_gaps(keys, sorted_entries["value"])
        ),
    )


def iter_chunks(columns: Sequence[pa.Array], width: int) -> Iterator[list[pa.Array]]:
    """Yield slices of ``columns`` covering about ``CHUNK_CELLS`` cells each, assuming ``width`` cells per row."""
    rows_per_chunk = max(1, CHUNK_CELLS // max(1, width))
    for start in range(0, len(columns[0]), rows_per_chunk):
        yield [column.slice(start, rows_per_chunk) for column in columns]


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def count_nonzero(values: Column) -> Column:
    """Count the non-zero elements in an array of doubles."""
    return size(array_remove(values, 0.0))
