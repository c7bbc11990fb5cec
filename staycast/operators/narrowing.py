"""Downcast numeric columns to the smallest types that fit their values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull

from staycast.functions.columns import quoted
from staycast.sources.schemas import INTEGER_TYPES

# Candidate types and their ranges, smallest first. A column that fits none falls back to bigint or double.
NARROW_INTEGERS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
NARROW_FLOATS = {"float": np.finfo(np.float32)}


class ColumnRange(NamedTuple):
    """A numeric column's missing value count, value range and downcast type."""

    column_name: str
    n_missing: int
    min_value: float | None
    max_value: float | None
    narrow_type: str


def narrowest_type(
    sql_type: str, min_value: float | None, max_value: float | None
) -> str:
    """Return the smallest type in the same numeric family whose range strictly contains both bounds."""
    candidates, widest = (
        (NARROW_INTEGERS, "bigint")
        if sql_type in INTEGER_TYPES
        else (NARROW_FLOATS, "double")
    )
    if min_value is None or max_value is None:
        return widest
    return next(
        (
            name
            for name, limits in candidates.items()
            if float(limits.min) < min_value and max_value < float(limits.max)
        ),
        widest,
    )


def profile_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the range of every numeric column in a single pass.

    The columns are unpivoted first, so the query plan stays the same size regardless of the column count.
    """
    numeric_columns = {
        position: column
        for position, column in enumerate(df.dtypes)
        if column[1] in (*INTEGER_TYPES, "float", "double")
    }
    values_sql = ", ".join(f"double(c{position})" for position in numeric_columns)
    unpivoted = _with_positional_names(df).selectExpr(
        f"posexplode(cast(array({values_sql}) AS array<double>)) AS (place, cell)"
    )
    grouped = unpivoted.selectExpr("place", "nanvl(cell, null) AS cell").groupBy(
        "place"
    )
    stats_by_index = {
        index: stats
        for index, *stats in grouped.agg(
            count_if(isnull("cell")), F.min("cell"), F.max("cell")
        ).collect()
    }
    ranges = []
    for index, (name, sql_type) in enumerate(numeric_columns.values()):
        n_missing, min_value, max_value = stats_by_index.get(index, (0, None, None))
        ranges.append(
            ColumnRange(
                name,
                n_missing,
                min_value,
                max_value,
                narrowest_type(sql_type, min_value, max_value),
            )
        )
    return ranges


def downcast_columns(df: DataFrame, ranges: Sequence[ColumnRange]) -> DataFrame:
    """Cast each profiled column to its ``narrow_type``. Floats retain about seven significant digits."""
    target_types = {column.column_name: column.narrow_type for column in ranges}
    select_exprs = [
        (
            f"cast(c{position} AS {target_types[name]}) AS {quoted(name)}"
            if name in target_types
            else f"c{position} AS {quoted(name)}"
        )
        for position, name in enumerate(df.columns)
    ]
    return _with_positional_names(df).selectExpr(*select_exprs)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since names that differ only in case would be ambiguous."""
    return df.toDF(*[f"c{position}" for position in range(len(df.columns))])
