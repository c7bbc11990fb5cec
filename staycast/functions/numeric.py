"""Numeric expressions that treat NaN as missing and never return infinity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    ceil,
    coalesce,
    expr,
    floor,
    get,
    lit,
    nanvl,
    size,
    sort_array,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(value, expr("double(null)"))


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide safely, returning 0 if the quotient is null, undefined or infinite."""
    return finite_or_zero(try_divide(numerator, denominator))


def total(value: Column | str) -> Column:
    """Return a sum aggregate that ignores null and NaN and defaults to 0 if no values remain."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values in ``columns``, or null if all are null."""
    values = array_compact(array(*columns))
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def row_median(columns: Sequence[str]) -> Column:
    """Return the row-wise median of the non-null values in ``columns``, or null if all are null."""
    values = sort_array(array_compact(array(*columns)))
    middle = (size(values) - 1) / 2
    return (
        get(values, floor(middle).cast("int")) + get(values, ceil(middle).cast("int"))
    ) / 2


def argmax(values: Column) -> Column:
    """Return the 0-based index of an array's largest element, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")
