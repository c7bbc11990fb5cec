"""Helpers for columns whose names or values come from the data."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, lit, transform


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are no conditions."""
    return reduce(operator.or_, conditions, lit(False))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. The values are sent to the JVM in one call, whereas ``lit`` makes one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer inlines a column's expression where it is referenced. Inside a lambda, it is then
    re-evaluated for every element. Binding it to a lambda variable prevents this.
    """
    return transform(array(value), func)[0]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
