"""Calendar expressions for the observation window: four weeks of seven log days. Days and weeks are 1-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, pmod

DAYS_PER_WEEK = 7
LAST_WEEK = 4
LAST_DAY = DAYS_PER_WEEK * LAST_WEEK
WEEKS = tuple(range(1, LAST_WEEK + 1))


def week_of(day_col: str = "day") -> Column:
    """Return the week number, with days 1-7 in week 1. Numbering extends outside the window, so day 0 is week 0."""
    return ceil(col(day_col) / DAYS_PER_WEEK).cast("int")


def weekday_of(day_col: str = "day") -> Column:
    """Return the day of the week, from 1 to 7."""
    return (pmod(col(day_col).cast("bigint") - 1, DAYS_PER_WEEK) + 1).cast("int")


def in_window(day_col: str = "day") -> Column:
    """Check whether the day falls within the observation window."""
    return col(day_col).between(1, LAST_DAY)


def day_bit(day_col: str = "day") -> Column:
    """Return a bitmask with one bit set for the day of the week.

    Aggregating with ``bit_count(bit_or(...))`` gives a week's exact number of distinct days. Unlike
    ``count_distinct``, this needs no extra shuffle, and the bitmask can be merged incrementally with new rows.
    """
    return expr(f"shiftleft(1, pmod({day_col}, {DAYS_PER_WEEK}))")


def week_bit(week_col: str = "week") -> Column:
    """Return a bitmask with one bit set for the week, so an account's set of weeks fits in a single integer."""
    return expr(f"shiftleft(1, {week_col})")
