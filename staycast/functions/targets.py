"""Prediction targets: the survival class (bucketed days until churn) and total spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, rint, try_divide, when

from staycast.functions.calendar import DAYS_PER_WEEK, LAST_WEEK
from staycast.functions.columns import array_literal

# Accounts are tracked for 64 days, so a survival time of 64 means that the account did not churn.
HORIZON = 64
# Survival classes, each labelled by the first day of its bucket.
BUCKETS = (1, 7, 14, 21, 28, 35, 42, 49, 56, 63, 64)
# Lower bound on the true class's probability, to keep the log loss finite.
MIN_PROBABILITY = 1e-15
# Spend targets are binned in steps of 0.1.
BINS_PER_UNIT = 10


def survival_days(survival_time: Column, week: Column) -> Column:
    """Return days until churn from the end of ``week`` rather than the end of the window, capped at the horizon."""
    days = survival_time + DAYS_PER_WEEK * (LAST_WEEK - week)
    return when(days > HORIZON, HORIZON).otherwise(days)


def survival_bucket(days: Column) -> Column:
    """Round days down to whole weeks. Less than a week maps to 1, and the horizon has its own bucket."""
    return (
        when(days == HORIZON, HORIZON)
        .when(days < DAYS_PER_WEEK, 1)
        .otherwise(days - days % DAYS_PER_WEEK)
    )


def encode_class(bucket: Column, classes: Sequence[int] = BUCKETS) -> Column:
    """Return the bucket's 0-based index in ``classes``."""
    return (array_position(array_literal(classes, "int"), bucket) - 1).cast("int")


def decode_class(class_index: Column, classes: Sequence[int] = BUCKETS) -> Column:
    """Return the bucket at ``class_index`` in ``classes``."""
    return get(array_literal(classes, "int"), class_index)


def spend_days(survival_time: Column, week: Column) -> Column:
    """Return the days of spend to count from ``week``: the survival time, capped at the days left until log day 64."""
    days_left = HORIZON - DAYS_PER_WEEK * week
    return when(survival_time > days_left, days_left).otherwise(survival_time)


def spend_bin(total_spend: Column) -> Column:
    """Return the index of the 0.1-wide bin nearest to a spend target, rounding half to even."""
    return rint(total_spend * BINS_PER_UNIT).cast("bigint")


def daily_spend(total_spend: Column, survival_time: Column) -> Column:
    """Divide predicted total spend by predicted days, clipping negative values to 0 and preserving nulls."""
    per_day = try_divide(total_spend, survival_time)
    return when(per_day < 0, 0.0).otherwise(per_day)
