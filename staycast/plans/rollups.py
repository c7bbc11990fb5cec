"""Per-log aggregations to account-week grain, covering all days in each log.

Feature names combine the column and statistic, such as ``playtimesum``, ``server_aomean`` or
``char_idnunique``. Duplicate rows are included; null and NaN values are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import rollup
from staycast.operators.vocabulary import count_categories
from staycast.sources.tables import read_log, read_logs


def activity_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate play activity and server usage by account-week, with one row per nonzero feature."""
    return rollup.weekly_features(
        read_log(spark, input_dir, "activity"), rollup.ACTIVITY
    )


def payment_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate payment days and amounts by account-week, including weeks with no play activity."""
    return rollup.weekly_statistics(
        read_log(spark, input_dir, "payment"), rollup.PAYMENT
    )


def trade_source_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate items sold, trade times and buyer counts by account-week, with one row per nonzero feature."""
    return rollup.weekly_features(
        read_log(spark, input_dir, "trade"), rollup.TRADE_SOURCE
    )


def trade_target_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate items bought, trade times and seller counts by account-week, with one row per nonzero feature."""
    return rollup.weekly_features(
        read_log(spark, input_dir, "trade"), rollup.TRADE_TARGET
    )


def trade_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return seller (``_x``) and buyer (``_y``) aggregates per account-week, even if only one side is present."""
    return rollup.trade_sides(read_log(spark, input_dir, "trade"))


def combat_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate combat metrics, server, class and level by account-week, with one row per nonzero feature."""
    return rollup.weekly_features(read_log(spark, input_dir, "combat"), rollup.COMBAT)


def pledge_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate guild activity by account-week, with one row per nonzero feature."""
    return rollup.weekly_features(read_log(spark, input_dir, "pledge"), rollup.PLEDGE)


def category_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count log rows per category value and split. Values present in all splits become panel features."""
    return count_categories(
        read_logs(spark, input_dir, ("activity", "trade", "combat", "pledge"))
    )
