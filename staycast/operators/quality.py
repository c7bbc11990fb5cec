"""Data quality reports on log defects and on records excluded from the panel and the forecast."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from staycast.functions.calendar import LAST_WEEK, in_window, week_bit, week_of
from staycast.functions.columns import any_of, named, quoted, union_by_name
from staycast.functions.numeric import nan_to_null
from staycast.operators.matrix import FeatureMatrix, feature_name
from staycast.operators.rollup import ACTIVITY, KEY, ROLLUPS, category_columns
from staycast.sources.schemas import TRAIN


def count_log_defects(log: DataFrame) -> DataFrame:
    """Count total, duplicate, out-of-window, late-arriving and incomplete rows per split.

    ``late_rows`` is null for a log without ``arrival_day``, such as one read from CSV files.
    """
    data_columns = [
        name for name in log.columns if name not in ("arrival_day", "line_id")
    ]
    id_columns = [name for name in data_columns if name.endswith("_id")]
    numeric_columns = [
        field.name for field in log.schema if isinstance(field.dataType, NumericType)
    ]
    measure_columns = [
        name
        for name in data_columns
        if name in numeric_columns and name not in id_columns
    ]

    late_count = (
        count_if(col("arrival_day") > col("day"))
        if "arrival_day" in log.columns
        else lit(None)
    )
    occurrence_counts = count("*").alias("copies"), late_count.cast("bigint").alias(
        "late_copies"
    )
    deduplicated = log.groupBy(*map(quoted, data_columns)).agg(*occurrence_counts)

    def count_rows_where(condition):
        return F.sum(when(condition, col("copies")).otherwise(0))

    counts = {
        "n_rows": F.sum("copies"),
        "repeated_rows": F.sum(col("copies") - 1),
        "outside_rows": count_rows_where(~in_window()),
        "late_rows": F.sum("late_copies"),
        "null_id_rows": count_rows_where(
            any_of(isnull(quoted(name)) for name in id_columns)
        ),
        "null_category_rows": count_rows_where(
            any_of(isnull(quoted(name)) for name in category_columns(log))
        ),
        "missing_measure_rows": count_rows_where(
            any_of(nan_to_null(quoted(name)).isNull() for name in measure_columns)
        ),
    }
    return deduplicated.groupBy("split").agg(*named(counts))


def defect_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the defect counts of all ``logs``, identifying each by ``log_name``."""
    return union_by_name(
        count_log_defects(log).select(lit(name).alias("log_name"), "*")
        for name, log in logs.items()
    )


def join_loss(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and account-weeks the panel drops for having no matching activity, per log side and split."""
    activity_in_window = (
        logs["activity"].where(in_window()).withColumn("week", week_of())
    )
    active_accounts = activity_in_window.groupBy("split", "acc_id").agg(
        bit_or(week_bit()).alias("active_weeks")
    )
    event_dfs = [
        rollup.events(logs[rollup.log].where(in_window())).select(
            lit(rollup.name).alias("log_side"), *KEY
        )
        for rollup in ROLLUPS
        if rollup != ACTIVITY
    ]
    weekly_counts = (
        reduce(DataFrame.union, event_dfs)
        .groupBy("log_side", *KEY)
        .agg(count("*").alias("rows"))
    )
    is_unknown_account = col("active_weeks").isNull()
    is_unmatched = is_unknown_account | (
        col("active_weeks").bitwiseAND(week_bit()) == 0
    )
    return (
        weekly_counts.join(active_accounts, ["split", "acc_id"], "left")
        .groupBy("log_side", "split")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(when(is_unmatched, col("rows")).otherwise(0)).alias("lost_rows"),
            count("*").alias("n_account_weeks"),
            count_if(is_unmatched).alias("lost_account_weeks"),
            count_distinct(when(is_unknown_account, col("acc_id"))).alias(
                "unknown_accounts"
            ),
        )
    )


def coverage(activity: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``status`` per split and account: 'predicted', or the first matching exclusion reason."""
    activity_in_window = activity.where(in_window()).withColumn("week", week_of())
    active_accounts = activity_in_window.groupBy("split", "acc_id").agg(
        bit_count(bit_or(week_bit())).alias("active_weeks"),
        F.max("week").alias("last_week"),
    )
    is_complete = (
        col("survival_time").isNotNull() & nan_to_null("amount_spent").isNotNull()
    )
    labelled = labels.select(
        lit(TRAIN).alias("split"), "acc_id", is_complete.alias("complete")
    )
    status = (
        when(col("last_week").isNull(), "no_activity")
        .when((col("split") == TRAIN) & col("complete").isNull(), "no_label")
        .when(~col("complete"), "partial_label")
        .when(col("last_week") < LAST_WEEK, "no_last_week")
        .otherwise("predicted")
    )
    all_accounts = active_accounts.join(labelled, ["split", "acc_id"], "full").fillna(
        0, ["active_weeks"]
    )
    return all_accounts.select(
        "split", "acc_id", "active_weeks", "last_week", status.alias("status")
    )


def feature_ranges(panel: FeatureMatrix) -> DataFrame:
    """Compute the row count, positive count, minimum, mean and maximum positive value per split and feature."""
    value = col("feature_value")
    statistics = {
        "n_rows": count("*"),
        "n_positive": count_if(value > 0),
        "min_value": F.min(value),
        "mean_value": avg(value),
        "max_positive": when(F.max(value) > 0, F.max(value)),
    }
    ranges = panel.cells().groupBy("split", "position").agg(*named(statistics))
    return ranges.select(
        "split", feature_name(panel.names).alias("feature"), *statistics
    )
