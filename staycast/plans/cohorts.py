"""Cohort analysis reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
)

from staycast.functions.calendar import LAST_WEEK, in_window, week_of
from staycast.functions.columns import named
from staycast.functions.targets import HORIZON
from staycast.operators.changes import change_statistics
from staycast.operators.labels import filter_complete_labels, filter_known_survival
from staycast.operators.matrix import SparseMatrix
from staycast.operators.panel import with_playstyle_ratios
from staycast.plans.features import build_shared_panel
from staycast.sources.schemas import TRAIN
from staycast.sources.tables import read_labels, read_log, read_logs


def entry_cohort_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize churn and spend of labelled training accounts by entry week, which motivates the entry flag features."""
    metrics = {
        "n_accounts": count("*"),
        f"n_active_week{LAST_WEEK}": count_if(col("last_week") == LAST_WEEK),
        "churn_rate": avg((col("survival_time") < HORIZON).cast("int")),
        "mean_survival_time": avg("survival_time"),
        "mean_amount_spent": avg("amount_spent"),
    }
    return (
        _labelled_accounts(spark, input_dir).groupBy("entry_week").agg(*named(metrics))
    )


def retention_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute churn, account retention and spend retention by entry week and day after the observation window.

    A spend curve below the account curve means that payers are churning first. The curves end the
    day before the horizon, since an account that reaches it counts as retained.
    """
    survival_df = (
        _labelled_accounts(spark, input_dir)
        .groupBy("entry_week", "survival_time")
        .agg(count("*").alias("accounts"), F.sum("amount_spent").alias("spend"))
    )
    daily_df = survival_df.withColumn(
        "day", explode(sequence(lit(1), lit(HORIZON - 1)))
    )

    def sum_where(condition: str, column: str) -> Column:
        return F.sum(when(expr(condition), col(column)).otherwise(0))

    return daily_df.groupBy("entry_week", "day").agg(
        sum_where("survival_time = day", "accounts").alias("n_churned"),
        sum_where("survival_time > day", "accounts").alias("n_retained"),
        (sum_where("survival_time > day", "accounts") / F.sum("accounts")).alias(
            "account_share"
        ),
        try_divide(sum_where("survival_time > day", "spend"), F.sum("spend")).alias(
            "spend_share"
        ),
    )


def weekly_behaviour_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the week-over-week change in each panel feature and ratio for churned and retained accounts.

    Shows which behaviours decline before churn. A training account with a known survival time is included in a week
    if it was active the week before. If it is no longer active, it counts as lapsed and all its features drop to 0.
    """
    panel = with_playstyle_ratios(
        build_shared_panel(read_logs(spark, input_dir)).where(col("split") == TRAIN)
    )
    cohort = (
        when(col("survival_time") == HORIZON, "survived")
        .otherwise("churned")
        .alias("cohort")
    )
    cohorts_df = filter_known_survival(read_labels(spark, input_dir)).select(
        "acc_id", cohort
    )
    return change_statistics(
        SparseMatrix(panel.rows.join(cohorts_df, "acc_id"), panel.names), ["cohort"]
    )


def _labelled_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return fully labelled accounts active in the training split, with their entry week and last week in that split."""
    activity_df = read_log(spark, input_dir, "activity").where(in_window())
    accounts_df = activity_df.groupBy("acc_id").agg(
        F.min(week_of()).alias("entry_week"),
        F.max(when(col("split") == TRAIN, week_of())).alias("last_week"),
    )
    return accounts_df.where("last_week IS NOT NULL").join(
        filter_complete_labels(read_labels(spark, input_dir)), "acc_id"
    )
