"""Score submitted forecasts by the expected profit of the resulting retention offers."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from staycast.functions.targets import HORIZON
from staycast.operators import scoring
from staycast.operators.panel import entry_weeks
from staycast.sources.schemas import FORECAST_COLUMNS, TABLE_SCHEMAS, enforce_schema
from staycast.sources.tables import read_file, read_labels, read_log, read_table

OFFER_PERCENTS = (25, 50, 75, 100, 150, 200, 300, 500, 1_000)


def expected_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute expected profit per submission, rejecting only those with missing, extra or duplicate accounts."""
    return scoring.score_submissions(*_read_forecasts_and_labels(spark, input_dir))


def score_files(
    spark: SparkSession, forecasts_path: str, labels_path: str
) -> DataFrame:
    """Compute expected profit from forecasts and labels, each stored as Parquet or as CSV with a header.

    Forecasts without a ``submission`` column are treated as one submission, named after the path's basename.
    """
    forecasts_df = enforce_schema(
        read_file(spark, forecasts_path, TABLE_SCHEMAS["submitted_forecasts"]),
        FORECAST_COLUMNS,
        forecasts_path,
    )
    if "submission" not in forecasts_df.columns:
        forecasts_df = forecasts_df.withColumn(
            "submission", lit(posixpath.basename(forecasts_path.rstrip("/")))
        )
    return scoring.score_submissions(
        forecasts_df,
        enforce_schema(
            read_file(spark, labels_path, FORECAST_COLUMNS),
            FORECAST_COLUMNS,
            labels_path,
        ),
    )


def align_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the missing, extra or duplicate accounts that prevent a submission from being scored."""
    return scoring.find_key_mismatches(*_read_forecasts_and_labels(spark, input_dir))


def account_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each offer's profit into cost, response rate, extra days retained and residual value."""
    offers_df = scoring.account_offers(*_read_forecasts_and_labels(spark, input_dir))
    metric_cols = (
        "cost",
        "optimal_cost",
        "response_rate",
        "extra_days",
        "residual_value",
        "profit",
    )
    return offers_df.select("submission", "acc_id", *metric_cols)


def profit_by_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate cost and profit by submission, entry week (0 if no activity) and actual churn outcome."""
    offers_df = scoring.account_offers(
        *_read_forecasts_and_labels(spark, input_dir)
    ).where("cost IS NOT NULL")
    entry_weeks_df = entry_weeks(read_log(spark, input_dir, "activity")).select(
        "acc_id", "entry_week"
    )
    cohort = when(col("actual_days") == HORIZON, "survived").otherwise("churned")
    return (
        offers_df.join(entry_weeks_df, "acc_id", "left")
        .fillna(0, ["entry_week"])
        .groupBy("submission", "entry_week", cohort.alias("cohort"))
        .agg(
            count("*").alias("n_accounts"),
            count_if(col("survival_time") != HORIZON).alias("n_offers"),
            F.sum("cost").alias("total_cost"),
            F.sum("profit").alias("total_profit"),
        )
    )


def offer_scale_sweep(
    spark: SparkSession, input_dir: str, percents: Sequence[int] = OFFER_PERCENTS
) -> DataFrame:
    """Compute each submission's profit with all offers scaled by each percentage in ``percents``.

    Undersized offers lose far more than oversized ones, so the most accurate spend
    forecast is rarely the most profitable one.
    """
    return scoring.profit_by_offer_scale(
        *_read_forecasts_and_labels(spark, input_dir), percents
    )


def _read_forecasts_and_labels(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, input_dir, "submitted_forecasts"), read_labels(
        spark, input_dir
    )
