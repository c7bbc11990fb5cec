"""Decode stored fold scores, ensemble them into a forecast and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from staycast.functions.calendar import in_window
from staycast.operators import ensemble, scoring
from staycast.plans.forecast import write_forecast
from staycast.sources.outputs import Output
from staycast.sources.schemas import TEST_SPLITS
from staycast.sources.tables import read_labels, read_log, read_table


def class_argmax_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most likely class per account and fold, with its probability and days until churn."""
    votes_df = ensemble.with_votes(_class_scores(spark, input_dir))
    return votes_df.select(
        "acc_id", "fold", "class_index", "top_prob", col("vote").alias("survival_time")
    )


def fold_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's five survival votes as columns, with their median."""
    return ensemble.median_vote(_class_scores(spark, input_dir))


def fold_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's five spend scores as columns, with their mean."""
    return ensemble.mean_spend(_spend_scores(spark, input_dir))


def final_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the stored scores into one forecast per test account, and write it as CSV per test split."""
    activity_df = read_log(spark, input_dir, "activity").where(
        in_window() & col("split").isin(*TEST_SPLITS)
    )
    ensemble_df = ensemble.forecast_from_scores(
        _class_scores(spark, input_dir), _spend_scores(spark, input_dir)
    )
    forecast_df = (
        activity_df.select(ensemble.ACCOUNT_KEY).distinct().join(ensemble_df, "acc_id")
    )
    with Output.under(spark, output_dir, "final_prediction").publish() as version_dir:
        write_forecast(
            forecast_df.select(*ensemble.ACCOUNT_KEY, "survival_time", "amount_spent"),
            version_dir,
        )
    return spark.read.parquet(f"{version_dir}/rows")


def survival_log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the multiclass log loss and accuracy of each stored churn model."""
    return scoring.log_loss_by_fold(
        _class_scores(spark, input_dir), read_labels(spark, input_dir)
    )


def survival_confusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix of the stored churn models, pooling the votes of all folds."""
    return scoring.confusion_matrix(
        _class_scores(spark, input_dir), read_labels(spark, input_dir)
    )


def spend_rmse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the RMSE of each stored spend model and of a constant baseline."""
    return scoring.rmse_by_fold(
        _spend_scores(spark, input_dir), read_labels(spark, input_dir)
    )


def ensemble_profit_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the expected profit of each fold with that of the ensemble to check whether ensembling helps."""
    score_dfs = _class_scores(spark, input_dir), _spend_scores(spark, input_dir)
    per_fold_df = ensemble.single_fold_forecasts(*score_dfs).withColumn(
        "model", concat(lit("fold_"), "fold")
    )
    ensemble_df = ensemble.forecast_from_scores(*score_dfs).withColumn(
        "model", lit("ensemble")
    )
    offers_df = scoring.with_profit(
        per_fold_df.drop("fold").unionByName(ensemble_df), read_labels(spark, input_dir)
    )
    aggregates = count("profit").alias("n_accounts"), F.sum("profit").alias(
        "expected_profit"
    )
    return offers_df.groupBy("model").agg(*aggregates).where("n_accounts > 0")


def _class_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "legacy_class_scores")


def _spend_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "legacy_spend_scores")
