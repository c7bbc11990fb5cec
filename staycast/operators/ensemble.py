"""Ensemble the fold models' predictions, using the median for survival and the mean for spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, forall, median, size, when

from staycast.functions.numeric import argmax, nan_to_null, row_mean, row_median
from staycast.functions.targets import BUCKETS, daily_spend, decode_class
from staycast.operators.sampling import NUM_FOLDS

ACCOUNT_KEY = ["split", "acc_id"]


def prediction_columns(n_folds: int = NUM_FOLDS, prefix: str = "pred") -> list[str]:
    """Return the prediction column name for each fold."""
    return [f"{prefix}_{fold}" for fold in range(n_folds)]


def with_votes(class_scores: DataFrame) -> DataFrame:
    """Add ``class_index``, ``top_prob`` and ``vote`` (in days) for the most probable class in ``class_probs``.

    All three are null unless the array has a non-null, non-NaN probability for every class.
    """
    probabilities = col("class_probs")
    is_valid = (size(probabilities) == len(BUCKETS)) & forall(
        probabilities, lambda p: nan_to_null(p).isNotNull()
    )
    top_class = {
        "class_index": when(is_valid, argmax(probabilities)),
        "top_prob": when(is_valid, array_max(probabilities)),
    }
    return class_scores.withColumns(top_class).withColumn(
        "vote", decode_class(col("class_index"))
    )


def median_vote(class_scores: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each account's per-fold votes, their count ``n_votes`` and their median ``survival_time``."""
    vote = col("vote")
    return (
        with_votes(class_scores)
        .groupBy("acc_id")
        .agg(
            *_pivot_by_fold(vote, n_folds),
            count(vote).cast("int").alias("n_votes"),
            median(vote).alias("survival_time"),
        )
    )


def mean_spend(spend_scores: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each account's per-fold scores, their count ``n_scores`` and their mean ``mean_total_spend``.

    Missing folds are ignored rather than treated as 0.
    """
    score = nan_to_null("total_spend")
    return spend_scores.groupBy("acc_id").agg(
        *_pivot_by_fold(score, n_folds),
        count(score).cast("int").alias("n_scores"),
        avg(score).alias("mean_total_spend"),
    )


def forecast_from_scores(class_scores: DataFrame, spend_scores: DataFrame) -> DataFrame:
    """Build forecasts for accounts with at least one vote, from stored scores with one row per account and fold."""
    survival = (
        median_vote(class_scores)
        .where(col("n_votes") > 0)
        .select("acc_id", "survival_time")
    )
    spend = mean_spend(spend_scores).select("acc_id", "mean_total_spend")
    return _with_daily_spend(survival.join(spend, "acc_id", "left")).drop(
        "mean_total_spend"
    )


def single_fold_forecasts(
    class_scores: DataFrame, spend_scores: DataFrame
) -> DataFrame:
    """Build a separate forecast for each account and ``fold`` present in both score tables."""
    votes = with_votes(class_scores).select(
        "acc_id", "fold", col("vote").cast("double").alias("survival_time")
    )
    spend = spend_scores.select(
        "acc_id", "fold", nan_to_null("total_spend").alias("mean_total_spend")
    )
    return _with_daily_spend(votes.join(spend, ["acc_id", "fold"])).drop(
        "mean_total_spend"
    )


def forecast_from_predictions(
    survival: DataFrame, spend: DataFrame, n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Build each account's forecast from survival and spend predictions with one column per fold."""
    fold_columns = prediction_columns(n_folds)
    votes = [
        col(old).alias(new)
        for old, new in zip(fold_columns, prediction_columns(n_folds, "survival"))
    ]
    medians = survival.select(
        *ACCOUNT_KEY, *votes, row_median(fold_columns).alias("survival_time")
    )
    means = spend.select(*ACCOUNT_KEY, row_mean(fold_columns).alias("mean_total_spend"))
    return _with_daily_spend(medians.join(means, ACCOUNT_KEY, "left"))


def _pivot_by_fold(value: Column, n_folds: int) -> list[Column]:
    names = prediction_columns(n_folds)
    return [
        F.max(when(col("fold") == fold, value)).alias(name)
        for fold, name in enumerate(names)
    ]


def _with_daily_spend(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn(
        "amount_spent", daily_spend(col("mean_total_spend"), col("survival_time"))
    )
