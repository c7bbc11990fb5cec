"""Trial runs of the ML jobs that finish in minutes on a sample, for testing new data or code changes end to end.

Churn models stop after a few hundred rounds, so churn-only jobs use the full settings. Spend models train for
thousands of rounds, so spend-only jobs keep the full tree and feature selection settings but stop earlier. Jobs
that need both models use the ``QUICK`` budget. Budgets never change a job's rows, folds or stages.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staycast.learning.settings import FULL, MEDIUM, QUICK
from staycast.plans import (
    calibration,
    diagnostics,
    forecast,
    pruning,
    training,
    validation,
)
from staycast.streaming import forecasts

# Leave the rounds uncapped so that training always ends through early stopping.
LOW_PATIENCE_BUDGET = replace(FULL, patience=5)


def survival_train_predict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of churn training and prediction."""
    return training.survival_train_predict(spark, input_dir, output_dir, FULL)


def spend_train_predict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of spend training and prediction."""
    return training.spend_train_predict(spark, input_dir, output_dir, MEDIUM)


def survival_forest_oof(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the random forest churn model."""
    return training.survival_forest_oof(spark, input_dir, output_dir, FULL)


def survival_subsampled_boost_oof(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of subsampled boosting for churn."""
    return training.survival_subsampled_boost_oof(spark, input_dir, output_dir, FULL)


def spend_subsampled_boost_oof(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of subsampled boosting for spend."""
    return training.spend_subsampled_boost_oof(spark, input_dir, output_dir, MEDIUM)


def survival_feature_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of feature selection for churn."""
    return training.survival_feature_selection(spark, input_dir, output_dir, FULL)


def spend_feature_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of feature selection for spend."""
    return training.spend_feature_selection(spark, input_dir, output_dir, MEDIUM)


def survival_early_stopping(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of early stopping for the churn models."""
    return training.survival_early_stopping(spark, input_dir, output_dir, FULL)


def spend_early_stopping(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of early stopping for the spend models."""
    return training.spend_early_stopping(
        spark, input_dir, output_dir, LOW_PATIENCE_BUDGET
    )


def survival_account_fold_oof(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial comparing account-grouped folds with row-level folds."""
    return validation.survival_account_fold_oof(spark, input_dir, output_dir, FULL)


def retention_forecast_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the full pipeline, from raw logs to forecast."""
    return forecast.retention_forecast_end_to_end(spark, input_dir, output_dir, QUICK)


def saved_model_batch_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of batch scoring with saved models."""
    return forecast.saved_model_batch_scoring(spark, input_dir, output_dir, QUICK)


def new_logs_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of forecasting from a new batch of logs."""
    return forecast.new_logs_forecast(spark, input_dir, output_dir, QUICK)


def oof_profit_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the out-of-fold profit backtest."""
    return forecast.oof_profit_backtest(spark, input_dir, output_dir, QUICK)


def holdout_forecast_profit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of profit evaluation on holdout accounts."""
    return validation.holdout_forecast_profit(
        spark, input_dir, output_dir, budget=QUICK
    )


def learner_settings_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the hyperparameter search."""
    return validation.learner_settings_search(
        spark, input_dir, output_dir, budget=QUICK
    )


def feature_family_influence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the feature family importance analysis."""
    return diagnostics.feature_family_influence(spark, input_dir, output_dir, QUICK)


def pruned_feature_training(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial comparing models trained on the pruned and full feature tables."""
    return pruning.pruned_feature_training(spark, input_dir, output_dir, budget=QUICK)


def survival_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the churn probability calibration check."""
    return calibration.survival_calibration(spark, input_dir, output_dir, FULL)


def stream_forecast_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a trial of the streaming scoring job."""
    return forecasts.stream_forecast_scoring(spark, input_dir, output_dir, QUICK)
