"""Cross-validation folds and training samples, exposed as tables for inspection or external training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import sampling
from staycast.operators.labels import ROW_KEY, filter_complete_labels
from staycast.operators.panel import train_weeks
from staycast.operators.ranking import SEED
from staycast.plans.labels import survival_rows, total_spend_label
from staycast.session import materialize
from staycast.sources.outputs import Output
from staycast.sources.tables import read_labels, read_log


def kfold(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly assign the spend model's account-weeks to five equal-sized folds."""
    weeks_df = train_weeks(read_log(spark, input_dir, "activity"))
    labelled_df = weeks_df.join(
        filter_complete_labels(read_labels(spark, input_dir)), "acc_id", "left_semi"
    )
    return sampling.assign_folds(labelled_df, seed=seed)


def stratified_kfold(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign the churn model's account-weeks to five folds, stratified by class."""
    return sampling.assign_folds(
        survival_rows(spark, input_dir).select(*ROW_KEY, "bucket"),
        strata=["bucket"],
        seed=seed,
    )


def account_kfold(spark: SparkSession, input_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the churn model's account-weeks to five folds, grouped by account."""
    return sampling.assign_account_folds(
        survival_rows(spark, input_dir).select(ROW_KEY), seed=seed
    )


def capped_bin_sample(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cap rows per bin to reduce spend target skew. Write the sample and return all rows with an ``in_sample`` flag."""
    binned_df = materialize(
        sampling.with_target_bin(total_spend_label(spark, input_dir))
    )
    flagged_df = sampling.cap_bins(binned_df, seed=seed)
    return _write_sample(
        flagged_df, "in_sample", Output.under(spark, output_dir, "capped_sample")
    )


def balanced_undersample(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a sample undersampled to the smallest survival class, and return all rows with an ``in_sample`` flag."""
    survival_df = materialize(
        survival_rows(spark, input_dir).select(*ROW_KEY, "bucket")
    )
    flagged_df = sampling.undersample(survival_df, seed=seed)
    return _write_sample(
        flagged_df, "in_sample", Output.under(spark, output_dir, "balanced_sample")
    )


def survival_fold_training_sets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write each churn fold's validation rows and balanced sample, and return every row's role in every fold."""
    roles_df = sampling.survival_training_sets(
        survival_rows(spark, input_dir), seed=seed
    )
    return _write_sample(
        roles_df,
        sampling.IS_USED,
        Output.under(spark, output_dir, "survival_folds"),
        "fold",
    )


def spend_fold_training_sets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write each spend fold's validation rows and capped sample, and return every row's role in every fold."""
    roles_df = sampling.spend_training_sets(
        total_spend_label(spark, input_dir), seed=seed
    )
    return _write_sample(
        roles_df,
        sampling.IS_USED,
        Output.under(spark, output_dir, "spend_folds"),
        "fold",
    )


def _write_sample(
    rows: DataFrame, condition: str, output: Output, *partition_cols: str
) -> DataFrame:
    rows = materialize(rows)
    output.replace(rows.where(condition), partition_cols)
    return rows
