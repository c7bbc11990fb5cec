"""Build a four-week series per account and feature, and compute each feature's first principal component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.operators.components import WEEK_COLUMNS, AccountHistories, fit_components
from staycast.operators.matrix import feature_name
from staycast.operators.panel import activity_measures
from staycast.plans.features import feature_histories, build_shared_panel
from staycast.sources.feature_files import (
    read_component_table,
    read_components,
    write_components,
)
from staycast.sources.outputs import Output
from staycast.sources.schemas import TRAIN
from staycast.sources.tables import read_log, read_logs


def week_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each panel feature into four weekly columns per account, filling gaps with 0. Omit all-zero series."""
    histories = AccountHistories.of(build_shared_panel(read_logs(spark, input_dir)))
    return histories.nonzero_series().select(
        "acc_id", feature_name(histories.names).alias("feature"), *WEEK_COLUMNS
    )


def standardize_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each week's activity measures to z-scores across all accounts so that they are comparable."""
    histories = AccountHistories.of(
        activity_measures(read_log(spark, input_dir, "activity"))
    ).materialized()
    return fit_components(histories).standardize(histories)


def weekly_pca_loadings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each feature's principal component: weekly means, standard deviations, loadings and eigenvalue."""
    components = fit_components(feature_histories(read_logs(spark, input_dir)))
    with Output.under(spark, output_dir, "components").publish() as version_dir:
        write_components(spark, components, f"{version_dir}/rows")
    return read_component_table(spark, f"{version_dir}/rows").drop("position")


def weekly_pca_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute one PCA score per account and feature, summarizing the feature's four-week series."""
    histories = feature_histories(read_logs(spark, input_dir)).materialized()
    return fit_components(histories).scores(histories)


def pca_fit_train_apply_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a PCA model on the training split only, then score the activity measures of every split."""
    measures = activity_measures(read_log(spark, input_dir, "activity"))
    histories = AccountHistories.of(measures, owner=("split", "acc_id")).materialized()
    with Output.under(spark, output_dir, "train_components").publish() as version_dir:
        write_components(
            spark,
            fit_components(histories.where(col("split") == TRAIN)),
            f"{version_dir}/rows",
        )
    return read_components(spark, f"{version_dir}/rows").scores(histories)
