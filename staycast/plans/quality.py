"""Data quality checks to run before relying on a forecast, and numeric downcasting of logs and features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import quality
from staycast.operators.narrowing import downcast_columns, profile_ranges
from staycast.plans.features import build_shared_panel
from staycast.session import run_concurrently
from staycast.sources.feature_files import read_features
from staycast.sources.outputs import Output
from staycast.sources.tables import read_labels, read_log, read_logs, create_small_df
from staycast.sources.wide_csv import case_sensitive_names


def log_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return counts of duplicate, late-arriving, out-of-window and incomplete rows per log and split."""
    return Output.under(spark, output_dir, "log_quality").replace(
        quality.defect_report(read_logs(spark, input_dir))
    )


def panel_join_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the log rows dropped by the panel join because the account had no activity that week."""
    return quality.join_loss(read_logs(spark, input_dir))


def account_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each account will get a prediction, to catch coverage gaps before a forecast is rejected."""
    return quality.coverage(
        read_log(spark, input_dir, "activity"), read_labels(spark, input_dir)
    )


def feature_range_by_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each panel feature's range per split to detect constant features and drift between splits."""
    return quality.feature_ranges(
        build_shared_panel(read_logs(spark, input_dir)).dense()
    )


def narrow_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Write copies of ``tables`` downcast to the smallest numeric types, and return each column's range and type."""

    def write(name: str) -> list[tuple]:
        ranges = profile_ranges(tables[name])
        downcast_columns(tables[name], ranges).write.parquet(
            f"{version_dir}/{name}.parquet"
        )
        return [(name, *column_range) for column_range in ranges]

    with Output.under(
        spark, output_dir, "narrow"
    ).publish() as version_dir, case_sensitive_names(*tables.values()):
        records = [
            record
            for table_records in run_concurrently(spark, write, tables)
            for record in table_records
        ]
    range_schema = "n_missing bigint, min_value double, max_value double"
    return create_small_df(
        spark,
        records,
        f"table_name string, column_name string, {range_schema}, narrow_type string",
    )


def narrow_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five logs downcast to the smallest numeric types that fit their values, and return those types."""
    return narrow_tables(
        spark,
        {f"{name}_log": df for name, df in read_logs(spark, input_dir).items()},
        output_dir,
    )


def narrow_features(
    spark: SparkSession, features_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature table as compact Parquet with one downcast column per feature, and return the column types."""
    return narrow_tables(
        spark, {"features": read_features(spark, features_dir).to_wide()}, output_dir
    )
