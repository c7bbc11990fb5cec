"""Read and write feature tables and fitted PCA components."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staycast.functions.calendar import WEEKS
from staycast.operators.components import PcaFit, AccountHistories, ScoredPanel
from staycast.operators.matrix import FeatureMatrix
from staycast.operators.rollup import KEY
from staycast.operators.vocabulary import Vocabulary
from staycast.sources import files
from staycast.sources.outputs import WIDE_PARQUET_OPTIONS, resolve_path, unsorted_writes
from staycast.sources.schemas import to_ddl
from staycast.sources.tables import create_small_df
from staycast.sources.wide_csv import read_wide_csv, write_wide_csv

# 'csv' has one column per feature, for inspection and external tools; 'csv.gz' is its gzipped form. 'parquet' has
# one array column. 'compact' stores each account's non-zero values, plus the PCA components needed to compute its
# scores; it is much smaller and faster, and is intended for downstream jobs.
Layout = Literal["csv", "csv.gz", "parquet", "compact"]

MANIFEST_FILE = "features.json"
PACKED_COLUMNS = {
    "acc_id": "bigint",
    "week": "int",
    "features": "array<double>",
    "split": "string",
}
COMPACT_COLUMNS = {
    "acc_id": "bigint",
    "weeks": "array<struct<split: string, week: int, features: map<int, double>>>",
    "split": "string",
}
COMPONENT_SCHEMA = "position int, feature string, week int, week_mean double, week_stddev double, loading double, eigenvalue double"


class Manifest(NamedTuple):
    """Metadata needed to read a stored feature table."""

    rows_path: str
    layout: Layout
    names: tuple[str, ...]


class FeatureFit(NamedTuple):
    """The complete fitted state of the feature pipeline, used to build the same features from new logs."""

    vocabulary: Vocabulary
    components: PcaFit


def write_features(matrix: FeatureMatrix, folder: str, layout: Layout) -> None:
    """Write the rows partitioned by split, along with a manifest of the ordered feature names.

    The 'compact' layout requires a full panel and its components, so any other matrix falls back to 'parquet'.
    """
    if layout in ("csv", "csv.gz"):
        write_wide_csv(matrix, f"{folder}/rows", compressed=layout == "csv.gz")
    else:
        layout = "parquet"
        _write_by_split(matrix.rows, folder)
    write_manifest(matrix, folder, layout)


def write_histories(histories: AccountHistories, folder: str) -> AccountHistories:
    """Write histories in the 'compact' layout and read them back. The caller must then write the fit and manifest."""
    _write_by_split(histories.by_split(), folder)
    accounts_df = histories.rows.sparkSession.read.schema(
        to_ddl(COMPACT_COLUMNS)
    ).parquet(f"{folder}/rows")
    return AccountHistories.from_splits(accounts_df, histories.names)


def write_manifest(matrix: FeatureMatrix, folder: str, layout: Layout) -> None:
    """Write the manifest that records a feature table's layout and feature names."""
    files.write_json(
        matrix.rows.sparkSession,
        f"{folder}/{MANIFEST_FILE}",
        {"layout": layout, "names": matrix.names},
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest from a feature table's folder, or from the current version of a versioned output."""
    folder = resolve_path(spark, path)
    if not files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileNotFoundError(f"No feature table in {path}")
    manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    return Manifest(f"{folder}/rows", manifest["layout"], tuple(manifest["names"]))


def read_features(spark: SparkSession, path: str) -> FeatureMatrix:
    """Read a feature table stored in any layout."""
    rows_path, layout, feature_names = read_manifest(spark, path)
    if layout in ("csv", "csv.gz"):
        return read_wide_csv(spark, rows_path, feature_names)
    if layout == "compact":
        accounts_df = spark.read.schema(to_ddl(COMPACT_COLUMNS)).parquet(rows_path)
        return ScoredPanel.of(
            accounts_df, read_components_for_rows(spark, rows_path), feature_names
        )
    return FeatureMatrix(
        spark.read.schema(to_ddl(PACKED_COLUMNS))
        .parquet(rows_path)
        .select(*KEY, "features"),
        feature_names,
    )


def copy_features(
    spark: SparkSession, path: str, feature_names: Sequence[str], folder: str
) -> None:
    """Copy all rows of the feature table at ``path`` to ``folder`` in the same layout, keeping only ``feature_names``."""
    matrix = read_features(spark, path).select(feature_names)
    layout = read_manifest(spark, path).layout
    if layout == "compact":
        matrix = matrix.stripped()
        _write_by_split(matrix.accounts, folder)
        write_components(spark, matrix.components, f"{folder}/components")
        write_manifest(matrix, folder, layout)
    else:
        write_features(matrix, folder, layout)


def write_components(spark: SparkSession, components: PcaFit, path: str) -> None:
    """Write a PCA fit as a table with one row per feature and week."""
    records = [
        (
            position,
            name,
            week,
            float(mean),
            float(stddev),
            float(loading),
            float(components.eigenvalues[position]),
        )
        for position, name in enumerate(components.names)
        for week, mean, stddev, loading in zip(
            WEEKS,
            components.means[position],
            components.deviations[position],
            components.loadings[position],
        )
    ]
    create_small_df(spark, records, COMPONENT_SCHEMA).coalesce(1).write.parquet(path)


def read_component_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``write_components``."""
    return spark.read.schema(COMPONENT_SCHEMA).parquet(path)


def read_components(spark: SparkSession, path: str) -> PcaFit:
    """Load a saved PCA fit onto the driver. The table has only four rows per feature."""
    records = sorted(
        read_component_table(spark, path).collect(),
        key=lambda record: (record.position, record.week),
    )

    def pivot_by_week(column: str) -> np.ndarray:
        return np.array([record[column] for record in records]).reshape(-1, len(WEEKS))

    feature_names = tuple(record.feature for record in records[:: len(WEEKS)])
    return PcaFit(
        feature_names,
        pivot_by_week("week_mean"),
        pivot_by_week("week_stddev"),
        pivot_by_week("loading"),
        pivot_by_week("eigenvalue")[:, 0],
    )


def read_components_for_rows(spark: SparkSession, rows_path: str) -> PcaFit:
    """Load the PCA components stored alongside a feature table's rows."""
    return read_components(spark, f"{posixpath.dirname(rows_path)}/components")


def write_feature_fit(spark: SparkSession, fit: FeatureFit, folder: str) -> None:
    """Write the vocabulary of shared categories and the PCA components to ``folder``."""
    files.write_json(spark, f"{folder}/vocabulary.json", fit.vocabulary)
    write_components(spark, fit.components, f"{folder}/components")


def read_feature_fit(spark: SparkSession, folder: str) -> FeatureFit:
    """Load the vocabulary and PCA components written by ``write_feature_fit``."""
    vocabulary = files.read_json(spark, f"{folder}/vocabulary.json")
    return FeatureFit(vocabulary, read_components(spark, f"{folder}/components"))


def _write_by_split(df: DataFrame, folder: str) -> None:
    with unsorted_writes(df.sparkSession):
        df.write.options(**WIDE_PARQUET_OPTIONS).partitionBy("split").parquet(
            f"{folder}/rows"
        )
