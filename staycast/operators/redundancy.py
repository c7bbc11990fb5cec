"""Detect constant features and features that are highly correlated with an earlier one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, least, lit, transform, when

from staycast.functions.columns import array_literal, union_by_name
from staycast.functions.numeric import argmax
from staycast.operators.matrix import FeatureMatrix, feature_name
from staycast.sources.tables import create_small_df

CONSTANT = "constant"
REDUNDANT = "redundant"
KEPT = "kept"
# A feature is treated as constant if its range is within this tolerance, to allow for rounding error.
CONSTANT_TOLERANCE = 1e-9
CORRELATION_THRESHOLD = 0.99
# Maximum correlation matrix cells a task holds in memory: 64 MB, or all pairs of 2,896 features.
BAND_CELLS = 1 << 23


class FeatureProfile(NamedTuple):
    """A matrix's row count and each feature's range (max - min), mean and sample standard deviation."""

    n_rows: int
    spans: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def profile_features(matrix: FeatureMatrix) -> FeatureProfile:
    """Summarise all features in one aggregation. All statistics are 0 for an empty matrix."""
    metrics = Summarizer.metrics("count", "min", "max", "mean", "std").summary(
        array_to_vector(col("features"))
    )
    # Summarizer fails on empty input. Grouping by a constant avoids this, as an empty input yields no groups.
    for _, (n_rows, *vectors) in matrix.rows.groupBy(lit(True)).agg(metrics).collect():
        min_values, max_values, means, stddevs = (
            vector.toArray() for vector in vectors
        )
        return FeatureProfile(n_rows, max_values - min_values, means, stddevs)
    return FeatureProfile(0, *np.zeros((3, len(matrix.names))))


def varying_features(matrix: FeatureMatrix) -> list[str]:
    """Return the names of features with more than one distinct value."""
    return [
        name
        for name, value_range in zip(matrix.names, profile_features(matrix).spans)
        if value_range > 0
    ]


def redundancy_report(
    matrix: FeatureMatrix,
    threshold: float = CORRELATION_THRESHOLD,
    band_cells: int = BAND_CELLS,
) -> DataFrame:
    """Report each feature's ``status``, most correlated earlier feature (``nearest_feature``) and ``max_abs_corr``.

    Non-constant features are sorted by name. A feature is redundant if its absolute Pearson correlation with any
    earlier one is at least ``threshold``, so all retained pairs fall below it. The correlation is null for constant
    features and for the first non-constant one. In an empty matrix, all features count as constant.

    Each task computes partial sums of products, which Spark aggregates by feature, so the full correlation matrix
    is never collected. If that matrix exceeds ``band_cells``, the input is scanned once per band of features.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            "The threshold of a correlation must be above 0 and at most 1."
        )
    profile = profile_features(matrix)
    varying_names = sorted(
        name
        for name, value_range in zip(matrix.names, profile.spans)
        if value_range > CONSTANT_TOLERANCE
    )
    constant_records = [
        (name, CONSTANT) for name in sorted(set(matrix.names) - set(varying_names))
    ]
    base_report = create_small_df(
        matrix.rows.sparkSession,
        [
            (*record, None, None)
            for record in constant_records
            + [(name, KEPT) for name in varying_names[:1]]
        ],
        "feature string, status string, max_abs_corr double, nearest_feature string",
    )
    if len(varying_names) < 2:
        return base_report

    feature_indices = np.array(matrix.positions(varying_names))
    band_size = max(1, band_cells // len(varying_names))
    bands = [
        _partial_correlations(
            matrix, profile, feature_indices[: start + band_size], start
        )
        for start in range(1, len(feature_indices), band_size)
    ]
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("parts"))))
    correlations = (
        reduce(DataFrame.union, bands)
        .groupBy("position")
        .agg(vector_sum.alias("correlations"))
    )
    abs_correlations = correlations.select(
        "position",
        transform("correlations", lambda value: F.abs(value)).alias("strengths"),
    )
    max_abs_corr = least(array_max("strengths"), lit(1.0))
    correlation_report = abs_correlations.select(
        feature_name(varying_names).alias("feature"),
        # Allow for rounding error so that exact duplicates are still flagged at a threshold of 1.
        when(max_abs_corr >= threshold - 1e-9, REDUNDANT)
        .otherwise(KEPT)
        .alias("status"),
        max_abs_corr.alias("max_abs_corr"),
        array_literal(varying_names, "string")[argmax(col("strengths"))].alias(
            "nearest_feature"
        ),
    )
    return union_by_name([base_report, correlation_report])


def _partial_correlations(
    matrix: FeatureMatrix,
    profile: FeatureProfile,
    feature_indices: np.ndarray,
    start: int,
) -> DataFrame:
    """Compute per-partition partial sums (``parts``) of each feature's correlations with earlier features.

    Each partition yields one row per ``position`` in ``feature_indices``, from ``start`` on.
    """
    width = len(matrix.names)
    means = profile.means[feature_indices]
    norms = profile.deviations[feature_indices] * np.sqrt(profile.n_rows - 1)

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(feature_indices) - start, len(feature_indices)))
        for batch in batches:
            scaled = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, width)[:, feature_indices]
                - means
            ) / norms
            sums += scaled[:, start:].T @ scaled
        positions = np.arange(start, len(feature_indices), dtype=np.int32)
        offsets = np.concatenate([[0], np.cumsum(positions)]).astype(np.int32)
        partial_sums = pa.ListArray.from_arrays(
            offsets, sums[np.arange(len(feature_indices)) < positions[:, None]]
        )
        yield pa.record_batch({"position": positions, "parts": partial_sums})

    return matrix.rows.select("features").mapInArrow(
        accumulate_products, "position int, parts array<double>"
    )
