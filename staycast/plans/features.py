"""Build the feature table from the five logs: the panel, play-style ratios, entry flags and PCA scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size

from staycast.operators import panel
from staycast.operators.components import SCORE_PREFIX, AccountHistories, fit_components
from staycast.operators.matrix import FeatureMatrix, SparseMatrix, count_nonzero
from staycast.operators.quality import defect_report
from staycast.operators.rollup import KEY
from staycast.operators.vocabulary import Vocabulary, fit_vocabulary
from staycast.plans.ingest import log_files_ingest
from staycast.session import new_scratch_dir
from staycast.sources import files
from staycast.sources.feature_files import (
    FeatureFit,
    Layout,
    read_features,
    write_feature_fit,
    write_features,
    write_histories,
    write_manifest,
)
from staycast.sources.outputs import Output, Version, released_shuffles, streamed_groups
from staycast.sources.tables import input_fingerprint, read_log, read_logs

# Features included in the per-row summary of the feature table, with their SQL types.
SUMMARY_FEATURES = {
    "act_daynunique": "bigint",
    "act_playtimesum": "double",
    "pay_amount_spentsum": "double",
    "tra_item_amountsum_x": "double",
    "tra_item_amountsum_y": "double",
    "com_char_idsize": "bigint",
    "ple_pledge_idnunique": "bigint",
    "deriveact_party_expsum": "double",
    **dict.fromkeys(panel.ENTRY_FLAGS, "int"),
    "pca_act_playtimemean": "double",
}


def build_shared_panel(
    logs: Mapping[str, DataFrame], predicate: panel.FeatureFilter = lambda name: True
) -> SparseMatrix:
    """Build the panel from ``logs`` using the categories common to all splits."""
    return panel.build_panel(logs, fit_vocabulary(logs), predicate)


def feature_histories(
    logs: Mapping[str, DataFrame],
    vocabulary: Vocabulary | None = None,
    presorted: bool = False,
) -> AccountHistories:
    """Group the PCA input features by account. ``vocabulary`` defaults to the categories common to all splits.

    Use ``presorted`` histories inside a ``streamed_groups`` block, which avoids shuffling or sorting wide rows.
    """
    matrix = panel.build_panel(
        logs,
        fit_vocabulary(logs) if vocabulary is None else vocabulary,
        by_account=presorted,
    )
    return AccountHistories.of(
        panel.with_entry_flags(panel.with_playstyle_ratios(matrix))
    )


def apply_feature_fit(logs: Mapping[str, DataFrame], fit: FeatureFit) -> FeatureMatrix:
    """Build the feature table for new logs using the exact features, means and loadings of a previous fit."""
    return fit.components.extend_panel(feature_histories(logs, fit.vocabulary))


def ensure_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: Layout = "compact",
) -> Version:
    """Write the feature table to the ``features`` output unless it already exists for these logs and layout."""
    logs = read_logs(spark, input_dir)

    def write(version_dir: str) -> None:
        vocabulary = fit_vocabulary(logs)
        histories = feature_histories(logs, vocabulary, presorted=True)
        is_compact = layout == "compact"
        with released_shuffles(spark), streamed_groups(spark):
            histories = (
                write_histories(histories, version_dir)
                if is_compact
                else histories.materialized()
            )
        components = fit_components(histories)
        (write_manifest if is_compact else write_features)(
            components.extend_panel(histories), version_dir, layout
        )
        write_feature_fit(spark, FeatureFit(vocabulary, components), version_dir)

    logs_fingerprint = input_fingerprint(
        spark, input_dir, [f"{log}_log" for log in logs]
    )
    return Output.under(spark, output_dir, "features").ensure(
        files.fingerprint(logs_fingerprint, layout), write
    )


def feature_table_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = "csv.gz",
) -> DataFrame:
    """Write the full feature table per split, then read it back and return a summary of each row."""
    return summarize_rows(
        read_features(spark, ensure_features(spark, input_dir, output_dir, layout).path)
    )


def csv_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    layout: Layout = "csv.gz",
) -> DataFrame:
    """Run the end-to-end feature pipeline on a directory of ``{split}_{log}.csv`` files.

    Valid rows go to the ``logs`` output, along with a quarantine recording each rejected line's file, line number,
    text and reason. The data quality report for valid rows goes to ``log_quality``, and their features to ``features``.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    log_files_ingest(spark, input_dir, output_dir)
    Output.under(spark, output_dir, "log_quality").replace(
        defect_report(read_logs(spark, f"{output_dir}/logs"))
    )
    return feature_table_build(spark, f"{output_dir}/logs", output_dir, layout)


def summarize_rows(
    matrix: FeatureMatrix, feature_types: Mapping[str, str] = SUMMARY_FEATURES
) -> DataFrame:
    """Summarize each row of a feature table.

    The summary contains the features in ``feature_types`` cast to their types, the feature count, the number of
    nonzero features excluding PCA scores, and the sum of the absolute PCA scores.
    """
    n_scores = sum(name.startswith(SCORE_PREFIX) for name in matrix.names)
    non_pca = F.slice("features", 1, len(matrix.names) - n_scores)
    scores = F.slice("features", -n_scores, n_scores)
    return matrix.rows.select(
        *KEY,
        *[
            matrix.value(name).cast(sql_type).alias(name)
            for name, sql_type in feature_types.items()
        ],
        size("features").alias("n_features"),
        count_nonzero(non_pca).alias("n_nonzero"),
        aggregate(scores, lit(0.0), lambda acc, score: acc + F.abs(score)).alias(
            "pca_abs_sum"
        ),
    )


def weekly_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel in wide format, partitioned by split, and return its nonzero values in long format."""
    matrix = build_shared_panel(read_logs(spark, input_dir)).materialized()
    with Output.under(spark, output_dir, "panel").publish() as version_dir:
        write_features(matrix.dense(), version_dir, "csv.gz")
    return matrix.to_long()


def playstyle_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each weekly total per minute played as ``derive{total}``, with one row per nonzero ratio."""
    totals = build_shared_panel(
        read_logs(spark, input_dir, ("activity", "payment", "combat", "pledge")),
        panel.is_total,
    )
    return panel.with_playstyle_ratios(totals).to_long(start=len(totals.names))


def entry_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's first active week, as a number and as four one-hot flags."""
    return panel.entry_weeks(read_log(spark, input_dir, "activity"))


def scoring_feature_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each test account's panel vector for the final week, with features sorted by name."""
    matrix = build_shared_panel(read_logs(spark, input_dir)).where(
        panel.is_forecast_row()
    )
    with Output.under(spark, output_dir, "scoring_vectors").publish() as version_dir:
        write_features(
            matrix.dense().select(sorted(matrix.names)), version_dir, "parquet"
        )
    count_cols = size("features").alias("n_features"), count_nonzero(
        col("features")
    ).alias("n_nonzero")
    return read_features(spark, version_dir).rows.select(
        "split", "acc_id", *count_cols, "features"
    )
