"""Streaming jobs that generate and evaluate forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from staycast.functions.columns import named
from staycast.functions.numeric import total
from staycast.learning.models import predict
from staycast.learning.settings import Budget
from staycast.operators.components import ScoredPanel
from staycast.operators.ensemble import ACCOUNT_KEY, forecast_from_predictions
from staycast.operators.matrix import FeatureMatrix
from staycast.operators.panel import is_forecast_row
from staycast.operators.ranking import SEED
from staycast.operators.scoring import with_profit
from staycast.plans.forecast import both_trainings, load_models
from staycast.session import run_concurrently, new_scratch_dir
from staycast.sources import files
from staycast.sources.feature_files import (
    COMPACT_COLUMNS,
    PACKED_COLUMNS,
    read_components_for_rows,
    read_manifest,
)
from staycast.sources.schemas import TEST_SPLITS
from staycast.sources.tables import read_labels
from staycast.streaming.job import StreamJob


def stream_expected_profit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profit per submission. Every row counts, since a submission is incomplete while streaming.

    Each micro-batch is aggregated as a batch query and added to the stored totals. The join with the labels is
    salted to guard against skew from a heavily repeated account.
    """
    job = StreamJob.under(spark, output_dir, "profit_stream")
    labels_df = read_labels(spark, input_dir)
    aggregations = {
        "n_rows": count("*"),
        "n_unknown": count_if(~col("labelled")),
        "n_scored": count("profit"),
        "running_profit": total("profit"),
    }

    def update_totals(forecasts_df: DataFrame) -> DataFrame:
        batch_totals = (
            with_profit(forecasts_df, labels_df, salted=True)
            .groupBy("submission")
            .agg(*named(aggregations))
        )
        stored_totals = job.table(["submission"]).read()
        if stored_totals is None:
            return batch_totals
        return (
            batch_totals.unionByName(stored_totals)
            .groupBy("submission")
            .agg(*[F.sum(name).alias(name) for name in aggregations])
        )

    return job.upsert(
        job.read(input_dir, "submitted_forecasts"), ["submission"], update_totals
    )


def score_feature_stream(
    spark: SparkSession,
    features_dir: str,
    models_dir: str,
    output_dir: str | None = None,
    survival_algorithm: str = "boost",
    spend_algorithm: str = "boost",
    seed: int = SEED,
) -> DataFrame:
    """Score a Parquet feature table as a stream with saved models, upserting each test account's forecast.

    A different table or model version starts a separate stream, so forecasts never mix versions.
    """
    manifest = read_manifest(spark, features_dir)
    if manifest.layout not in ("parquet", "compact"):
        raise ValueError(
            "Only a feature table in the parquet layout or the compact one can be read as a stream."
        )
    components = (
        read_components_for_rows(spark, manifest.rows_path)
        if manifest.layout == "compact"
        else None
    )
    survival_models, spend_models = load_models(
        spark, models_dir, survival_algorithm, spend_algorithm, seed
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        matrix = (
            ScoredPanel.of(batch_df, components, manifest.names)
            if components
            else FeatureMatrix(batch_df, manifest.names)
        )
        features = matrix.where(is_forecast_row())
        forecasts_df = forecast_from_predictions(
            predict(survival_models, features), predict(spend_models, features)
        )
        return forecasts_df.select(
            *ACCOUNT_KEY, "survival_time", "mean_total_spend", "amount_spent"
        )

    fingerprint = files.fingerprint(
        manifest.rows_path,
        [model.trees.uid for model in (*survival_models, *spend_models)],
    )
    job = StreamJob.under(spark, output_dir, f"forecast_stream/{fingerprint}")
    stream_df = job.watch(
        manifest.rows_path, COMPACT_COLUMNS if components else PACKED_COLUMNS
    )
    return job.upsert(
        stream_df.where(col("split").isin(*TEST_SPLITS)), ACCOUNT_KEY, score_batch
    )


def stream_forecast_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Build the features and train both models unless they already exist, then score the features as a stream."""
    output_dir = output_dir or new_scratch_dir(spark)
    run_concurrently(
        spark,
        lambda training: training.train(),
        both_trainings(spark, input_dir, output_dir, budget),
    )
    return score_feature_stream(
        spark, f"{output_dir}/features", f"{output_dir}/models", output_dir
    )
