"""Approximate aggregations using mergeable sketches, which need one shuffle where exact results need two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from staycast.functions.calendar import in_window, week_of
from staycast.functions.columns import named
from staycast.operators.charts import QUARTILES
from staycast.operators.labels import label_survival
from staycast.operators.matrix import FeatureMatrix, feature_name
from staycast.operators.panel import activity_measures
from staycast.operators.rollup import KEY, TRADE_SOURCE
from staycast.sources.schemas import TRAIN
from staycast.sources.tables import read_labels, read_log

# HyperLogLog with 2**14 registers has a relative error of about 0.8%. These sketches stay sparse at low
# cardinality, whereas approx_count_distinct would allocate kilobytes of registers for every small account-week.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_trade_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each seller's weekly trades and estimate its distinct partners and source and target characters."""
    id_cols = {
        "partners": "target_acc_id",
        "source_chars": "source_char_id",
        "target_chars": "target_char_id",
    }
    sketches = {
        f"approx_{name}": hll_sketch_agg(column, SKETCH_BITS)
        for name, column in id_cols.items()
    }
    estimates = {name: hll_sketch_estimate(sketch) for name, sketch in sketches.items()}
    sales_df = TRADE_SOURCE.events(read_log(spark, input_dir, "trade"))
    return sales_df.groupBy(KEY).agg(count("*").alias("n_trades"), *named(estimates))


def approx_active_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate active accounts and characters per split, weekly and overall, to size the panel before building it.

    Weekly sketches are merged to cover the full window, so the log is scanned only once.
    """
    id_cols = {"approx_accounts": "acc_id", "approx_characters": "char_id"}
    sketches = {
        name: hll_sketch_agg(column, SKETCH_BITS) for name, column in id_cols.items()
    }
    activity_df = read_log(spark, input_dir, "activity").where(in_window())
    weekly_df = activity_df.groupBy("split", week_of().alias("week")).agg(
        count("*").alias("n_rows"), *named(sketches)
    )
    periods_df = weekly_df.withColumn(
        "period", explode(array(concat(lit("week"), "week"), lit("all")))
    )
    estimates = {name: hll_sketch_estimate(hll_union_agg(name)) for name in id_cols}
    return periods_df.groupBy("split", "period").agg(
        F.sum("n_rows").alias("n_rows"), *named(estimates)
    )


def approx_class_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles of the activity measures per survival class to screen for discriminative features."""
    measures = activity_measures(
        read_log(spark, input_dir, "activity").where(col("split") == TRAIN)
    ).dense()
    labelled = FeatureMatrix(
        label_survival(measures.rows, read_labels(spark, input_dir)), measures.names
    )
    value = col("feature_value")
    stats_df = (
        labelled.cells()
        .groupBy("position", "bucket")
        .agg(
            count("*").alias("n_rows"),
            F.min(value).alias("min_value"),
            percentile_approx(value, list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max(value).alias("max_value"),
        )
    )
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    feature = feature_name(measures.names).alias("feature")
    return stats_df.select(
        feature, "bucket", "n_rows", "min_value", *quartiles, "max_value"
    )
