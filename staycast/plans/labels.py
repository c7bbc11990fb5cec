"""Build the survival and spend targets for each training account-week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit

from staycast.functions.targets import encode_class
from staycast.operators import labels
from staycast.operators.panel import train_weeks
from staycast.operators.sampling import BIN_CAP, TARGET_CUTOFF, with_target_bin
from staycast.session import materialize
from staycast.sources.outputs import Output
from staycast.sources.tables import read_labels, read_log


def survival_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return days until churn and the survival bucket for training account-weeks with a known survival time."""
    return labels.label_survival(
        train_weeks(read_log(spark, input_dir, "activity")),
        read_labels(spark, input_dir),
    )


def survival_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return days until churn from the end of each active week, with the survival bucket and its class index."""
    survival_df = materialize(survival_rows(spark, input_dir))
    return survival_df.withColumn(
        "class_index", encode_class(col("bucket"), labels.observed_classes(survival_df))
    )


def survival_class_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mapping from survival bucket to class index, with the size of each class."""
    mapping_df = labels.class_dictionary(survival_rows(spark, input_dir))
    return Output.under(spark, output_dir, "class_dictionary").replace(mapping_df)


def future_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each training account-week, sum the account's payments in later weeks of the observation window."""
    weeks_df = train_weeks(read_log(spark, input_dir, "activity"))
    return labels.with_future_payment(weeks_df, read_log(spark, input_dir, "payment"))


def total_spend_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the spend target: labelled daily spend times capped survival days, plus future payments."""
    weeks_df = train_weeks(read_log(spark, input_dir, "activity"))
    return labels.label_spend(
        weeks_df, read_labels(spark, input_dir), read_log(spark, input_dir, "payment")
    )


def target_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count training rows per 0.1-wide spend target bin: in total, after the per-bin cap, and below the cutoff."""
    return (
        with_target_bin(total_spend_label(spark, input_dir))
        .groupBy("target_bin")
        .agg(
            count("*").alias("n_rows"),
            least(count("*"), lit(BIN_CAP)).alias("n_capped"),
            count_if(col("total_amount_spent") < TARGET_CUTOFF).alias("n_below_cutoff"),
        )
    )
