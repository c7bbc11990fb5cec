"""Labels for the training account-weeks.

Source labels are measured from the end of the observation window. Recomputing them from the end of each
active week produces up to four training rows per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    row_number,
    when,
)

from staycast.functions.calendar import WEEKS, in_window, week_of
from staycast.functions.numeric import nan_to_null, total
from staycast.functions.targets import spend_days, survival_bucket, survival_days
from staycast.sources.schemas import TRAIN

ROW_KEY = ["acc_id", "week"]


def filter_known_survival(labels: DataFrame) -> DataFrame:
    """Return accounts with a non-null survival time. A missing value is never treated as retention."""
    return labels.where(col("survival_time").isNotNull()).select(
        "acc_id", "survival_time"
    )


def filter_complete_labels(labels: DataFrame) -> DataFrame:
    """Return accounts that have both a survival label and a spend label."""
    is_complete = (
        col("survival_time").isNotNull() & nan_to_null("amount_spent").isNotNull()
    )
    return labels.where(is_complete).select("acc_id", "survival_time", "amount_spent")


def label_survival(account_weeks: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``survival_days`` and its ``bucket``, dropping account-weeks without a survival label."""
    days = survival_days(col("survival_time"), col("week"))
    labelled = account_weeks.join(filter_known_survival(labels), "acc_id")
    return labelled.select(
        *account_weeks.columns,
        days.alias("survival_days"),
        survival_bucket(days).alias("bucket"),
    )


def class_dictionary(labelled: DataFrame) -> DataFrame:
    """Return each observed bucket's zero-based class index, counts, row share and undersampling rate."""
    class_counts = labelled.groupBy("bucket").agg(
        count("*").alias("n_rows"), count_distinct("acc_id").alias("n_accounts")
    )
    # Unpartitioned windows are safe here because there are at most eleven buckets.
    bucket_window = Window.orderBy("bucket")
    global_window = Window.partitionBy()
    return class_counts.select(
        "bucket",
        (row_number().over(bucket_window) - 1).alias("class_index"),
        "n_rows",
        "n_accounts",
        (col("n_rows") / F.sum("n_rows").over(global_window)).alias("row_share"),
        (F.min("n_rows").over(global_window) / col("n_rows")).alias("keep_rate"),
    )


def observed_classes(labelled: DataFrame) -> list[int]:
    """Collect the distinct buckets (at most eleven) in ascending order."""
    return sorted(row.bucket for row in labelled.select("bucket").distinct().collect())


def with_future_payment(account_weeks: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the count and sum of the account's training payments in strictly later weeks of the window.

    Payments are pre-aggregated to one row per account, with one array element per week. This avoids the
    fan-out of a non-equi join and includes payments made in weeks without activity.
    """
    train_payments = payments.where((col("split") == TRAIN) & in_window())
    future_amounts = [
        when(week_of() > week, nan_to_null("amount_spent")) for week in WEEKS
    ]
    future_totals = train_payments.groupBy("acc_id").agg(
        array(*map(count, future_amounts)).alias("counts"),
        array(*map(total, future_amounts)).alias("sums"),
    )
    week_index = col("week") - 1
    return account_weeks.join(future_totals, "acc_id", "left").select(
        *account_weeks.columns,
        coalesce(get("counts", week_index), lit(0)).alias("n_payments"),
        coalesce(get("sums", week_index), lit(0.0)).alias("future_payment"),
    )


def label_spend(
    account_weeks: DataFrame, labels: DataFrame, payments: DataFrame
) -> DataFrame:
    """The fully labelled account-weeks with ``total_amount_spent``: all that the account spends after that week."""
    labelled = with_future_payment(
        account_weeks.join(filter_complete_labels(labels), "acc_id"), payments
    )
    days = spend_days(col("survival_time"), col("week"))
    target = col("amount_spent") * days + col("future_payment")
    return labelled.select(
        *account_weeks.columns,
        days.alias("spend_days"),
        "future_payment",
        target.alias("total_amount_spent"),
    )
