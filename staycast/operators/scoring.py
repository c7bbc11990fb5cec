"""Evaluate forecasts against the labels: key validation, expected profit and error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    when,
)

from staycast.functions.calendar import LAST_WEEK
from staycast.functions.columns import array_literal, named
from staycast.functions.numeric import nan_to_null, total
from staycast.functions.profit import offer_profit_terms
from staycast.functions.targets import (
    MIN_PROBABILITY,
    encode_class,
    spend_days,
    survival_bucket,
)
from staycast.operators.ensemble import with_votes
from staycast.operators.joins import salted_join
from staycast.operators.labels import filter_complete_labels, filter_known_survival
from staycast.session import materialize

# Number of hash shards used to distribute the cross join of labels and submissions.
LABEL_SHARDS = 1_024


class KeyMismatchError(ValueError):
    """Raised when a forecast's accounts do not match the labelled accounts one-to-one."""


def with_profit(
    forecasts_df: DataFrame, labels_df: DataFrame, salted: bool = False
) -> DataFrame:
    """Add a ``labelled`` flag, the actual values and the offer's profit terms to each forecast row.

    The terms are null if the label or a value is missing. Set ``salted`` to use a salted join when the
    forecasts may be heavily skewed by account.
    """
    actuals_df = labels_df.select(
        "acc_id",
        lit(True).alias("has_label"),
        col("survival_time").alias("actual_days"),
        nan_to_null("amount_spent").alias("actual_spend"),
    )
    terms = offer_profit_terms(
        nan_to_null("survival_time"),
        nan_to_null("amount_spent"),
        col("actual_days"),
        col("actual_spend"),
    )
    label_columns = (
        col("has_label").isNotNull().alias("labelled"),
        "actual_days",
        "actual_spend",
    )
    if salted:
        indexed_df = materialize(
            forecasts_df.withColumn("row_id", monotonically_increasing_id())
        )
        joined_df = salted_join(indexed_df, actuals_df, "acc_id", ["row_id"], "left")
    else:
        joined_df = forecasts_df.join(actuals_df, "acc_id", "left")
    return joined_df.select(*forecasts_df.columns, *label_columns, *named(terms))


def deduplicate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return one row per submission and account with its ``forecast_rows`` count; duplicates get null values.

    Aggregating first prevents a heavily duplicated account from skewing the join with the labels.
    """
    is_unique = count("*") == 1
    values = {
        name: when(is_unique, F.max(name)) for name in ("survival_time", "amount_spent")
    }
    return forecasts_df.groupBy("submission", "acc_id").agg(
        count("*").alias("forecast_rows"), *named(values)
    )


def account_offers(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the offer for each labelled account that appears exactly once in a submission."""
    return with_profit(
        deduplicate_forecasts(forecasts_df).where("forecast_rows = 1"), labels_df
    ).where("labelled")


def profit_by_offer_scale(
    forecasts_df: DataFrame, labels_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute each submission's cost and profit with all offers scaled to ``offer_percent`` of their size.

    ``is_best`` marks the most profitable scale, the smallest on ties. Accounts that cannot be scored are excluded.
    """
    offers_df = account_offers(forecasts_df, labels_df).where("cost IS NOT NULL")
    scaled_df = offers_df.withColumn(
        "offer_percent", explode(array_literal(sorted(set(percents)), "int"))
    )
    scaled_spend = col("amount_spent") * col("offer_percent") / 100
    terms = offer_profit_terms(
        col("survival_time"), scaled_spend, col("actual_days"), col("actual_spend")
    )
    totals_df = scaled_df.groupBy("submission", "offer_percent").agg(
        F.sum(terms["cost"]).alias("total_cost"),
        F.sum(terms["profit"]).alias("total_profit"),
    )
    profit_window = Window.partitionBy("submission").orderBy(
        desc("total_profit"), "offer_percent"
    )
    return totals_df.withColumn("is_best", row_number().over(profit_window) == 1)


def score_submissions(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute each submission's ``expected_profit``, or null if its accounts do not match the labels."""
    totals_df = (
        with_profit(deduplicate_forecasts(forecasts_df), labels_df)
        .groupBy("submission")
        .agg(
            F.sum("forecast_rows").alias("n_rows"),
            count_if("labelled").alias("n_labelled"),
            count_if(col("profit").isNull()).alias("n_unscored"),
            total("profit").alias("expected_profit"),
        )
    )
    n_labels = labels_df.agg(count("*")).scalar()
    keys_match = (col("n_rows") == col("n_labelled")) & (col("n_labelled") == n_labels)
    metrics = {
        name: when(keys_match, col(name)) for name in ("n_unscored", "expected_profit")
    }
    return totals_df.select(
        "submission", "n_rows", keys_match.alias("keys_match"), *named(metrics)
    )


def score_forecast(forecast_df: DataFrame, labels_df: DataFrame) -> float:
    """Return the expected profit of a single forecast, which must contain each labelled account exactly once."""
    score = score_submissions(
        forecast_df.withColumn("submission", lit("forecast")), labels_df
    ).first()
    if score is None or not score.keys_match:
        raise KeyMismatchError(
            "The accounts of the forecast and the labels differ; key_problems lists them."
        )
    return score.expected_profit


def find_key_mismatches(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the accounts that invalidate a submission, with the ``problem``: 'missing', 'extra' or 'repeated'."""
    submitted_df = deduplicate_forecasts(forecasts_df).select(
        "submission", "acc_id", "forecast_rows"
    )
    expected_df = _expected_accounts(forecasts_df, labels_df).withColumn(
        "label_rows", lit(1).cast("bigint")
    )
    counts_df = submitted_df.join(expected_df, ["submission", "acc_id"], "full").fillna(
        0, ["forecast_rows", "label_rows"]
    )
    problem = when(col("forecast_rows") == 0, "missing").when(
        col("label_rows") == 0, "extra"
    )
    return counts_df.where("forecast_rows <> label_rows").withColumn(
        "problem", problem.otherwise("repeated")
    )


def log_loss_by_fold(class_scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute multiclass ``log_loss`` and ``accuracy`` per fold over the valid scores of labelled accounts."""
    scored_df = _labelled_votes(class_scores_df, labels_df)
    true_class_prob = greatest(
        get("class_probs", encode_class(col("bucket"))), lit(MIN_PROBABILITY)
    )
    return scored_df.groupBy("fold").agg(
        count("*").alias("n_rows"),
        avg(-log(true_class_prob)).alias("log_loss"),
        avg((col("vote") == col("bucket")).cast("int")).alias("accuracy"),
    )


def confusion_matrix(class_scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Count ``n_votes`` per true ``bucket`` and predicted ``vote``, with their ``share`` of the bucket's total."""
    counts_df = (
        _labelled_votes(class_scores_df, labels_df)
        .groupBy("bucket", "vote")
        .agg(count("*").alias("n_votes"))
    )
    return counts_df.withColumn(
        "share", col("n_votes") / F.sum("n_votes").over(Window.partitionBy("bucket"))
    )


def rmse_by_fold(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute ``rmse`` per fold against the last week's spend target, and the ``baseline_rmse`` of predicting its mean."""
    target = col("amount_spent") * spend_days(col("survival_time"), lit(LAST_WEEK))
    joined_df = scores_df.where(nan_to_null("total_spend").isNotNull()).join(
        filter_complete_labels(labels_df), "acc_id"
    )
    return joined_df.groupBy("fold").agg(
        count("*").alias("n_rows"),
        sqrt(avg(F.pow(col("total_spend") - target, 2))).alias("rmse"),
        stddev_pop(target).alias("baseline_rmse"),
    )


def _labelled_votes(class_scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    actuals_df = filter_known_survival(labels_df).select(
        "acc_id", survival_bucket(col("survival_time")).alias("bucket")
    )
    return (
        with_votes(class_scores_df)
        .where("class_index IS NOT NULL")
        .join(actuals_df, "acc_id")
    )


def _expected_accounts(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return every (submission, labelled account) pair. Each is either in the forecasts or reported as missing."""
    submissions_df = forecasts_df.select("submission").distinct()
    shards_df = submissions_df.withColumn(
        "shard", explode(sequence(lit(0), lit(LABEL_SHARDS - 1)))
    )
    accounts_df = labels_df.select(
        "acc_id", pmod(F.hash("acc_id"), LABEL_SHARDS).alias("shard")
    )
    return shards_df.join(accounts_df, "shard").select("submission", "acc_id")
