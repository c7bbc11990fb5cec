"""Account and account-week features, updated incrementally from log rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, expr, when

from staycast.functions.calendar import LAST_WEEK, day_bit, in_window, week_bit, week_of
from staycast.functions.columns import named, union_by_name
from staycast.functions.numeric import ratio, total
from staycast.operators import increments
from staycast.operators.rollup import (
    ACTIVITY,
    KEY,
    TRADE_SOURCE,
    TRADE_TARGET,
    measure_statistics,
)
from staycast.session import run_concurrently
from staycast.sources.schemas import LOG_NAMES
from staycast.streaming.distinct import deduplicate_stream, with_distinct_id_rows
from staycast.streaming.job import StreamJob


def stream_activity_weekly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute activity features per account-week, including party experience per minute played."""
    job = StreamJob.under(spark, output_dir, "activity_stream")
    events_df = with_distinct_id_rows(
        ACTIVITY.events(job.read(input_dir, "activity_log")), ["char_id"]
    )
    weekly_df = events_df.groupBy(KEY).agg(
        count("day").alias("n_rows"),
        bit_count(bit_or(day_bit())).cast("bigint").alias("daynunique"),
        count("char_id").alias("char_idnunique"),
        *named(measure_statistics(["playtime"])),
        total("party_exp").alias("party_expsum"),
        total("game_money_change_abs").alias("game_money_change_abssum"),
    )
    return job.upsert(
        weekly_df.withColumn(
            "party_exp_per_playtime", ratio("party_expsum", "playtimesum")
        ),
        KEY,
    )


def stream_trade_weekly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales and purchases per account-week. Each trade updates both the seller and the buyer."""
    job = StreamJob.under(spark, output_dir, "trade_stream")
    trades_df = job.read(input_dir, "trade_log")
    sales_df = TRADE_SOURCE.events(trades_df).selectExpr(
        *KEY, "true AS sold", "item_amount", "target_acc_id AS buyer"
    )
    purchases_df = TRADE_TARGET.events(trades_df).selectExpr(
        *KEY, "false AS sold", "item_amount", "source_acc_id AS seller"
    )
    events_df = with_distinct_id_rows(
        union_by_name([sales_df, purchases_df]), ["buyer", "seller"]
    )
    is_sale = col("sold")
    amount = col("item_amount")
    weekly_df = events_df.groupBy(KEY).agg(
        count_if(is_sale).alias("n_sold"),
        total(when(is_sale, amount)).alias("amount_sold"),
        count("buyer").alias("n_buyers"),
        count_if(~is_sale).alias("n_bought"),
        total(when(~is_sale, amount)).alias("amount_bought"),
        count("seller").alias("n_sellers"),
    )
    return job.upsert(weekly_df, KEY)


def stream_weekly_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the compact panel from the five log streams.

    The streams are combined in a single aggregation instead of joined, so no stream waits for another.
    """
    job = StreamJob.under(spark, output_dir, "panel_stream")
    logs = dict(
        zip(
            LOG_NAMES,
            run_concurrently(
                spark,
                lambda log_name: job.read(input_dir, f"{log_name}_log"),
                LOG_NAMES,
            ),
        )
    )
    contributions_df = increments.panel_contributions(
        logs, deduplicate_stream(increments.extract_guild_memberships(logs["pledge"]))
    )
    panel_df = increments.filter_active_weeks(
        contributions_df.groupBy(KEY).agg(*increments.panel_aggregates())
    )
    spend_rate = ratio("pay_amount_spentsum", "act_playtimesum")
    return job.upsert(panel_df.withColumn("derivepay_amount_spentsum", spend_rate), KEY)


def stream_entry_week(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each account's first and last active day, entry week, and active day and week counts."""
    job = StreamJob.under(spark, output_dir, "entry_stream")
    activity_df = (
        job.read(input_dir, "activity_log")
        .where(in_window())
        .withColumn("week", week_of())
    )
    accounts_df = activity_df.groupBy("acc_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("week").alias("entry_week"),
        bit_count(bit_or(expr("shiftleft(1L, day)"))).alias("active_days"),
        bit_count(bit_or(week_bit())).alias("active_weeks"),
        (F.max("week") == LAST_WEEK).alias(f"active_in_week{LAST_WEEK}"),
    )
    return job.upsert(accounts_df, ["acc_id"])
