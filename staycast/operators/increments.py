"""Incremental weekly aggregates that can be updated without rereading previously processed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from staycast.functions.calendar import day_bit, in_window
from staycast.functions.columns import named, union_by_name
from staycast.functions.numeric import nan_to_null, total
from staycast.operators.rollup import (
    ACTIVITY,
    COMBAT,
    KEY,
    PAYMENT,
    PLEDGE,
    TRADE_SOURCE,
    TRADE_TARGET,
)

# Sum columns of the incrementally maintained compact panel, mapped to their source roll-up and column.
PANEL_SUMS = {
    "act_playtimesum": (ACTIVITY, "playtime"),
    "pay_amount_spentsum": (PAYMENT, "amount_spent"),
    "tra_item_amountsum_x": (TRADE_SOURCE, "item_amount"),
    "tra_item_amountsum_y": (TRADE_TARGET, "item_amount"),
}
PANEL_COUNTS = ("com_char_idsize", "ple_pledge_idnunique")
MEMBERSHIP_KEY = [*KEY, "pledge_id"]
# The function that merges partial aggregates of each stored payment metric.
PAYMENT_COMBINERS = {
    "n_payments": F.sum,
    "n_amounts": F.sum,
    "paying_days": bit_or,
    "amount_spentsum": total,
    "amount_spentmin": F.min,
    "amount_spentmax": F.max,
}


def extract_guild_memberships(pledges: DataFrame) -> DataFrame:
    """Return the account-week key and guild ID of each row in the observation window, dropping nulls."""
    return PLEDGE.events(pledges.where(in_window())).select(MEMBERSHIP_KEY).dropna()


def panel_contributions(
    logs: Mapping[str, DataFrame], new_memberships: DataFrame
) -> DataFrame:
    """Return each in-window log row's contribution to its account-week. Supports streaming inputs."""
    membership_increments = new_memberships.select(
        *KEY, lit(1).alias("ple_pledge_idnunique")
    )
    return union_by_name(
        [_row_contributions(logs).drop("pledge_id"), membership_increments]
    )


def aggregate_load(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate log rows by account-week and ``pledge_id``, computing all merge inputs in a single pass."""
    rows = _row_contributions(logs).withColumn("ple_pledge_idnunique", lit(0))
    return rows.groupBy(MEMBERSHIP_KEY).agg(*panel_aggregates())


def panel_aggregates() -> list[Column]:
    """Return aggregate expressions that merge contributions. Their output can be re-aggregated the same way."""
    sums = {name: total(name) for name in PANEL_SUMS}
    counts = {name: coalesce(F.sum(name), lit(0)) for name in PANEL_COUNTS}
    return named({"active_days": bit_or("active_days"), **sums, **counts})


def filter_active_weeks(totals: DataFrame) -> DataFrame:
    """Return panel rows for account-weeks with activity. Other totals are excluded until their activity arrives."""
    metric_columns = [
        column for column in totals.columns if column not in (*KEY, "active_days")
    ]
    n_days = bit_count("active_days").cast("bigint")
    return totals.where("active_days IS NOT NULL").select(
        *KEY, n_days.alias("act_daynunique"), *metric_columns
    )


def compute_panel_upserts(
    existing: DataFrame | None, contributions: DataFrame, load_id: int
) -> DataFrame:
    """Return the rows to upsert for a load: those with new contributions or a changed account entry week.

    ``existing`` must contain all current rows for the accounts affected by the load.
    """
    is_active = col("active_days").isNotNull()
    rows = contributions.groupBy(KEY).agg(*panel_aggregates())
    rows = rows.withColumns(
        {
            "first_load": when(is_active, load_id),
            "last_load": lit(load_id),
            "touched": lit(True),
        }
    )
    rows = rows.withColumn("entry_week", lit(None).cast("int"))
    if existing is not None:
        rows = union_by_name([rows, existing])
    # Both inputs already have one row per account-week, so the merge and the window share one shuffle by account.
    merged = (
        rows.repartition("acc_id")
        .groupBy(KEY)
        .agg(
            *panel_aggregates(),
            F.max("entry_week").alias("earlier_entry"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            bool_or("touched").alias("touched"),
        )
        .withColumn(
            "entry_week",
            F.min(when(is_active, col("week"))).over(Window.partitionBy("acc_id")),
        )
    )
    changed = merged.where("touched OR NOT (entry_week <=> earlier_entry)")
    return changed.select(
        *KEY,
        "active_days",
        *PANEL_SUMS,
        *PANEL_COUNTS,
        "entry_week",
        "first_load",
        "last_load",
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Compute mergeable payment aggregates per account-week."""
    amount = nan_to_null("amount_spent")
    contributions = (
        lit(1),
        amount.isNotNull().cast("int"),
        day_bit(),
        amount,
        amount,
        amount,
    )
    rows = PAYMENT.events(payments).select(
        *KEY, *named(dict(zip(PAYMENT_COMBINERS, contributions)))
    )
    return rows.groupBy(KEY).agg(*_payment_merge_aggregates())


def compute_payment_upserts(
    existing: DataFrame | None, totals: DataFrame, delivery: str
) -> DataFrame:
    """Return the rows to upsert for a delivery, tagged with the delivery name.

    ``existing`` must contain the current rows for the keys in ``totals``.
    """
    rows = (
        totals
        if existing is None
        else totals.unionByName(existing.select(totals.columns))
    )
    action = when(count("*") == 1, "inserted").otherwise("updated")
    return rows.groupBy(KEY).agg(
        *_payment_merge_aggregates(),
        action.alias("merge_action"),
        lit(delivery).alias("delivery"),
    )


def finalize_weekly_payments(totals: DataFrame, delivery: str) -> DataFrame:
    """Compute weekly payment statistics from stored totals, with each row's ``merge_action`` for ``delivery``."""
    return totals.select(
        *KEY,
        "n_payments",
        bit_count("paying_days").cast("bigint").alias("daynunique"),
        "amount_spentsum",
        try_divide("amount_spentsum", "n_amounts").alias("amount_spentmean"),
        "amount_spentmin",
        "amount_spentmax",
        when(col("delivery") == delivery, col("merge_action"))
        .otherwise("unchanged")
        .alias("merge_action"),
    )


def _row_contributions(logs: Mapping[str, DataFrame]) -> DataFrame:
    columns_by_rollup = {
        rollup: {name: col(source)} for name, (rollup, source) in PANEL_SUMS.items()
    }
    columns_by_rollup[ACTIVITY]["active_days"] = day_bit()
    columns_by_rollup[COMBAT] = {"com_char_idsize": lit(1)}
    # A row for an existing guild membership changes no totals, but still marks its account-week as updated.
    columns_by_rollup[PLEDGE] = {"pledge_id": col("pledge_id")}
    return union_by_name(
        rollup.events(logs[rollup.log].where(in_window())).select(*KEY, *named(columns))
        for rollup, columns in columns_by_rollup.items()
    )


def _payment_merge_aggregates() -> list[Column]:
    return [combine(name).alias(name) for name, combine in PAYMENT_COMBINERS.items()]
