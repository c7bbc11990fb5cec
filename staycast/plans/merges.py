"""Incrementally upsert new deliveries into the stored weekly tables without reaggregating earlier ones.

Each delivery is aggregated by week, staged under a content fingerprint, and then merged.
Merges are idempotent and atomic: replaying a delivery is a no-op, and an interrupted merge leaves the table
unchanged until a rerun completes it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from staycast.functions.columns import union_by_name
from staycast.operators import increments
from staycast.operators.lines import (
    classify_lines,
    lines_of,
    rejected_lines,
    typed_rows,
)
from staycast.operators.rollup import KEY
from staycast.session import cached, new_scratch_dir
from staycast.sources import files
from staycast.sources.arrivals import Arrivals, arrival_digests, digest, row_hash
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.outputs import Output, Version
from staycast.sources.tables import read_log, read_log_lines

# Inclusive last arrival day of each load. The final load covers all remaining days.
LOAD_END_DAYS = (21, 28)


class ChangedInputError(ValueError):
    """Raised when input rows have changed since they were merged into a table."""


def panel_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of compact panel aggregates, including account-weeks with no activity yet."""
    return KeyedTable(Output.under(spark, output_dir, "panel_totals"), KEY)


def merge_load(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    load: int,
    output_dir: str,
    arrivals: Mapping[int, str] | None = None,
) -> None:
    """Merge log rows into the stored panel as load number ``load``, or as an additional batch of that load.

    ``arrivals`` optionally provides precomputed content digests, keyed by arrival day.
    """
    arrivals = sorted((arrival_digests(logs) if arrivals is None else arrivals).items())

    def write(version_dir: str) -> None:
        increments.aggregate_load(logs).write.parquet(f"{version_dir}/rows")
        files.write_json(
            spark, f"{version_dir}/load.json", {"load": load, "arrivals": arrivals}
        )

    loads = Output.under(spark, output_dir, "loads")
    _apply_load(
        spark,
        loads.append_once(f"load{load}.{files.fingerprint(arrivals)}", write),
        load,
        output_dir,
    )


def late_rows_panel_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_ends: Sequence[int] = LOAD_END_DAYS,
) -> DataFrame:
    """Upsert each load into the compact panel in arrival order and return the final stored panel.

    Late-arriving rows update existing weeks and can change the entry week on all rows of their account.
    A rerun merges only new arrival days and raises ``ChangedInputError`` if an already merged day has changed. It
    reads only new or modified files and files containing a day that has not been merged yet.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    merged = {}
    for staged in Output.under(spark, output_dir, "loads").versions():
        metadata = files.read_json(spark, f"{staged.path}/load.json")
        _apply_load(spark, staged, metadata["load"], output_dir)
        merged.update(metadata["arrivals"])

    arrivals = Arrivals.of_folder(
        spark, input_dir, Output.under(spark, output_dir, "file_digests")
    )
    digests = arrivals.digests
    if changed_days := sorted(
        day for day in digests.keys() & merged.keys() if digests[day] != merged[day]
    ):
        raise ChangedInputError(
            f"Arrival days {changed_days} differ from what {output_dir} holds; use a new output folder."
        )
    for load, days in groupby(
        sorted(digests.keys() - merged.keys()),
        lambda day: bisect_left(load_ends, day) + 1,
    ):
        new_digests = {day: digests[day] for day in days}
        merge_load(spark, arrivals.rows_of(new_digests), load, output_dir, new_digests)
    if not digests and not merged:
        merge_load(spark, arrivals.rows_of([]), 1, output_dir, digests)
    return increments.filter_active_weeks(panel_table(spark, output_dir).read())


def payment_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the weekly payments table."""
    return KeyedTable(Output.under(spark, output_dir, "weekly_payments"), KEY)


def merge_payment_lines(
    spark: SparkSession, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a delivery's payment files into the weekly payments table and return the updated table.

    Invalid lines go to the ``payment_quarantine`` output. Deliveries are deduplicated by content, so the same files
    under a different path or in a different order are not double-counted.
    """
    staged = _stage_delivery(spark, lines, output_dir)
    _apply_deliveries(spark, output_dir)
    return increments.finalize_weekly_payments(
        payment_table(spark, output_dir).read(), staged.tag
    )


def csv_delivery_payment_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store weekly aggregates of the payment log, merge in the incremental CSV delivery, and return the table.

    If the log has changed since the last run, the table is rebuilt from it and all deliveries are replayed.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    payments_df = read_log(spark, input_dir, "payment")
    fingerprint = files.fingerprint(
        *payments_df.agg(*digest(row_hash("payment"))).first()
    )
    base = Output.under(spark, output_dir, "payment_base")
    base.ensure(
        fingerprint,
        lambda path: increments.payment_totals(payments_df).write.parquet(
            f"{path}/rows"
        ),
    )
    return merge_payment_lines(spark, read_log_lines(spark, input_dir), output_dir)


def _apply_load(
    spark: SparkSession, staged: Version, load: int, output_dir: str
) -> None:
    """Upsert a load's staged aggregates. Guild memberships are tracked across loads to keep distinct counts exact."""
    panel = panel_table(spark, output_dir)
    history = Output.under(spark, output_dir, "guild_memberships")
    if panel.has_applied(staged.tag):
        return
    agg_df = spark.read.parquet(f"{staged.path}/rows")
    memberships_df = agg_df.select(increments.MEMBERSHIP_KEY).dropna()

    def write_new_memberships(version_dir: str) -> None:
        seen_df = history.read_all("rows", memberships_df.schema).join(
            memberships_df, increments.MEMBERSHIP_KEY, "left_semi"
        )
        memberships_df.join(
            seen_df, increments.MEMBERSHIP_KEY, "left_anti"
        ).write.parquet(f"{version_dir}/rows")

    new_memberships_df = spark.read.parquet(
        f"{history.append_once(staged.tag, write_new_memberships).path}/rows"
    )
    delta_df = union_by_name(
        [agg_df, new_memberships_df.withColumn("ple_pledge_idnunique", lit(1))]
    )
    panel.upsert(
        increments.compute_panel_upserts(
            panel.read(among=agg_df.select("acc_id")), delta_df, load
        ),
        staged.tag,
    )


def _stage_delivery(spark: SparkSession, lines: DataFrame, output_dir: str) -> Version:
    with cached(classify_lines(lines_of(lines, "payment"))) as classified_df:
        fingerprint = files.fingerprint(
            *classified_df.agg(*digest(xxhash64("file_name", "line_text"))).first()
        )
        rejected_df = rejected_lines(classified_df)
        agg_df = increments.payment_totals(typed_rows(classified_df, "payment"))
        quarantine = Output.under(spark, output_dir, "payment_quarantine")
        deliveries = Output.under(spark, output_dir, "payment_deliveries")
        quarantine.append_once(
            fingerprint, lambda path: rejected_df.write.parquet(f"{path}/rows")
        )
        return deliveries.append_once(
            fingerprint, lambda path: agg_df.write.parquet(f"{path}/rows")
        )


def _apply_deliveries(spark: SparkSession, output_dir: str) -> None:
    """Update the payments table with the latest base snapshot and any staged deliveries not yet applied to it."""
    table = payment_table(spark, output_dir)
    epoch = "base0"
    for base in Output.under(spark, output_dir, "payment_base").versions()[-1:]:
        epoch = f"base{base.number}"
        table.reset(
            increments.compute_payment_upserts(
                None, spark.read.parquet(f"{base.path}/rows"), epoch
            ),
            epoch,
        )
    for delivery in Output.under(spark, output_dir, "payment_deliveries").versions():
        if not table.has_applied(change_id := f"{epoch}.{delivery.tag}"):
            agg_df = spark.read.parquet(f"{delivery.path}/rows")
            table.upsert(
                increments.compute_payment_upserts(
                    table.read(among=agg_df.select(KEY)), agg_df, delivery.tag
                ),
                change_id,
            )
