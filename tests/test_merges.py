"""Tests for incremental merges: late-arriving rows, idempotent reruns and failure recovery."""

import os

import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest

from staycast.operators.increments import filter_active_weeks
from staycast.plans import ingest_sql, merges, merges_sql
from staycast.sources.arrivals import Arrivals, arrival_digests
from staycast.sources.outputs import Output
from staycast.sources.schemas import LOG_NAMES
from staycast.sources.tables import read_log_lines, read_logs, create_small_df
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    current_version_dir,
    list_complete_versions,
    run_sql,
    stopping_at,
    write_tables,
)


def copy_filtered_input(source_dir, target_dir, *filters):
    """Copy the raw log lines and the log rows matching ``filters`` to ``target_dir``, and return its path."""
    target_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{source_dir}/log_lines.parquet"),
        target_dir / "log_lines.parquet",
    )
    for log_name in LOG_NAMES:
        table = pq.read_table(
            f"{source_dir}/{log_name}_log.parquet", filters=[*filters]
        )
        pq.write_table(table, target_dir / f"{log_name}_log.parquet")
    return str(target_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merges.late_rows_panel_upsert, merges_sql.MERGED_PANEL),
        (merges.csv_delivery_payment_merge, merges_sql.MERGED_PAYMENTS),
    ],
    ids=["panel", "payments"],
)
def test_incremental_run_matches_full_run_and_is_idempotent(
    spark, tiny_dir, tmp_path, job, sql
):
    output_dir = tmp_path / "out"
    initial_df = job(
        spark,
        copy_filtered_input(tiny_dir, tmp_path / "early", ("arrival_day", "<=", 24)),
        str(output_dir),
    )
    assert initial_df.count() < run_sql(sql, tiny_dir).num_rows
    assert_matches_sql(job(spark, tiny_dir, str(output_dir)), sql, tiny_dir)
    written_paths = set(output_dir.rglob("*"))
    assert_matches_sql(job(spark, tiny_dir, str(output_dir)), sql, tiny_dir)
    assert set(output_dir.rglob("*")) == written_paths


def test_rerun_reads_only_new_files(spark, tiny_dir, tmp_path):
    def write_and_merge_delivery(prefix, *condition):
        for log_name in LOG_NAMES:
            log_dir = tmp_path / "in" / f"{log_name}_log.parquet"
            log_dir.mkdir(parents=True, exist_ok=True)
            table = pq.read_table(
                f"{tiny_dir}/{log_name}_log.parquet",
                filters=[("arrival_day", *condition)],
            )
            pq.write_table(table, log_dir / f"{prefix} part.parquet")
        return merges.late_rows_panel_upsert(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    write_and_merge_delivery("old", "<=", 21)
    # Corrupt the processed files, preserving size and mtime, so that any attempt to reread them fails.
    for path in (tmp_path / "in").glob("*/old*"):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_matches_sql(
        write_and_merge_delivery("new", ">", 21), merges_sql.MERGED_PANEL, tiny_dir
    )


def test_combined_csv_file_digests_match_row_digests(spark, tiny_dir, tmp_path):
    for log_name in LOG_NAMES:
        for split in ("train", "test1"):
            table = pq.read_table(
                f"{tiny_dir}/{log_name}_log.parquet", filters=[("split", "=", split)]
            )
            csv.write_csv(
                table.drop_columns("split"), tmp_path / f"{split}_{log_name}.csv"
            )
    arrivals = Arrivals.of_folder(
        spark, str(tmp_path), Output(spark, str(tmp_path / "ledger"))
    )
    assert arrivals.digests and arrivals.digests == arrival_digests(
        read_logs(spark, str(tmp_path))
    )


def test_rejects_new_rows_for_already_merged_arrival_day(spark, tiny_dir, tmp_path):
    partial_dir = copy_filtered_input(
        tiny_dir, tmp_path / "partial", ("arrival_day", "=", 3), ("split", "=", "train")
    )
    merges.late_rows_panel_upsert(spark, partial_dir, str(tmp_path / "out"))
    with pytest.raises(merges.ChangedInputError, match=r"days \[3\]"):
        merges.late_rows_panel_upsert(spark, tiny_dir, str(tmp_path / "out"))


def test_late_first_week_updates_entry_week_and_rewrites_only_affected_account(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")

    def merge_and_collect(load_id, **logs):
        merges.merge_load(
            spark,
            read_logs(spark, write_tables(tmp_path / f"load{load_id}", **logs)),
            load_id,
            output_dir,
        )
        return collect_by_key(
            filter_active_weeks(merges.panel_table(spark, output_dir).read()),
            "acc_id",
            "week",
        )

    panel = merge_and_collect(
        1,
        activity_log=[{"acc_id": 1, "day": 15}, {"acc_id": 2, "day": 15}],
        payment_log=[{"acc_id": 1, "day": 2, "amount_spent": 4.0}],
        pledge_log=[{"acc_id": 1, "day": 2, "pledge_id": 7}],
    )
    assert {key: row.entry_week for key, row in panel.items()} == {(1, 3): 3, (2, 3): 3}

    pledge_rows = [
        {"acc_id": 1, "day": 3, "pledge_id": pledge_id} for pledge_id in (7, 8, 8, None)
    ]
    panel = merge_and_collect(
        2, activity_log=[{"acc_id": 1, "day": 1}], pledge_log=pledge_rows
    )
    assert {
        key: (row.entry_week, row.first_load, row.last_load)
        for key, row in panel.items()
    } == {
        (1, 1): (1, 2, 2),
        (1, 3): (1, 1, 1),
        (2, 3): (3, 1, 1),
    }
    assert (panel[1, 1].pay_amount_spentsum, panel[1, 1].ple_pledge_idnunique) == (
        4.0,
        2,
    )
    assert pq.read_table(current_version_dir(f"{output_dir}/panel_totals") / "rows")[
        "acc_id"
    ].to_pylist() == [1, 1]


def test_interrupted_load_leaves_panel_readable_and_resumes_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "panel_totals/v000002-load2"):
        merges.late_rows_panel_upsert(spark, odd_dir, str(tmp_path))
    assert {
        row.last_load
        for row in merges.panel_table(spark, str(tmp_path)).read().collect()
    } == {1}

    merges.late_rows_panel_upsert(spark, odd_dir, str(tmp_path))
    versions = list_complete_versions(tmp_path)
    assert_matches_sql(
        merges.late_rows_panel_upsert(spark, odd_dir, str(tmp_path)),
        merges_sql.MERGED_PANEL,
        odd_dir,
    )
    assert list_complete_versions(tmp_path) == versions


def test_payment_merge_skips_duplicate_delivery_and_applies_new_delivery(
    spark, odd_dir, tmp_path
):
    merges.csv_delivery_payment_merge(spark, odd_dir, str(tmp_path))
    versions = list_complete_versions(tmp_path)
    redelivered_df = (
        read_log_lines(spark, odd_dir)
        .selectExpr("-line_id AS line_id", "file_name", "line_text")
        .repartition(3)
    )
    assert_matches_sql(
        merges.merge_payment_lines(spark, redelivered_df, str(tmp_path)),
        merges_sql.MERGED_PAYMENTS,
        odd_dir,
    )
    assert list_complete_versions(tmp_path) == versions

    rejected_sql = f"""
        SELECT line_id, status AS reason FROM ({ingest_sql.LINE_STATUSES})
        WHERE log_name = 'payment' AND status NOT IN ('ok', 'blank', 'header')"""
    quarantine_df = spark.read.parquet(
        str(current_version_dir(tmp_path / "payment_quarantine") / "rows")
    )
    assert run_sql(rejected_sql, odd_dir).num_rows
    assert_matches_sql(quarantine_df.select("line_id", "reason"), rejected_sql, odd_dir)

    lines = [(1, "train_payment.csv", "5000,1,2")]
    new_lines_df = create_small_df(
        spark, lines, "line_id bigint, file_name string, line_text string"
    )
    changed_df = merges.merge_payment_lines(spark, new_lines_df, str(tmp_path)).where(
        "merge_action <> 'unchanged'"
    )
    assert list(map(tuple, changed_df.collect())) == [
        ("train", 5000, 1, 1, 1, 2.0, 2.0, 2.0, 2.0, "inserted")
    ]
