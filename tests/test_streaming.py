"""Tests that streams match the batch result after an interruption, a restart and new input files."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staycast.plans import ingest_sql
from staycast.sources.schemas import LOG_NAMES
from staycast.streaming import forecasts, ingest, results_sql, weekly
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    list_complete_versions,
    stopping_at,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables


def write_input_batch(input_dir, batch_index):
    """Write a third of each shuffled edge-case table as a new file. All labels go in the first batch."""
    for table, rows in make_edge_case_tables().items():
        random.Random(0).shuffle(rows)
        if table != "account_labels" or batch_index == 0:
            Path(f"{input_dir}/{table}.parquet").mkdir(parents=True, exist_ok=True)
            batch_rows = rows if table == "account_labels" else rows[batch_index::3]
            pq.write_table(
                make_arrow_table(table, batch_rows),
                f"{input_dir}/{table}.parquet/part{batch_index}.parquet",
            )


@pytest.mark.parametrize(
    ("job", "sql", "after_the_write"),
    [
        pytest.param(
            weekly.stream_activity_weekly,
            results_sql.ACTIVITY_WEEKS,
            False,
            id="activity-before",
        ),
        pytest.param(
            weekly.stream_activity_weekly,
            results_sql.ACTIVITY_WEEKS,
            True,
            id="activity-after",
        ),
        pytest.param(
            weekly.stream_trade_weekly, results_sql.TRADE_WEEKS, True, id="trade-after"
        ),
        pytest.param(
            weekly.stream_weekly_panel, results_sql.PANEL_WEEKS, True, id="panel-after"
        ),
        pytest.param(
            weekly.stream_entry_week,
            results_sql.ACCOUNT_ENTRIES,
            False,
            id="entry-before",
        ),
        pytest.param(
            forecasts.stream_expected_profit,
            results_sql.RUNNING_PROFITS,
            True,
            id="profit-after",
        ),
        pytest.param(
            ingest.stream_log_ingest, results_sql.LINE_COUNTS, True, id="ingest-after"
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, job, sql, after_the_write
):
    input_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    write_input_batch(input_dir, 0)
    write_input_batch(input_dir, 1)
    with stopping_at(monkeypatch, "batch1", after_the_write):
        job(spark, input_dir, output_dir)
    write_input_batch(input_dir, 2)
    assert_matches_sql(job(spark, input_dir, output_dir), sql, input_dir)
    assert sorted(
        version.rpartition("-")[2] for version in list_complete_versions(output_dir)
    ) == ["batch0", "batch1", "batch2"]


def test_ingested_and_quarantined_rows_are_written_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    with stopping_at(monkeypatch, "batch1"):
        ingest.stream_log_ingest(spark, odd_dir, output_dir)
    ingest.stream_log_ingest(spark, odd_dir, output_dir)

    from_clause = f"FROM ({ingest_sql.LINE_STATUSES}) JOIN log_lines USING (line_id)"
    for log in LOG_NAMES:
        accepted_sql = f"SELECT line_id, split, day {from_clause} WHERE status = 'ok' AND log_name = '{log}'"
        assert_matches_sql(
            ingest.read_ingested_log(spark, output_dir, log).select(
                "line_id", "split", "day"
            ),
            accepted_sql,
            odd_dir,
        )
    rejected_sql = (
        f"SELECT line_id, file_name, line_text, status AS reason {from_clause}"
    )
    rejected_sql += " WHERE status NOT IN ('ok', 'blank', 'header')"
    assert_matches_sql(
        ingest.read_quarantined_lines(spark, output_dir), rejected_sql, odd_dir
    )


def test_single_file_source_streams_in_batches_and_raises_if_modified(spark, tmp_path):
    rows = [
        {"acc_id": 1, "day": 20},
        {"acc_id": 1, "day": 9},
        {"acc_id": 1, "day": 2, "arrival_day": 15},
    ]
    input_dir = write_tables(tmp_path / "in", activity_log=rows)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert weekly.stream_entry_week(spark, input_dir, output_dir).collect() == [
            (1, 2, 20, 1, 3, 3, False)
        ]
    assert len(list_complete_versions(tmp_path / "out" / "entry_stream" / "table")) == 3

    write_tables(input_dir, activity_log=rows[:1])
    with pytest.raises(ValueError, match="changed since the stream"):
        weekly.stream_entry_week(spark, input_dir, output_dir)
