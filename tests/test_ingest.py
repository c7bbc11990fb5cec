"""Test CSV ingestion into typed tables. The malformed lines are synthetic."""

import csv
import random
import re

import pyarrow.parquet as pq
import pytest
from staycast.plans import features_sql
from staycast.plans.features import csv_feature_table
from staycast.plans.quality import log_quality_report
from staycast.plans.rollups import payment_weekly
from staycast.session import session_settings
from staycast.sources.csv_files import read_lines
from staycast.sources.schemas import LOG_FIELDS, SPLITS, SchemaError
from staycast.sources.tables import read_labels, read_log
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    current_version_dir,
    write_tables,
)
from tests.odd_tables import csv_line

PAYMENT_LINES = {
    "acc_id,day,amount_spent": "header",
    "1,3,0.5": "ok",
    '"+2","09","2.5e1"': "ok",
    "3,4,": "ok",
    "": "blank",
    "4,5": "field_count",
    '4,5,"1,5",': "field_count",
    '4,5,"1,5"': "bad_number",
    "4,7.5,1": "bad_number",
    "4, 5,1": "bad_number",
    "4,2147483648,1": "bad_number",
    "4,5,NaN": "bad_number",
    "4,5,1e999": "bad_number",
    ",5,x": "bad_number",
    ",5,1": "missing_key",
    '4,"",1': "missing_key",
}


def random_texts(rng, count):
    return [
        "".join(rng.choices("a,,\" \\'#\t\r\né", k=rng.randrange(6)))
        for _ in range(count)
    ]


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "train_payment.csv").write_text("\n".join(PAYMENT_LINES) + "\n")
    (input_dir / "test1_payment.csv").write_bytes(
        b"acc_id,day,amount_spent\r\n9,1,1\r\n9,1,1\r\n"
    )
    (input_dir / "old payments+.csv").write_text("1,1,1\n")
    return str(input_dir)


@pytest.mark.parametrize(
    "task_bytes", [64, 1 << 20], ids=["divided files", "several files in a task"]
)
def test_assigns_line_numbers_without_shuffling_line_text(
    spark, tmp_path, capsys, task_bytes
):
    files = {
        f"{n_lines}.csv": ["x" * (n % 7) for n in range(n_lines)]
        for n_lines in range(1, 100, 4)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.files.openCostInBytes": "256",
    }
    with session_settings(
        spark, {**partition_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lines_df = read_lines(spark, str(tmp_path))
        lines_df.explain("formatted")
        actual = sorted(map(tuple, lines_df.collect()))
    assert actual == sorted(
        (n, name, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    )
    exchange_and_sort_inputs = re.findall(
        r"\) (?:Exchange|BroadcastExchange|Sort)\nInput (.*)", capsys.readouterr().out
    )
    assert exchange_and_sort_inputs and not [
        columns for columns in exchange_and_sort_inputs if "line_text" in columns
    ]


def test_csv_and_parquet_inputs_produce_same_features_and_quality_report(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    tables = {}
    for log, fields in LOG_FIELDS.items():
        # CSV cannot distinguish an empty string or NaN from null.
        tables[f"{log}_log"] = rows = [
            {
                name: None if value == "" or value != value else value
                for name, value in row.items()
            }
            for row in pq.read_table(f"{tiny_dir}/{log}_log.parquet").to_pylist()
        ]
        for split in SPLITS:
            records = [
                [row[name] for name in fields] for row in rows if row["split"] == split
            ]
            lines = [*map(csv_line, [list(fields), *records]), "a broken line"]
            (tmp_path / "in" / f"{split}_{log}.csv").write_text(
                "\n".join(lines), encoding="utf-8"
            )
    parquet_dir = write_tables(tmp_path / "tables", **tables)

    result_df = csv_feature_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_matches_sql(result_df, features_sql.FEATURE_TABLE_SUMMARY, parquet_dir)
    quality_report = pq.read_table(
        current_version_dir(tmp_path / "out" / "log_quality") / "rows"
    )
    assert quality_report["late_rows"].null_count == len(quality_report)
    expected_df = log_quality_report(spark, parquet_dir).drop("late_rows")
    assert_same_rows(quality_report.drop_columns("late_rows"), expected_df.toArrow())
    assert (
        len(
            pq.read_table(
                current_version_dir(tmp_path / "out" / "logs") / "quarantine.parquet"
            )
        )
        == 15
    )


def test_reads_raw_csv_directory_as_input(spark, tmp_path):
    (tmp_path / "train_payment.csv").write_text(
        "day,acc_id,amount_spent,bonus\n3,1,0.5,2\n4.0,1,nan,3\n4,1,N/A,NA\n"
    )
    (tmp_path / "test2_payment.csv").write_text(
        "acc_id,day,amount_spent,bonus\n2,8,1,0.5\n"
    )
    (tmp_path / "train_label.csv").write_text(
        "acc_id,survival_time,amount_spent\n1,64,0\n"
    )
    weekly_rows = collect_by_key(
        payment_weekly(spark, str(tmp_path)), "split", "acc_id", "week"
    )
    assert {
        key: (row.daynunique, row.amount_spentmean, row.bonussum)
        for key, row in weekly_rows.items()
    } == {
        ("train", 1, 1): (2, 0.5, 5.0),
        ("test2", 2, 2): (1, 1.0, 0.5),
    }
    assert tuple(read_labels(spark, str(tmp_path)).first()) == (1, 64, 0.0)


def test_malformed_number_error_reports_file_column_and_value(spark, tmp_path):
    (tmp_path / "train_payment.csv").write_text(
        "acc_id,day,amount_spent,shop\n1,7.5,1,web\n"
    )
    payments_df = read_log(spark, str(tmp_path), "payment")
    assert dict(payments_df.dtypes)["shop"] == "string"
    with pytest.raises(
        Exception, match="train_payment.csv: day must be int but holds 7.5"
    ):
        payments_df.collect()


def test_schema_error_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 1 AS acc_id, '3' AS day, 'train' AS split").write.parquet(
        str(tmp_path / "payment_log.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="payment_log: day must be int but is string; amount_spent .* missing",
    ):
        read_log(spark, str(tmp_path), "payment")
    with pytest.raises(FileNotFoundError, match="no table trade_log"):
        read_log(spark, str(tmp_path), "trade")
