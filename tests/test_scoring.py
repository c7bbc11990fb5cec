"""Tests for scoring entry points and report output files."""

import pandas as pd
import pytest

from staycast.operators.scoring import (
    KeyMismatchError,
    find_key_mismatches,
    score_forecast,
)
from staycast.plans import labels, scoring_sql
from staycast.plans.ensembles import final_prediction
from staycast.plans.scoring import score_files
from staycast.sources.tables import create_small_df
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_csv_rows,
    current_version_dir,
    write_tables,
)

HEADER = "acc_id,survival_time,amount_spent"
FORECAST_ROWS = [
    (1, 10, 1.0),
    (2, 64, 5.0),
    (3, 10, 1.0),
    (4, 10, 0.55),
    (5, 10, 0.05),
    (6, 10, 2.0),
    (7, 10, 1.0),
]
ACTUAL_ROWS = [
    (7, 10, 0.0),
    (6, 10, 1.0),
    (5, 10, 1.0),
    (4, 25, 1.0),
    (3, 64, 1.0),
    (2, 10, 1.0),
    (1, 10, 1.0),
]
EXPECTED_TOTAL = 67.417960


def test_score_forecast_returns_total_and_rejects_mismatched_keys(spark):
    def make_df(rows):
        return create_small_df(
            spark, rows, "acc_id bigint, survival_time int, amount_spent double"
        )

    assert score_forecast(
        make_df(FORECAST_ROWS), make_df(ACTUAL_ROWS)
    ) == pytest.approx(EXPECTED_TOTAL)
    for rows in (
        [],
        FORECAST_ROWS[1:],
        [*FORECAST_ROWS, (8, 1, 1.0)],
        [*FORECAST_ROWS[1:], FORECAST_ROWS[1]],
    ):
        with pytest.raises(KeyMismatchError):
            score_forecast(make_df(rows), make_df(ACTUAL_ROWS))


def test_score_files_supports_csv_and_parquet(spark, odd_dir, tmp_path):
    for file_name, rows in (("mine.csv", FORECAST_ROWS), ("labels.csv", ACTUAL_ROWS)):
        (tmp_path / file_name).write_text(
            "\n".join([HEADER, *[",".join(map(str, row)) for row in rows]])
        )
    (score,) = score_files(
        spark, str(tmp_path / "mine.csv"), str(tmp_path / "labels.csv")
    ).collect()
    assert tuple(score) == ("mine.csv", 7, True, 0, pytest.approx(EXPECTED_TOTAL))

    with pytest.raises(FileNotFoundError, match="absent.csv does not exist"):
        score_files(spark, str(tmp_path / "absent.csv"), str(tmp_path / "labels.csv"))

    scores_df = score_files(
        spark,
        f"{odd_dir}/submitted_forecasts.parquet",
        f"{odd_dir}/account_labels.parquet",
    )
    assert_matches_sql(scores_df, scoring_sql.EXPECTED_PROFITS, odd_dir)


def test_reports_missing_accounts_across_many_submissions(spark):
    labels_df = create_small_df(
        spark,
        [(0, 1, 1.0), (1, 1, 1.0)],
        "acc_id bigint, survival_time int, amount_spent double",
    )
    value_exprs = "1D AS survival_time", "1D AS amount_spent"
    forecasts_df = spark.range(1_500).selectExpr(
        "string(id) AS submission", "id % 2 AS acc_id", *value_exprs
    )
    mismatch_counts_df = (
        find_key_mismatches(forecasts_df, labels_df)
        .groupBy("acc_id", "problem")
        .count()
    )
    assert sorted(map(tuple, mismatch_counts_df.collect())) == [
        (0, "missing", 750),
        (1, "missing", 750),
    ]


def test_labels_match_hand_computed_values(spark, tmp_path):
    payments_by_day = {1: 1, 8: 2, 22: 4, 29: 8}
    input_dir = write_tables(
        tmp_path,
        activity_log=[{"acc_id": 1, "day": day} for day in (1, 2, 15, 28)],
        payment_log=[
            {"acc_id": 1, "day": day, "amount_spent": amount}
            for day, amount in payments_by_day.items()
        ],
        account_labels=[{"acc_id": 1, "survival_time": 40, "amount_spent": 0.5}],
    )
    expected_survival = [(1, 1, 61, 56, 2), (1, 3, 47, 42, 1), (1, 4, 40, 35, 0)]
    assert (
        sorted(map(tuple, labels.survival_label(spark, input_dir).collect()))
        == expected_survival
    )
    expected_spend = [(1, 1, 40, 6, 26), (1, 3, 40, 4, 24), (1, 4, 36, 0, 18)]
    assert (
        sorted(map(tuple, labels.total_spend_label(spark, input_dir).collect()))
        == expected_spend
    )


def test_rerun_replaces_forecast_for_each_test_split(
    spark, odd_dir, empty_dir, tmp_path
):
    forecast = collect_by_key(
        final_prediction(spark, odd_dir, str(tmp_path)), "split", "acc_id"
    )
    for split in ("test1", "test2"):
        header, rows = read_csv_rows(
            current_version_dir(tmp_path / "final_prediction") / f"{split}_predict"
        )
        saved_forecast = {
            (split, int(row[0])): (float(row[1]), float(row[2]) if row[2] else None)
            for row in rows
        }
        assert ",".join(header) == HEADER and len(saved_forecast) == len(rows)
        assert saved_forecast == {
            key: tuple(row[2:]) for key, row in forecast.items() if key[0] == split
        }

    assert final_prediction(spark, empty_dir, str(tmp_path)).isEmpty()
    assert read_csv_rows(
        current_version_dir(tmp_path / "final_prediction") / "test1_predict"
    ) == (HEADER.split(","), [])
