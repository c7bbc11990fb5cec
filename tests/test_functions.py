"""Test the business logic against hand-computed examples."""

import pytest
from pyspark.sql.functions import array, col

from staycast.functions import calendar, numeric, targets
from staycast.functions.columns import array_literal
from staycast.functions.profit import offer_profit_terms
from staycast.sources.tables import create_small_df

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    def evaluate(column, schema, *records):
        rows = [
            record if isinstance(record, tuple) else (record,) for record in records
        ]
        return [
            row[0]
            for row in create_small_df(spark, rows, schema).select(column).collect()
        ]

    return evaluate


def test_week_and_weekday_handle_days_outside_observation_window(evaluate):
    days = -7, -6, 0, 1, 7, 8, 28, 29, -(2**31)
    assert evaluate(calendar.week_of(), "day int", *days) == [
        (day - 1) // 7 + 1 for day in days
    ]
    assert evaluate(calendar.weekday_of(), "day int", *days) == [
        (day - 1) % 7 + 1 for day in days
    ]


def test_survival_buckets_are_weekly_with_separate_boundary_buckets(evaluate):
    bucket = targets.survival_bucket(col("days"))
    assert evaluate(bucket, "days int", 1, 6, 7, 13, 62, 63, 64, None) == [
        1,
        1,
        7,
        7,
        56,
        63,
        64,
        None,
    ]
    assert sorted(set(evaluate(bucket, "days int", *range(1, 65)))) == list(
        targets.BUCKETS
    )


def test_null_survival_time_is_not_replaced_by_horizon(evaluate):
    rows = (40, 1), (40, 4), (50, 1), (None, 1)
    columns = col("t"), col("week")
    assert evaluate(targets.survival_days(*columns), "t int, week int", *rows) == [
        61,
        40,
        64,
        None,
    ]
    assert evaluate(targets.spend_days(*columns), "t int, week int", *rows) == [
        40,
        36,
        50,
        None,
    ]


def test_class_encoding_round_trip(evaluate):
    classes = [7, 35, 64]
    index = targets.encode_class(col("bucket"), classes)
    assert evaluate(index, "bucket int", 64, 7) == [2, 0]
    assert evaluate(
        targets.decode_class(index, classes), "bucket int", 64, 7, 35, 1, None
    ) == [64, 7, 35, None, None]


def test_spend_bin_rounds_half_to_even(evaluate):
    assert evaluate(
        targets.spend_bin(col("y")), "y double", 0.25, 0.75, -0.25, -0.04, 39.96
    ) == [2, 8, -2, 0, 400]


def test_daily_spend_clips_at_zero_and_preserves_nulls(evaluate):
    daily_spend = targets.daily_spend(col("total"), col("days"))
    assert evaluate(
        daily_spend, "total double, days int", (14.0, 14), (-3.0, 7), (None, 7)
    ) == [1.0, 0.0, None]


def test_ratio_is_zero_when_undefined_or_non_finite(evaluate):
    rows = (
        (9.0, 6.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (1.0, None),
        (NAN, 1.0),
        (1e300, 1e-300),
        (-INF, 1.0),
    )
    assert evaluate(numeric.ratio("a", "b"), "a double, b double", *rows) == [
        1.5,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_row_statistics_ignore_nulls(evaluate):
    schema = "a int, b int, c int, d int, e int"
    columns = list("abcde")
    rows = (7, 14, 14, 64, 1), (7, None, 14, 64, 1), (None,) * 5
    assert evaluate(numeric.row_median(columns), schema, *rows) == [14.0, 10.5, None]
    assert evaluate(numeric.row_mean(columns), schema, *rows) == [20.0, 21.5, None]


def test_argmax_returns_first_index_on_ties(evaluate):
    assert evaluate(
        numeric.argmax(col("p")), "p array<double>", [0.1, 0.4, 0.4], [0.5], None
    ) == [1, 0, None]


def test_array_literal_preserves_exact_doubles_and_strings(evaluate):
    doubles = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    strings = ["", "a'b\\", '"${x}"', "\n", "\U0001f5e1"]
    assert evaluate(array_literal(doubles, "double"), "unused int", 0) == [doubles]
    assert evaluate(array_literal(strings, "string"), "unused int", 0) == [strings]


@pytest.mark.parametrize(
    ("forecast_and_truth", "cost", "response_rate", "extra_days", "profit"),
    [
        pytest.param((10, 1.0, 10, 1.0), 0.3, 1, 30, 29.7, id="exact"),
        pytest.param((64, 5.0, 10, 1.0), 0, 0, 0, 0, id="forecast to stay"),
        pytest.param((10, 1.0, 64, 1.0), 0.3, 1, 0, -0.3, id="did stay"),
        pytest.param(
            (10, 0.55, 25, 1.0), 0.165, 0.5, 18.195920, 8.932960, id="partial response"
        ),
        pytest.param((10, 0.05, 10, 1.0), 0.015, 0, 30, -0.015, id="offer too small"),
        pytest.param((10, 2.0, 10, 1.0), 0.6, 1, 30, 29.4, id="offer too large"),
        pytest.param((10, 1.0, 10, 0.0), 0.3, 0, 30, -0.3, id="non-payer"),
        pytest.param((64, None, 10, 1.0), None, None, None, None, id="incomplete"),
    ],
)
def test_offer_profit_terms(
    evaluate, forecast_and_truth, cost, response_rate, extra_days, profit
):
    terms = offer_profit_terms(*map(col, ("tp", "ap", "ta", "aa")))
    terms_array = array(
        terms["cost"], terms["response_rate"], terms["extra_days"], terms["profit"]
    )
    (actual,) = evaluate(
        terms_array, "tp int, ap double, ta int, aa double", forecast_and_truth
    )
    assert actual == pytest.approx([cost, response_rate, extra_days, profit])
