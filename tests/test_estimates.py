"""Test approximate aggregations against exact results."""

import numpy as np
import pytest

from staycast.plans import estimates, labels_sql, panel_sql
from staycast.plans.common_sql import WEEK
from tests.helpers import collect_by_key, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write logs with high enough cardinality that the sketches are no longer exact."""
    trades = [
        {
            "source_acc_id": n % 3,
            "target_acc_id": n,
            "source_char_id": n % 3_000,
            "day": 1,
        }
        for n in range(60_000)
    ]
    activity = [
        {"acc_id": n // 2, "char_id": n, "day": n % 28 + 1, "playtime": n**0.5 % 7}
        for n in range(60_000)
    ]
    labels = [{"acc_id": n, "survival_time": 64 if n % 2 else 3} for n in range(30_000)]
    input_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        input_dir, trade_log=trades, activity_log=activity, account_labels=labels
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(result_df, expected, keys):
    """Assert that the first count after the key columns matches exactly and the rest are within 5%."""
    actual = collect_by_key(result_df, *keys)
    assert len(actual) == expected.num_rows
    for row in expected.to_pylist():
        values = list(row.values())
        n_rows, *approx_counts = actual[tuple(values[: len(keys)])][len(keys) :]
        assert n_rows == values[len(keys)]
        assert approx_counts == pytest.approx(values[len(keys) + 1 :], rel=0.05)


def test_approx_trade_distincts_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT split, source_acc_id, {WEEK}, count(*), count(DISTINCT target_acc_id),
            count(DISTINCT source_char_id), count(DISTINCT target_char_id)
        FROM trade_log WHERE source_acc_id IS NOT NULL GROUP BY ALL"""
    result_df = estimates.approx_trade_distincts(spark, folder)
    assert_counts_close(
        result_df, run_sql(exact_sql, folder), ["split", "acc_id", "week"]
    )


def test_approx_active_accounts_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT split, period, count(*), count(DISTINCT acc_id), count(DISTINCT char_id)
        FROM (SELECT *, unnest(['all', 'week' || {WEEK}]) AS period FROM activity_log WHERE day BETWEEN 1 AND 28)
        GROUP BY ALL"""
    assert_counts_close(
        estimates.approx_active_accounts(spark, folder),
        run_sql(exact_sql, folder),
        ["split", "period"],
    )


def test_approx_class_quartiles_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT feature, bucket, list(feature_value) AS feature_values
        FROM ({panel_sql.ACTIVITY_MEASURE_CELLS}) JOIN ({labels_sql.SURVIVAL_LABELS}) USING (acc_id, week)
        WHERE split = 'train' GROUP BY ALL"""
    groups = run_sql(exact_sql, folder).to_pylist()
    actual = collect_by_key(
        estimates.approx_class_quartiles(spark, folder), "feature", "bucket"
    )
    assert len(actual) == len(groups)
    for group in groups:
        row = actual[group["feature"], group["bucket"]]
        values = np.array(group["feature_values"])
        assert (row.n_rows, row.min_value, row.max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * len(
                values
            ) + 1
            assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * len(
                values
            ) - 1
