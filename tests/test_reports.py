"""Tests for charts and reports, using small inputs with hand-computed expected values."""

import math

import numpy as np
import pytest
from staycast.plans import cohorts, ensembles, features_sql, quality, scoring
from tests.helpers import collect_by_key, write_tables

TRAINING_CELLS_SQL = f"SELECT * EXCLUDE (split) FROM ({features_sql.FEATURE_CELLS}) WHERE split = 'train'"


def make_label_rows(*outcomes):
    return [
        {"acc_id": acc_id, "survival_time": days, "amount_spent": spend}
        for acc_id, (days, spend) in enumerate(outcomes)
    ]


def test_retention_curve_drops_on_churn_days(spark, tmp_path):
    activity = [{"acc_id": acc_id, "day": 1} for acc_id in range(4)]
    label_rows = make_label_rows((2, 3.0), (2, 0.0), (10, 0.0), (64, 1.0))
    input_dir = write_tables(tmp_path, activity_log=activity, account_labels=label_rows)
    curve = collect_by_key(cohorts.retention_curve(spark, input_dir), "day")
    expected = {
        1: (0, 4, 1, 1),
        2: (2, 2, 0.5, 0.25),
        10: (1, 1, 0.25, 0.25),
        63: (0, 1, 0.25, 0.25),
    }
    assert (
        len(curve) == 63
        and {day: tuple(curve[day][2:]) for day in expected} == expected
    )


def test_confusion_matrix_counts_fold_predictions_per_true_class(spark, tmp_path):
    predictions = [(0, 0, 1), (0, 1, 1), (0, 2, 10), (1, 0, 10)]
    scores = [
        {
            "acc_id": acc_id,
            "fold": fold,
            "class_probs": np.eye(11)[class_index].tolist(),
        }
        for acc_id, fold, class_index in predictions
    ]
    input_dir = write_tables(
        tmp_path,
        legacy_class_scores=scores,
        account_labels=make_label_rows((13, 0.0), (64, 0.0)),
    )
    actual = sorted(
        map(tuple, ensembles.survival_confusion(spark, input_dir).collect())
    )
    assert actual == [(7, 7, 2, 2 / 3), (7, 64, 1, 1 / 3), (64, 64, 1, 1)]


def test_offer_sweep_picks_200_percent_when_forecast_is_half_of_actual(spark, tmp_path):
    forecasts = [
        {"acc_id": 0, "submission": "half", "survival_time": 10.0, "amount_spent": 0.5}
    ]
    input_dir = write_tables(
        tmp_path,
        submitted_forecasts=forecasts,
        account_labels=make_label_rows((10, 1.0)),
    )
    sweep = (
        scoring.offer_scale_sweep(spark, input_dir, [10, 110, 200, 400])
        .orderBy("offer_percent")
        .toPandas()
    )
    assert sweep.total_profit.tolist() == pytest.approx(
        [-0.015, 15 - 0.165, 30 - 0.3, 30 - 0.6]
    )
    assert sweep.is_best.tolist() == [False, False, True, False]


def test_join_loss_counts_rows_from_inactive_weeks_and_unknown_accounts(
    spark, tmp_path
):
    payments = [
        {"acc_id": acc_id, "day": day}
        for acc_id, day in [(1, 2), (1, 9), (1, 10), (2, 2), (1, 30)]
    ]
    input_dir = write_tables(
        tmp_path, activity_log=[{"acc_id": 1, "day": 1}], payment_log=payments
    )
    assert list(map(tuple, quality.panel_join_loss(spark, input_dir).collect())) == [
        ("payment", "train", 4, 3, 3, 2, 1)
    ]
