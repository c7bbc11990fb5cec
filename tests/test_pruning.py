"""Tests for constant and highly correlated feature detection, checked against NumPy's correlation matrix."""

import numpy as np
import pytest

from staycast.learning.settings import SPEND, Boosting, Recipe
from staycast.learning.training import TrainingRun
from staycast.operators.matrix import FeatureMatrix
from staycast.operators.redundancy import redundancy_report
from staycast.sources.tables import create_small_df
from tests.helpers import collect_by_key


def make_feature_matrix(spark, columns, splits=("train",)):
    values = np.column_stack(list(columns.values()))
    rows = [
        (splits[i % len(splits)], i, 4, row.tolist()) for i, row in enumerate(values)
    ]
    df = create_small_df(
        spark, rows, "split string, acc_id bigint, week int, features array<double>"
    )
    return FeatureMatrix(df.repartition(3), tuple(columns))


def make_synthetic_columns(size=300):
    base, noise, independent = np.random.default_rng(0).normal(size=(3, size))
    return {
        "twin": 1e7 - 3 * base,
        "Base": base,
        "near": base + 0.12 * noise,
        "near to near": base + 0.24 * noise,
        "other, é": independent * 1e12,
        "rare": np.arange(size) == 6,
        "zero": np.zeros(size),
        "rounding": 5 + 1e-10 * np.sign(noise),
    }


def assert_redundancy(report_df, names, values, threshold=0.99):
    actual = collect_by_key(report_df, "feature")
    non_constant = sorted(
        name
        for name, value_range in zip(names, np.ptp(values, axis=0))
        if value_range > 1e-9
    )
    assert sorted(actual) == sorted(names) and actual[non_constant[0]][1:] == (
        "kept",
        None,
        None,
    )
    assert all(
        actual[name][1:] == ("constant", None, None)
        for name in set(names) - set(non_constant)
    )
    abs_corr = np.abs(
        np.corrcoef(
            values[:, [names.index(name) for name in non_constant]], rowvar=False
        )
    )
    for i, name in enumerate(non_constant[1:], start=1):
        preceding_corr = abs_corr[i, :i]
        row = actual[name]
        assert [
            row.max_abs_corr,
            preceding_corr[non_constant.index(row.nearest_feature)],
        ] == pytest.approx([preceding_corr.max()] * 2)
        assert row.status == (
            "redundant" if preceding_corr.max() >= threshold else "kept"
        )


@pytest.mark.parametrize("band_cells", [1_000, 12], ids=["one band", "three bands"])
def test_compares_each_feature_with_all_preceding_features_including_redundant(
    spark, band_cells
):
    columns = make_synthetic_columns()
    report_df = redundancy_report(
        make_feature_matrix(spark, columns), band_cells=band_cells
    )
    assert_redundancy(report_df, list(columns), np.column_stack(list(columns.values())))


def test_feature_selection_excludes_constants_from_fit_but_ranks_them(
    spark, tmp_path, caplog
):
    signal = np.random.default_rng(0).random(300)
    matrix = make_feature_matrix(
        spark, {**{f"flat{i}": np.full(300, i) for i in range(30)}, "signal": signal}
    )
    labels_df = matrix.rows.select(
        "acc_id", "week", (10 * matrix.value("signal")).alias("total_amount_spent")
    )
    # If the constants were included, a tree sampling one of 31 features would rarely pick the signal.
    stumps = Boosting(
        "boost", max_rounds=10, patience=9, max_depth=1, feature_share=0.01
    )
    run = TrainingRun(
        Recipe(SPEND, stumps, stumps, must_select=False),
        matrix,
        labels_df,
        str(tmp_path),
        "planted",
    )
    assert len(run.importances) == 31 and [
        pair for pair in run.importances if pair[0]
    ] == [(10, "signal")]
    assert run.selected == ("signal",) and "over 25 splits" in caplog.text
