"""Test per-feature PCA against a NumPy reference computed on the full matrix."""

import numpy as np
import pytest

from staycast.operators import components as operator
from staycast.operators.components import (
    AccountHistories,
    fit_components,
    leading_eigenvector,
)
from staycast.operators.matrix import FeatureMatrix
from staycast.plans.components import weekly_pca_loadings
from staycast.sources.feature_files import read_components, write_components
from staycast.sources.tables import create_small_df
from tests.helpers import collect_by_key


def make_histories(spark, values):
    """Build histories from an (accounts, weeks, features) array, omitting all-zero weeks except week 1."""
    rows = [
        ("train", account, week + 1, features.tolist())
        for account, weeks in enumerate(np.asarray(values, dtype=float))
        for week, features in enumerate(weeks)
        if week == 0 or features.any()
    ]
    df = create_small_df(
        spark, rows, "split string, acc_id bigint, week int, features array<double>"
    )
    return AccountHistories.of(
        FeatureMatrix(df, tuple(f"f{n}" for n in range(len(rows[0][-1])))).sparse()
    )


def test_fit_matches_hand_computed_values(spark):
    histories = make_histories(spark, [[[k], [2 * k], [0], [0]] for k in (1, 2, 3)])
    components = fit_components(histories)
    assert components.loadings[0] == pytest.approx([0.5**0.5, 0.5**0.5, 0, 0])
    scores = collect_by_key(components.scores(histories), "acc_id")
    assert [scores[account].score for account in range(3)] == pytest.approx(
        [-(3**0.5), 0, 3**0.5]
    )


def test_scores_match_numpy_svd(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 1, 4)) + rng.normal(size=(300, 4, 4))
    values[:, :, 1] *= rng.random((300, 1)) < 0.1
    values[:, :, 2] += 1e7
    values[:, 2, 3] = 0.1
    histories = make_histories(spark, values)
    write_components(spark, fit_components(histories), str(tmp_path / "fit"))
    components = read_components(spark, str(tmp_path / "fit"))
    assert components.deviations[3, 2] == 0

    scores = collect_by_key(components.scores(histories), "feature", "acc_id")
    for feature in range(4):
        weekly_values = values[:, :, feature]
        non_constant = weekly_values[:, np.ptp(weekly_values, axis=0) > 0]
        standardized = (non_constant - non_constant.mean(axis=0)) / non_constant.std(
            axis=0
        )
        loading = np.linalg.svd(standardized, full_matrices=False).Vh[0]
        expected = standardized @ loading * np.sign(loading[np.abs(loading).argmax()])
        actual = [scores[f"pca_f{feature}", account].score for account in range(300)]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_moments_avoid_map_merges_and_are_independent_of_batch_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(200, 4, 3)) * (rng.random((200, 1, 3)) < [1, 1, 0.05]) + [
        0,
        1e7,
        0,
    ]
    values[:, 1, 0] = 0.1
    histories = make_histories(spark, values)
    monkeypatch.setattr(
        AccountHistories,
        "courses",
        lambda _: pytest.fail("The weeks were merged entry by entry."),
    )
    for batch_size in (20, 1 << 20):
        monkeypatch.setattr(operator, "PORTION_VALUES", batch_size, raising=False)
        components = fit_components(histories)
        assert (
            components.means == pytest.approx(values.mean(axis=0).T, rel=1e-12)
            and components.deviations[0, 1] == 0
        )
        assert components.deviations == pytest.approx(values.std(axis=0).T, rel=1e-8)


def test_accounts_without_values_count_as_zeros(spark):
    assert not fit_components(
        make_histories(spark, np.zeros((3, 4, 2)))
    ).deviations.any()
    assert fit_components(
        make_histories(spark, [[[4]] * 4, [[0]] * 4])
    ).means.tolist() == [[2.0] * 4]


@pytest.mark.parametrize(
    ("covariance", "loading"),
    [
        pytest.param(np.zeros((4, 4)), [1, 0, 0, 0], id="every week constant"),
        pytest.param(np.diag([0, 1, 1, 0]), [0, 1, 0, 0], id="two unrelated weeks"),
        pytest.param(
            np.outer([0, 1, 0, -1], [0, 1, 0, -1]),
            [0, 1, 0, -1],
            id="two opposed weeks",
        ),
        pytest.param(np.eye(4) - 0.25, [3, -1, -1, -1], id="three tied eigenvalues"),
    ],
)
def test_eigenvector_ties_break_by_largest_loading_in_earliest_week(
    covariance, loading
):
    assert leading_eigenvector(*np.linalg.eigh(covariance)) == pytest.approx(
        loading / np.linalg.norm(loading)
    )


def test_sparse_feature_with_three_equal_weeks_preserves_eigenvalue_tie(spark):
    values = np.zeros((2_000, 4, 1))
    for week, n_accounts in enumerate([22, 22, 19, 22]):
        values[100 * week : 100 * week + n_accounts, week] = 1
    loading = fit_components(make_histories(spark, values)).loadings[0]
    assert loading == pytest.approx(np.array([2, -1, 0, -1]) / 6**0.5, abs=1e-9)


def test_fit_raises_on_variance_overflow(spark):
    histories = make_histories(spark, [[[1], [1e200], [0], [0]], [[3], [0], [0], [0]]])
    with pytest.raises(OverflowError, match="f0 has values too large"):
        fit_components(histories)


def test_scoring_rejects_mismatched_features(spark):
    components = fit_components(make_histories(spark, np.ones((2, 4, 1))))
    with pytest.raises(ValueError, match="other features"):
        components.scores(make_histories(spark, np.ones((2, 4, 2))))


def test_empty_input_treats_every_week_as_constant(spark, empty_dir):
    rows = (
        weekly_pca_loadings(spark, empty_dir)
        .drop("feature")
        .distinct()
        .orderBy("week")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (1, 0, 0, 1, 0),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]
