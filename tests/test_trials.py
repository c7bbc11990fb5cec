"""Tests for the single-task trials, which use the tree parameters and feature selection rule of the full settings."""

import pytest

from staycast.learning.boosting import find_early_stopping_rounds
from staycast.learning.settings import get_recipe
from staycast.learning.store import ModelStore
from staycast.plans import trials
from staycast.plans.features import ensure_features
from staycast.session import run_concurrently
from tests.helpers import spearman

EARLY_STOPPING = {
    "survival": trials.survival_early_stopping,
    "spend": trials.spend_early_stopping,
}


@pytest.fixture(scope="module")
def output(spark, sample_dir, tmp_path_factory):
    """Train both tasks concurrently and return their shared output directory."""
    output_dir = str(tmp_path_factory.mktemp("trials"))
    ensure_features(spark, sample_dir, output_dir)
    run_concurrently(
        spark, lambda job: job(spark, sample_dir, output_dir), EARLY_STOPPING.values()
    )
    return output_dir


@pytest.mark.parametrize("task", EARLY_STOPPING)
def test_every_fold_stops_early_with_multi_round_patience(
    spark, sample_dir, output, task
):
    curves_pdf = (
        EARLY_STOPPING[task](spark, sample_dir, output).orderBy("round_no").toPandas()
    )
    (patience,), (max_rounds,) = set(curves_pdf.patience), set(curves_pdf.max_rounds)
    assert patience > 1 and set(curves_pdf.fold) == set(range(5))
    for _, curve in curves_pdf.groupby("fold"):
        (best_round,) = curve[curve.is_best].round_no
        assert find_early_stopping_rounds(curve.valid_loss.tolist(), patience) == (
            best_round,
            len(curve),
        )
        assert len(curve) == best_round + patience < max_rounds


def test_excludes_features_with_25_or_fewer_splits(spark, sample_dir, output):
    selection_pdf = (
        trials.survival_feature_selection(spark, sample_dir, output)
        .orderBy("sort_no")
        .toPandas()
    )
    assert (
        set(selection_pdf.min_splits) == {25}
        and selection_pdf.split_count.between(1, 25).any()
    )
    expected_features = tuple(selection_pdf[selection_pdf.split_count > 25].feature)
    assert expected_features == tuple(
        selection_pdf[selection_pdf.selected].feature
    ) and any("playtime" in name for name in expected_features)
    models = ModelStore(spark, f"{output}/models", get_recipe("survival")).load()
    assert {model.features for model in models} == {expected_features}


def test_forest_has_1000_trees_with_max_depth_8(spark, sample_dir, output):
    oof_pdf = trials.survival_forest_oof(spark, sample_dir, output).toPandas()
    assert spearman(oof_pdf, "survival_time", "infer_survival_time") > 0.5
    store = ModelStore(spark, f"{output}/models", get_recipe("survival", "forest"))
    assert {
        (model.trees.getNumTrees, model.trees.getMaxDepth()) for model in store.load()
    } == {(1_000, 8)}
