"""Tests for the per-fold models, using synthetic data with a known signal."""

import math
import re
import threading
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from staycast.learning import boosting, settings
from staycast.learning.blocks import BlockStore
from staycast.learning.boosting import find_early_stopping_rounds
from staycast.learning.models import (
    MAX_FITS_SETTING,
    BoostedModel,
    Fold,
    Sample,
    fit_model,
    predict,
)
from staycast.learning.objectives import CumulativeLogit
from staycast.learning.settings import SPEND, SURVIVAL, Boosting, Forest
from staycast.learning.training import MAX_TASK_CELLS, tasks_per_fit
from staycast.learning.trees import RegressionForest, leaf_values, split_counts
from staycast.operators.matrix import FeatureMatrix
from staycast.session import run_concurrently, session_settings
from staycast.sources.tables import create_small_df
from tests.helpers import stopping_at

FEATURE_NAMES = ("noise", "signal", "constant")
FAST_BOOSTING = Boosting(
    "boost",
    max_rounds=6,
    patience=5,
    learning_rate=0.3,
    max_depth=3,
    feature_share=1.0,
    min_leaf_rows=5,
)


def sample(spark, seed, target_fn, size=400, extra=()):
    """Generate a sample whose target is derived from the 'signal' feature, which is uniform on [0, 1)."""
    rng = np.random.default_rng(seed)
    records = [
        (i, [rng.random(), x, 1.0], target_fn(x, rng))
        for i, x in enumerate(rng.random(size).tolist())
    ]
    records += extra
    is_classification = isinstance(records[0][2], int)
    df = create_small_df(
        spark,
        records,
        f"id int, features array<double>, target {'int' if is_classification else 'double'}",
    )
    return Sample(
        df.coalesce(2),
        len(records),
        Counter(record[2] for record in records) if is_classification else {},
    )


def as_vectors(df):
    return df.withColumn("features", array_to_vector(df.features))


def planted_class(x, rng):
    return (1, 14, 35, 63, 64)[int(5 * x)]


def planted_spend(x, rng):
    return 10 * x + rng.normal()


def noisy_class(x, rng):
    return planted_class((x + rng.random()) / 2, rng)


@pytest.fixture
def fitted(monkeypatch):
    """Record the number of trees in each MLlib fit made during boosting."""
    original_fit = RegressionForest.fitted
    tree_counts = []
    monkeypatch.setattr(
        RegressionForest,
        "fitted",
        lambda self, df: tree_counts.append(self.getNumTrees())
        or original_fit(self, df),
    )
    return tree_counts


@given(st.lists(st.integers(0, 5), min_size=1, max_size=25), st.integers(1, 6))
def test_early_stopping_triggers_after_patience_rounds_without_improvement(
    losses, patience
):
    def get_best_round(rounds):
        return losses.index(min(losses[:rounds])) + 1

    stop_rounds = [
        rounds
        for rounds in range(1, len(losses) + 1)
        if rounds - get_best_round(rounds) == patience
    ]
    last_round = min(stop_rounds, default=len(losses))
    assert find_early_stopping_rounds(losses, patience) == (
        get_best_round(last_round),
        last_round,
    )


@pytest.mark.parametrize("size", [60, 600])
def test_min_leaf_rows_is_enforced_at_any_sample_size(spark, size):
    train = sample(spark, 0, planted_class, size)
    model = fit_model(
        SURVIVAL,
        Fold(FEATURE_NAMES, train, train),
        replace(FAST_BOOSTING, min_leaf_rows=20, max_rounds=2, patience=1),
        1,
    )
    leaf_assignments = model.trees.transform(
        as_vectors(train.rows), {model.trees.leafCol: "leaves"}
    ).collect()
    leaf_sizes = Counter(
        leaf for row in leaf_assignments for leaf in enumerate(row.leaves)
    )
    assert len(leaf_sizes) > model.trees.getNumTrees and min(leaf_sizes.values()) >= 20


def test_quick_budget_has_enough_bins_to_separate_top_spenders(spark):
    train = sample(spark, 0, lambda x, rng: 10.0 * (x > 0.97), size=2_000)
    model = fit_model(
        SPEND,
        Fold(FEATURE_NAMES, train, train),
        FAST_BOOSTING.within(settings.QUICK),
        seed=1,
    )
    assert min(model.losses.valid) < 0.8


def test_overfitting_classifier_stops_early_without_refitting_rounds(spark, fitted):
    fold = Fold(
        FEATURE_NAMES,
        sample(spark, 0, noisy_class, size=150),
        sample(spark, 1, noisy_class),
    )
    model = fit_model(
        SURVIVAL,
        fold,
        replace(FAST_BOOSTING, max_rounds=5_000, patience=2, max_depth=4),
        seed=1,
    )
    assert len(model.losses.valid) == model.losses.best_round + 2 == sum(fitted)
    assert model.trees.getNumTrees == model.losses.best_round


def test_interrupted_fit_resumes_to_identical_model(
    spark, tmp_path, monkeypatch, fitted
):
    monkeypatch.setattr(boosting, "BLOCKS_PER_CHECKPOINT", 2)
    fold = Fold(
        FEATURE_NAMES, sample(spark, 0, noisy_class), sample(spark, 1, noisy_class)
    )
    learner = replace(
        FAST_BOOSTING, max_rounds=10, learning_rate=0.05, block_step=0.2, row_share=0.8
    )
    baseline = fit_model(SURVIVAL, fold, learner, seed=1)
    store = BlockStore(spark, str(tmp_path), "run")
    with stopping_at(monkeypatch, "block00002"):
        fit_model(SURVIVAL, fold, learner, 1, store)

    fitted.clear()
    for _ in range(2):
        resumed = fit_model(SURVIVAL, fold, learner, 1, store)
        assert fitted == [2] and (resumed.intercepts, resumed.losses) == (
            baseline.intercepts,
            baseline.losses,
        )
        assert (
            resumed.trees.toDebugString.splitlines()[1:]
            == baseline.trees.toDebugString.splitlines()[1:]
        )
    assert replace(store, tag="other").finished() == []


def test_block_boosting_needs_fewer_fits_without_increasing_loss(spark, fitted):
    fold = Fold(
        FEATURE_NAMES, sample(spark, 0, planted_spend), sample(spark, 1, planted_spend)
    )
    learner = replace(FAST_BOOSTING, max_rounds=15, learning_rate=0.1, row_share=0.9)
    block_model, per_round_model = (
        fit_model(SPEND, fold, replace(learner, block_step=step), seed=1)
        for step in (0.5, 0)
    )
    assert fitted == [5] * 3 + [1] * 15 and min(block_model.losses.valid) <= min(
        per_round_model.losses.valid
    )


def test_concurrent_fits_respect_configured_limit(spark, monkeypatch):
    original_fit = BoostedModel.fit
    active_threads = set()
    concurrency_levels = []

    def fit_spy(*args):
        active_threads.add(threading.get_ident())
        model = original_fit(*args)
        concurrency_levels.append(len(active_threads))
        active_threads.remove(threading.get_ident())
        return model

    def run_with_limit(limit):
        concurrency_levels.clear()
        with session_settings(spark, {MAX_FITS_SETTING: str(limit)}):
            models = run_concurrently(
                spark, lambda seed: fit_model(SPEND, fold, learner, seed), range(4)
            )
        return (
            max(concurrency_levels),
            predict(models, FeatureMatrix(fold.valid.rows, FEATURE_NAMES)).collect(),
        )

    monkeypatch.setattr(BoostedModel, "fit", fit_spy)
    fold = Fold(
        FEATURE_NAMES, sample(spark, 0, planted_spend), sample(spark, 1, planted_spend)
    )
    learner = replace(FAST_BOOSTING, learning_rate=0.05, row_share=0.5)
    (throttled_peak, throttled_preds), (unthrottled_peak, unthrottled_preds) = (
        run_with_limit(2),
        run_with_limit(4),
    )
    assert (throttled_peak, unthrottled_peak) == (
        2,
        4,
    ) and throttled_preds == unthrottled_preds


def test_cut_points_from_aggregates_converge_to_maximum_likelihood(spark):
    rng = np.random.default_rng(0)
    objective = CumulativeLogit((1, 2, 3, 4, 5))
    true_cuts = np.array([-2.0, 0.0, 0.5, 3.0])
    margins = rng.normal(0, 2, 5_000)
    classes = np.searchsorted(true_cuts, margins + rng.logistic(size=len(margins)))
    records = list(zip([0] * len(margins), margins.tolist(), (classes + 1).tolist()))
    df = create_small_df(spark, records, "round int, margin double, target int")
    cuts = objective.first_intercepts(df)
    for _ in range(5):
        (cuts,) = objective.refit(df.withColumn("intercepts", lit(cuts)), cuts, 1)

    def log_loss(cuts):
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = (
            1 / (1 + np.exp(margins - edges[classes + offset])) for offset in (1, 0)
        )
        return -np.log(upper - lower).mean()

    assert cuts == pytest.approx(true_cuts, abs=0.15)
    assert all(
        log_loss(cuts + delta) > log_loss(cuts)
        for delta in 1e-4 * np.vstack([np.eye(4), -np.eye(4)])
    )


def test_tasks_per_fit_divides_cores_and_caps_task_size():
    assert [
        tasks_per_fit(6_000_000, cores=16, fits=num_fits) for num_fits in (1, 5, 50)
    ] == [16, 4, 1]
    assert tasks_per_fit(0, cores=16, fits=1) == 1
    assert tasks_per_fit(1_000 * MAX_TASK_CELLS, cores=16, fits=50) == 1_000


def test_boosted_classifier_log_loss_matches_predicted_probabilities(spark):
    unseen_class_rows = [(-1, [0.5, 0.5, 1.0], 7)]
    fold = Fold(
        FEATURE_NAMES,
        sample(spark, 0, planted_class),
        sample(spark, 1, planted_class, extra=unseen_class_rows),
    )
    model = fit_model(
        SURVIVAL, fold, replace(FAST_BOOSTING, learning_rate=0.125), seed=1
    )
    assert model.classes == (1, 14, 35, 63, 64)

    for dataset, reported_losses in (
        (fold.train, model.losses.train),
        (fold.valid, model.losses.valid),
    ):
        predictions = model.with_prediction(as_vectors(dataset.rows)).collect()
        assert [sum(row.probabilities) for row in predictions] == pytest.approx(
            [1] * dataset.size
        )
        true_class_probs = [
            dict(zip(model.classes, row.probabilities)).get(row.target, 1e-15)
            for row in predictions
        ]
        assert [
            row.row_loss for row in model.assess(dataset.rows).collect()
        ] == pytest.approx(-np.log(true_class_probs))
        assert reported_losses[model.losses.best_round - 1] == pytest.approx(
            -np.log(true_class_probs).mean()
        )


@pytest.mark.parametrize(
    "learner",
    [FAST_BOOSTING, Forest(trees=10, max_depth=5)],
    ids=["boosting", "forest"],
)
def test_classifiers_predict_true_classes_without_shuffle(spark, learner, capsys):
    fold = Fold(
        FEATURE_NAMES, sample(spark, 0, planted_class), sample(spark, 1, planted_class)
    )
    model = fit_model(SURVIVAL, fold, learner, seed=1)
    predictions = predict(
        [model], FeatureMatrix(fold.valid.rows, FEATURE_NAMES)
    ).toPandas()
    assert (predictions.pred_0 == predictions.target).mean() > 0.85
    predict([model], FeatureMatrix(fold.valid.rows, FEATURE_NAMES)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_boosting_stops_early_and_keeps_best_round(spark, tmp_path):
    fold = Fold(
        FEATURE_NAMES,
        sample(spark, 0, planted_spend, size=150),
        sample(spark, 1, planted_spend),
    )
    model = fit_model(
        SPEND,
        fold,
        replace(FAST_BOOSTING, max_rounds=50_000, patience=1, max_depth=1),
        seed=1,
    )
    losses = model.losses
    assert 4 < losses.best_round == len(losses.valid) - 1 == model.trees.getNumTrees
    assert losses.train[-1] < losses.train[0]

    predictions = predict(
        [model], FeatureMatrix(fold.valid.rows, FEATURE_NAMES)
    ).toPandas()
    rmse = math.sqrt(((predictions.pred_0 - predictions.target) ** 2).mean())
    assert (
        rmse == pytest.approx(min(losses.valid))
        and rmse < 0.5 * predictions.target.std()
    )

    model.trees.save(model_path := str(tmp_path / "trees"))
    counts = split_counts(spark, model_path)
    debug_string = model.trees.toDebugString
    assert counts == Counter(map(int, re.findall(r"If \(feature (\d+) ", debug_string)))
    expected_leaves = [
        list(map(float, re.findall(r"Predict: (\S+)", tree)))
        for tree in debug_string.split("  Tree ")[1:]
    ]
    assert leaf_values(spark, model_path) == expected_leaves
    assert (
        counts.most_common(1)[0][0] == FEATURE_NAMES.index("signal")
        and FEATURE_NAMES.index("constant") not in counts
    )
    assert 2 * counts.total() + model.trees.getNumTrees == model.trees.totalNumNodes


def test_fit_rejects_too_few_classes_or_rows(spark):
    single_class = sample(spark, 0, lambda x, rng: 64, size=5)
    with pytest.raises(ValueError, match="at least two classes"):
        fit_model(
            SURVIVAL,
            Fold(FEATURE_NAMES, single_class, single_class),
            FAST_BOOSTING,
            seed=1,
        )
    with pytest.raises(ValueError, match="Too few labelled rows"):
        fit_model(
            SURVIVAL,
            Fold(FEATURE_NAMES, single_class, replace(single_class, size=0)),
            FAST_BOOSTING,
            seed=1,
        )


def test_budget_only_reduces_recipe_training_cost():
    full = settings.SPEND_BOOST.within(None)
    quick = settings.SPEND_BOOST.within(settings.QUICK)
    assert (full.learner.max_rounds, full.learner.patience, full.learner.max_depth) == (
        50_000,
        1_000,
        8,
    )
    assert (full.min_splits, quick.min_splits) == (25, 0)
    assert (
        replace(
            quick.learner, max_rounds=50_000, patience=1_000, max_depth=8, max_bins=255
        )
        == full.learner
    )
    assert all(
        replace(recipe.within(settings.FULL), must_select=True) == recipe
        for recipe in settings.RECIPES
    )
    with pytest.raises(ValueError, match="no forest model for spend"):
        settings.get_recipe("spend", "forest")
