"""Tests that training jobs avoid unnecessary joins, shuffles and disk usage for wide rows."""

from dataclasses import replace

import pytest

from staycast.learning import boosting, training
from staycast.learning.settings import SPEND, Boosting, Recipe
from staycast.learning.training import TrainingRun
from staycast.operators.matrix import FeatureMatrix
from staycast.plans import features

STUMP_BOOSTING = Boosting(
    "boost", max_rounds=2, patience=1, max_depth=1, feature_share=1.0
)


@pytest.fixture
def run(spark, tmp_path):
    """A two-fold run with 180 training accounts and 20 test accounts. Spend depends on a single feature."""
    key_exprs = "if(id < 180, 'train', 'test1') AS split", "id AS acc_id", "4 AS week"
    features_df = spark.range(0, 200, 1, 2).selectExpr(
        *key_exprs, "array(1D, id / 200) AS features"
    )
    labels_df = features_df.where("split = 'train'").selectExpr(
        "acc_id", "week", "acc_id / 20 AS total_amount_spent"
    )
    recipe = Recipe(SPEND, STUMP_BOOSTING, STUMP_BOOSTING, min_splits=0, folds=2)
    return TrainingRun(
        recipe,
        FeatureMatrix(features_df, ("flat", "signal")),
        labels_df,
        str(tmp_path),
        "planted",
    )


@pytest.fixture
def joins(monkeypatch):
    """Record the feature names used in each call to FeatureMatrix.join_weeks."""
    original_join = FeatureMatrix.join_weeks
    calls = []
    monkeypatch.setattr(
        FeatureMatrix,
        "join_weeks",
        lambda self, weeks: calls.append(self.names) or original_join(self, weeks),
    )
    return calls


def test_shuffle_file_cleanup_is_enabled_during_panel_write(
    spark, tiny_dir, tmp_path, monkeypatch
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def raise_with_config_value(*_):
        raise InterruptedError(spark.conf.get(config_key))

    monkeypatch.setattr(features, "write_histories", raise_with_config_value)
    with pytest.raises(InterruptedError, match="true"):
        features.ensure_features(spark, tiny_dir, str(tmp_path))
    assert spark.conf.get(config_key) == "false"


def test_holdout_evaluation_reuses_rows_joined_for_training(run, joins):
    evaluated_rows = sorted(run.assessed.collect())
    assert joins == [("flat", "signal"), ("signal",)] and [
        row.acc_id for row in evaluated_rows
    ] == list(range(180))
    assert sorted(
        run.held_out(["flat"]).rows.select("acc_id", "fold", "features").collect()
    ) == [(row.acc_id, row.fold, [1.0]) for row in evaluated_rows]


def test_out_of_fold_predictions_need_no_extra_join(run, joins):
    assert sorted(row.acc_id for row in run.out_of_fold.dropna().collect()) == list(
        range(180)
    )
    assert run.test_predictions.dropna().count() == 20 and joins == [
        ("flat", "signal"),
        ("signal",),
    ]


def test_compared_learners_share_joined_rows(run, joins):
    candidate_runs = [
        run.with_learner(replace(STUMP_BOOSTING, algorithm=name))
        for name in ("first", "second")
    ]
    first, second = (
        sorted(candidate.assessed.collect()) for candidate in candidate_runs
    )
    assert (
        first == second
        and len(first) == 180
        and joins == [("flat", "signal"), ("signal",)]
    )


def test_constant_feature_detection_does_not_shuffle_sample(run, monkeypatch, capsys):
    monkeypatch.setattr(
        training, "varying_features", lambda sample: sample.rows.explain() or []
    )
    assert run.importances == [(0, "flat"), (0, "signal")]
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_skips_checkpoint_after_last_block(run, monkeypatch):
    original_materialize = boosting.materialize
    calls = []
    monkeypatch.setattr(boosting, "BLOCKS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(
        boosting, "materialize", lambda df: calls.append(df) or original_materialize(df)
    )
    two_block_run = replace(
        run, recipe=replace(run.recipe, selector=replace(STUMP_BOOSTING, block_step=0))
    )
    assert two_block_run.importances == [(0, "flat"), (2, "signal")]
    sample_writes = 1
    inter_block_checkpoint_writes = 2
    assert len(calls) == sample_writes + inter_block_checkpoint_writes
