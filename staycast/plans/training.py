"""Churn and spend training jobs: build labels, select features, train five fold models and predict.

Jobs that start from raw logs build the feature table in the output directory if it is missing, then read it
back from storage. A rerun with the same output directory reuses all completed stages. Jobs train with the
full settings in ``staycast.learning.settings`` unless given a smaller ``budget``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycast.learning import settings
from staycast.learning.settings import Budget, Recipe
from staycast.learning.training import TrainingRun
from staycast.operators.labels import ROW_KEY, label_spend, label_survival
from staycast.operators.ranking import SEED
from staycast.operators.sampling import NUM_FOLDS
from staycast.plans.features import ensure_features
from staycast.session import new_scratch_dir
from staycast.sources import files
from staycast.sources.feature_files import read_features
from staycast.sources.outputs import resolve_path
from staycast.sources.schemas import TRAIN
from staycast.sources.tables import (
    input_fingerprint,
    read_labels,
    read_log,
    create_small_df,
)


def training_from_files(
    spark: SparkSession,
    features_dir: str,
    input_dir: str,
    output_dir: str,
    recipe: Recipe,
    labels_dir: str | None = None,
) -> TrainingRun:
    """Create a training run from saved features, reading payments and (by default) labels from ``input_dir``."""
    features_dir = resolve_path(spark, features_dir)
    labels_dir = labels_dir or input_dir
    features = read_features(spark, features_dir)
    labels_df = read_labels(spark, labels_dir)
    weeks_df = features.rows.where(col("split") == TRAIN).select(ROW_KEY)
    input_signatures = [
        files.get_path_signature(spark, features_dir),
        input_fingerprint(spark, labels_dir, ["account_labels"]),
    ]
    if recipe.task == settings.SURVIVAL:
        labelled_df = label_survival(weeks_df, labels_df)
    else:
        labelled_df = label_spend(
            weeks_df, labels_df, read_log(spark, input_dir, "payment")
        )
        input_signatures.append(input_fingerprint(spark, input_dir, ["payment_log"]))
    return TrainingRun(
        recipe, features, labelled_df, output_dir, files.fingerprint(*input_signatures)
    )


def trainings_from_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    recipes: Sequence[Recipe],
) -> list[TrainingRun]:
    """Create one training run per recipe on a shared feature table. Logs and labels are validated up front."""
    read_labels(spark, input_dir)
    output_dir = output_dir or new_scratch_dir(spark)
    features = ensure_features(spark, input_dir, output_dir)
    return [
        training_from_files(spark, features.path, input_dir, output_dir, recipe)
        for recipe in recipes
    ]


def train_on_features(
    spark: SparkSession,
    features_dir: str,
    input_dir: str,
    output_dir: str,
    task: str,
    algorithm: str = "boost",
    seed: int = SEED,
    folds: int = NUM_FOLDS,
    whole_accounts: bool = False,
    min_splits: int | None = None,
    learning_rate: float | None = None,
    feature_share: float | None = None,
    max_depth: int | None = None,
    max_rounds: int | None = None,
    patience: int | None = None,
    block_step: float | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Train on a saved feature table in either layout, and return the out-of-fold and test predictions.

    ``task`` is 'survival' or 'spend'. ``algorithm`` is 'boost', 'subsampled' or 'forest' (survival only).
    ``input_dir`` only needs to contain the labels and, for spend, the payments. The options from ``learning_rate``
    to ``block_step`` override the fold models' hyperparameters, which are then capped by ``budget``.
    """
    recipe = replace(
        settings.get_recipe(task, algorithm, seed),
        folds=folds,
        whole_accounts=whole_accounts,
    )
    recipe = recipe.adjusted(
        learning_rate=learning_rate, feature_share=feature_share, max_depth=max_depth
    )
    recipe = recipe.adjusted(
        max_rounds=max_rounds, patience=patience, block_step=block_step
    ).within(budget)
    recipe = recipe if min_splits is None else replace(recipe, min_splits=min_splits)
    return training_from_files(
        spark, features_dir, input_dir, output_dir, recipe
    ).predictions


def survival_train_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Predict days until churn with boosting: out-of-fold for training accounts, per fold for test accounts."""
    return _run_recipe(
        spark, input_dir, output_dir, settings.SURVIVAL_BOOST.within(budget)
    ).predictions.drop("fold")


def spend_train_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Predict total spend with boosting: out-of-fold for training accounts, per fold for test accounts."""
    return _run_recipe(
        spark, input_dir, output_dir, settings.SPEND_BOOST.within(budget)
    ).predictions.drop("fold")


def survival_forest_oof(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Return out-of-fold predictions of days until churn from the random forest variant."""
    return _run_recipe(
        spark, input_dir, output_dir, settings.SURVIVAL_FOREST.within(budget)
    ).out_of_fold


def survival_subsampled_boost_oof(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Return out-of-fold predictions of days until churn from the faster, row-subsampled boosting variant."""
    return _run_recipe(
        spark, input_dir, output_dir, settings.SURVIVAL_SUBSAMPLED.within(budget)
    ).out_of_fold


def spend_subsampled_boost_oof(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Return out-of-fold predictions of total spend from the faster, row-subsampled boosting variant."""
    return _run_recipe(
        spark, input_dir, output_dir, settings.SPEND_SUBSAMPLED.within(budget)
    ).out_of_fold


def survival_feature_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Rank all features by split count in the first fold's churn model and flag the selected ones."""
    return _feature_ranking(
        _run_recipe(
            spark, input_dir, output_dir, settings.SURVIVAL_BOOST.within(budget)
        )
    )


def spend_feature_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Rank all features by split count in the first fold's spend model and flag the selected ones."""
    return _feature_ranking(
        _run_recipe(spark, input_dir, output_dir, settings.SPEND_BOOST.within(budget))
    )


def survival_early_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Return each churn fold's log losses per boosting round. The model from the best round is saved."""
    return _loss_curves(
        _run_recipe(
            spark, input_dir, output_dir, settings.SURVIVAL_BOOST.within(budget)
        )
    )


def spend_early_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Budget | None = None,
) -> DataFrame:
    """Return each spend fold's errors per boosting round. The model from the best round is saved."""
    return _loss_curves(
        _run_recipe(spark, input_dir, output_dir, settings.SPEND_BOOST.within(budget))
    )


def _run_recipe(
    spark: SparkSession, input_dir: str, output_dir: str | None, recipe: Recipe
) -> TrainingRun:
    return trainings_from_logs(spark, input_dir, output_dir, [recipe])[0]


def _feature_ranking(run: TrainingRun) -> DataFrame:
    min_splits = run.recipe.min_splits
    records = [
        (name, n_splits, min_splits, n_splits > min_splits, rank)
        for rank, (n_splits, name) in enumerate(run.importances, start=1)
    ]
    schema = "feature string, split_count bigint, min_splits int, selected boolean, sort_no int"
    return create_small_df(run.spark, records, schema)


def _loss_curves(run: TrainingRun) -> DataFrame:
    learner = run.recipe.learner
    early_stopping_cols = {
        "max_rounds": lit(learner.max_rounds),
        "patience": lit(learner.patience),
    }
    return run.loss_curves.withColumns(early_stopping_cols)
