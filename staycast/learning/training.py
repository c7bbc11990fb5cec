"""Cross-validated training for one task, split into resumable stages."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from staycast.functions.calendar import LAST_WEEK
from staycast.functions.columns import union_by_name
from staycast.learning.blocks import BlockStore
from staycast.learning.models import (
    BoostedModel,
    Fold,
    FoldModel,
    Sample,
    fit_model,
    predict,
)
from staycast.learning.settings import SURVIVAL, Boosting, Forest, Recipe
from staycast.learning.store import MissingModelError, ModelStore
from staycast.learning.trees import split_counts
from staycast.operators.ensemble import prediction_columns
from staycast.operators.labels import ROW_KEY
from staycast.operators.matrix import FeatureMatrix
from staycast.operators.panel import is_forecast_row
from staycast.operators.redundancy import varying_features
from staycast.operators.sampling import (
    IS_USED,
    spend_training_sets,
    survival_training_sets,
)
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.csv_files import write_csv, write_splits
from staycast.sources.outputs import (
    WIDE_PARQUET_OPTIONS,
    Output,
    write_temporary_table,
    unsorted_writes,
)
from staycast.sources.schemas import TRAIN
from staycast.sources.tables import create_small_df

# Feature values per training task. Each tree level is a Spark stage, so overhead dominates very small tasks.
# Each task also shuffles a full histogram per node regardless of row count, so use more tasks than cores
# only when the tasks are large.
MIN_TASK_CELLS = 250_000
MAX_TASK_CELLS = 32_000_000
# Included in model fingerprints so that reruns do not reuse models saved in an older format.
FORMAT_VERSION = 3
LOG = logging.getLogger(__name__)


class NothingSelectedError(ValueError):
    """Raised when no feature has enough splits to be selected for the fold models."""


def tasks_per_fit(cells: int, cores: int, fits: int) -> int:
    """Return the task count for a sample of ``cells`` feature values when ``fits`` concurrent fits share the cores."""
    return max(
        1,
        min(math.ceil(cores / fits), cells // MIN_TASK_CELLS),
        cells // MAX_TASK_CELLS,
    )


@dataclass
class TrainingRun:
    """Runs a recipe on a feature table and its ``labelled`` training account-weeks.

    Each stage publishes its output under ``output_dir``, tagged with the settings it depends on and with
    ``source``, a fingerprint of the inputs. A stage is skipped if its output already has that tag, and
    boosting resumes from the last checkpointed block of rounds.
    """

    recipe: Recipe
    features: FeatureMatrix
    labelled: DataFrame
    output_dir: str
    source: str

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the input data."""
        return self.labelled.sparkSession

    @property
    def tag(self) -> str:
        """The fingerprint of the whole run."""
        return files.fingerprint(FORMAT_VERSION, self.source, self.recipe)

    @property
    def store(self) -> ModelStore:
        """The store for this run's fold models."""
        return ModelStore(self.spark, f"{self.output_dir}/models", self.recipe)

    @cached_property
    def sets(self) -> DataFrame:
        """Each fold's 'train' and 'valid' account-weeks with their ``target``."""
        recipe = self.recipe
        fold_args = recipe.folds, recipe.seed, recipe.whole_accounts

        def write_sets(folder: str) -> None:
            if recipe.task == SURVIVAL:
                sets_df = survival_training_sets(self.labelled, *fold_args)
            else:
                sets_df = spend_training_sets(
                    self.labelled, *fold_args, recipe.bin_cap, recipe.target_cutoff
                )
            target = col(recipe.task.target).alias("target")
            sets_df.where(IS_USED).select(
                "fold", "row_role", *ROW_KEY, target
            ).write.parquet(f"{folder}/rows")

        return self.spark.read.parquet(
            f"{self._stage('training_sets').ensure(self._sets_tag, write_sets).path}/rows"
        )

    @cached_property
    def importances(self) -> list[tuple[int, str]]:
        """Feature importances from the first fold's selector, as (split count, name) pairs in ascending order."""
        tag = files.fingerprint(FORMAT_VERSION, self._sets_tag, self.recipe.selector)

        def write_importances(folder: str) -> None:
            counts = self._selector_splits(f"{folder}/trees", tag)
            ranked = sorted((counts.get(name, 0), name) for name in self.features.names)
            importance_df = create_small_df(
                self.spark, ranked, "Value bigint, Feature string"
            )
            write_csv(importance_df.coalesce(1), f"{folder}/feature_importance")
            files.write_json(self.spark, f"{folder}/importances.json", ranked)

        version = self._stage("importances").ensure(tag, write_importances)
        return [
            (count, name)
            for count, name in files.read_json(
                self.spark, f"{version.path}/importances.json"
            )
        ]

    @property
    def selected(self) -> tuple[str, ...]:
        """The features selected for the fold models (more than ``min_splits`` splits), least important first."""
        recipe = self.recipe
        if names := tuple(
            name for count, name in self.importances if count > recipe.min_splits
        ):
            return names
        message = f"No {recipe.task.name} feature has over {recipe.min_splits} splits."
        if recipe.must_select:
            raise NothingSelectedError(
                f"{message} Train on more rows, for more rounds, or with a lower min_splits."
            )
        names = (
            tuple(name for count, name in self.importances if count)
            or self.features.names
        )
        LOG.warning("%s Training on %d features that have fewer.", message, len(names))
        return names

    def with_learner(self, learner: Boosting | Forest) -> TrainingRun:
        """Return a run for another learner, precomputing shared samples and features so both can run concurrently."""
        run = replace(self, recipe=replace(self.recipe, learner=learner))
        run.sets, run.importances, run._fold_rows = (
            self.sets,
            self.importances,
            self._fold_rows,
        )
        return run

    def train(self, reuse: bool = True) -> dict[int, FoldModel]:
        """Fit and save fold models concurrently, skipping up-to-date ones if ``reuse``. Return the new models."""
        recipe = self.recipe
        fold_ids = [
            fold_id
            for fold_id in range(recipe.folds)
            if not (reuse and self.store.holds(fold_id, self.tag))
        ]
        if not fold_ids:
            return {}
        folds = self._folds(self._fold_rows, self.selected, fold_ids, recipe.folds)

        def fit_and_save(fold_id: int) -> FoldModel:
            model = fit_model(
                recipe.task,
                folds[fold_id],
                recipe.learner,
                recipe.seed,
                self._blocks(fold_id),
            )
            self.store.save(fold_id, self.tag, model)
            return model

        return dict(zip(fold_ids, run_concurrently(self.spark, fit_and_save, fold_ids)))

    @cached_property
    def models(self) -> list[FoldModel]:
        """All fold models, trained if necessary and loaded from the store."""
        self.train()
        return self.store.load()

    @cached_property
    def predictions(self) -> DataFrame:
        """The last week's predictions, which are also written as CSV.

        Training accounts have their ``fold``, the target and the out-of-fold prediction in the ``infer_``
        column. Test accounts have one prediction per fold.
        """
        target_col = self.recipe.task.reported_as
        prediction_cols = prediction_columns(self.recipe.folds)

        def write_predictions(folder: str) -> None:
            self._predict().write.parquet(f"{folder}/rows")
            df = self.spark.read.parquet(f"{folder}/rows")
            out_of_fold_df = df.where(col("split") == TRAIN).select(
                "acc_id", target_col, f"infer_{target_col}"
            )
            write_csv(out_of_fold_df, f"{folder}/out_of_fold")
            write_splits(
                df.select("split", "acc_id", *prediction_cols), folder, "folds"
            )

        version = self._stage(f"{self.recipe.learner.algorithm}_predictions").ensure(
            self.tag, write_predictions
        )
        return self.spark.read.parquet(f"{version.path}/rows")

    @property
    def out_of_fold(self) -> DataFrame:
        """The target and out-of-fold prediction for each training account's last week."""
        target_col = self.recipe.task.reported_as
        return self.predictions.where(col("split") == TRAIN).select(
            "acc_id", "fold", target_col, f"infer_{target_col}"
        )

    @property
    def test_predictions(self) -> DataFrame:
        """Every fold model's prediction for each test account's last week."""
        prediction_cols = prediction_columns(self.recipe.folds)
        return self.predictions.where(col("split") != TRAIN).select(
            "split", "acc_id", *prediction_cols
        )

    @property
    def loss_curves(self) -> DataFrame:
        """Training and validation loss per fold and boosting round, with each fold's best round flagged."""
        self.train()
        records = [
            (fold, round_no, train_loss, valid_loss, round_no == losses.best_round)
            for fold, losses in enumerate(self.store.losses())
            for round_no, (train_loss, valid_loss) in enumerate(
                zip(losses.train, losses.valid), start=1
            )
        ]
        schema = "fold int, round_no int, train_loss double, valid_loss double, is_best boolean"
        return create_small_df(self.spark, records, schema)

    @cached_property
    def assessed(self) -> DataFrame:
        """The boosted models' out-of-fold ``prediction`` and ``row_loss`` for every training row."""
        return self._assess("losses", lambda fold_id: self.models[fold_id])

    def assessed_after(self, n_rounds: int) -> DataFrame:
        """Like ``assessed``, but evaluate each model after ``n_rounds`` instead of at its best round."""

        def load_truncated_model(fold_id: int) -> BoostedModel:
            best_model = self.models[fold_id]
            blocks = self._blocks(fold_id).finished()
            if not blocks:
                raise MissingModelError(
                    f"The stored rounds in {self._blocks(fold_id).folder} are gone."
                )
            return BoostedModel.of(
                blocks,
                best_model.features,
                best_model.classes,
                self.recipe.learner,
                n_rounds,
            )

        return self._assess(f"losses_after_{n_rounds}", load_truncated_model)

    def held_out(self, names: Sequence[str]) -> FeatureMatrix:
        """Return the validation rows of all folds with the given features, their ``target`` and their ``fold``."""
        if "_fold_rows" in vars(self) and tuple(names) == self.selected:
            return FeatureMatrix(
                self._fold_rows.where("row_role = 'valid'").drop("row_role"),
                tuple(names),
            )
        validation_df = self.sets.where("row_role = 'valid'").drop("row_role")
        return FeatureMatrix(
            self._with_features(validation_df, names, ["fold"]), tuple(names)
        )

    def _assess(self, name: str, get_model: Callable[[int], BoostedModel]) -> DataFrame:
        def write_losses(folder: str) -> None:
            df = self.held_out(self.models[0].features).rows
            fold_ids = range(self.recipe.folds)
            dfs = run_concurrently(
                self.spark,
                lambda n: get_model(n).assess(df.where(col("fold") == n)),
                fold_ids,
            )
            numeric_cols = [
                col(column).cast("double")
                for column in ("target", "prediction", "row_loss")
            ]
            union_by_name(dfs).select(*ROW_KEY, "fold", *numeric_cols).write.parquet(
                f"{folder}/rows"
            )

        version = self._stage(f"{self.recipe.learner.algorithm}_{name}").ensure(
            self.tag, write_losses
        )
        return self.spark.read.parquet(f"{version.path}/rows")

    def _selector_splits(self, folder: str, tag: str) -> dict[str, int]:
        """Fit the feature selection model, save it to ``folder`` and return its split counts by feature.

        Features that are constant in the sample are excluded, as they would displace useful ones in subsampling.
        """
        recipe, names = self.recipe, self.features.names
        df = self._with_features(
            self.sets.where("fold = 0"), names, ["fold", "row_role"]
        )
        fold = self._folds(df, names, [0])[0]
        varying_names = varying_features(
            FeatureMatrix(df.where("row_role = 'train'"), names)
        )
        if fold.train.size and not varying_names:
            return {}
        block_store = BlockStore(
            self.spark,
            f"{self.output_dir}/rounds/selector_{recipe.task.name}_{recipe.seed}",
            tag,
        )
        fit_model(
            recipe.task,
            fold.select(varying_names),
            recipe.selector,
            recipe.seed,
            block_store,
        ).trees.save(folder)
        return {
            varying_names[index]: count
            for index, count in split_counts(self.spark, folder).items()
        }

    @property
    def _sets_tag(self) -> str:
        recipe = self.recipe
        sampling_params = (
            recipe.folds,
            recipe.seed,
            recipe.whole_accounts,
            recipe.bin_cap,
            recipe.target_cutoff,
        )
        return files.fingerprint(self.source, *sampling_params)

    @cached_property
    def _set_sizes(self) -> list[Row]:
        """Row counts by fold, role and, for survival, class. At most 22 counts are collected per fold."""
        bucket = col("target") if self.recipe.task == SURVIVAL else lit(None)
        return (
            self.sets.groupBy("fold", "row_role", bucket.alias("bucket"))
            .agg(F.count("*").alias("n"))
            .collect()
        )

    @cached_property
    def _fold_rows(self) -> DataFrame:
        """The rows of all folds with the selected features. Sampling is by key, so only sampled rows are joined.

        The table is partitioned by fold and role, so each fit and each validation reads only its own partition.
        """
        return self._with_features(self.sets, self.selected, ["fold", "row_role"])

    def _predict(self) -> DataFrame:
        target_col = self.recipe.task.reported_as
        prediction_cols = prediction_columns(self.recipe.folds)
        matrix = self.features.select(self.models[0].features)
        last_week_df = self.held_out(matrix.names).rows.where(col("week") == LAST_WEEK)
        scoring_df = union_by_name([last_week_df, matrix.rows.where(is_forecast_row())])
        is_train = col("split") == TRAIN
        return predict(self.models, FeatureMatrix(scoring_df, matrix.names)).select(
            "split",
            "acc_id",
            "fold",
            col("target").alias(target_col),
            when(is_train, coalesce(*prediction_cols)).alias(f"infer_{target_col}"),
            *[when(~is_train, col(name)).alias(name) for name in prediction_cols],
        )

    def _folds(
        self,
        rows: DataFrame,
        names: Sequence[str],
        fold_ids: Sequence[int],
        fits: int = 1,
    ) -> dict[int, Fold]:
        """Build the given folds from ``rows``, which must have ``fold``, ``row_role`` and the features ``names``."""

        def build_sample(fold_id: int, role: str) -> Sample:
            counts = {
                row.bucket: row.n
                for row in self._set_sizes
                if (row.fold, row.row_role) == (fold_id, role)
            }
            n_rows = sum(counts.values())
            sample_df = rows.where((col("fold") == fold_id) & (col("row_role") == role))
            if role == "train":
                n_partitions = tasks_per_fit(
                    n_rows * len(names),
                    self.spark.sparkContext.defaultParallelism,
                    fits,
                )
                # MLlib samples by position, so a fixed row order keeps fits reproducible and task retries consistent.
                sample_df = sample_df.repartition(
                    n_partitions, *ROW_KEY
                ).sortWithinPartitions(*ROW_KEY)
            return Sample(
                sample_df,
                n_rows,
                {bucket: n for bucket, n in counts.items() if bucket is not None},
            )

        return {
            n: Fold(tuple(names), build_sample(n, "train"), build_sample(n, "valid"))
            for n in fold_ids
        }

    def _with_features(
        self, sets_df: DataFrame, names: Sequence[str], partition_cols: Sequence[str]
    ) -> DataFrame:
        joined_df = (
            self.features.where(col("split") == TRAIN).select(names).join_weeks(sets_df)
        )
        with unsorted_writes(self.spark):
            return write_temporary_table(
                joined_df, partition_cols, **WIDE_PARQUET_OPTIONS
            )

    def _blocks(self, fold: int) -> BlockStore:
        return BlockStore(
            self.spark, f"{self.output_dir}/rounds/{self.store.name(fold)}", self.tag
        )

    def _stage(self, name: str) -> Output:
        return Output(self.spark, f"{self.output_dir}/{self.recipe.task.name}_{name}")
