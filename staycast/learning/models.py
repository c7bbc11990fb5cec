"""Per-fold model types, with training on a single fold and prediction across folds."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from staycast.functions.columns import array_literal
from staycast.functions.targets import decode_class, encode_class
from staycast.learning.blocks import Block, BlockStore
from staycast.learning.boosting import Booster, Losses, flatten_rounds
from staycast.learning.objectives import objective_for
from staycast.learning.settings import SURVIVAL, Boosting, Forest, Task
from staycast.learning.trees import ClassForest, TreeSum, combine_forests
from staycast.operators.ensemble import prediction_columns
from staycast.operators.matrix import FeatureMatrix

# Each running fit holds its sample on the executors and its trees on the driver. The default limit allows
# five folds for each of the two tasks; additional fits wait.
MAX_CONCURRENT_FITS = 10
MAX_FITS_SETTING = "spark.staycast.maxConcurrentFits"
_FIT_SEMAPHORES: dict[int, threading.Semaphore] = {}


@dataclass(frozen=True)
class Sample:
    """Rows of ``features`` and ``target``, with the row count and, for survival, per-class counts."""

    rows: DataFrame
    size: int
    class_sizes: Mapping[int, int]

    @property
    def examples(self) -> DataFrame:
        """The ``features`` (as an MLlib vector) and ``target`` columns."""
        return _with_feature_vector(self.rows).select("features", "target")


@dataclass(frozen=True)
class Fold:
    """One fold's training and validation samples, with their feature ``names``."""

    names: tuple[str, ...]
    train: Sample
    valid: Sample

    def select(self, feature_names: Sequence[str]) -> Fold:
        """Return a fold with the same rows and only the given features."""
        projected_samples = [
            replace(
                sample,
                rows=FeatureMatrix(sample.rows, self.names).select(feature_names).rows,
            )
            for sample in (self.train, self.valid)
        ]
        return Fold(tuple(feature_names), *projected_samples)


@dataclass(frozen=True)
class ForestModel:
    """A random forest classifier for the survival ``classes``, with its ordered feature names in ``features``."""

    trees: ClassForest
    features: tuple[str, ...]
    classes: tuple[int, ...]

    stored_as: ClassVar[type] = ClassForest

    @classmethod
    def fit(
        cls, fold: Fold, classes: tuple[int, ...], settings: Forest, seed: int
    ) -> ForestModel:
        """Fit a random forest on the fold's training sample."""
        examples = fold.train.examples.withColumn(
            "label", encode_class(col("target"), classes).cast("double")
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        return cls(ClassForest.fitted(classifier, examples), fold.names, classes)

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``prediction``. ``features`` must be a vector column."""
        prediction = decode_class(col("prediction").cast("int"), self.classes)
        return self.trees.transform(df).select(
            *df.columns, prediction.alias("prediction")
        )


@dataclass(frozen=True)
class BoostedModel:
    """Gradient-boosted trees with their ordered feature names, intercepts and loss history.

    Acts as an ordinal classifier with a cumulative link, or as a regressor if ``classes`` is empty.
    """

    trees: TreeSum
    features: tuple[str, ...]
    classes: tuple[int, ...]
    intercepts: tuple[float, ...]
    losses: Losses

    stored_as: ClassVar[type] = TreeSum

    @classmethod
    def fit(
        cls,
        fold: Fold,
        classes: tuple[int, ...],
        settings: Boosting,
        seed: int,
        store: BlockStore,
    ) -> BoostedModel:
        """Fit on the fold's training sample with early stopping on validation loss, and keep the best round."""
        booster = Booster(objective_for(classes), settings, seed, store)
        blocks = booster.run(fold.train.examples, fold.train.size, fold.valid.examples)
        return cls.of(blocks, fold.names, classes, settings)

    @classmethod
    def of(
        cls,
        blocks: Sequence[Block],
        features: tuple[str, ...],
        classes: tuple[int, ...],
        settings: Boosting,
        n_rounds: int | None = None,
    ) -> BoostedModel:
        """Build a model from the first ``n_rounds`` (default: up to the best round), capped at the stopping round."""
        losses = Losses.of(blocks, settings.patience)
        n_rounds = min(n_rounds or losses.best_round, len(losses.valid))
        trees = combine_forests(
            (block.forest for block in blocks), n_rounds, settings.learning_rate
        )
        return cls(
            trees,
            features,
            classes,
            tuple(flatten_rounds(blocks)[n_rounds - 1].intercepts),
            losses,
        )

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for classifiers, ``probabilities``. ``features`` must be a vector column."""
        return self._scored(df).drop("margin", "intercepts")

    def assess(self, df: DataFrame) -> DataFrame:
        """Evaluate rows against ``target``, replacing the ``features`` array with ``prediction`` and ``row_loss``."""
        loss = objective_for(self.classes).loss().alias("row_loss")
        return self._scored(_with_feature_vector(df)).select(
            *df.drop("features").columns, "prediction", loss
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        margins_df = self.trees.transform(df).withColumnRenamed("prediction", "margin")
        margins_df = margins_df.withColumn(
            "intercepts", array_literal(self.intercepts, "double")
        )
        return objective_for(self.classes).with_prediction(margins_df)


FoldModel = BoostedModel | ForestModel
MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (BoostedModel, ForestModel)
}


def max_concurrent_fits(spark: SparkSession) -> int:
    """Return the maximum number of models that may be fitted concurrently."""
    limit = int(spark.conf.get(MAX_FITS_SETTING, str(MAX_CONCURRENT_FITS)))
    if limit < 1:
        raise ValueError(f"{MAX_FITS_SETTING} must be at least 1.")
    return limit


def fit_model(
    task: Task,
    fold: Fold,
    settings: Boosting | Forest,
    seed: int,
    store: BlockStore | None = None,
) -> FoldModel:
    """Fit the model type selected by the task and its settings. Boosting resumes from the blocks in ``store``.

    At most ``max_concurrent_fits`` fits run concurrently, regardless of the number of calling threads.
    """
    if not fold.train.size or not fold.valid.size:
        raise ValueError(
            f"Too few labelled rows to train and validate every {task.name} fold."
        )
    spark = fold.train.rows.sparkSession
    classes = tuple(sorted(fold.train.class_sizes))
    if task == SURVIVAL and len(classes) < 2:
        raise ValueError(
            "A survival model needs training rows of at least two classes."
        )
    limit = max_concurrent_fits(spark)
    with _FIT_SEMAPHORES.setdefault(limit, threading.Semaphore(limit)):
        if isinstance(settings, Forest):
            return ForestModel.fit(fold, classes, settings, seed)
        return BoostedModel.fit(
            fold, classes, settings, seed, store or BlockStore.temporary(spark)
        )


def predict(models: Sequence[FoldModel], matrix: FeatureMatrix) -> DataFrame:
    """Return the key columns of ``matrix`` with one prediction column per fold model. Features are selected by name.

    Rows with a ``fold`` get only their out-of-fold prediction; the other models' columns are null.
    """
    df = _with_feature_vector(matrix.select(models[0].features).rows)
    for fold, (model, name) in enumerate(zip(models, prediction_columns(len(models)))):
        is_held_out = expr(
            f"fold IS NULL OR fold = {fold}" if "fold" in matrix.keys else "true"
        )
        df = model.with_prediction(df).select(
            *df.columns, when(is_held_out, col("prediction")).alias(name)
        )
    return df.drop("features")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
