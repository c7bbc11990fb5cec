"""Fold model persistence, with one versioned output per algorithm, task, seed and fold."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from staycast.learning.boosting import Losses
from staycast.learning.models import MODEL_CLASSES, FoldModel
from staycast.learning.settings import Recipe
from staycast.learning.trees import split_counts
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.outputs import Output


class MissingModelError(FileNotFoundError):
    """Raised when a directory does not contain a complete set of fold models."""


@dataclass(frozen=True)
class ModelStore:
    """Saves and loads a recipe's fold models, each with its feature order and class mapping."""

    spark: SparkSession
    folder: str
    recipe: Recipe

    def name(self, fold: int) -> str:
        """Return the model name for a fold, such as ``boost_survival_42_0``."""
        return f"{self.recipe.learner.algorithm}_{self.recipe.task.name}_{self.recipe.seed}_{fold}"

    def output(self, fold: int) -> Output:
        """Return the versioned output for a fold's model."""
        return Output(self.spark, f"{self.folder}/{self.name(fold)}")

    def holds(self, fold: int, tag: str) -> bool:
        """Return whether the fold's current model was produced by the training run ``tag``."""
        return self.output(fold).is_current(tag)

    def save(self, fold: int, tag: str, model: FoldModel) -> None:
        """Publish a fold's model and manifest under the training run's ``tag``."""
        metadata = {
            name: value for name, value in vars(model).items() if name != "trees"
        }
        if "losses" in metadata:
            metadata["losses"] = model.losses._asdict()
        manifest = {
            "kind": type(model).__name__,
            "settings": asdict(self.recipe.learner),
            **metadata,
        }
        with self.output(fold).publish(tag) as folder:
            model.trees.save(f"{folder}/trees")
            files.write_json(self.spark, f"{folder}/manifest.json", manifest)

    def load(self) -> list[FoldModel]:
        """Load the current model for every fold."""
        return run_concurrently(self.spark, self._read, self._folders())

    def losses(self) -> list[Losses]:
        """Read the loss history of each boosted fold model without loading its trees."""
        return [
            Losses(**self._manifest(folder)["losses"]) for folder in self._folders()
        ]

    def split_counts(self) -> list[dict[str, int]]:
        """Count the splits per feature in each fold model without loading its trees."""

        def count_splits(folder: str) -> dict[str, int]:
            counts = split_counts(self.spark, f"{folder}/trees")
            return {
                name: counts[index]
                for index, name in enumerate(self._manifest(folder)["features"])
            }

        return run_concurrently(self.spark, count_splits, self._folders())

    def _folders(self) -> list[str]:
        """Return the path of each fold's current version. All must come from the same training run."""
        try:
            versions = [
                self.output(fold).current() for fold in range(self.recipe.folds)
            ]
        except FileNotFoundError as error:
            raise MissingModelError(
                f"A {self.recipe.task.name} model is absent. {error}"
            ) from error
        if len({version.tag for version in versions}) > 1:
            raise MissingModelError(
                f"The {self.recipe.task.name} models in {self.folder} are only partly retrained."
            )
        return [version.path for version in versions]

    def _manifest(self, folder: str) -> dict:
        return files.read_json(self.spark, f"{folder}/manifest.json")

    def _read(self, folder: str) -> FoldModel:
        manifest = self._manifest(folder)
        model_class = MODEL_CLASSES[manifest.pop("kind")]
        _ = manifest.pop("settings")
        metadata = {
            name: Losses(**value) if name == "losses" else tuple(value)
            for name, value in manifest.items()
        }
        return model_class(model_class.stored_as.load(f"{folder}/trees"), **metadata)
