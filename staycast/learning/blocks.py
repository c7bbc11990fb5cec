"""Checkpoint storage for completed boosting rounds, written one block at a time during training."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from staycast.learning.objectives import Intercepts
from staycast.learning.trees import RegressionForest
from staycast.session import get_shared_dir
from staycast.sources import files
from staycast.sources.outputs import Output


class Round(NamedTuple):
    """A model's intercepts and losses after a boosting round."""

    intercepts: Intercepts
    train_loss: float
    valid_loss: float


@dataclass
class Block:
    """Consecutive boosting ``rounds`` whose trees are saved at ``path`` and loaded lazily."""

    path: str
    rounds: Sequence[Round]
    loaded: RegressionForest | None = None

    @property
    def forest(self) -> RegressionForest:
        """The block's forest, with one tree per round."""
        if self.loaded is None:
            self.loaded = RegressionForest.load(self.path)
        return self.loaded


@dataclass(frozen=True)
class BlockStore:
    """Block storage for one fit. ``tag`` identifies its inputs and settings; blocks with another tag are ignored."""

    spark: SparkSession
    folder: str
    tag: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> BlockStore:
        """Create a temporary store scoped to the lifetime of the application."""
        return cls(
            spark, files.make_temporary_folder(spark, get_shared_dir(spark)), "run"
        )

    def finished(self) -> list[Block]:
        """Return the completed blocks, stopping at the first missing or partially written one."""
        outputs = takewhile(
            lambda output: output.is_current(self.tag), map(self._output, count())
        )
        return [self._read(output.current().path) for output in outputs]

    def add(
        self,
        block_index: int,
        forest: RegressionForest,
        evaluate: Callable[[str], list[Round]],
    ) -> Block:
        """Save a block's trees and the per-round results from ``evaluate``, which receives the saved trees' path."""
        with self._output(block_index).publish(self.tag) as block_dir:
            forest.save(f"{block_dir}/trees")
            block = Block(f"{block_dir}/trees", evaluate(f"{block_dir}/trees"), forest)
            files.write_json(
                self.spark,
                f"{block_dir}/rounds.json",
                [result._asdict() for result in block.rounds],
            )
        return block

    def _output(self, block_index: int) -> Output:
        return Output(self.spark, f"{self.folder}/block{block_index:05d}")

    def _read(self, block_dir: str) -> Block:
        rounds = files.read_json(self.spark, f"{block_dir}/rounds.json")
        return Block(f"{block_dir}/trees", [Round(**result) for result in rounds])
