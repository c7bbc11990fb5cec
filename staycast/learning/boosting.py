"""Resumable gradient boosting with early stopping, implemented by fitting MLlib forests to residuals.

Each round adds one tree, scaled by the learning rate. Rounds are fitted in blocks: MLlib trains a block's trees
together as a forest on the residuals of the previous blocks, subsampling features and rows for each tree. Each
pass over the sample is therefore shared by a whole block. Blocks are small enough that their trees combined
correct only part of the residual; with one round per block this is standard gradient boosting.

Losses are evaluated after every round, and completed blocks are saved so that no round is fitted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from staycast.functions.columns import array_literal
from staycast.learning.blocks import Block, BlockStore, Round
from staycast.learning.objectives import Intercepts, Objective
from staycast.learning.settings import Boosting
from staycast.learning.trees import RegressionForest, leaf_values
from staycast.session import run_concurrently, materialize

# Checkpoint interval: margins are recomputed from the last checkpoint plus at most this many blocks.
BLOCKS_PER_CHECKPOINT = 8
# MLlib adds the partition index to the seed, so the gap between block seeds must exceed any partition index.
_SEED_STRIDE = 1_000_003
_CUMULATIVE_MARGINS_SQL = """slice(aggregate(
    transform(leaves, (leaf, tree) -> steps[tree][int(leaf)]),
    array(margin), (earlier, step) -> array_append(earlier, element_at(earlier, -1) + step)), 2, size(leaves))"""


class Losses(NamedTuple):
    """Per-round training and validation losses up to the stopping round, and the 1-based best round."""

    train: list[float]
    valid: list[float]
    best_round: int

    @classmethod
    def of(cls, blocks: Sequence[Block], patience: int) -> Losses:
        """Build the loss history from ``blocks``, ignoring any rounds after the early stopping point."""
        rounds = flatten_rounds(blocks)
        best, last = find_early_stopping_rounds(
            [r.valid_loss for r in rounds], patience
        )
        return cls(
            [r.train_loss for r in rounds[:last]],
            [r.valid_loss for r in rounds[:last]],
            best,
        )


def flatten_rounds(blocks: Sequence[Block]) -> list[Round]:
    """Concatenate the rounds of all blocks in order."""
    return [result for block in blocks for result in block.rounds]


def find_early_stopping_rounds(
    valid_losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round (earliest on ties) and the stopping round (``patience`` later, or the final round)."""
    best_round = 1
    for current_round, loss in enumerate(valid_losses, start=1):
        if loss < valid_losses[best_round - 1]:
            best_round = current_round
        if current_round - best_round >= patience:
            return best_round, current_round
    return best_round, len(valid_losses)


class Margins:
    """Tracks the cumulative ``margin`` of ``rows`` of ``features`` and ``target`` as blocks are added."""

    def __init__(self, rows: DataFrame, learning_rate: float) -> None:
        self._rows = rows.withColumn("margin", lit(0.0))
        self._rate = learning_rate
        self._n_blocks = 0

    @property
    def rows(self) -> DataFrame:
        """The rows with current margins. Checkpointing is deferred until access to skip it after the last block."""
        if self._n_blocks == BLOCKS_PER_CHECKPOINT:
            self._rows, self._n_blocks = materialize(self._rows), 0
        return self._rows

    def add(self, forest: RegressionForest) -> DataFrame:
        """Add a block to the margins. Return the rows with their previous margin and leaf indices (``leaves``)."""
        scored = forest.transform(self.rows)
        margin = col("margin") + self._rate * forest.getNumTrees * col("prediction")
        self._rows, self._n_blocks = (
            scored.select("features", "target", margin.alias("margin")),
            self._n_blocks + 1,
        )
        return scored.select(
            "target", "margin", vector_to_array(col("leaves")).alias("leaves")
        )


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer that minimises ``objective`` and saves its blocks to ``store``."""

    objective: Objective
    settings: Boosting
    seed: int
    store: BlockStore

    def run(self, train: DataFrame, n_rows: int, valid: DataFrame) -> list[Block]:
        """Resume from the stored blocks, train until early stopping or the round limit, and return all blocks.

        ``train`` and ``valid`` need a ``features`` vector and a ``target``. ``n_rows`` is the row count of ``train``.
        """
        blocks = self.store.finished()
        if self._has_ended(blocks):
            return blocks
        train, valid = (
            Margins(rows, self.settings.learning_rate)
            for rows in (materialize(train), valid)
        )
        for forest in run_concurrently(
            self.store.spark, lambda block: block.forest, blocks
        ):
            train.add(forest)
            valid.add(forest)
        while not self._has_ended(blocks):
            blocks.append(self._next_block(blocks, train, n_rows, valid))
        return blocks

    def _has_ended(self, blocks: Sequence[Block]) -> bool:
        losses = Losses.of(blocks, self.settings.patience)
        return len(losses.valid) >= min(
            self.settings.max_rounds, losses.best_round + self.settings.patience
        )

    def _next_block(
        self, prev_blocks: Sequence[Block], train: Margins, n_rows: int, valid: Margins
    ) -> Block:
        settings = self.settings
        rounds = flatten_rounds(prev_blocks)
        intercepts = (
            rounds[-1].intercepts
            if rounds
            else self.objective.first_intercepts(train.rows)
        )
        examples = train.rows.withColumn(
            "intercepts", array_literal(intercepts, "double")
        )
        learner = RandomForestRegressor(
            numTrees=min(settings.block_rounds, settings.max_rounds - len(rounds)),
            bootstrap=False,
            maxDepth=settings.max_depth,
            featureSubsetStrategy=str(float(settings.feature_share)),
            subsamplingRate=settings.row_share,
            minInstancesPerNode=settings.min_leaf_rows,
            # MLlib normalises gain by the node's row count, so this is exact at the root and more lenient below it.
            minInfoGain=settings.min_gain / n_rows,
            maxBins=settings.max_bins,
            seed=self.seed + _SEED_STRIDE * len(prev_blocks),
            leafCol="leaves",
        )
        forest = RegressionForest.fitted(
            learner,
            examples.select("features", self.objective.residual().alias("label")),
        )
        leaf_dfs = train.add(forest), valid.add(forest)
        return self.store.add(
            len(prev_blocks),
            forest,
            lambda path: self._measure(path, intercepts, *leaf_dfs),
        )

    def _measure(
        self, path: str, intercepts: Intercepts, train: DataFrame, valid: DataFrame
    ) -> list[Round]:
        """Compute the intercepts and losses after each round of a saved block. Only aggregates are collected."""
        objective = self.objective
        learning_rate = self.settings.learning_rate
        steps = [
            [learning_rate * value for value in tree]
            for tree in leaf_values(self.store.spark, path)
        ]

        def explode_rounds(rows: DataFrame) -> DataFrame:
            with_steps = rows.withColumn("steps", array_literal(steps, "array<double>"))
            return with_steps.selectExpr(
                "target",
                f"posexplode_outer({_CUMULATIVE_MARGINS_SQL}) AS (round, margin)",
            )

        train = explode_rounds(train)
        valid = explode_rounds(valid)
        refitted = objective.refit(
            train.withColumn("intercepts", array_literal(intercepts, "double")),
            intercepts,
            len(steps),
        )
        eval_df = train.withColumn("held_out", lit(False)).union(
            valid.withColumn("held_out", lit(True))
        )
        eval_df = eval_df.withColumn(
            "intercepts", array_literal(refitted, "array<double>")[col("round")]
        )
        mean_losses = sorted(
            eval_df.groupBy("held_out", "round").agg(avg(objective.loss())).collect()
        )
        losses = [objective.reported(mean_loss) for _, _, mean_loss in mean_losses]
        return [
            Round(*result)
            for result in zip(
                refitted, losses[: len(steps)], losses[len(steps) :], strict=True
            )
        ]
