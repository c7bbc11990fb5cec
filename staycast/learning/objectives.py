"""Boosting objectives: loss functions and the conversion from raw margins to predictions.

An objective's expressions read three columns: ``target``, ``margin`` (the weighted sum of the tree outputs)
and ``intercepts`` (a small array of model parameters fitted alongside the trees).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    avg,
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from staycast.functions.numeric import argmax
from staycast.functions.targets import MIN_PROBABILITY, decode_class, encode_class

Intercepts = Sequence[float]
# Upper bound on a row's Fisher information about its margin under a logistic link.
_LOGISTIC_INFORMATION = 1 / 3
# Keeps the cut point update finite when the margins separate two classes perfectly.
_MIN_CURVATURE = 1e-6


@dataclass(frozen=True)
class SquaredError:
    """Regression objective. The prediction is the margin plus the mean training target."""

    def first_intercepts(self, train_df: DataFrame) -> Intercepts:
        """Return the initial intercepts, before any trees are added."""
        return list(train_df.agg(avg("target")).first())

    def refit(
        self, rounds_df: DataFrame, intercepts: Intercepts, n_rounds: int
    ) -> list[Intercepts]:
        """Return the same intercepts for every round, since the training mean is constant."""
        return [intercepts] * n_rounds

    def residual(self) -> Column:
        """Return the residual that the next trees are fitted to."""
        return expr("target - (margin + intercepts[0])")

    def loss(self) -> Column:
        """Return the per-row squared error."""
        return F.pow(self.residual(), 2)

    def reported(self, mean_loss: float) -> float:
        """Convert the mean loss to root mean squared error."""
        return math.sqrt(mean_loss)

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return df.withColumn("prediction", expr("margin + intercepts[0]"))


@dataclass(frozen=True)
class CumulativeLogit:
    """Ordinal classification from a single margin (McCullagh, "Regression models for ordinal data", 1980).

    The intercepts are ascending cut points, one between each pair of adjacent ``classes``. A class's cumulative
    probability is ``sigmoid(cut_point - margin)``, so the individual class probabilities sum to 1.
    """

    classes: tuple[int, ...]

    def first_intercepts(self, train_df: DataFrame) -> Intercepts:
        """Return the initial cut points, at which a margin of 0 reproduces the training class distribution."""
        class_counts = dict(train_df.groupBy("target").count().collect())
        cum_counts = np.cumsum([class_counts[label] for label in self.classes])
        return np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])).tolist()

    def refit(
        self, rounds_df: DataFrame, intercepts: Intercepts, n_rounds: int
    ) -> list[Intercepts]:
        """Refit the cut points for each ``round`` of the training rows with one Newton step from ``intercepts``.

        A row's likelihood depends only on the two cut points around its class, so five sums per round and class
        are sufficient to compute the full gradient and Hessian.
        """
        upper, lower = self._bounds()
        bounds_df = rounds_df.select(
            "round",
            self._index().alias("index"),
            upper.alias("upper"),
            lower.alias("lower"),
        )
        grads = [
            f"{bound} * (1 - {bound}) / greatest(upper - lower, {MIN_PROBABILITY})"
            for bound in ("upper", "lower")
        ]
        grads_df = bounds_df.selectExpr("*", f"{grads[0]} AS up", f"{grads[1]} AS down")
        terms = (
            "up",
            "down",
            "up * (up - 1 + 2 * upper)",
            "down * (down + 1 - 2 * lower)",
            "up * down",
        )
        sums_df = grads_df.groupBy("round", "index").agg(
            *[expr(f"sum({term})") for term in terms]
        )
        sums = np.zeros((n_rounds, len(terms), len(self.classes)))
        for round_index, class_index, *values in sums_df.collect():
            sums[round_index, :, class_index] = values
        return [
            _newton_step(np.array(intercepts), *round_sums).tolist()
            for round_sums in sums
        ]

    def residual(self) -> Column:
        """Return the pseudo-residual that the next trees are fitted to: a Fisher scoring step on the log loss."""
        upper, lower = self._bounds()
        return (upper + lower - 1) / _LOGISTIC_INFORMATION

    def loss(self) -> Column:
        """Return the per-row log loss. Classes not seen in training get ``MIN_PROBABILITY``."""
        upper, lower = self._bounds()
        return -log(
            greatest(when(self._index() >= 0, upper - lower), lit(MIN_PROBABILITY))
        )

    def reported(self, mean_loss: float) -> float:
        """Return the multiclass log loss."""
        return mean_loss

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add the class ``probabilities``, and the most probable class (first on ties) as ``prediction``."""
        cdf = transform("intercepts", _probability_below)
        probs = zip_with(
            array_append(cdf, 1.0),
            array_prepend(cdf, 0.0),
            lambda upper, lower: upper - lower,
        )
        predicted_class = decode_class(argmax(col("probabilities")), self.classes)
        return df.withColumn("probabilities", probs).withColumn(
            "prediction", predicted_class
        )

    def _index(self) -> Column:
        return encode_class(col("target"), self.classes)

    def _bounds(self) -> tuple[Column, Column]:
        """Return the cumulative probabilities ``P(class <= target)`` and ``P(class < target)``."""
        upper, lower = (
            _probability_below(get("intercepts", self._index() - offset))
            for offset in (0, 1)
        )
        return coalesce(upper, lit(1.0)), coalesce(lower, lit(0.0))


Objective = SquaredError | CumulativeLogit


def objective_for(classes: Sequence[int]) -> Objective:
    """Return the ordinal objective for ``classes``, or the regression objective if ``classes`` is empty."""
    return CumulativeLogit(tuple(classes)) if classes else SquaredError()


def _probability_below(cut_point: Column) -> Column:
    return 1 / (1 + exp(col("margin") - cut_point))


def _newton_step(
    cuts: np.ndarray,
    upper_grad: np.ndarray,
    lower_grad: np.ndarray,
    upper_hess: np.ndarray,
    lower_hess: np.ndarray,
    cross_hess: np.ndarray,
) -> np.ndarray:
    """Apply a Newton step to the cut points from per-class sums, halving the step until they stay in order."""
    off_diagonal = np.diag(cross_hess[1:-1], 1)
    hessian = (
        np.diag(upper_hess[:-1] + lower_hess[1:] + _MIN_CURVATURE)
        - off_diagonal
        - off_diagonal.T
    )
    step = np.linalg.solve(hessian, upper_grad[:-1] - lower_grad[1:])
    while (np.diff(cuts + step) <= 0).any():
        step /= 2
    return cuts + step
