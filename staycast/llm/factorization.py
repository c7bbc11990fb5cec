"""A factorization machine for binary labels over sparse binary features (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staycast.llm.arrays import RaggedArray


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for mini-batch Adam on the log loss. Training runs ``steps`` steps regardless of row count.

    Penalties apply to the total loss over the sample, so regularization weakens as the sample grows: ``sparsity``
    is L1 on the weights, ``shrinkage`` is L2 on the factors, and ``factor_sparsity`` is L1 on the factors of
    candidate features (see ``MiniBatchTrainer``). Each task runs the steps on a shard of about ``shard_values``
    feature indices, and the shard models are averaged ``rounds`` times during training.
    """

    rank: int = 4
    steps: int = 1_500
    batch_rows: int = 256
    learning_rate: float = 0.1
    sparsity: float = 0.1
    shrinkage: float = 1.0
    seed: int = 42
    factor_sparsity: float = 3.0
    shard_values: int = 1 << 24
    rounds: int = 5


@dataclass(frozen=True)
class FactorizationMachine:
    """Model log odds as the sum of a ``bias``, per-feature ``weights`` and pairwise dot products of ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: RaggedArray) -> np.ndarray:
        """Return the positive-class probability for each row of distinct feature indices."""
        return self._forward(rows)[0]

    def _forward(self, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and factor sums. Pairwise interactions reduce to ``(sum(v)^2 - sum(v^2)) / 2``."""
        unary_terms = self.weights - 0.5 * np.einsum(
            "ij,ij->i", self.factors, self.factors
        )
        factor_sums = rows.sums(self.factors[rows.values])
        logits = (
            self.bias
            + rows.sums(unary_terms[rows.values])
            + 0.5 * (factor_sums**2).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), factor_sums

    def gradients(
        self, rows: RaggedArray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        is_active = (
            np.abs(self.weights) + np.einsum("ij,ij->i", self.factors, self.factors) > 0
        )
        features = rows.values.astype(np.intp)
        probabilities, factor_sums = self._forward(rows.where(is_active[features]))
        errors = (probabilities - labels) / len(rows)
        contributions = (
            np.repeat(per_row, rows.lengths)
            for per_row in (errors, *(errors * factor_sums.T))
        )
        totals = np.array(
            [
                np.bincount(features, contribution, len(self.weights))
                for contribution in contributions
            ],
            float,
        )
        weight_grads = totals[0]
        factor_totals = totals[1:].T
        return (
            errors.sum(keepdims=True),
            weight_grads,
            factor_totals - weight_grads[:, None] * self.factors,
        )


@dataclass(frozen=True)
class MiniBatchTrainer:
    """Train on a sample of ``n_rows`` rows with ``n_positive`` positives, in step ranges that any task can resume.

    The training state is a single array: one row of parameters and one row for each of the two Adam moments.

    ``doubts`` holds a per-feature multiplier for the L1 weight penalty (Zou, "The adaptive lasso and its oracle
    properties", 2006). A multiplier above 1 also scales the feature's L2 factor penalty, except for the last
    ``n_unproven`` features: candidates that may matter only in interactions. Most candidates are noise that would
    accumulate in long rows, so soft thresholding keeps them at exactly 0 unless their gradient exceeds the penalty.
    """

    n_rows: int
    n_positive: int
    doubts: np.ndarray
    n_unproven: int
    fitting: FitConfig

    @property
    def n_features(self) -> int:
        """The number of features."""
        return len(self.doubts)

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold the feature indices."""
        return np.min_scalar_type(self.n_features)

    def start(self) -> np.ndarray:
        """Return the initial state, with the bias set so that a row with no features predicts the base rate."""
        state = np.zeros((3, 1 + self.n_features * (1 + self.fitting.rank)))
        bias, _, factors = self._parts(state[0])
        bias[:] = np.log(
            (self.n_positive + 0.1) / (self.n_rows - self.n_positive + 0.9)
        )
        factors[:] = np.random.default_rng(self.fitting.seed).normal(
            0, 0.01, factors.shape
        )
        return state

    def machine(self, state: np.ndarray) -> FactorizationMachine:
        """Return a model whose parameters share memory with ``state``."""
        return FactorizationMachine(*self._parts(state[0]))

    def advance(
        self,
        state: np.ndarray,
        rows: RaggedArray,
        labels: np.ndarray,
        steps: range,
        shard: int,
    ) -> np.ndarray:
        """Run ``steps`` on mini-batches of one shard's rows of distinct feature indices and return the new state."""
        config, state = self.fitting, state.copy()
        model, (parameters, *moments) = self.machine(state), map(self._parts, state)
        optimizer = Adam(parameters, moments, steps.start)
        rng = np.random.default_rng([config.seed, shard, steps.start])
        selected = slice(self.n_features - self.n_unproven)
        candidates = slice(self.n_features - self.n_unproven, None)
        l1_penalties = config.sparsity / self.n_rows * self.doubts
        l2_multipliers = np.maximum(self.doubts, 1)[:, None]
        l2_multipliers[candidates] = 1
        for step in steps:
            batch = rng.integers(len(rows), size=config.batch_rows)
            progress = step / config.steps
            bias_grad, weight_grads, factor_grads = model.gradients(
                rows.take(batch), labels[batch]
            )
            weight_grads[selected] += l1_penalties[selected] * np.sign(
                model.weights[selected]
            )
            factor_grads += (
                config.shrinkage / self.n_rows * l2_multipliers * model.factors
            )
            rate = config.learning_rate * (1 - progress)
            # Every feature pair in a row contributes to its score, so the factors need a lower learning rate.
            _, weight_rates, factor_rates = optimizer.step(
                [bias_grad, weight_grads, factor_grads], [rate, rate, rate / 10]
            )
            _soft_threshold(
                model.weights[candidates],
                weight_rates[candidates] * l1_penalties[candidates],
            )
            # A factor's gradient scales with the factors it interacts with, so warm up this penalty gradually.
            factor_penalty = config.factor_sparsity / self.n_rows * min(1, 5 * progress)
            _soft_threshold(
                model.factors[candidates], factor_rates[candidates] * factor_penalty
            )
        return state

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        bias, weights, factors = np.split(flat, [1, 1 + self.n_features])
        return [bias, weights, factors.reshape(self.n_features, self.fitting.rank)]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(
        self,
        parameters: list[np.ndarray],
        moments: Sequence[list[np.ndarray]] = (),
        steps: int = 0,
    ) -> None:
        """Initialize the optimizer, optionally resuming from the first and second ``moments`` after ``steps`` steps."""
        moments = moments or [list(map(np.zeros_like, parameters)) for _ in range(2)]
        self._state = list(zip(parameters, *moments))
        self._steps = steps

    def step(
        self, gradients: list[np.ndarray], learning_rates: list[float]
    ) -> list[np.ndarray]:
        """Update each parameter at its own learning rate and return the element-wise adaptive rates."""
        self._steps += 1
        adaptive_rates = []
        for (parameter, first_moment, second_moment), gradient, rate in zip(
            self._state, gradients, learning_rates
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            parameter -= rate * first_moment / (1 - 0.9**self._steps) / scale
            adaptive_rates.append(rate / scale)
        return adaptive_rates


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> None:
    """Shrink values towards 0 in place by ``thresholds``, without crossing 0."""
    values -= np.clip(values, -thresholds, thresholds)
