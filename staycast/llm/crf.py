"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from staycast.llm.arrays import RaggedArray
from staycast.llm.factorization import Adam

# The feature names at each position of a sequence.
FeatureSequence = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature-by-label ``weights`` and label ``transitions``. ``features`` maps names to weight rows."""

    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[FeatureSequence],
        labels: Sequence[Sequence[int]],
        n_labels: int = 2,
        steps: int = 120,
        l2_penalty: float = 0.3,
    ) -> LinearChainCRF:
        """Fit by maximising the conditional log-likelihood minus ``l2_penalty`` times half the squared weights."""
        names = sorted(
            {
                name
                for sequence in sequences
                for position in sequence
                for name in position
            }
        )
        features = {name: row for row, name in enumerate(names)}
        model = cls(
            features, np.zeros((len(names), n_labels)), np.zeros((n_labels, n_labels))
        )
        active = model._active(sequences)
        targets = RaggedArray.of_lists(labels, np.int64)
        feature_positions = active.owners
        non_initial = np.setdiff1d(np.arange(len(active)), targets.offsets)
        observed_counts = np.zeros_like(model.transitions)
        np.add.at(
            observed_counts,
            (targets.values[non_initial - 1], targets.values[non_initial]),
            1,
        )

        optimizer = Adam([model.weights, model.transitions])
        for step in range(steps):
            marginals, expected_counts = model.expectations(
                active.sums(model.weights[active.values]), targets.offsets
            )
            errors = marginals - np.eye(n_labels)[targets.values]
            weight_grad = np.column_stack(
                [
                    np.bincount(active.values, error[feature_positions], len(names))
                    for error in errors.T
                ]
            )
            gradients = [
                weight_grad + l2_penalty * model.weights,
                expected_counts - observed_counts + l2_penalty * model.transitions,
            ]
            optimizer.step(gradients, [0.1 * (1 - step / steps)] * 2)
        return model

    def decode(self, sequences: Sequence[FeatureSequence]) -> RaggedArray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the lower label."""
        active = self._active(sequences)
        best_scores = active.sums(self.weights[active.values])
        labels = RaggedArray.of_lengths(
            np.zeros(len(best_scores), np.int64),
            [len(sequence) for sequence in sequences],
        )
        backpointers = np.zeros(best_scores.shape, np.int64)
        steps = _indices_by_step(labels.offsets)
        for positions in steps:
            path_scores = best_scores[positions - 1, :, None] + self.transitions
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)
        labels.values[:] = best_scores.argmax(axis=1)
        for positions in reversed(steps):
            labels.values[positions - 1] = backpointers[
                positions, labels.values[positions]
            ]
        return labels

    def expectations(
        self, scores: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-position label marginals and expected transition counts with the forward-backward algorithm."""
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        transition_potentials = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(scores)
        steps = _indices_by_step(offsets)
        for positions in steps:
            forward[positions] *= _normalise_rows(
                forward[positions - 1] @ transition_potentials
            )
        pair_sums = np.zeros_like(transition_potentials)
        for positions in reversed(steps):
            weighted_backward = _normalise_rows(
                potentials[positions] * backward[positions]
            )
            prev_forward = forward[positions - 1]
            backward[positions - 1] = weighted_backward @ transition_potentials.T
            pair_sums += (
                prev_forward
                / (prev_forward * backward[positions - 1]).sum(axis=1, keepdims=True)
            ).T @ weighted_backward
        return _normalise_rows(forward * backward), pair_sums * transition_potentials

    def _active(self, sequences: Sequence[FeatureSequence]) -> RaggedArray:
        vocab = self.features
        feature_ids = [
            [vocab[name] for name in position if name in vocab]
            for sequence in sequences
            for position in sequence
        ]
        return RaggedArray.of_lists(feature_ids, np.int64)


def _indices_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the flat indices across all sequences for each time step after the first."""
    lengths = np.diff(offsets)
    return [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
