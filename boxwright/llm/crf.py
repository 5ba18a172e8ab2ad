"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the feature weights of all items labelled true, plus a
transition weight for each adjacent pair. Transition weights depend on both labels and on the
transition type between the two items.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np

_N_TRANSITION_TYPES = 2
_LBFGS_HISTORY_SIZE = 10


class LabelledSequence(NamedTuple):
    """A training sequence with each item's features, incoming transition type and label."""

    features: Sequence[Sequence[str]]
    joints: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class Crf:
    """Feature weights, and transition weights indexed by type, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of false."""
        if not features:
            return []
        scores = [sum(map(self.weights.get, names, repeat(0.0))) for names in features]
        neg, pos, backpointers = 0.0, scores[0], []
        for score, transition_type in zip(scores[1:], transition_types[1:]):
            (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions[transition_type]
            backpointers.append(
                (pos + pos_neg > neg + neg_neg, pos + pos_pos > neg + neg_pos)
            )
            neg, pos = (
                max(neg + neg_neg, pos + pos_neg),
                max(neg + neg_pos, pos + pos_pos) + score,
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence], penalty: float = 0.3, iterations: int = 120
) -> Crf:
    """Fit a CRF by maximising conditional log-likelihood minus ``penalty * |w|^2 / 2``."""
    nll = NegativeLogLikelihood(sequences)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = nll.loss(parameters)
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    fitted = _minimise_lbfgs(objective, np.zeros(nll.size), iterations)
    weights, transitions = nll.unpack(fitted)
    return Crf(dict(zip(nll.names, weights.tolist())), transitions.tolist())


class NegativeLogLikelihood:
    """Negative log-likelihood of labelled sequences, using the forward-backward algorithm."""

    def __init__(self, sequences: Sequence[LabelledSequence]):
        def length_bucket(sequence: LabelledSequence) -> int:
            return len(sequence.labels).bit_length()

        self.names: dict[str, int] = {}
        buckets = groupby(
            sorted(filter(length_bucket, sequences), key=length_bucket), length_bucket
        )
        self._batches = [_PaddedBatch(list(batch), self.names) for _, batch in buckets]
        self.size = len(self.names) + 4 * _N_TRANSITION_TYPES

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a parameter vector into feature weights and transition weights."""
        weights, transitions = np.split(parameters, [len(self.names)])
        return weights, transitions.reshape(_N_TRANSITION_TYPES, 2, 2)

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient (expected minus observed feature counts)."""
        batch_results = [
            batch.loss(*self.unpack(parameters)) for batch in self._batches
        ]
        losses, gradients = zip((0.0, np.zeros(self.size)), *batch_results)
        return sum(losses), sum(gradients)


class _PaddedBatch:
    """Similar-length sequences, padded for vectorisation. Adds unseen features to ``names``."""

    def __init__(self, sequences: Sequence[LabelledSequence], names: dict[str, int]):
        shape = max(len(sequence.labels) for sequence in sequences), len(sequences)
        self._labels = np.zeros(shape, np.int64)
        self._joints = np.zeros(shape, np.int64)
        self._present = np.zeros(shape, bool)
        item_ids = []
        feature_ids = []
        for column, sequence in enumerate(sequences):
            cells = slice(len(sequence.labels)), column
            self._labels[cells], self._joints[cells] = sequence.labels, sequence.joints
            self._present[cells] = True
            for step, item_features in enumerate(sequence.features):
                item_ids += [step * len(sequences) + column] * len(item_features)
                feature_ids += [
                    names.setdefault(name, len(names)) for name in item_features
                ]
        self._items = np.array(item_ids, np.int64)
        self._features = np.array(feature_ids, np.int64)

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        labels = self._labels
        transition_types = self._joints
        mask = self._present
        scores = np.bincount(self._items, weights[self._features], labels.size)
        scores = scores.reshape(labels.shape)
        # Axes: step, previous label, current label, sequence. Padding is always labelled false.
        potentials = (
            np.exp(transitions)[transition_types].transpose(0, 2, 3, 1)
            ** mask[:, None, None]
        )
        potentials[0] = 1
        potentials[:, :, 1] *= (np.exp(scores) * mask)[:, None]

        forward, backward = np.ones((2, len(potentials) + 1, 2, labels.shape[1]))
        forward[0, 1], scales = 0, np.ones(labels.shape)
        for step in range(len(potentials)):
            unscaled = (forward[step][:, None] * potentials[step]).sum(axis=0)
            scales[step] = unscaled.sum(axis=0)
            forward[step + 1] = unscaled / scales[step]
        potentials /= scales[:, None, None]
        for step in reversed(range(len(potentials))):
            backward[step] = (potentials[step] * backward[step + 1]).sum(axis=1)
        pair_marginals = forward[:-1, :, None] * potentials * backward[1:, None]

        residuals = (pair_marginals[:, :, 1].sum(axis=1) - labels).ravel()
        transition_ids = (4 * transition_types[1:] + 2 * labels[:-1] + labels[1:])[
            mask[1:]
        ]
        observed = np.bincount(transition_ids, minlength=transitions.size)
        expected = [
            (
                pair_marginals[1:] * (mask & (transition_types == kind))[1:, None, None]
            ).sum(axis=(0, 3))
            for kind in range(_N_TRANSITION_TYPES)
        ]
        loss = (
            np.log(scales).sum()
            - (scores * labels).sum()
            - observed @ transitions.ravel()
        )
        feature_gradient = np.bincount(
            self._features, residuals[self._items], len(weights)
        )
        return loss, np.concatenate([feature_gradient, np.ravel(expected) - observed])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    history, (value, gradient) = deque(maxlen=_LBFGS_HISTORY_SIZE), objective(x)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        direction = direction / max(1, np.abs(direction).max())
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
