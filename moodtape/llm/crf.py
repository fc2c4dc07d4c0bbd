"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from moodtape.llm.arrays import lengths_to_offsets

Features = tuple[str, ...]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: a weight per feature and state, and transition weights between states.

    ``transitions`` has an extra row and column for the start and end of a sequence.
    """

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, sequences: Sequence[Sequence[Features]]) -> np.ndarray:
        """Return each sequence's most likely states, concatenated. Ties go to the lower state."""
        layout = _ChainLayout(sequences, self.features)
        scores = layout.scores(self.weights, self.transitions)
        transitions = self.transitions[:-1, :-1]
        for indices in layout.steps:
            scores[indices] += (scores[indices - 1][:, :, None] + transitions).max(1)
        states = scores.argmax(1)
        for indices in reversed(layout.steps):
            states[indices - 1] = (
                scores[indices - 1] + transitions.T[states[indices]]
            ).argmax(1)
        return states


def fit_chain_model(
    sequences: Sequence[Sequence[Features]],
    states: Sequence[Sequence[int]],
    n_states: int,
    penalty: float = 0.3,
    iterations: int = 60,
) -> ChainModel:
    """Fit a CRF to the given states by maximum likelihood with L2 regularization."""
    names = sorted(
        {name for item in {item for seq in sequences for item in seq} for name in item}
    )
    features = {name: index for index, name in enumerate(names)}
    layout = _ChainLayout(sequences, features)
    one_hot = np.eye(n_states)[[state for seq in states for state in seq]]
    pair_counts = sum(
        one_hot[indices - 1].T @ one_hot[indices] for indices in layout.steps
    )
    observed = layout.counts(one_hot, pair_counts)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(parameters, [len(names) * n_states])
        return weights.reshape(-1, n_states), transitions.reshape(n_states + 1, -1)

    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, expected = layout.expectations(*unpack(parameters))
        loss = (
            log_partition
            - parameters @ observed
            + penalty / 2 * (parameters @ parameters)
        )
        return loss, expected - observed + penalty * parameters

    return ChainModel(
        features,
        *unpack(_minimize_lbfgs(loss_and_grad, np.zeros(len(observed)), iterations)),
    )


class _ChainLayout:
    """A flattened batch of sequences, with the item indices of each time step after the first."""

    def __init__(
        self, sequences: Sequence[Sequence[Features]], features: dict[str, int]
    ):
        feature_sets: dict[Features, int] = {}
        codes = [
            feature_sets.setdefault(item, len(feature_sets))
            for seq in sequences
            for item in seq
        ]
        self._kinds = np.array(codes, np.intp)
        self._design = np.zeros((len(feature_sets), len(features)))
        for row, item in zip(self._design, feature_sets):
            row[[features[name] for name in item if name in features]] = 1

        lengths = np.array([len(seq) for seq in sequences if seq], np.intp)
        offsets = lengths_to_offsets(lengths)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        starts_by_length = self._firsts[np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        self.steps = [
            starts_by_length[:count] + t
            for t, count in enumerate(active_counts[1:-1], 1)
        ]

    def scores(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return emission scores per item and state, with start and end transitions added."""
        scores = (self._design @ weights)[self._kinds]
        scores[self._firsts] += transitions[-1, :-1]
        scores[self._lasts] += transitions[:-1, -1]
        return scores

    def counts(self, marginals: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        """Return the count for each parameter, given state marginals and state-pair counts."""
        feature_set_counts = np.column_stack(
            [np.bincount(self._kinds, column) for column in marginals.T]
        )
        transitions = np.zeros((marginals.shape[1] + 1,) * 2)
        transitions[:-1, :-1] = pair_counts
        transitions[-1, :-1] = marginals[self._firsts].sum(0)
        transitions[:-1, -1] = marginals[self._lasts].sum(0)
        return np.concatenate(
            [(self._design.T @ feature_set_counts).ravel(), transitions.ravel()]
        )

    def expectations(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log partition function and expected counts using forward-backward."""
        scores = self.scores(weights, transitions)
        exp_transitions = np.exp(transitions[:-1, :-1])
        max_scores = scores.max(1, keepdims=True)
        emissions = np.exp(scores - max_scores)
        forward = emissions.copy()
        scales = emissions.sum(1, keepdims=True)
        for indices in self.steps:
            alpha = (
                forward[indices - 1]
                / scales[indices - 1]
                @ exp_transitions
                * emissions[indices]
            )
            forward[indices], scales[indices] = alpha, alpha.sum(1, keepdims=True)
        forward /= scales
        emissions /= scales
        backward = np.ones_like(forward)
        pair_weights = np.zeros_like(exp_transitions)
        for indices in reversed(self.steps):
            weighted_beta = backward[indices] * emissions[indices]
            backward[indices - 1] = weighted_beta @ exp_transitions.T
            pair_weights += forward[indices - 1].T @ weighted_beta
        return np.log(scales).sum() + max_scores.sum(), self.counts(
            forward * backward, pair_weights * exp_transitions
        )


def _minimize_lbfgs(
    loss_and_grad: Callable, x: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=10)
    loss, grad = loss_and_grad(x)
    for _ in range(iterations):
        if np.abs(grad).max() < 1e-4:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while not (trial := loss_and_grad(x + direction))[0] <= loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - grad) <= 0:
            break
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
