"""Linear-chain conditional random fields, vectorised over batches of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import lengths_to_offsets, expand_segments


class PackedSequences:
    """Time-major layout of concatenated sequences, so each time step is one array operation.

    The packed order holds all first items, then all second items and so on, longest sequence
    first. ``steps`` holds aligned (previous, current) slices for each time step after the first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        seq_ids, positions = expand_segments(lengths)
        batch_sizes = np.bincount(positions, minlength=1)
        starts = lengths_to_offsets(batch_sizes)
        self._packed = starts[positions] + np.argsort(np.argsort(-lengths))[seq_ids]
        self.followers = np.flatnonzero(positions)
        self.firsts = slice(0, int(batch_sizes[0]))
        self.steps = [
            (slice(prev, prev + size), slice(curr, curr + size))
            for prev, curr, size in zip(
                *(x.tolist() for x in (starts, starts[1:], batch_sizes[1:]))
            )
        ]

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Convert one row per item to one column per item, in packed order."""
        source_indices = np.empty_like(self._packed)
        source_indices[self._packed] = np.arange(len(source_indices))
        return np.ascontiguousarray(rows.take(source_indices, axis=0).T)

    def unpack(self, columns: np.ndarray) -> np.ndarray:
        """Invert :meth:`pack`."""
        return columns.take(self._packed, axis=-1).T


@dataclass(frozen=True)
class DenseFeatures:
    """Dense feature matrix with one row per item."""

    values: np.ndarray

    @property
    def width(self) -> int:
        return self.values.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights

    def totals(self, label_probs: np.ndarray) -> np.ndarray:
        return self.values.T @ label_probs


@dataclass(frozen=True)
class IndicatorFeatures:
    """Indices of active binary features, with one row per template and one column per item."""

    numbers: np.ndarray
    width: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = weights.take(self.numbers[0], axis=0)
        for template in self.numbers[1:]:
            scores += weights.take(template, axis=0)
        return scores

    def totals(self, label_probs: np.ndarray) -> np.ndarray:
        repeated = np.tile(label_probs.T, len(self.numbers))
        return np.stack(
            [np.bincount(self.numbers.ravel(), x, self.width) for x in repeated], 1
        )


Features = DenseFeatures | IndicatorFeatures


@dataclass(frozen=True)
class Crf:
    """Linear-chain CRF model.

    ``weights[f, y]`` scores feature ``f`` with label ``y``, and ``transitions[x, y]`` scores the
    transition from label ``x`` to label ``y``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: Features, sequences: PackedSequences) -> np.ndarray:
        """Return the probability of each label at each item, given its whole sequence."""
        return self.forward_backward(features.scores(self.weights), sequences)[0]

    def viterbi(self, features: Features, sequences: PackedSequences) -> np.ndarray:
        """Return each item's label in the most probable labelling of its sequence."""
        best = sequences.pack(features.scores(self.weights.astype(np.float32)))
        transitions = self.transitions.astype(np.float32)
        for prev, curr in sequences.steps:
            best[:, curr] += (best[:, None, prev] + transitions[:, :, None]).max(axis=0)
            best[:, curr] -= best[0, curr]
        labels = best.argmax(axis=0)
        for prev, curr in reversed(sequences.steps):
            labels[prev] = (best[:, prev] + transitions[:, labels[curr]]).argmax(axis=0)
        return sequences.unpack(labels)

    def forward_backward(
        self, scores: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, expected transition counts and log partition function."""
        packed = sequences.pack(scores)
        maxima = packed.max(axis=0)
        potentials = np.exp(packed - maxima)
        exp_trans = np.exp(self.transitions)
        alpha = potentials.copy()
        scale = potentials.sum(axis=0)
        alpha[:, sequences.firsts] /= scale[sequences.firsts]
        for prev, curr in sequences.steps:
            alpha[:, curr] *= exp_trans.T @ alpha[:, prev]
            scale[curr] = alpha[:, curr].sum(axis=0)
            alpha[:, curr] /= scale[curr]
        potentials /= scale
        beta = np.ones_like(alpha)
        pairwise = np.zeros_like(exp_trans)
        for prev, curr in reversed(sequences.steps):
            weighted_beta = potentials[:, curr] * beta[:, curr]
            beta[:, prev] = exp_trans @ weighted_beta
            pairwise += alpha[:, prev] @ weighted_beta.T
        return (
            sequences.unpack(alpha * beta),
            pairwise * exp_trans,
            (np.log(scale) + maxima).sum(),
        )


def fit_crf(
    features: Features,
    labels: np.ndarray,
    sequences: PackedSequences,
    label_count: int,
    *,
    penalty: float = 1.0,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF by maximising the conditional log-likelihood with an L2 ``penalty``."""
    one_hot = np.eye(label_count)[labels]
    observed = np.vstack(
        (
            features.totals(one_hot),
            one_hot[sequences.followers - 1].T @ one_hot[sequences.followers],
        )
    )

    def build_model(parameters: np.ndarray) -> Crf:
        return Crf(parameters[: features.width], parameters[features.width :])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_model(parameters)
        marginals, trans_counts, log_z = crf.forward_backward(
            features.scores(crf.weights), sequences
        )
        expected = np.vstack((features.totals(marginals), trans_counts))
        loss = log_z + np.vdot(parameters, penalty / 2 * parameters - observed)
        return loss, expected - observed + penalty * parameters

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros_like(observed), iterations)
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    ``loss_fn`` must return the loss and its gradient.
    """
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(iterations):
        direction = _descent_direction(gradient, history)
        slope = np.vdot(gradient, direction)
        if -slope < 1e-7 * max(abs(loss), 1):
            break
        step = 1.0
        while (
            not (trial := loss_fn(params + step * direction))[0]
            <= loss + 1e-4 * step * slope
        ):
            step /= 2
        history.append((step * direction, trial[1] - gradient))
        params, (loss, gradient) = params + step * direction, trial
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
