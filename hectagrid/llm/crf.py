"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Each token is represented by a few feature ids. A label's emission score is the sum of the feature
weights in the token's context window, and each pair of consecutive labels adds a transition weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hectagrid.llm.blocks import lengths_to_offsets, expand_run_lengths

WINDOW = (-2, -1, 0, 1, 2)
# Padding feature for positions before the start or after the end of a sequence.
OUTSIDE = 0


class Batch:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous slice.

    ``features`` has one row per token type, ``token_types`` gives the type of each token, and
    ``offsets`` marks the sequence boundaries.
    """

    def __init__(
        self, features: np.ndarray, token_types: np.ndarray, offsets: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = expand_run_lengths(batch_sizes)
        sequence = np.argsort(-lengths, kind="stable")[rank]
        steps_left = lengths[sequence] - step

        self.token = offsets[sequence] + step
        self._step_bounds = lengths_to_offsets(batch_sizes)
        self.features = np.pad(features, ((0, 1), (0, 0)), constant_values=OUTSIDE)
        self.neighbours = [
            np.where(
                (-step <= shift) & (shift < steps_left),
                token_types.take(self.token + shift, mode="clip"),
                len(features),
            )
            for shift in WINDOW
        ]

    def steps(self, backwards: bool = False) -> Iterator[slice]:
        """Iterate over the token slice of each time step."""
        offsets = self._step_bounds[:: -1 if backwards else 1]
        return (slice(*sorted(pair)) for pair in pairwise(offsets.data))

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned ``(previous, current)`` token slices for each time step after the first."""
        for pair in pairwise(self.steps(backwards)):
            prev, curr = reversed(pair) if backwards else pair
            yield slice(prev.start, prev.start + curr.stop - curr.start), curr


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[window position, feature, label]``, ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, batch: Batch) -> np.ndarray:
        """Return emission scores of shape ``(labels, tokens)``, with tokens in batch order."""
        scores = np.zeros((len(self.transitions), len(batch.token)), self.weights.dtype)
        for weights, token_types in zip(self.weights, batch.neighbours):
            scores += weights[batch.features].sum(axis=1).T.take(token_types, axis=1)
        return scores

    def decode(self, batch: Batch) -> np.ndarray:
        """Predict a label for each token using Viterbi decoding."""
        path_scores = self.scores(batch)
        for prev, curr in batch.links():
            best_incoming = (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only relative scores matter; recentre to avoid losing precision on long sequences.
            path_scores[:, curr] += best_incoming - best_incoming[0]
        labels = np.zeros(len(batch.token), np.intp)
        next_labels = []
        for curr in batch.steps(backwards=True):
            path_scores[:, curr][:, : len(next_labels)] += self.transitions[
                :, next_labels
            ]
            next_labels = labels[batch.token[curr]] = path_scores[:, curr].argmax(
                axis=0
            )
        return labels

    def gradient(
        self, batch: Batch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients (observed minus expected counts) by forward-backward."""
        scores = self.scores(batch)
        exp_trans = np.exp(self.transitions)
        potential = np.exp(scores - scores.max(axis=0))
        alpha = potential.copy()
        beta = np.ones_like(potential)
        for prev, curr in batch.links():
            alpha[:, curr] = _normalise_columns(
                potential[:, curr] * (exp_trans.T @ alpha[:, prev])
            )

        observed = np.eye(len(exp_trans))[:, labels[batch.token]]
        transition_grad = np.zeros_like(exp_trans)
        for prev, curr in batch.links(backwards=True):
            weighted_beta = _normalise_columns(potential[:, curr] * beta[:, curr])
            beta[:, prev] = exp_trans @ weighted_beta
            scaled_alpha = alpha[:, prev] / (alpha[:, prev] * beta[:, prev]).sum(axis=0)
            transition_grad += observed[:, prev] @ observed[:, curr].T
            transition_grad -= exp_trans * (scaled_alpha @ weighted_beta.T)

        residual = observed - _normalise_columns(alpha * beta)
        weight_grad = np.zeros_like(self.weights)
        for position_grad, token_types in zip(weight_grad, batch.neighbours):
            by_type = np.array(
                [np.bincount(token_types, row, len(batch.features)) for row in residual]
            )
            np.add.at(position_grad, batch.features, by_type.T[:, None])
        return weight_grad, transition_grad


def fit_crf(
    batch: Batch,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
    *,
    epochs: int = 60,
    learning_rate: float = 0.3,
    ridge: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch Adam."""
    weights = np.zeros((len(WINDOW), feature_count, label_count))
    transitions = np.zeros((label_count, label_count))
    moments = [np.zeros((2, *param.shape)) for param in (weights, transitions)]
    for epoch in range(1, epochs + 1):
        grads = Crf(weights, transitions).gradient(batch, labels)
        for param, grad, (mean, mean_sq) in zip((weights, transitions), grads, moments):
            grad -= ridge * param
            mean += max(0.2, 1 / epoch) * (grad - mean)
            mean_sq += max(0.1, 1 / epoch) * (grad**2 - mean_sq)
            param += (
                learning_rate
                * (1 - epoch / (epochs + 1))
                * mean
                / (np.sqrt(mean_sq) + 1e-8)
            )
    return Crf(weights.astype(np.float32), transitions.astype(np.float32))


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
