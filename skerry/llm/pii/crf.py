"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tokens use a time-major layout: the first token of every sequence, longest sequence first, then
the second token of each, and so on. Each Viterbi or forward-backward step is then a single
vectorized operation, with no padding.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FORBIDDEN_SCORE = -1e4
LEARNING_RATE = 0.5
RIDGE = 1e-3


def _time_major_layout(sequence_lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order and a slice into them for each time step."""
    longest_first = np.argsort(-sequence_lengths, kind="stable")
    first_token = (np.cumsum(sequence_lengths) - sequence_lengths)[longest_first]
    batch_sizes = np.cumsum(np.bincount(sequence_lengths)[:0:-1])[::-1]
    offsets = np.append(0, np.cumsum(batch_sizes))
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    token_indices = first_token[np.arange(len(step)) - offsets[step]] + step
    return token_indices, list(
        itertools.starmap(slice, itertools.pairwise(offsets.tolist()))
    )


class LabelledSequences(NamedTuple):
    """A training batch: one row of feature ids per template, the sequence lengths, and one label per token."""

    features: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


class LinearChainCrf(NamedTuple):
    """A CRF's feature-label weights and label transition scores. Label 0 is the start state of every sequence."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[LabelledSequences],
        feature_count: int,
        allowed: np.ndarray,
        epochs: int,
    ) -> LinearChainCrf:
        """Maximise the conditional likelihood with AdaGrad. `allowed` is the mask of valid label transitions."""
        weights = np.zeros((feature_count, len(allowed)), np.float32)
        model = cls(weights, np.where(allowed, 0, FORBIDDEN_SCORE).astype(np.float32))
        weight_grad_sq, transition_grad_sq = (
            np.full_like(params, 1e-2) for params in model
        )
        for batch in list(batches) * epochs:
            emission_grad, transition_grad = model.errors(batch)
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            weight_grad = RIDGE * weights[active_features]
            for label, label_grad in enumerate(emission_grad.T):
                weight_grad[:, label] += np.bincount(
                    inverse.ravel(), np.tile(label_grad, len(batch.features))
                )
            weight_grad_sq[active_features] += weight_grad**2
            weights[active_features] -= (
                LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[active_features])
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
        return model

    def _emissions(self, features: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(token_indices), len(self.transitions)), np.float32)
        for start in range(0, len(token_indices), 4096):
            block = slice(start, start + 4096)
            self.weights.take(features[:, token_indices[block]], axis=0).sum(
                axis=0, out=scores[block]
            )
        return scores

    def errors(self, batch: LabelledSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood's emission and transition gradients (expected minus observed counts)."""
        token_indices, steps = _time_major_layout(batch.lengths)
        scores = self._emissions(batch.features, token_indices).astype(float)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transitions.astype(float))
        one_hot = np.eye(len(transitions))

        prev_forward = np.empty_like(emissions)
        forward = one_hot[np.zeros(len(batch.lengths), int)]
        for step in steps:
            prev_forward[step] = forward[: step.stop - step.start]
            forward = prev_forward[step] @ transitions * emissions[step]
            scale = forward.sum(axis=1, keepdims=True)
            forward /= scale
            emissions[step] /= scale
        backward = emissions
        for step, prev_step in itertools.pairwise(reversed(steps)):
            backward[prev_step][: step.stop - step.start] *= (
                backward[step] @ transitions.T
            )

        expected = np.empty_like(backward)
        observed = one_hot[batch.labels]
        expected[token_indices] = prev_forward @ transitions * backward
        prev_labels = np.roll(batch.labels, 1)
        prev_labels[np.cumsum(batch.lengths) - batch.lengths] = 0
        return (
            expected - observed,
            prev_forward.T @ backward * transitions - one_hot[prev_labels].T @ observed,
        )

    def decode(self, features: np.ndarray, sequence_lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for all sequences using the Viterbi algorithm."""
        token_indices, steps = _time_major_layout(sequence_lengths)
        scores = self._emissions(features, token_indices)
        transitions = self.transitions
        trellis = [
            np.add(transitions[:1].T, scores[step].T, order="C") for step in steps[:1]
        ]
        for step in steps[1:]:
            best_incoming = (
                trellis[-1][:, None, : step.stop - step.start] + transitions[:, :, None]
            ).max(axis=0)
            trellis.append(np.add(best_incoming, scores[step].T, order="C"))
        labels = np.zeros(len(token_indices), np.int8)
        next_labels = np.zeros(0, int)
        for step in reversed(steps):
            path_scores = trellis.pop()
            path_scores[:, : len(next_labels)] += transitions.take(next_labels, axis=1)
            labels[token_indices[step]] = next_labels = path_scores.argmax(axis=0)
        return labels
