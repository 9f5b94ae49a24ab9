"""Batched Viterbi and forward-backward algorithms for a linear-chain conditional random field.

Score arrays have one row per label and one column per token. Columns are in time-major order: the
first tokens of all sequences, then the second tokens, and so on, with longer sequences first. Each
time step is then a few numpy operations on a slice, with no padding.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from matricula.llm.tasks import lengths_to_offsets, expand_ranges


class SequenceBatch:
    """A packed batch of sequences. ``order`` holds their token indices in time-major order."""

    def __init__(self, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = (
            starts[expand_ranges(np.zeros_like(batch_sizes), batch_sizes)] + steps
        )
        # Column slices of the previous and current tokens for each time step after the first.
        self._links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(
                pairwise(lengths_to_offsets(batch_sizes).tolist())
            )
        ]

    def best_labels(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the labels on each sequence's Viterbi path, in time-major order."""
        path_scores = scores.copy()
        for prev, curr in self._links:
            # Only relative scores matter; keeping them near 0 preserves precision on long sequences.
            prev_scores = path_scores[:, prev] - path_scores[0, prev]
            path_scores[:, curr] += (
                prev_scores[:, None, :] + transitions[:, :, None]
            ).max(axis=0)
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(self._links):
            labels[prev] = (path_scores[:, prev] + transitions[:, labels[curr]]).argmax(
                axis=0
            )
        return labels

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts (forward-backward)."""
        exp_scores = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(transitions)
        forward = _normalize_columns(exp_scores)
        backward = np.ones_like(exp_scores)
        for prev, curr in self._links:
            forward[:, curr] = _normalize_columns(
                exp_scores[:, curr] * (exp_transitions.T @ forward[:, prev])
            )
        counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(self._links):
            weighted_backward = exp_scores[:, curr] * backward[:, curr]
            unscaled_backward = exp_transitions @ weighted_backward
            normalizer = (forward[:, prev] * unscaled_backward).sum(axis=0)
            counts += exp_transitions * (
                forward[:, prev] @ (weighted_backward / normalizer).T
            )
            backward[:, prev] = unscaled_backward / normalizer
        return forward * backward, counts

    def transition_counts(self, one_hot_labels: np.ndarray) -> np.ndarray:
        """Count label-to-label transitions from one-hot encoded token labels."""
        counts = np.zeros((len(one_hot_labels),) * 2)
        for prev, curr in self._links:
            counts += one_hot_labels[:, prev] @ one_hot_labels[:, curr].T
        return counts


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
