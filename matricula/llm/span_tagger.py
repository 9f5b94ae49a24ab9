"""A conditional random field (CRF) that tags text spans using word shape features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matricula.llm.text import text_or_empty
from matricula.llm.word_shapes import Words, shape_features

# Context window: a word's label depends on the word shapes at these relative offsets.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_PADDING_FEATURE = "no word"


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with BIO labels: 0 is outside, 2k + 1 begins kind k and 2k + 2 continues it.

    ``weights`` is indexed by feature, context offset and label.
    """

    kinds: Sequence[str]
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text's most probable label sequence."""
        words = Words(texts)
        shape_feature_ids = _feature_indexes(words, self.features)
        shape_scores = np.stack(
            [self.weights[ids].sum(axis=0) for ids in shape_feature_ids], axis=-1
        )
        scores = _compute_emission_scores(
            shape_scores, [words.neighbours(offset) for offset in _CONTEXT_OFFSETS]
        )
        labels = np.empty(len(words.starts), np.int64)
        labels[words.chains.order] = words.chains.best_labels(scores, self.transitions)

        kinds = (labels - 1) // 2
        same_kind_and_line = (np.diff(kinds, prepend=-1) == 0) & (
            np.diff(words.lines, prepend=-1) == 0
        )
        is_continuation = same_kind_and_line & (labels % 2 == 0)
        first_words = np.flatnonzero((labels > 0) & ~is_continuation)
        last_words = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        text_indexes = (
            np.searchsorted(words.text_starts, words.starts[first_words], side="right")
            - 1
        )
        spans_by_text = [[] for _ in texts]
        for text_index, first, last in zip(
            text_indexes, first_words, last_words, strict=True
        ):
            start, end = (
                pos - int(words.text_starts[text_index])
                for pos in words.trimmed(first, last)
            )
            if start < end:
                spans_by_text[text_index].append((self.kinds[kinds[first]], start, end))
        return spans_by_text


def train_tagger(
    examples: DataFrame,
    max_examples: int = 5_000,
    steps: int = 80,
    l2_penalty: float = 0.2,
) -> SpanTagger:
    """Fit a tagger on sentences with a ``text`` and ``spans`` of ``kind``, ``start`` and ``end``.

    Training runs on the driver with at most ``max_examples`` distinct rows, sampled by hash. It
    runs ``steps`` Adam updates on the conditional log-likelihood, regularized by ``l2_penalty``.
    Null texts are treated as empty, and null or incomplete spans are ignored. A tagger trained
    without any spans predicts none.
    """
    valid_spans = F.filter(
        "spans",
        lambda s: s["kind"].isNotNull() & (s["start"] >= 0) & (s["start"] < s["end"]),
    )
    deduplicated = examples.select(
        text_or_empty().alias("text"), F.coalesce(valid_spans, F.array()).alias("spans")
    ).distinct()
    rows = (
        deduplicated.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )

    words = Words([row.text for row in rows])
    kinds = sorted({span.kind for row in rows for span in row.spans})
    feature_names = sorted({_PADDING_FEATURE}.union(*map(shape_features, words.shapes)))
    features = {name: index for index, name in enumerate(feature_names)}
    one_hot_labels = np.eye(2 * len(kinds) + 1)[
        :, _encode_bio_labels(words, rows, kinds)[words.chains.order]
    ]
    weights, transitions = _fit(words, features, one_hot_labels, steps, l2_penalty)
    return SpanTagger(
        kinds, features, weights.astype(np.float32), transitions.astype(np.float32)
    )


def _feature_indexes(words: Words, features: Mapping[str, int]) -> list[list[int]]:
    """Return each shape's known feature indexes, plus a final entry for line boundary padding."""
    names_by_shape = [*map(shape_features, words.shapes), {_PADDING_FEATURE}]
    return [
        sorted(features[name] for name in names if name in features)
        for names in names_by_shape
    ]


def _compute_emission_scores(
    shape_scores: np.ndarray, context: Sequence[np.ndarray]
) -> np.ndarray:
    return sum(
        table.take(shapes, axis=1) for table, shapes in zip(shape_scores, context)
    )


def _encode_bio_labels(
    words: Words, rows: Sequence[Row], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(words.starts), np.int64)
    for row, offset in zip(rows, words.text_starts):
        for span in row.spans:
            first = np.searchsorted(words.ends, offset + span.start, side="right")
            end = np.searchsorted(words.starts, offset + min(span.end, len(row.text)))
            labels[first:end] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(first, end) > first)
            )
    return labels


def _fit(
    words: Words,
    features: Mapping[str, int],
    one_hot_labels: np.ndarray,
    steps: int,
    l2_penalty: float,
) -> list[np.ndarray]:
    """Fit the emission and transition weights with Adam.

    Words with the same shape share their features, so scores and gradients are summed per shape.
    """
    shape_feature_ids = _feature_indexes(words, features)
    n_labels = len(one_hot_labels)
    feature_matrix = np.zeros((len(shape_feature_ids), len(features)), np.float32)
    for shape, ids in enumerate(shape_feature_ids):
        feature_matrix[shape, ids] = 1
    context = [words.neighbours(offset) for offset in _CONTEXT_OFFSETS]
    observed_counts = words.chains.transition_counts(one_hot_labels)

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        shape_scores = np.tensordot(
            weights.astype(np.float32), feature_matrix, (0, 1)
        ).astype(np.float64)
        marginals, expected_counts = words.chains.expectations(
            _compute_emission_scores(shape_scores, context), transitions
        )
        errors = marginals - one_hot_labels
        shape_errors = [
            [np.bincount(shapes, row, len(feature_matrix)) for row in errors]
            for shapes in context
        ]
        return [
            np.tensordot(feature_matrix, np.array(shape_errors, np.float32), (0, 2)),
            expected_counts - observed_counts,
        ]

    params = [
        np.zeros((len(features), len(_CONTEXT_OFFSETS), n_labels)),
        np.zeros((n_labels, n_labels)),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        learning_rate = (
            0.3 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.9**step) / (1 - 0.8**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, compute_gradients(*params)
        ):
            regularized_grad = grad + l2_penalty * param
            m += 0.2 * (regularized_grad - m)
            v += 0.1 * (regularized_grad**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-3)
    return params
