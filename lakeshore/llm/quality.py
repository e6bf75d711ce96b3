"""Score document quality with ordinal regression on graded ratings.

A linear model over hashed text features gives each document a latent score, which increasing
thresholds map to grades: ``P(grade > k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression
models for ordinal data", 1980). The features are words, word shapes and word repeat distances.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshore.llm.arrays import mix64
from lakeshore.llm.linear import SparseFeatures, Objective, minimise, sigmoid
from lakeshore.llm.samples import Sample, SampleLimits, draw_sample
from lakeshore.llm.texts import (
    WHITESPACE,
    TextBuffer,
    map_slices,
    to_struct_array,
    with_struct_fields,
)

_HASH_BITS = 18
_RECENT_WORDS = 4

# Map uppercase letters to "A", other letters to "a" and digits to "0". Punctuation is unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, thresholds between them and per-bucket weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self, documents: DataFrame, min_grade: float, text_column: str = "text"
    ) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, P(grade >= min_grade), for the full text.

        Text that is null or has no words gets a latent score of 0. A model trained without ratings
        returns a null grade and a tail probability of 1. Rows are scored independently, so
        duplicates are preserved and score the same. Existing columns with either name are replaced.
        """

        def predict_batch(texts: pa.Array) -> pa.StructArray:
            latent_scores = _extract_features(texts).times(self.weights)
            tail_probs = sigmoid(
                latent_scores[:, None] - [-np.inf, *self.thresholds, np.inf]
            )
            expected = pa.nulls(len(texts), pa.float64())
            if len(self.grades):
                expected = -np.diff(tail_probs) @ self.grades
            min_grade_probs = tail_probs[:, np.searchsorted(self.grades, min_grade)]
            return to_struct_array(
                expected_grade=expected, tail_probability=min_grade_probs
            )

        return_type = "struct<expected_grade: double, tail_probability: double>"
        return with_struct_fields(
            documents, map_slices(text_column, lambda: predict_batch, return_type)
        )


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit on a sample capped by ``limits``. ``ratings`` has two columns: an id and a numeric grade.

    Higher grades are better, and only their order affects the fit. Null grades are ignored. If
    all ratings are equal, every document gets that grade.
    """
    return _fit(draw_sample(documents, ratings, limits, id_column, text_column))


def _fit(sample: Sample) -> QualityModel:
    features = SparseFeatures.of(sample.texts, _extract_features)
    grades = np.array(sample.labels, float)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(features.width, np.float32))
    loss = ordinal_loss(features, sample.classes, sample.weights)
    params = minimise(loss, np.full(features.width + len(grades) - 1, 3.0), steps=60)
    weights, raw_cutpoints = np.split(params, [features.width])
    return QualityModel(
        grades, _cuts_to_thresholds(raw_cutpoints), weights.astype(np.float32)
    )


def ordinal_loss(
    bags: SparseFeatures, classes: np.ndarray, weights: np.ndarray
) -> Objective:
    """Build an objective that returns the weighted ordinal log loss and its gradient.

    The parameter vector holds one coefficient per bucket, followed by the unconstrained cutpoints.
    """

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        latent_scores = bags.times(params)
        raw_cutpoints = params[bags.width :]
        thresholds = np.array([-np.inf, *_cuts_to_thresholds(raw_cutpoints), np.inf])
        lower_margin = latent_scores - thresholds[classes]
        upper_margin = thresholds[classes + 1] - latent_scores
        # Factorise sigmoid(lower_margin) - sigmoid(-upper_margin) to avoid catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(thresholds))[classes]
        value = weights @ (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )

        lower_grad = sigmoid(-lower_margin)
        upper_grad = sigmoid(-upper_margin)
        gap_grad = (1 - gap_factor) / gap_factor
        threshold_grad = np.bincount(
            classes, weights * (lower_grad + gap_grad), len(thresholds)
        )
        threshold_grad -= np.bincount(
            classes + 1, weights * (upper_grad + gap_grad), len(thresholds)
        )
        cutpoint_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1] * np.append(
            1, sigmoid(raw_cutpoints[1:])
        )
        return value, np.append(
            bags.weighted_sum(weights * (upper_grad - lower_grad)), cutpoint_grad
        )

    return loss


def _cuts_to_thresholds(raw_cutpoints: np.ndarray) -> np.ndarray:
    """Build increasing thresholds from the first cutpoint plus softplus increments of the rest."""
    return np.cumsum(
        np.append(raw_cutpoints[0], np.logaddexp(0, raw_cutpoints[1:]) + 1e-6)
    )


def _extract_features(column: pa.Array) -> SparseFeatures:
    texts = TextBuffer.of(column)
    words = texts.lowered().words(WHITESPACE)
    row_idx, hashes = words.owners, words.hashes()

    shape_buffer = TextBuffer(texts.data.translate(_WORD_SHAPE_TABLE), texts.bounds)
    suffix_lengths = np.minimum(words.lengths, 2)
    shapes = (
        shape_buffer.peek(words.starts + words.lengths - suffix_lengths, suffix_lengths)
        << 8
    )
    shapes |= shape_buffer.peek(words.starts, 1)

    repeat_distances = np.zeros(len(hashes), np.uint64)
    for distance in range(_RECENT_WORDS, 0, -1):
        same_text = row_idx[distance:] == row_idx[:-distance]
        repeat_distances[distance:][
            same_text & (hashes[distance:] == hashes[:-distance])
        ] = distance

    feature_groups = [
        shapes,
        repeat_distances,
        np.minimum(words.lengths, 32).astype(np.uint64),
    ]
    features = [
        hashes,
        *(
            mix64(values << 2 | group_id)
            for group_id, values in enumerate(feature_groups, 1)
        ),
    ]
    return SparseFeatures.count(
        ((row_idx, x) for x in features), len(texts), _HASH_BITS
    ).unit_roots()
