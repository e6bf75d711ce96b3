"""Language identification by error-correcting output codes.

Every language gets a codeword, and one logistic regression on hashed byte n-grams learns each bit
(Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting output codes",
1995). A text is assigned the codeword with the lowest loss, with each bit weighted by its
reliability for that language (Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding", 2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeshore.llm.arrays import lengths_to_parent_indices
from lakeshore.llm.linear import SparseFeatures, logistic_loss, minimise, sigmoid
from lakeshore.llm.samples import Sample, SampleLimits, draw_sample
from lakeshore.llm.texts import (
    TextBuffer,
    map_slices,
    to_struct_array,
    with_struct_fields,
)

UNDETERMINED = "und"

_HASH_BITS = 17
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageModel:
    """One linear model per bit, with a ``code`` sign and ``reliability`` per language and bit."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def identify(
        self, documents: DataFrame, min_margin: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Classify each full text, adding ``language``, ``confidence`` (0 to 1) and ``ambiguous``.

        A text is ambiguous if its top two confidences differ by less than ``min_margin``. Ties go
        to the first language in sorted order. If the text is null or has no letters, or the model
        has no languages, the result is an ambiguous "und" with confidence 0. Duplicate rows are
        kept and get the same result. Existing columns with these three names are replaced.
        """

        def predict(texts: pa.Array) -> pa.StructArray:
            # The first column represents "und", which is selected only when all others are also 0.
            probabilities = np.zeros((len(texts), len(self.languages) + 2))
            if self.languages:
                logits = _compute_logits(
                    _extract_features(texts), self.weights, self.intercepts
                )
                has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
                probabilities[:, 1:-1] = (
                    self.decode(logits) * np.array(has_letters)[:, None]
                )
            second_best, best = np.sort(probabilities)[:, -2:].T
            return to_struct_array(
                language=pa.array([UNDETERMINED, *self.languages]).take(
                    probabilities.argmax(axis=1)
                ),
                confidence=best,
                ambiguous=(best - second_best < min_margin) | (best == 0),
            )

        result_type = "struct<language: string, confidence: double, ambiguous: boolean>"
        return with_struct_fields(
            documents, map_slices(text_column, lambda: predict, result_type)
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert each text's bit logits to language probabilities by loss-weighted decoding."""
        losses = np.logaddexp(0, -logits) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, logits) @ (self.reliability * (self.code < 0)).T
        odds = np.exp((losses.min(axis=1, keepdims=True) - losses) * self.code.shape[1])
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=4 << 20),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit on a sample within ``limits``. ``labels`` has two columns: an id and a language name.

    Null labels are ignored. Languages are weighted equally, regardless of their frequency.
    """
    return _fit(draw_sample(documents, labels, limits, id_column, text_column))


def generate_codewords(num_classes: int) -> np.ndarray:
    """Generate well-separated codewords, one row of +1/-1 values per class.

    Uses the exhaustive code when there are few classes, and otherwise the best of 200 random codes.
    """
    code_length = math.ceil(10 * math.log2(max(num_classes, 2)))
    num_splits = 2 ** max(num_classes - 1, 0) - 1
    if num_splits <= code_length:
        return (
            2 * (np.arange(1, num_splits + 1) >> np.arange(num_classes)[:, None] & 1)
            - 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(num_classes)[:, None] % 2 * 2 - 1, code_length)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _fit(sample: Sample) -> LanguageModel:
    features = SparseFeatures.of(sample.texts, _extract_features)
    code = generate_codewords(len(sample.labels))
    class_counts = np.bincount(sample.classes)
    sample_weights = (
        class_counts.sum() / np.maximum(class_counts * len(class_counts), 1)
    )[sample.classes]
    prior_scales = 5.0 * np.append(features.weighted_sum(sample_weights) > 0, 0.2)

    targets = code[sample.classes]
    params = np.zeros((code.shape[1], features.width + 1), np.float32)
    for bit, signs in enumerate(targets.T):
        params[bit] = minimise(
            logistic_loss(features, signs > 0, sample_weights), prior_scales, steps=25
        )
    weights = params[:, :-1]
    intercepts = params[:, -1]

    # A bit's reliability for a language is the mean probability it assigns to the correct sign.
    reliability = np.zeros(code.shape)
    np.add.at(
        reliability,
        sample.classes,
        sigmoid(targets * _compute_logits(features, weights, intercepts)),
    )
    reliability /= reliability.sum(axis=1, keepdims=True)
    return LanguageModel(
        list(map(str, sample.labels)), code, reliability, weights, intercepts
    )


def _compute_logits(
    features: SparseFeatures, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    scores_by_bit = np.array([features.times(bit_weights) for bit_weights in weights])
    return scores_by_bit.reshape(len(weights), len(features.lengths)).T + intercepts


def _extract_features(column: pa.Array) -> SparseFeatures:
    """Extract hashed byte n-grams (n = 2 to 4) from each lowercased, space-prefixed text."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    octets = texts.octets[: texts.bounds[-1]]
    row_indices = lengths_to_parent_indices(np.diff(texts.bounds))
    ngrams, features = octets.astype(np.uint64), []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | octets[offset:]
        in_same_text = row_indices[offset:] == row_indices[:-offset]
        features.append(
            (
                row_indices[offset:][in_same_text],
                ngrams[in_same_text] * _HASH_MULTIPLIER,
            )
        )
    return SparseFeatures.count(features, len(texts), _HASH_BITS).unit_roots()
