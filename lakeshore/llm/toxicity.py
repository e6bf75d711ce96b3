"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often names the group it targets, so a naive classifier learns to flag the identity
terms themselves. Counterfactual logit pairing mitigates this: each labelled sentence containing an
identity term is paired with copies that name other groups, and the squared logit differences are
added to the loss (Garg et al., "Counterfactual fairness in text classification through robustness",
2019). The model is a logistic regression on hashed words and word prefixes. Each feature's prior
standard deviation grows with its naive Bayes log-count ratio (Wang and Manning, "Baselines and
bigrams", 2012).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeshore.llm.arrays import mix64
from lakeshore.llm.linear import SparseFeatures, logistic_loss, minimise, sigmoid
from lakeshore.llm.samples import Sample, SampleLimits, draw_sample
from lakeshore.llm.texts import (
    NON_ALPHANUMERIC,
    TextBuffer,
    map_slices,
    iter_slices,
    to_struct_array,
    with_struct_fields,
)

# English identity terms. Terms in the same list are grammatically interchangeable.
IDENTITY_TERMS = (
    """african american arab asian atheist autistic bisexual black blind buddhist catholic chinese
    christian deaf disabled elderly european female foreign gay heterosexual hindu hispanic
    homosexual indian indigenous jewish latino lesbian male mexican muslim nonbinary protestant
    queer sikh straight trans transgender white young""".split(),
    "boy foreigner girl immigrant jew man person refugee woman".split(),
    """africans americans arabs asians atheists boys buddhists catholics christians europeans
    foreigners gays girls hindus immigrants indians jews latinos lesbians men mexicans muslims
    people protestants refugees sikhs women""".split(),
)

_HASH_BITS = 21
_STEM_BYTES = (4, 5, 6, 7)
_SMOOTHING_TEXTS = 4


@dataclass(frozen=True)
class CounterfactualConfig:
    """Settings for counterfactual logit pairing.

    Each sentence containing one of ``terms`` produces ``swaps`` counterfactuals. ``penalty`` is
    their weight in the loss.
    """

    terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps: int = 4
    penalty: float = 1.0

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield lowercase ``(sentence, counterfactual)`` pairs with every identity term swapped."""
        substitutes = {
            term: sorted(set(group) - {term}) for group in self.terms for term in group
        }
        substitutes = {term: others for term, others in substitutes.items() if others}
        if not substitutes:
            return
        term_pattern = "|".join(
            map(re.escape, sorted(substitutes, key=len, reverse=True))
        )
        term_regex = re.compile(rf"\b(?:{term_pattern})\b")
        rng = np.random.default_rng(0)

        def swap_term(match: re.Match) -> str:
            return substitutes[match[0]][rng.integers(len(substitutes[match[0]]))]

        for text_slice in iter_slices(texts):
            sentences = pc.split_pattern_regex(
                pc.utf8_lower(texts[text_slice]), r"[.!?\n]+"
            ).flatten()
            candidates = sentences.filter(
                pc.match_substring_regex(sentences, term_pattern)
            )
            for sentence in filter(term_regex.search, candidates.to_pylist()):
                yield from (
                    (sentence, term_regex.sub(swap_term, sentence))
                    for _ in range(self.swaps)
                )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: non-zero hash buckets, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``toxicity`` column with the probability that the text as a whole is toxic.

        Null texts and texts without words are scored from the intercept alone. Rows are scored
        independently, so duplicates are kept and get the same score. An existing ``toxicity``
        column is overwritten.
        """

        def make_scorer():
            weights = np.zeros(1 << _HASH_BITS, np.float32)
            weights[self.buckets] = self.weights
            return lambda texts: to_struct_array(
                toxicity=sigmoid(
                    _extract_features(texts).times(weights) + self.intercept
                )
            )

        return with_struct_fields(
            documents, map_slices(text_column, make_scorer, "struct<toxicity: double>")
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    counterfactuals: CounterfactualConfig = CounterfactualConfig(),
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity classifier on a sample capped by ``limits``.

    ``labels`` has two columns: an id and a label (1 or true for toxic). Null labels are ignored.
    If there are no toxic examples, every text scores below 0.5.
    """
    return _fit(
        draw_sample(documents, labels, limits, id_column, text_column), counterfactuals
    )


def _fit(sample: Sample, counterfactuals: CounterfactualConfig) -> ToxicityModel:
    is_toxic = np.array(sample.labels, bool)[sample.classes]
    if not is_toxic.any():
        return ToxicityModel(
            np.empty(0, np.int32), np.empty(0), -np.log(len(is_toxic) + 2)
        )
    features = SparseFeatures.of(sample.texts, _extract_features)
    label_loss = logistic_loss(features, is_toxic, sample.weights)
    original, swapped = _extract_pair_features(counterfactuals.pairs(sample.texts))
    pair_weight = counterfactuals.penalty / max(counterfactuals.swaps, 1)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = label_loss(params)
        logit_diffs = original.times(params) - swapped.times(params)
        penalty_gradient = original.weighted_sum(logit_diffs) - swapped.weighted_sum(
            logit_diffs
        )
        gradient[:-1] += 2 * pair_weight * penalty_gradient
        return loss + pair_weight * logit_diffs @ logit_diffs, gradient

    params = minimise(
        compute_loss,
        np.append(_compute_prior_stddevs(features, is_toxic), 3.0),
        steps=60,
    )
    buckets = np.flatnonzero(params[:-1]).astype(np.int32)
    return ToxicityModel(buckets, params[buckets].astype(np.float32), float(params[-1]))


def _extract_pair_features(pairs: Iterable[tuple[str, str]]) -> list[SparseFeatures]:
    text_columns = list(zip(*pairs)) or [(), ()]
    return [
        SparseFeatures.of(pa.array(texts, pa.string()), _extract_features)
        for texts in text_columns
    ]


def _compute_prior_stddevs(
    features: SparseFeatures, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute each feature's prior standard deviation from its naive Bayes log-count ratio.

    The result is large for features much more likely in toxic texts, and 0 for those no more
    likely than in clean texts.
    """
    binarized = replace(
        features, values=np.broadcast_to(np.float32(1), features.values.shape)
    )
    toxic_counts = binarized.weighted_sum(is_toxic * 1.0)
    clean_counts = binarized.weighted_sum(~is_toxic * 1.0)
    toxic_fraction = (toxic_counts.sum() + 1) / (len(features.values) + 2)
    lift = (toxic_counts / toxic_fraction + _SMOOTHING_TEXTS) / (
        clean_counts / (1 - toxic_fraction) + _SMOOTHING_TEXTS
    )
    return 10 * np.maximum(np.log(lift), 0) ** 2


def _extract_features(column: pa.Array) -> SparseFeatures:
    texts = TextBuffer.of(pc.utf8_lower(column))
    words = texts.words(NON_ALPHANUMERIC)
    text_indices = words.owners
    features = [(text_indices, words.hashes())]
    for length in _STEM_BYTES:
        has_prefix = words.lengths >= length
        features.append(
            (
                text_indices[has_prefix],
                mix64(texts.peek(words.starts[has_prefix], length)),
            )
        )
    return SparseFeatures.count(features, len(texts), _HASH_BITS).unit_roots()
