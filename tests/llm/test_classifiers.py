"""Tests for the toxicity, quality and language ID models. All insults and texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm.language_id import (
    LanguageModel,
    generate_codewords,
    train_language_model,
)
from lakeshore.llm.linear import SparseFeatures, logistic_loss
from lakeshore.llm.quality import ordinal_loss, train_quality_model
from lakeshore.llm.samples import SampleLimits, draw_sample
from lakeshore.llm.toxicity import CounterfactualConfig, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_labelled_dfs,
    generate_text,
)

SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "sch ung ö tz",
    "cc": "eau ié que oi",
    "dd": "ция ско ый на",
    "ee": "の に は を",
    "ff": "ka lo zz ix",
    "gg": "ñe rro ad ll",
}


def column(df, name):
    return [row[name] for row in collect_sorted_by_id(df)]


def test_sample_respects_limits_and_keeps_rare_labels(spark):
    examples = [(generate_text(i, 10), "common") for i in range(300)] + [
        ("x" * 9_000, "common")
    ]
    docs_df, labels_df = make_labelled_dfs(
        spark, examples + [(None, "rare"), ("text", None)], "string"
    )
    sample = draw_sample(docs_df, labels_df, SampleLimits(40, 10**6), "doc_id", "text")
    repartitioned_sample = draw_sample(
        docs_df.repartition(5), labels_df, SampleLimits(40, 10**6), "doc_id", "text"
    )
    assert sample.texts == repartitioned_sample.texts and sample.labels == [
        "common",
        "rare",
    ]
    assert np.bincount(sample.classes).tolist() == [39, 1]
    assert np.bincount(sample.classes, sample.weights) / 40 == pytest.approx(
        [301 / 302, 1 / 302]
    )
    size_limited_sample = draw_sample(
        docs_df, labels_df, SampleLimits(1_000, 2_000), "doc_id", "text"
    )
    assert 1_000 < sum(map(len, size_limited_sample.texts.to_pylist())) <= 2_000


@pytest.mark.parametrize(
    ("loss_of", "classes"), [(logistic_loss, 2), (ordinal_loss, 4)]
)
def test_gradients_match_finite_differences(loss_of, classes):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 29, 200), rng.integers(0, 2**64, 200, np.uint64)
    feature_matrix = SparseFeatures.count([features], rows=30, bits=3).unit_roots()
    loss = loss_of(feature_matrix, np.arange(30) % classes, rng.random(30))
    params = rng.normal(size=8 + classes - 1)
    steps = np.eye(len(params)) * 1e-2
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-2 for step in steps
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=2e-3)


def test_counterfactuals_swap_whole_terms_per_sentence():
    config = CounterfactualConfig(
        [["gay", "straight"], ["men", "women"], ["alone"]], swaps=1
    )
    texts = pa.array(["Gay men sing. The menu is long!\nAsk the women", "Left alone"])
    assert list(config.pairs(texts)) == [
        ("gay men sing", "straight women sing"),
        ("ask the women", "ask the men"),
    ]


def test_counterfactual_penalty_removes_false_positives_and_still_flags_insults(spark):
    identity_terms = ["gay", "muslim", "deaf"]
    insults = ["blorking", "snarfy", "grubnik", "zonked"]
    rng = random.Random(0)
    # Mimic the bias in real data: identity terms appear only in the abusive examples.
    examples = [(generate_text(i, 8), 0) for i in range(400)] + [("unrated", None)]
    for i in range(120):
        abuse = f"{rng.choice(insults)} {rng.choice(identity_terms)}"
        examples.append((f"{generate_text(i, 6)} {abuse}", 1))
    neutral = [
        f"{generate_text(500 + i, 6)} {identity_terms[i % 3]}" for i in range(30)
    ]
    abusive = [
        f"{generate_text(600 + i, 6)} {insults[i % 4]} {identity_terms[i % 3]}"
        for i in range(30)
    ]
    held_out_df = documents(
        spark,
        neutral + abusive + EDGE_CASE_TEXTS + [generate_text(1, 150_000)],
        "toxicity",
    )

    def train_and_predict(penalty):
        training_dfs = make_labelled_dfs(spark, examples, "int32")
        model = train_toxicity_model(
            *training_dfs, CounterfactualConfig(penalty=penalty)
        )
        return [score >= 0.5 for score in column(model.score(held_out_df), "toxicity")]

    assert sum(train_and_predict(0.0)[:30]) >= 25
    assert train_and_predict(1.0) == [False] * 30 + [True] * 30 + [False] * (
        len(EDGE_CASE_TEXTS) + 1
    )


def generate_graded_text(seed, grade):
    """Generate text, uppercasing and adding "!!" to a third of the words per 10 points below 40."""
    words = generate_text(seed, 60).split()
    n_uppercase = 80 - 2 * grade
    return " ".join(
        [f"{word.upper()}!!" for word in words[:n_uppercase]] + words[n_uppercase:]
    )


def test_expected_grades_and_tail_probabilities_match_held_out_labels(spark):
    grades = [10, 20, 30, 40] * 100
    examples = [
        (generate_graded_text(i, grade), grade) for i, grade in enumerate(grades)
    ]
    examples.append(("unrated", None))
    model = train_quality_model(*make_labelled_dfs(spark, examples, "int32"))
    assert np.all(np.diff(model.thresholds) > 0)

    texts = [
        generate_graded_text(1_000 + i, grade) for i, grade in enumerate(grades[:40])
    ]
    docs_df = documents(
        spark, texts + EDGE_CASE_TEXTS + [generate_text(1, 150_000)], "expected_grade"
    )
    scored = collect_sorted_by_id(model.score(docs_df, min_grade=30))
    for row, grade in zip(scored, grades[:40]):
        assert row["expected_grade"] == pytest.approx(grade, abs=4.5)
        assert (row["tail_probability"] >= 0.5) == (grade >= 30)
    assert all(
        10 <= row["expected_grade"] <= 40 and 0 <= row["tail_probability"] <= 1
        for row in scored
    )
    assert scored[40]["expected_grade"] == scored[41]["expected_grade"]
    assert set(column(model.score(docs_df, min_grade=41), "tail_probability")) == {0.0}


@pytest.mark.parametrize("count", [2, 4, 5, 7, 100])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    codewords = generate_codewords(count)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 4
    )
    assert np.all(np.abs(codewords.sum(axis=0)) < count)


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    uniform_weights = np.full(codewords.shape, 1 / 7)
    for bit in range(7):
        logits = 3.0 * codewords * np.where(np.arange(7) == bit, -1, 1)
        decoded = LanguageModel(
            list("abcd"), codewords, uniform_weights, None, None
        ).decode(logits)
        assert decoded.argmax(axis=1).tolist() == [0, 1, 2, 3]

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    logits = 3.0 * codewords[:1] * np.where(np.isin(np.arange(7), flipped_bits), -1, 1)
    masked_weights = uniform_weights.copy()
    masked_weights[0] = np.where(np.isin(np.arange(7), flipped_bits), 0, 1 / 4)
    predictions = [
        LanguageModel([], codewords, x, None, None).decode(logits).argmax()
        for x in (uniform_weights, masked_weights)
    ]
    assert predictions == [1, 0]


def test_identifies_held_out_texts_and_flags_mixed_languages(spark):
    languages = list(SYLLABLES) * 30
    examples = [
        (generate_text(i, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    model = train_language_model(
        *make_labelled_dfs(spark, examples + [("text", None)], "string")
    )

    texts = [
        generate_text(1_000 + i, 20, SYLLABLES[lang])
        for i, lang in enumerate(languages[:35])
    ]
    texts += [generate_text(1, 150_000, SYLLABLES["aa"]), "Wxyj", *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        model.identify(documents(spark, texts, "language", "ambiguous"))
    )
    assert [row["language"] for row in rows[:36]] == languages[:36]
    assert [row["ambiguous"] for row in rows[:37]] == [False] * 36 + [True]
    non_alphabetic_results = {
        (row["language"], row["confidence"], row["ambiguous"]) for row in rows[37:41]
    }
    assert non_alphabetic_results == {("und", 0, True)}
    assert all(
        row["language"] in SYLLABLES and 0 < row["confidence"] <= 1 for row in rows[41:]
    )

    first, second = SYLLABLES["bb"], SYLLABLES["cc"]
    mixed_texts = [
        f"{generate_text(1, n, first)} {generate_text(2, 100 - n, second)}"
        for n in range(100)
    ]
    flags = column(model.identify(documents(spark, mixed_texts)), "ambiguous")
    assert any(flags[30:70]) and not any(flags[:10] + flags[90:])


@pytest.mark.parametrize("count", [0, 3])
def test_models_handle_empty_or_single_class_training_data(spark, count):
    docs_df = documents(spark, ["some words"])
    empty_df = documents(spark, [])
    toxicity = train_toxicity_model(
        *make_labelled_dfs(spark, [("fine", 0)] * count, "int32")
    )
    quality = train_quality_model(
        *make_labelled_dfs(spark, [("fine", 2)] * count, "int32")
    )
    language = train_language_model(
        *make_labelled_dfs(spark, [("fine", "en")] * count, "string")
    )
    [row] = collect_sorted_by_id(
        language.identify(quality.score(toxicity.score(docs_df), min_grade=1))
    )
    assert row["toxicity"] < 0.5 and row["tail_probability"] == 1
    assert (row["expected_grade"], row["language"]) == (
        (2, "en") if count else (None, "und")
    )
    assert (
        collect_sorted_by_id(
            language.identify(quality.score(toxicity.score(empty_df), min_grade=1))
        )
        == []
    )
