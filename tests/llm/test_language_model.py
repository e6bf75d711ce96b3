import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import seating
from lakeshore.llm.language_model import SamplerConfig, score_documents
from lakeshore.llm.seating import Prior
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, words_of

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=1, sweeps=1)


def compute_table_count_probabilities(dishes, parent_probs, prior):
    """Return P(dishes, table counts) by summing over all Chinese restaurant process seatings."""
    states = {(): 1.0}
    for n_seated, dish in enumerate(dishes):
        next_states = Counter()
        for tables, prob in states.items():
            prob /= prior.concentration + n_seated
            new_table_weight = prior.concentration + prior.discount * len(tables)
            next_states[(*tables, (dish, 1))] += (
                prob * new_table_weight * parent_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = (*tables[:i], (dish, size + 1), *tables[i + 1 :])
                    next_states[updated_tables] += prob * (size - prior.discount)
        states = next_states
    table_count_probs = Counter()
    for tables, prob in states.items():
        table_count_probs[
            tuple(np.bincount([dish for dish, _ in tables]).tolist())
        ] += prob
    return table_count_probs


def test_gibbs_sampler_converges_to_exact_table_count_posterior():
    prior = Prior(0.6, 2.0)
    parent_probs = np.array([0.3, 0.1])
    n_chains = 20_000
    exact = compute_table_count_probabilities(
        [0, 0, 0, 0, 0, 1, 1, 1], parent_probs, prior
    )
    rng = np.random.default_rng(0)
    tables = np.ones((n_chains, 2), int)
    for _ in range(12):
        weights = (
            prior.draw_opening_weight(tables.sum(axis=1), rng)[:, None] * parent_probs
        )
        customers = np.tile([5, 3], n_chains)
        tables = seating.resample_table_counts(
            customers, weights.ravel(), prior.discount, rng
        )
        tables = tables.reshape(n_chains, 2)
    observed = Counter(map(tuple, tables.tolist()))
    for state, prob in exact.items():
        assert observed[state] / n_chains == pytest.approx(
            prob / exact.total(), abs=0.012
        )


def test_log_likelihood_matches_exact_seating_probability():
    log_likelihood = seating.dish_log_likelihood(np.array([4, 2]), np.array([2, 1]))[
        :, None
    ]
    log_likelihood = log_likelihood + seating.restaurant_log_likelihood(
        np.array([6, 0]), np.array([3, 0])
    )
    for row, column in [(0, 0), (9, 4), (-1, -1)]:
        prior = Prior(seating.DISCOUNTS[row], seating.CONCENTRATIONS[column])
        exact = compute_table_count_probabilities([0, 0, 0, 0, 1, 1], [1, 1], prior)[
            2, 1
        ]
        assert log_likelihood[row, column] == pytest.approx(math.log(exact))


def test_resampled_table_counts_are_in_bounds_for_any_customer_count():
    customers = np.array([0, 1, 2, 256, 257, 10**12])
    for weight in (0.0, 1.0, 1e15):
        tables = seating.resample_table_counts(
            customers, weight, 0.8, np.random.default_rng(0)
        )
        assert np.all((np.minimum(customers, 1) <= tables) & (tables <= customers))


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has two highly likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (3 * word_id + rng.choice([1, 2] * 10 + [rng.randrange(40)])) % 40
        words.append(f"w{word_id}")
    return " ".join(words)


def test_predicts_held_out_text_from_context_regardless_of_partitioning(spark):
    # Skew the data: one bigram covers a third of all tokens, so its cell is split for scoring.
    texts = (
        [generate_markov_text(seed, 150) for seed in range(60)]
        + ["la " * 300] * 20
        + EDGE_CASE_TEXTS
    )
    texts += [
        " ".join(sorted(generate_markov_text(99, 150).split())),
        generate_markov_text(98, 5_000),
    ]
    train_mask = [i % 4 > 0 and i < len(texts) - 2 for i in range(len(texts))]
    docs_df = documents(spark, texts, "id", "learn", "score")
    train_filter = F.col("doc_id").isin(
        [i for i, is_train in enumerate(train_mask) if is_train]
    )
    scores, repartitioned_scores = (
        collect_sorted_by_id(
            score_documents(df, train_filter, SamplerConfig(1, 2, 2), block_bytes=2_000)
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert [row["score"] for row in scores] == pytest.approx(
        [row["score"] for row in repartitioned_scores]
    )

    doc_tokens = [[*words_of(text), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(doc_tokens, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, tokens in zip(scores, doc_tokens, strict=True):
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), counts.total())
        assert row["n_known"] == sum(token in counts for token in tokens)
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(unigram_score)
        assert -math.inf < row["score"] < 0
    assert all(row["perplexity"] < 5 for row in [*scores[:60:4], scores[-1]])
    assert scores[-2]["perplexity"] > 40


def test_multi_hop_bigram_routing_preserves_scores(spark):
    texts = (
        [generate_markov_text(seed, 150) for seed in range(40)]
        + ["la " * 300] * 10
        + EDGE_CASE_TEXTS
    )
    docs_df = documents(spark, texts)
    train_filter = F.expr("doc_id % 4 > 0")
    single_hop, multi_hop = (
        collect_sorted_by_id(
            score_documents(
                docs_df, train_filter, FAST_SAMPLER, block_bytes=2_000, fan_out=fan_out
            )
        )
        for fan_out in (1_000, 2)
    )
    assert multi_hop == single_hop


def test_scores_match_predictive_distribution_when_seating_is_deterministic(spark):
    docs_df = documents(spark, ["a b", "b", "new"])
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_documents(docs_df, F.expr("doc_id = 0"), FAST_SAMPLER)
        )
    ]
    # Three contexts have one observation each. The root vocabulary is a, b, EOS and UNK.
    p_unknown = (1 + 0.5 * 3) / (1 + 3) / 4
    p_known = (1 - 0.5) / (1 + 3) + p_unknown
    backoff = 10 ** scores[2] / (p_unknown * p_known)
    p_seen_bigram = 1 - backoff + backoff * p_known
    assert 0 < backoff < 1
    assert scores[:2] == pytest.approx(
        [3 * math.log10(p_seen_bigram), math.log10(backoff * p_known * p_seen_bigram)]
    )


def test_handles_empty_training_set_and_duplicate_or_null_ids(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "c")], "doc_id int, text string"
    )
    [row] = collect_sorted_by_id(
        score_documents(docs_df, F.lit(None).cast("boolean"), FAST_SAMPLER)
    )
    assert list(row.values()) == [1, 6, 0, 0, 0.0, 0.0, 1.0]


def test_empty_input_returns_no_scores(spark):
    scores_df = score_documents(documents(spark, []))
    assert scores_df.isEmpty() and scores_df.columns[:2] == ["doc_id", "n_tokens"]
