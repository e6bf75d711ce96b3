import math

import numpy as np
import pytest

from lakeshore.llm.ball_tree import TopKSearch
from lakeshore.llm.top_k import top_inner_products
from tests.support import assert_same_rows, collect_tuples


def make_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(rows, queries, k, skip_own_id):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if not (skip_own_id and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_matches_brute_force_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(1)
    # Small component values produce many ties, and a third of the rows share the same vector.
    matrix = rng.integers(-2, 3, (450, 4)) * (1 if kind == "bigint" else 0.25)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -100))
    vectors_df = make_vectors_df(spark, rows, kind)
    queries_df = make_vectors_df(spark, rows[::7], kind)
    hits_df = top_inner_products(
        vectors_df, queries_df, 5, kind == "bigint", tile_rows=40, leaf_size=4
    )
    assert_same_rows(
        collect_tuples(hits_df), brute_force_top_k(rows, rows[::7], 5, kind == "bigint")
    )


def test_clustering_and_initial_score_threshold_prune_ball_tree():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(64, 8)).repeat(64, axis=0) + rng.normal(
        0, 0.01, (4096, 8)
    )
    queries, ids = vectors[::100], np.arange(4096)
    exact_scores = np.sort(queries @ vectors.T)[:, :-4:-1]

    def search(thresholds):
        state = TopKSearch(
            queries, thresholds.repeat(3, 1), np.full((len(queries), 3), 10**6), None
        )
        state.run(vectors, ids, leaf_size=16)
        return state

    baseline = search(np.full((len(queries), 1), -np.inf))
    with_threshold = search(exact_scores[:, -1:] - 1e-9)
    assert np.allclose(baseline.scores, exact_scores) and np.allclose(
        with_threshold.scores, exact_scores
    )
    assert with_threshold.scored < baseline.scored < 0.25 * len(queries) * len(vectors)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [1.0, 1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, valid_rows + invalid_rows + [(1, [1.0, 2.0]), (2, [0.0])], "double"
    )
    vectors_df = vectors_df.selectExpr("*", "'x' AS id", "'x' AS score", "'x' AS shard")
    hits_df = top_inner_products(vectors_df, vectors_df, k=5, skip_own_id=True)
    assert_same_rows(
        collect_tuples(hits_df), brute_force_top_k(valid_rows, valid_rows, 5, True)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    vectors_df = make_vectors_df(spark, rows + [(4, [2**40, 0])])
    hits_df = top_inner_products(vectors_df, vectors_df, k=2)
    assert collect_tuples(hits_df) == sorted(brute_force_top_k(rows, rows, 2, False))


def test_empty_vectors_or_queries_return_no_hits(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df).isEmpty()
        and top_inner_products(empty_df, non_empty_df).isEmpty()
    )
