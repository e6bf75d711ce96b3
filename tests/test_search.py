import numpy as np
import pytest

from lakeshore.functions.vectors import is_valid_vector
from lakeshore.jobs.vector_index import (
    VectorIndex,
    build_versioned_index,
    find_related_passages,
    update_versioned_index,
)
from lakeshore.models.embedding import QUERY_TASK, LazyModel
from lakeshore.operators import retrieval
from lakeshore.operators.similarity import SearchLimits, nearest, range_search
from lakeshore.plans import search_sql
from lakeshore.schemas import LOADED_VECTORS
from lakeshore.sources.exports import read_table
from tests import expectations
from tests.support import (
    assert_matches_sql,
    at,
    get_final_plan,
    make_df,
    records,
    run_sql,
    sample_data_path,
    collect_tuples,
    write_table,
)

SMALL_TILE_LIMITS = SearchLimits(broadcast_rows=3, tile_rows=16)


@pytest.fixture
def inputs(spark, odd_data):
    return [
        read_table(spark, odd_data, name)
        for name in ("support_questions", "doc_embeddings")
    ]


def make_vectors_df(spark, id_col, vectors):
    rows = [
        (i, vector and list(map(float, vector))) for i, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, f"{id_col} bigint, embedding array<double>")


def test_nearest_is_scale_invariant_and_breaks_ties_by_lowest_id(spark):
    vectors = [
        [1, 1],
        [1e300, 0],
        [1e-300, 0],
        [0, 1],
        [-1, 0],
        [0, 0],
        None,
        [1, 0, 0],
        [],
    ]
    questions = make_vectors_df(spark, "query_id", [[3, 0], [0, 0]])
    hits = nearest(
        questions, make_vectors_df(spark, "vector_id", vectors), 9, dimensions=2
    )
    assert collect_tuples(hits) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 0.0),
        (0, 3, 0, 0.292893),
        (0, 4, 3, 1.0),
        (0, 5, 4, 2.0),
    ]


@pytest.mark.parametrize(
    ("search", "sql"),
    [
        pytest.param(retrieval.search_vectors, search_sql.VECTOR_TOPK, id="all"),
        pytest.param(retrieval.search_area, search_sql.SEARCH_WITHIN_AREA, id="area"),
        pytest.param(
            retrieval.search_manuals, search_sql.SEARCH_TOP_DOCUMENTS, id="manuals"
        ),
        pytest.param(
            retrieval.search_as_asked, search_sql.STREAM_QUESTION_SEARCH, id="as asked"
        ),
    ],
)
def test_search_falls_back_to_tiling_above_broadcast_limit(
    inputs, odd_data, search, sql
):
    hits = search(*inputs, limits=SMALL_TILE_LIMITS)
    assert_matches_sql(hits, sql, odd_data)
    assert "FlatMapCoGroupsInArrow" in get_final_plan(hits)


def test_tiled_range_search_returns_all_matching_pairs(inputs, odd_data):
    questions, vectors = inputs
    passages = vectors.select("vector_id", "chunk_id", "embedding")
    pairs = range_search(
        questions, passages, 0.2, limits=SearchLimits(broadcast_bytes=100, tile_rows=16)
    )
    assert_matches_sql(pairs, search_sql.COSINE_RANGE_JOIN, odd_data)
    assert "FlatMapCoGroupsInArrow" in get_final_plan(pairs)


def test_tiled_search_supports_self_join(inputs):
    passages = inputs[1].selectExpr("vector_id", "embedding", "vector_id % 2 AS cell")
    queries = passages.withColumnRenamed("vector_id", "query_id")
    tiled_hits = nearest(queries, passages, limits=SMALL_TILE_LIMITS)
    assert collect_tuples(tiled_hits) == collect_tuples(nearest(queries, passages))


def test_search_results_are_independent_of_arrow_batch_size(
    inputs, odd_data, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_matches_sql(
        retrieval.search_manuals(*inputs), search_sql.SEARCH_TOP_DOCUMENTS, odd_data
    )


def test_search_text_embeds_questions_with_query_task(spark):
    model = LazyModel(
        lambda: lambda texts, task: [[task == QUERY_TASK, 0]] * len(texts), 2
    )
    questions = spark.createDataFrame([(1, "why?")], "query_id bigint, content string")
    passages = make_vectors_df(spark, "vector_id", [[0, 1], [1, 0]])
    assert collect_tuples(retrieval.search_text(questions, passages, model, k=1)) == [
        (1, 1, 1, 0.0)
    ]


def test_search_with_zero_vectors_assigns_them_distance_one(spark):
    questions = make_vectors_df(spark, "query_id", [[0], [1]])
    passages = make_vectors_df(spark, "vector_id", [[-1], [0], [1]])
    hits = retrieval.search_with_zero_vectors(questions, passages, dimensions=1, k=2)
    assert collect_tuples(hits) == [
        (0, 1, 0, 1.0),
        (0, 2, 1, 1.0),
        (1, 1, 2, 0.0),
        (1, 2, 1, 1.0),
    ]


def test_index_search_is_exact_with_full_probe_and_expands_to_reach_k(
    inputs, odd_data, house
):
    questions, vectors = inputs
    location = house.retrieval / "index"
    with pytest.raises(FileNotFoundError):
        VectorIndex(location)
    VectorIndex.build(
        vectors.select(*retrieval.HIT_COLUMNS, "embedding"), location, n_cells=60
    )
    index = VectorIndex(location)
    exhaustive_hits = index.search(questions, n_probes=60, n_groups=200)
    assert_matches_sql(exhaustive_hits, search_sql.VECTOR_TOPK, odd_data)
    hit_counts = index.search(questions, k=30, n_probes=1).groupBy("query_id").count()
    assert collect_tuples(hit_counts.select("count").distinct()) == [(30,)]


@pytest.mark.parametrize("spread", [0.3, 100.0], ids=["clustered", "unclustered"])
def test_related_passages_recall_with_skewed_source_and_duplicate_vectors(
    spark, house, tmp_path, spread
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 64)).repeat(45, axis=0)
    vectors = centroids + spread * rng.normal(size=centroids.shape)
    vectors[::3] = vectors[0]
    rows = [
        {
            "vector_id": i,
            "source_uri": "hot" if i < 300 else f"m{i // 7}",
            "embedding": vector,
        }
        for i, vector in enumerate(vectors.tolist())
    ]
    data_dir = write_table(tmp_path, "doc_embeddings", rows)
    related_df = find_related_passages(
        read_table(spark, data_dir, "doc_embeddings"), house.retrieval
    )
    expectations.related_passages(
        records(related_df), lambda sql: run_sql(sql, data_dir).to_pylist()
    )


def test_related_passages_recall_with_many_groups_per_cell(spark, house):
    data_dir = sample_data_path("sf0.01")
    vectors = read_table(spark, data_dir, "doc_embeddings")
    related_df = find_related_passages(vectors, house.retrieval, group_rows=3)
    expectations.related_passages(
        records(related_df), lambda sql: run_sql(sql, data_dir).to_pylist()
    )


def test_splitting_oversized_cell_reduces_candidate_pairs_and_preserves_rows(
    spark, house
):
    vectors = read_table(spark, sample_data_path("sf0.01"), "doc_embeddings")
    valid_df = vectors.where(is_valid_vector("embedding")).select(
        "vector_id", "embedding"
    )
    index = VectorIndex.build(
        valid_df, house.retrieval, n_cells=1, recall=0.9, group_rows=8
    )
    assert collect_tuples(index.read(), "vector_id") == collect_tuples(
        valid_df, "vector_id"
    )
    group_sizes = [
        size
        for (size,) in collect_tuples(index.read().groupBy("pivot").count(), "count")
    ]
    assert sum(group_sizes[-index.n_groups :]) < 0.25 * sum(group_sizes)


def test_index_keeps_latest_load_per_manual_after_out_of_order_and_replayed_updates(
    spark, house
):
    def make_batch(*rows):
        rng = np.random.default_rng(rows[0][0])
        columns = ("vector_id", "source_uri", "loaded_at", "embedding")
        values = [
            (vector_id, uri, at(f"2025-01-0{day}"), rng.random(dim))
            for vector_id, uri, day, dim in rows
        ]
        return make_df(
            spark, LOADED_VECTORS, [dict(zip(columns, x)) for x in values]
        ).select(*columns)

    initial_batch = make_batch(
        (1, "a", 1, 64), (2, "b", 1, 64), (3, None, 1, 64), (4, "c", 1, 64)
    )
    initial_index = build_versioned_index(initial_batch, house.retrieval)
    newer_batch = make_batch((5, "a", 3, 64), (6, "b", 3, 0), (7, None, 3, 64))
    for batch in (newer_batch, make_batch((8, "b", 2, 64)).union(newer_batch)):
        index = update_versioned_index(batch, house.retrieval)
        assert collect_tuples(index.read(), "vector_id") == [(3,), (4,), (5,), (7,)]
    np.testing.assert_array_equal(index.cells.centres, initial_index.cells.centres)
