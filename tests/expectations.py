"""Expected results for each named query: its reference SQL output or a brute-force bound."""

from __future__ import annotations

import importlib
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame

from lakeshore.models.answers import NO_ANSWER
from lakeshore.plans import (
    customers_sql,
    documents_sql,
    items_sql,
    sales_sql,
    search_sql,
)
from lakeshore.plans.common_sql import CURRENT_VERSIONS_CTE
from lakeshore.plans.documents_sql import IS_VALID_EMBEDDING
from tests.support import assert_matches_sql, assert_same_rows, at, records, run_sql


def verify_query_result(query, result_df: DataFrame, data_dir: str) -> None:
    """Verify a result against the query's reference SQL, or else the same-named check here."""
    name = query.__name__
    sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    if sql:
        json_columns = {"record", "raw"}.intersection(result_df.columns)
        assert_matches_sql(result_df, sql, data_dir, sorted(json_columns))
    else:
        globals()[name](
            records(result_df), lambda sql: run_sql(sql, data_dir).to_pylist()
        )


def profile_silver_columns(rows, sql):
    exact = _index_by_key(
        sql(items_sql.EXACT_COLUMN_PROFILE), "ingest_date", "column_name"
    )
    for row, expected in _pair_by_key(
        _index_by_key(rows, "ingest_date", "column_name"), exact
    ):
        assert (row["n_rows"], row["n_nulls"]) == (
            expected["n_rows"],
            expected["n_nulls"],
        )
        _assert_estimate(row["approx_distinct"], expected["n_distinct"])


def approx_active_customers(rows, sql):
    exact = _index_by_key(
        sql(sales_sql.EXACT_ACTIVE_CUSTOMERS), "region_id", "sale_date"
    )
    for row, expected in _pair_by_key(
        _index_by_key(rows, "region_id", "sale_date"), exact
    ):
        assert row["n_sales"] == expected["n_sales"]
        _assert_estimate(row["customers_1d"], expected["customers_1d"])
        _assert_estimate(row["customers_30d"], expected["customers_30d"])


def approx_amount_percentiles(rows, sql):
    exact = sql("""SELECT region_id, customer_segment, list(total_amount) AS amounts
                   FROM fact_sales WHERE isfinite(total_amount) GROUP BY ALL""")
    key = ("region_id", "customer_segment")
    for row, expected in _pair_by_key(
        _index_by_key(rows, *key), _index_by_key(exact, *key)
    ):
        amounts = np.array(expected["amounts"])
        assert row["n_amounts"] == len(amounts)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in amounts
            assert (amounts < row[name]).mean() <= quantile + 0.005
            assert (amounts <= row[name]).mean() >= quantile - 0.005


def load_customer_dimension(rows, sql):
    _assert_dimension(rows, sql(customers_sql.DIMENSION_AFTER_STAGED_CUSTOMERS), sql)


def refresh_dimension_from_transactions(rows, sql):
    _assert_dimension(rows, sql(customers_sql.DIMENSION_AFTER_STAGED_ITEMS), sql)


def replay_customer_loads(rows, sql):
    versions = _group_by_column(sql("FROM dim_customers"), "customer_id")
    daily_changes = sql("""
        FROM stg_customers WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, event_ts::DATE
                                   ORDER BY event_ts DESC, segment DESC, country DESC) = 1
        ORDER BY event_ts""")
    for change in daily_changes:
        effective_ts = at(change.pop("event_ts").date().isoformat()) + timedelta(1)
        history = versions[change["customer_id"]]
        active = [version for version in history if version["is_active"]]
        value_pairs = [
            (change[name], old[name])
            for old in active
            for name in ("segment", "country")
        ]
        if not active or any(
            None not in pair and pair[0] != pair[1] for pair in value_pairs
        ):
            for version in active:
                version.update(is_active=False, end_date=effective_ts)
            scd_fields = {
                "is_active": True,
                "start_date": effective_ts,
                "end_date": None,
            }
            history.append({"customer_sk": None, **change, **scd_fields})
    _assert_dimension(
        rows, [version for history in versions.values() for version in history], sql
    )


def predict_missing_segment(rows, sql):
    buyers = sql(
        f"WITH {CURRENT_VERSIONS_CTE} FROM current_versions SEMI JOIN fact_sales USING (customer_id)"
    )
    label_counts = Counter(
        buyer["segment"] for buyer in buyers if buyer["segment"] is not None
    )
    for row, buyer in _pair_by_key(
        _index_by_key(rows, "customer_id"), _index_by_key(buyers, "customer_id")
    ):
        assert row["known_segment"] == buyer["segment"]
        leave_one_out_counts = label_counts - Counter([buyer["segment"]])
        assert row["predicted_segment"] in (leave_one_out_counts or [None])
    if label_counts.total() >= 500:
        n_correct = sum(
            row["predicted_segment"] == row["known_segment"] for row in rows
        )
        assert n_correct >= max(label_counts.values()) + 0.25 * label_counts.total()


def forecast_daily_sales(rows, sql):
    key = ("region_id", "customer_segment", "sale_date")
    sales = sql(f"SELECT {', '.join(key)}, count(*) AS n FROM fact_sales GROUP BY ALL")
    counts = Counter(
        {group_key: row["n"] for group_key, row in _index_by_key(sales, *key).items()}
    )
    last_day = max((day for *_, day in counts), default=None)
    series = {
        (region, segment)
        for region, segment, day in counts
        if (last_day - day).days >= 14
    }
    expected = {
        (*pair, last_day - timedelta(days_back)): days_back
        for pair in series
        for days_back in range(14)
    }
    forecast_error = baseline_error = 0
    for row, days_back in _pair_by_key(_index_by_key(rows, *key), expected):
        region, segment, day = (row[name] for name in key)
        assert row["actual"] == counts[region, segment, day]
        assert 0 <= row["forecast"] < np.inf
        same_weekday = day - timedelta(7 if days_back >= 7 else 14)
        forecast_error += abs(row["actual"] - row["forecast"])
        baseline_error += abs(row["actual"] - counts[region, segment, same_weekday])
    assert forecast_error <= baseline_error


def train_corpus_embedder(rows, sql):
    passages = _index_by_key(
        sql("FROM doc_embeddings WHERE content IS NOT NULL"), "vector_id"
    )
    questions = sql(r"FROM support_questions WHERE regexp_matches(content, '\pL')")
    hits = _validate_ranked_hits(rows, "query_id", "vector_id")
    assert set(hits) == {question["query_id"] for question in questions if passages}
    hits_by_text = {}
    for question in questions:
        query_hits = hits[question["query_id"]]
        assert len(query_hits) == min(5, len(passages))
        assert all(
            0 <= hit["distance"] <= 2 and (hit["vector_id"],) in passages
            for hit in query_hits
        )
        assert (
            hits_by_text.setdefault(question["content"].lower(), query_hits)
            == query_hits
        )


def generate_support_answers(rows, sql):
    contexts = _index_by_key(sql(search_sql.RETRIEVAL_CONTEXT), "query_id")
    for row, context_row in _pair_by_key(_index_by_key(rows, "query_id"), contexts):
        assert row["grounded"] == bool(
            context_row["question"] and context_row["context"]
        )
        if row["grounded"]:
            assert set(row["answer"].split()) <= set(context_row["context"].split())
        else:
            assert row["answer"] == NO_ANSWER


def vector_topk_indexed(rows, sql):
    questions, query_vectors = _load_valid_embeddings(sql, "support_questions")
    passages, passage_vectors = _load_valid_embeddings(sql, "doc_embeddings")
    hits = _validate_ranked_hits(rows, "query_id", "vector_id")
    _assert_recall(
        hits,
        [row["query_id"] for row in questions],
        passages,
        1 - query_vectors @ passage_vectors.T,
    )
    passages_by_id = _index_by_key(passages, "vector_id")
    for row in rows:
        passage = passages_by_id[(row["vector_id"],)]
        assert all(
            row[name] == passage[name] for name in ("doc_id", "chunk_id", "content")
        )


def update_vector_index(rows, sql):
    questions, query_vectors = _load_valid_embeddings(sql, "support_questions")
    is_latest = "loaded_at = max(loaded_at) OVER (PARTITION BY source_uri)"
    passages, passage_vectors = _load_valid_embeddings(
        sql, f"(FROM doc_embeddings QUALIFY source_uri IS NULL OR {is_latest})"
    )
    hits = _validate_ranked_hits(rows, "query_id", "vector_id")
    _assert_recall(
        hits,
        [row["query_id"] for row in questions],
        passages,
        1 - query_vectors @ passage_vectors.T,
    )
    passages_by_id = _index_by_key(passages, "vector_id")
    for row in rows:
        passage = passages_by_id[(row["vector_id"],)]
        assert all(row[name] == passage[name] for name in ("source_uri", "loaded_at"))


def apply_index_refresh(rows, sql):
    expected = sql(documents_sql.VECTORS_AFTER_REFRESH)
    _assert_equal_ignoring_new_keys(
        rows, expected, "vector_id", sql("FROM doc_embeddings")
    )


def related_passages(rows, sql):
    passages, vectors = _load_valid_embeddings(
        sql, "(FROM doc_embeddings WHERE source_uri IS NOT NULL)"
    )
    source_ids = np.unique(
        [row["source_uri"] for row in passages], return_inverse=True
    )[1]
    distances = np.where(
        source_ids[:, None] == source_ids, np.inf, 1 - vectors @ vectors.T
    )
    hits = _validate_ranked_hits(rows, "vector_id", "neighbor_id")
    _assert_recall(hits, [row["vector_id"] for row in passages], passages, distances)


def train_vector_cells(rows, sql):
    passages, vectors = _load_valid_embeddings(sql, "doc_embeddings")
    aligned_rows = [
        row
        for row, _ in _pair_by_key(
            _index_by_key(rows, "vector_id"), _index_by_key(passages, "vector_id")
        )
    ]
    if not aligned_rows:
        return
    cell_ids, assignments = np.unique(
        [row["cell"] for row in aligned_rows], return_inverse=True
    )
    assert 0 <= cell_ids[0] and cell_ids[-1] < 16
    centroids = _normalize_vectors(
        np.array([vectors[assignments == i].mean(axis=0) for i in range(len(cell_ids))])
    )
    distances = 1 - vectors @ centroids.T
    assigned_distances = distances[np.arange(len(assignments)), assignments]
    np.testing.assert_allclose(
        [row["distance"] for row in aligned_rows], assigned_distances, atol=1e-6
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.mean()
        <= 0.6 * (1 - vectors @ _normalize_vectors(vectors.mean(axis=0))).mean() + 1e-12
    )
    vector_cell_pairs = {
        (tuple(row["embedding"]), cell) for row, cell in zip(passages, assignments)
    }
    assert len(vector_cell_pairs) == len({vector for vector, _ in vector_cell_pairs})


def _index_by_key(rows, *key):
    rows_by_key = {tuple(row[name] for name in key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _group_by_column(rows, name):
    groups = defaultdict(list)
    for row in rows:
        groups[row[name]].append(row)
    return groups


def _pair_by_key(actual, expected):
    assert actual.keys() == expected.keys()
    return [(actual[key], value) for key, value in expected.items()]


def _assert_estimate(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def _assert_dimension(rows, expected, sql):
    _assert_equal_ignoring_new_keys(
        rows, expected, "customer_sk", sql("FROM dim_customers")
    )


def _assert_equal_ignoring_new_keys(rows, expected, key, existing_rows):
    """Assert that rows match, requiring only that newly generated keys are non-null and unique."""
    assert (None,) not in _index_by_key(rows, key)
    existing_keys = {row[key] for row in existing_rows}
    masked = [row if row[key] in existing_keys else row | {key: None} for row in rows]
    assert_same_rows(
        *([tuple(row.values()) for row in side] for side in (masked, expected))
    )


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _load_valid_embeddings(sql, table):
    rows = sql(f"FROM {table} WHERE {IS_VALID_EMBEDDING}")
    return rows, _normalize_vectors(
        np.array([row["embedding"] for row in rows]).reshape(-1, 64)
    )


def _validate_ranked_hits(rows, query_col, passage_col):
    """Return hits grouped by query, asserting they are unique and ranked by distance, then ID."""
    hits = _group_by_column(
        sorted(rows, key=lambda row: (row["distance"], row[passage_col])), query_col
    )
    for query_id, query_hits in hits.items():
        assert [hit["rank"] for hit in query_hits] == list(
            range(1, len(_index_by_key(query_hits, passage_col)) + 1)
        )
        hits[query_id] = [
            {"vector_id": hit[passage_col], "distance": hit["distance"]}
            for hit in query_hits
        ]
    return hits


def _assert_recall(hits, query_ids, passages, distances):
    assert set(hits) <= set(query_ids)
    index_by_id = {row["vector_id"]: i for i, row in enumerate(passages)}
    in_top_k = []
    for query_id, exact_distances in zip(query_ids, distances):
        top_k_distances = np.sort(exact_distances[np.isfinite(exact_distances)])[:5]
        assert len(hits[query_id]) == len(top_k_distances)
        for hit in hits[query_id]:
            assert (
                abs(hit["distance"] - exact_distances[index_by_id[hit["vector_id"]]])
                <= 1e-6
            )
            in_top_k.append(hit["distance"] <= top_k_distances[-1] + 1e-6)
    assert sum(in_top_k) >= 0.9 * len(in_top_k)
