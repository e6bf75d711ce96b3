"""Tests with synthetic inputs and hand-computed results for queries otherwise checked only by SQL."""

import json

from lakeshore.models.embedding import QUERY_TASK, LazyModel
from lakeshore.plans import api, customers, documents, items, web
from tests.support import at, collect_tuples, write_table
from tests.test_api import page, make_transaction

DAY = at("2025-11-01")


def write_api_responses(data_dir, *bodies):
    defaults = {"fetched_at": DAY, "http_status": 200}
    rows = [
        defaults | {"response_id": i, "body": body} for i, body in enumerate(bodies, 1)
    ]
    return write_table(data_dir, "api_responses", rows)


def test_scd2_detects_new_and_changed_customers(spark, tmp_path):
    columns = ("customer_id", "segment", "country", "is_active")
    versions = [
        (key, "A", "XA", key != "closed") for key in ("same", "moved", "null", "closed")
    ]
    staged = [("same", "A", "XA"), ("moved", "A", "XB"), ("null", None, "XA")]
    staged += [("closed", "A", "XA"), ("new", "B", "XA")]
    write_table(
        tmp_path, "dim_customers", [dict(zip(columns, row)) for row in versions]
    )
    data_dir = write_table(
        tmp_path, "stg_customers", [dict(zip(columns, row)) for row in staged]
    )

    assert collect_tuples(customers.scd2_changed(spark, data_dir)) == [
        ("moved", "A", "XB", None)
    ]
    inserts = collect_tuples(
        customers.scd2_new_or_changed(spark, data_dir), "customer_id", "is_new"
    )
    assert inserts == [("closed", True), ("moved", False), ("new", True)]
    changes = collect_tuples(
        customers.scd2_change_set(spark, data_dir), "merge_key", "customer_id"
    )
    assert changes == [
        (None, "closed"),
        (None, "moved"),
        (None, "new"),
        ("moved", "moved"),
    ]


def test_scd2_repair_closes_gap_drops_duplicate_and_reopens_inverted_date_range(
    spark, tmp_path
):
    jan, feb, mar = (at(f"2025-0{month}-01") for month in (1, 2, 3))
    columns = ("customer_sk", "customer_id", "is_active", "start_date", "end_date")
    versions = [("a", "C1", True, jan, feb), ("b", "C1", False, jan, None)]
    versions += [("c", "C1", False, mar, jan), ("d", "C2", False, jan, feb)]
    data_dir = write_table(
        tmp_path, "dim_customers", [dict(zip(columns, row)) for row in versions]
    )
    repaired_df = customers.repair_customer_dimension(spark, data_dir)
    assert collect_tuples(
        repaired_df, "customer_sk", "is_active", "end_date", "repaired"
    ) == [
        ("a", False, mar, True),
        ("c", True, None, True),
        ("d", False, feb, False),
    ]


def test_only_non_null_safe_merge_duplicates_null_sku(spark, tmp_path):
    existing = [
        {"transaction_id": "T1", "item_sku": sku, "ingested_at": DAY}
        for sku in (None, "S1")
    ]
    write_table(
        tmp_path, "transaction_items", [row | {"item_qty": 1} for row in existing]
    )
    staged = [
        row | {"item_qty": 2, "batch_id": 1, "row_id": i}
        for i, row in enumerate(existing)
    ]
    data_dir = write_table(tmp_path, "staged_items", staged)
    columns = ("item_sku", "item_qty")
    assert collect_tuples(items.merge_upsert(spark, data_dir), *columns) == [
        (None, 1),
        (None, 2),
        ("S1", 2),
    ]
    assert collect_tuples(items.merge_staged_items(spark, data_dir), *columns) == [
        (None, 2),
        ("S1", 2),
    ]


def test_salvage_keeps_items_before_first_invalid_item(spark, tmp_path):
    valid_item = {"sku": "S1", "qty": 2.9, "unit_price": "1.5"}
    invalid_item = {"sku": "S2", "qty": "two"}
    body = page(
        make_transaction(items=[valid_item, invalid_item, valid_item]),
        make_transaction(items=[invalid_item, valid_item]),
        make_transaction(items=[valid_item, invalid_item], timestamp="soon"),
        make_transaction(items=[valid_item]),
    )
    salvaged_df = api.salvage_partial_records(
        spark, write_api_responses(tmp_path, body)
    )
    assert collect_tuples(salvaged_df) == [(1, 0, 0, "T1", "S1", 2, 1.5, 2)]


def test_detects_schema_drift_in_deeply_nested_json(spark, tmp_path):
    nested = json.loads('[{"a":' * 8 + "[true, null, 1, 2.5]" + "}]" * 8)
    body = page({"items": [{"qty": "2"}], "x": nested}, {"x": nested}, 7)
    drift_df = api.payload_schema_drift(spark, write_api_responses(tmp_path, body))
    leaf_path = "$.x" + "[].a" * 8 + "[]"
    assert collect_tuples(
        drift_df, "path", "json_type", "n_values", "declared"
    ) == sorted(
        [
            ("$", "number", 1, True),
            ("$", "object", 2, True),
            ("$.items", "array", 1, True),
            ("$.items[]", "object", 1, True),
            ("$.items[].qty", "string", 1, True),
            *(("$.x" + "[].a" * depth, "array", 2, False) for depth in range(9)),
            *(
                ("$.x" + "[].a" * depth + "[]", "object", 2, False)
                for depth in range(8)
            ),
            (leaf_path, "boolean", 2, False),
            (leaf_path, "null", 2, False),
            (leaf_path, "number", 4, False),
        ]
    )


def test_load_counts_and_custom_embedding_model(spark, tmp_path):
    write_api_responses(tmp_path, page(1, 2, 3), page(), "<html>")
    uploads = [{"upload_id": 1, "body": "x" * 801}, {"upload_id": 2, "body": None}]
    write_table(tmp_path, "support_docs", uploads)
    write_table(tmp_path, "support_questions", [{"query_id": 1, "content": "why?"}])
    indexed_texts = enumerate(["so", None])
    vectors = [
        {"vector_id": i, "source_uri": "m", "content": text}
        for i, text in indexed_texts
    ]
    data_dir = write_table(tmp_path, "doc_embeddings", vectors)
    assert collect_tuples(documents.load_counts(spark, data_dir)) == [
        ("chunks", "1", 2),
        ("chunks", "2", 0),
        ("records", "1", 3),
        ("records", "2", 0),
        ("vectors", "m", 2),
    ]

    model = LazyModel(
        lambda: lambda texts, task: [[len(x), task == QUERY_TASK] for x in texts], 2
    )
    assert collect_tuples(
        documents.embed_chunks_with_model(spark, data_dir, model)
    ) == [
        ("passage", 0, [2.0, 0.0]),
        ("passage", 1, None),
        ("question", 1, [4.0, 1.0]),
    ]


def test_conversion_funnel_counts_only_in_order_steps(spark, tmp_path):
    journeys = {
        "buyer": ["product_view", "add_to_cart", "checkout", "purchase"],
        "skips": ["product_view", "add_to_cart", "purchase"],
        "backward": ["add_to_cart", "product_view"],
    }
    events = [
        {
            "visitor_id": visitor,
            "event_type": step,
            "event_time": f"2025-11-01T1{hour}:00:00",
        }
        for visitor, steps in journeys.items()
        for hour, step in enumerate(steps)
    ]
    messages = [
        {
            "message_id": i,
            "published_at": DAY,
            "payload": json.dumps(event | {"event_id": f"E{i}"}),
        }
        for i, event in enumerate(events)
    ]
    funnel_df = web.conversion_funnel(
        spark, write_table(tmp_path, "web_events", messages)
    )
    assert collect_tuples(funnel_df) == [(DAY.date(), 3, 3, 2, 1, 1)]
