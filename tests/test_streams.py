"""Streaming tests with out-of-order batches, a restart per batch and one failure between writes."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from lakeshore.jobs.drops import drop_ledger
from lakeshore.models.embedding import HashingModel
from lakeshore.plans import (
    api_sql,
    customers_sql,
    documents_sql,
    drops_sql,
    items_sql,
    search_sql,
    web_sql,
)
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.sources.files import read_landing
from lakeshore.streaming import clickstream, customers, retrieval, transactions
from tests.odd_tables import EdgeCaseRowGenerator
from tests.support import (
    assert_matches_sql,
    at,
    executed_plans,
    failing_once,
    run_sql,
    collect_tuples,
    write_table,
)

VIEWS = [
    clickstream.refresh_traffic,
    clickstream.refresh_sessions,
    clickstream.refresh_carts,
]


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "landed")


@pytest.fixture
def feed(spark, data_dir):
    """Return a helper that writes edge-case rows in three batches, restarting the stream for each."""

    def run_batches(table_name, start_query, failing_table=None):
        rows = list(getattr(EdgeCaseRowGenerator(1), table_name)())
        random.Random(0).shuffle(rows)
        for batch_index, batch in enumerate([rows[:-3:2], rows[1:-3:2], rows[-3:]]):
            write_table(data_dir, table_name, batch, batch_index)
            if failing_table and batch_index == 1:
                with failing_once(failing_table), pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    start_query(
                        stream_table(spark, data_dir, table_name)
                    ).awaitTermination()
            start_query(stream_table(spark, data_dir, table_name)).awaitTermination()

    return run_batches


@pytest.fixture
def assert_holds(data_dir):
    def assert_table_matches_sql(table, sql):
        columns = run_sql(f"FROM ({sql}) LIMIT 0", data_dir).column_names
        assert_matches_sql(table.read().select(columns), sql, data_dir)

    return assert_table_matches_sql


@pytest.fixture
def still(spark, data_dir):
    """Return a helper that writes an edge-case table and reads it back as a static DataFrame."""

    def create_static_table(name):
        return read_table(
            spark,
            write_table(data_dir, name, getattr(EdgeCaseRowGenerator(1), name)()),
            name,
        )

    return create_static_table


def test_upsert_pages_writes_table_lake_and_dead_letters_exactly_once(
    house, feed, assert_holds, data_dir
):
    feed(
        "api_responses", lambda df: transactions.upsert_pages(df, house), "paged_items"
    )
    assert_holds(transactions.paged_items(house), api_sql.STREAM_PAGE_UPSERT)
    source_sql = (
        f"FROM ({api_sql.FLATTEN_TRANSACTIONS}) WHERE transaction_id IS NOT NULL"
    )
    assert_holds(
        house.lake, f"SELECT transaction_id, event_ts, item_sku, item_qty {source_sql}"
    )
    dead_letters = house.dead_letters.read().select(
        "origin.response_id", "origin.record_pos"
    )
    assert dead_letters.count() == dead_letters.distinct().count() > 0


def test_daily_revenue(house, feed, assert_holds):
    feed(
        "staged_items",
        lambda df: transactions.maintain_daily_revenue(df, house),
        "daily_revenue",
    )
    assert_holds(transactions.daily_revenue(house), items_sql.STREAM_DAILY_REVENUE)


def test_single_run_processes_multiple_micro_batches(spark, house, odd_data):
    stream = stream_table(spark, odd_data, "staged_items", files_per_increment=1)
    query = transactions.maintain_daily_revenue(stream, house)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    revenue_df = transactions.daily_revenue(house).read()
    assert_matches_sql(revenue_df, items_sql.STREAM_DAILY_REVENUE, odd_data)


def test_daily_revenue_removes_groups_that_become_empty(spark, house, data_dir):
    key = {"transaction_id": "T1", "item_sku": "S1"}
    sale = key | {"batch_id": 1, "ingested_at": at("2025-12-01")}
    for i, day in enumerate([at("2025-11-01"), at("2025-11-09")]):
        write_table(
            data_dir, "staged_items", [sale | {"row_id": i, "event_ts": day}], i
        )
        stream = stream_table(spark, data_dir, "staged_items")
        with failing_once("daily_revenue"), pytest.raises(StreamingQueryException):
            transactions.maintain_daily_revenue(stream, house).awaitTermination()
        transactions.maintain_daily_revenue(stream, house).awaitTermination()
        revenue_df = transactions.daily_revenue(house).read()
        assert collect_tuples(revenue_df) == [(day.date(), None, 1, None, None)]


def test_drop_ledger(house, feed, assert_holds):
    feed(
        "file_drops",
        lambda df: transactions.maintain_file_ledger(df, house),
        "drop_ledger",
    )
    assert_holds(drop_ledger(house), drops_sql.STREAM_DROP_LEDGER)


def test_drop_ledger_streams_from_landing_directory(spark, house, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "north").mkdir(parents=True)
    for name in ("a.csv", "b.csv", "c.csv.tmp"):
        (landing_dir / "north" / name).write_text("header\n")
    transactions.maintain_file_ledger(
        read_landing(spark, landing_dir, streaming=True), house
    ).awaitTermination()
    statuses = collect_tuples(drop_ledger(house).read(), "status")
    assert statuses == [("accepted",), ("duplicate",), ("ignored",)]


def test_customer_history(house, feed, assert_holds):
    feed(
        "stg_customers",
        lambda df: customers.track_history(df, house),
        "customer_history",
    )
    assert_holds(
        customers.customer_history(house), customers_sql.STREAM_CUSTOMER_HISTORY
    )


def test_events_and_materialized_views(house, feed, assert_holds):
    feed(
        "web_events",
        lambda df: clickstream.maintain_events(df, house, VIEWS),
        "sessions",
    )
    assert_holds(house.events, web_sql.STREAM_CLEAN_WEB_EVENTS)
    assert_holds(clickstream.hourly_traffic(house), web_sql.STREAM_HOURLY_TRAFFIC)
    assert_holds(clickstream.sessions(house), web_sql.STREAM_VISITOR_SESSIONS)
    assert_holds(clickstream.abandoned_carts(house), web_sql.STREAM_ABANDONED_CARTS)


def test_late_events_merge_and_split_sessions_and_update_abandoned_carts_across_days(
    spark, house, data_dir, assert_holds
):
    def make_message(
        message_id, event_id, time, event_type="page_view", visitor_id="V1"
    ):
        event = {
            "event_id": event_id,
            "visitor_id": visitor_id,
            "event_type": event_type,
        }
        payload = json.dumps(event | {"event_time": f"2025-11-{time}:00"})
        return {
            "message_id": message_id,
            "published_at": at("2025-12-01"),
            "payload": payload,
        }

    times = [
        f"0{day}T{slot // 2:02}:{slot % 2 * 3}0"
        for day in (1, 2, 3, 4)
        for slot in range(48)
    ]
    page_views = [
        make_message(100 + i, time, time)
        for i, time in enumerate(times)
        if time != "03T12:00"
    ]
    cart_event = make_message(50, "cart", "02T12:00", "add_to_cart")
    unrelated_event = make_message(51, "other", "01T05:00", visitor_id="V2")
    late_purchase = make_message(9, "late", "03T12:00", "purchase")
    correction = make_message(1, "late", "20T00:00")

    batches = [
        ([*page_views, cart_event, unrelated_event], 3, 1),
        ([late_purchase], 2, 0),
        ([correction], 4, 1),
    ]
    for batch_index, (messages, n_sessions, n_carts) in enumerate(batches):
        write_table(data_dir, "web_events", messages, batch_index)
        stream = stream_table(spark, data_dir, "web_events")
        clickstream.maintain_events(stream, house, VIEWS).awaitTermination()
        assert clickstream.sessions(house).read().count() == n_sessions
        assert clickstream.abandoned_carts(house).read().count() == n_carts
        assert_holds(clickstream.sessions(house), web_sql.STREAM_VISITOR_SESSIONS)
    assert_holds(clickstream.hourly_traffic(house), web_sql.STREAM_HOURLY_TRAFFIC)


def test_min_and_max_sentinel_timestamps_do_not_fail_stream(spark, house, data_dir):
    min_ts = "0001-01-01T00:00:00"
    max_ts = "9999-12-31T23:59:59.999999"
    for batch_index, times in enumerate(
        [[min_ts, min_ts + "+01:00"], [max_ts, max_ts + "-01:00", min_ts + "Z"]]
    ):
        cart_event = {"visitor_id": "V1", "event_type": "add_to_cart"}
        payloads = (
            json.dumps(cart_event | {"event_id": time, "event_time": time})
            for time in times
        )
        messages = [
            {
                "message_id": message_id,
                "published_at": at("2025-12-01"),
                "payload": payload,
            }
            for message_id, payload in enumerate(payloads, 10 * batch_index)
        ]
        write_table(data_dir, "web_events", messages, batch_index)
        stream = stream_table(spark, data_dir, "web_events")
        clickstream.maintain_events(stream, house, VIEWS).awaitTermination()
    assert (
        collect_tuples(house.dead_letters.read(), "reason") == [("bad_event_time",)] * 2
    )
    sessions = clickstream.sessions(house).read()
    assert collect_tuples(sessions, "session_start", "n_events") == [
        (at(min_ts), 2),
        (at(max_ts), 1),
    ]
    assert collect_tuples(clickstream.hourly_traffic(house).read(), "n_events") == [
        (1,),
        (2,),
    ]
    assert clickstream.abandoned_carts(house).read().count() == 3


def test_enriched_events(house, feed, assert_holds, still):
    dim_customers = still("dim_customers")
    feed("web_events", lambda df: clickstream.enrich_events(df, dim_customers, house))
    assert_holds(clickstream.enriched_events(house), web_sql.STREAM_ENRICH_EVENTS)


def test_events_are_deduplicated_once_before_enrichment(spark, house, data_dir):
    versions = [
        {"customer_sk": "K1", "customer_id": "C1", "start_date": at("2025-11-02")},
        {"customer_sk": "K2", "customer_id": None, "start_date": at("2025-01-01")},
    ]
    dim_customers = read_table(
        spark, write_table(data_dir, "dim_customers", versions), "dim_customers"
    )
    table = clickstream.enriched_events(house)

    # These messages are synthetic test data.
    def make_message(message_id, event_id, day, customer_id):
        time = f"2025-11-0{day}T00:00:00Z"
        payload = json.dumps(
            {"event_id": event_id, "event_time": time, "customer_id": customer_id}
        )
        return {
            "message_id": message_id,
            "published_at": at("2025-11-09"),
            "payload": payload,
        }

    def run_and_get_dedup_nodes(batch_index, *messages):
        write_table(data_dir, "web_events", messages, batch_index)
        stream = stream_table(spark, data_dir, "web_events")
        with executed_plans(spark) as plans:
            clickstream.enrich_events(stream, dim_customers, house).awaitTermination()
        return [
            line
            for plan in plans
            for line in plan.splitlines()
            if "partial_min_by" in line
        ]

    identified = make_message(5, "E1", 3, "C1")
    anonymous = make_message(6, "E2", 3, None)
    invalid_messages = [
        make_message(7, None, 3, "C1"),
        make_message(8, "E3", 3, "C1") | {"payload": None},
    ]
    (initial_dedup,) = run_and_get_dedup_nodes(
        0, identified, identified, anonymous, *invalid_messages
    )
    assert collect_tuples(table.read(), "event_id", "customer_sk") == [
        ("E1", "K1"),
        ("E2", None),
    ]

    corrections = [make_message(1, "E1", 1, "C1"), make_message(2, "E2", 2, "C1")]
    batch_dedup, merge_dedup = run_and_get_dedup_nodes(1, *corrections, anonymous)
    assert collect_tuples(table.read(), "event_id", "customer_sk") == [
        ("E1", None),
        ("E2", "K1"),
    ]
    assert "customer_sk" not in initial_dedup + batch_dedup + merge_dedup

    base_version = table.version()
    run_and_get_dedup_nodes(2, identified, *corrections)
    run_and_get_dedup_nodes(3, *invalid_messages)
    assert table.version() == base_version


def test_raw_backup(house, feed, assert_holds):
    feed("web_events", lambda df: clickstream.back_up_messages(df, house))
    assert_holds(clickstream.message_backup(house), web_sql.STREAM_RAW_BACKUP)


def test_recent_events_deduplicates_redeliveries_and_keeps_late_messages(
    house, feed, assert_holds
):
    feed("web_events", lambda df: clickstream.append_recent_events(df, house))
    assert_holds(clickstream.recent_events(house), web_sql.STREAM_CLEAN_EVENTS)


def test_indexed_uploads(house, feed, assert_holds):
    def start_query(uploads):
        return retrieval.index_uploads(uploads, HashingModel(), house)

    feed("support_docs", start_query, "indexed_editions")
    assert_holds(retrieval.current_vectors(house), documents_sql.STREAM_INDEX_UPLOADS)


def test_empty_upload_deletes_manual_and_stale_upload_is_not_embedded(
    spark, house, data_dir
):
    class StaleTextRejectingModel(HashingModel):
        def __call__(self, texts, task):
            assert "outdated" not in texts
            return super().__call__(texts, task)

    manual = {"source_uri": "manuals/pump.txt", "uploaded_at": at("2025-11-01")}
    for upload_id, body, n_passages in [
        (1, "word " * 400, 3),
        (3, "", 0),
        (2, "outdated", 0),
    ]:
        upload = manual | {"upload_id": upload_id, "body": body}
        write_table(data_dir, "support_docs", [upload], upload_id)
        stream = stream_table(spark, data_dir, "support_docs")
        retrieval.index_uploads(
            stream, StaleTextRejectingModel(), house
        ).awaitTermination()
        assert retrieval.current_vectors(house).read().count() == n_passages


def test_question_hits(house, feed, assert_holds, still):
    vectors = still("doc_embeddings")
    feed("support_questions", lambda df: retrieval.search_questions(df, vectors, house))
    assert_holds(retrieval.question_hits(house), search_sql.STREAM_QUESTION_SEARCH)
