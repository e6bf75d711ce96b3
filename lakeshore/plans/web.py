"""Queries over the clickstream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import clickstream
from lakeshore.plans.common import read_payloads, stream_payloads
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming import clickstream as streams


def stream_clean_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the silver table of valid, deduplicated events."""
    return _stream_events(spark, data_dir).events.read()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-latency feed of valid messages, deduplicated however late they arrive."""
    lakehouse = Lakehouse.scratch(spark)
    messages_df = stream_payloads(spark, data_dir, "web_events")
    streams.append_recent_events(messages_df, lakehouse).awaitTermination()
    return streams.recent_events(lakehouse).read().drop("ingest_date")


def stream_raw_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all messages to bronze, including late, duplicate and malformed ones."""
    lakehouse = Lakehouse.scratch(spark)
    streams.back_up_messages(
        stream_table(spark, data_dir, "web_events"), lakehouse
    ).awaitTermination()
    return streams.message_backup(lakehouse).read()


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event, visitor and late-event counts by hour and event type from the stream."""
    return streams.hourly_traffic(
        _stream_events(spark, data_dir, streams.refresh_traffic)
    ).read()


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed events per visitor with a 30-minute inactivity timeout."""
    return streams.sessions(
        _stream_events(spark, data_dir, streams.refresh_sessions)
    ).read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track streamed add-to-cart events that are not followed by a purchase within 24 hours."""
    return streams.abandoned_carts(
        _stream_events(spark, data_dir, streams.refresh_carts)
    ).read()


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed event with the customer dimension version valid at event time."""
    lakehouse = Lakehouse.scratch(spark)
    messages_df = stream_payloads(spark, data_dir, "web_events")
    customers_df = read_table(spark, data_dir, "dim_customers")
    streams.enrich_events(messages_df, customers_df, lakehouse).awaitTermination()
    return streams.enriched_events(lakehouse).read().drop("message_id")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel: product view, add to cart, checkout and purchase."""
    return clickstream.compute_funnel(
        _read_clean_events(spark, data_dir, "event_ts", "visitor_id", "event_type")
    )


def web_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily web revenue by channel using last-touch attribution with a 7-day lookback."""
    event_columns = (
        "event_ts",
        "visitor_id",
        "event_type",
        "channel",
        "transaction_id",
    )
    items_df = read_table(spark, data_dir, "transaction_items")
    return clickstream.revenue_by_channel(
        _read_clean_events(spark, data_dir, *event_columns), items_df
    )


def stitch_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities as connected components of the device-customer login graph."""
    return clickstream.resolve_visitor_identities(
        _read_clean_events(spark, data_dir, "visitor_id", "customer_id")
    )


def _read_clean_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clickstream.clean_events(
        read_payloads(spark, data_dir, "web_events"), *columns
    )


def _stream_events(
    spark: SparkSession, data_dir: str, *views: Callable[[Lakehouse], None]
) -> Lakehouse:
    lakehouse = Lakehouse.scratch(spark)
    messages_df = stream_payloads(spark, data_dir, "web_events")
    streams.maintain_events(messages_df, lakehouse, views).awaitTermination()
    return lakehouse
