"""Parse clickstream messages into events and compute traffic, sessions and conversions.

Events can be heavily skewed by visitor, since a single crawler may produce a large share of them.
These operators avoid self-joining a visitor's events or sorting them in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import first_matching_label
from lakeshore.functions.times import (
    micros_between,
    parse_timestamp,
    period_index,
    utc_date,
    utc_hour,
)
from lakeshore.functions.variants import string_or_null
from lakeshore.operators.components import connected_components
from lakeshore.operators.frames import with_columns_evaluated_once, with_parsed_json
from lakeshore.operators.keyed import min_row_per_key, lookup_join
from lakeshore.operators.ordered import in_order
from lakeshore.schemas import EVENTS
from lakeshore.storage.scratch import checkpoint

# Declared payload fields other than ``event_time``. All are strings.
EVENT_FIELDS = (
    "event_id",
    "visitor_id",
    "customer_id",
    "event_type",
    "sku",
    "channel",
    "transaction_id",
)

_MICROSECOND = timedelta(microseconds=1)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into event columns. Invalid rows get a ``reason`` and the ``raw`` payload."""
    schema = f"struct<{', '.join(f'{name}: variant' for name in EVENT_FIELDS)}, event_time: string>"
    parsed = with_columns_evaluated_once(
        with_parsed_json(messages, "_members", F.col("payload"), schema),
        event_ts=parse_timestamp(F.col("_members.event_time")),
    ).withColumns(
        {name: string_or_null(F.col(f"_members.{name}")) for name in EVENT_FIELDS}
    )
    reject_rules = {
        "not_object": "_members IS NULL",
        "no_event_id": "event_id IS NULL",
        "bad_event_time": "event_ts IS NULL",
    }
    return parsed.withColumn("reason", first_matching_label(reject_rules)).selectExpr(
        *EVENTS.names, "reason", "nvl2(reason, payload, NULL) AS raw"
    )


def first_publications(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``, keeping the row with the lowest ``message_id``."""
    return min_row_per_key(events, ["event_id"], ["message_id"])


def clean_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Return valid, deduplicated events. Pass ``columns`` to limit the data shuffled."""
    events = parse_messages(messages).where("reason IS NULL")
    return first_publications(
        events.select("event_id", "message_id", *columns or EVENTS.names[2:])
    )


def hourly_traffic(
    events: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count events, distinct visitors and late-arriving events per hour and event type."""
    is_late = micros_between("event_ts", "published_at") > late_after // _MICROSECOND
    return events.groupBy(utc_hour("event_ts").alias("hour_start"), "event_type").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count_if(is_late).alias("n_late"),
    )


def sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each visitor's events, splitting on inactivity longer than ``gap``.

    Events in the same time bucket of length ``gap`` always share a session. They are
    pre-aggregated so that the window processes at most one row per visitor and bucket.
    """
    bucket_index = period_index("event_ts", gap // timedelta(seconds=1))
    buckets = (
        events.where("visitor_id IS NOT NULL")
        .groupBy("visitor_id", bucket_index)
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.count("*").alias("n_events"),
            F.expr("count_if(event_type = 'purchase') AS n_purchases"),
        )
    )
    window = Window.partitionBy("visitor_id").orderBy("first")
    within_gap = (
        micros_between(F.lag("last").over(window), "first") <= gap // _MICROSECOND
    )
    return (
        buckets.withColumn(
            "opening", F.when(within_gap, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opening").over(window))
        .groupBy("visitor_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_purchases").alias("n_purchases"),
        )
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return cart events with no purchase by the visitor in the next 24 hours, bounds inclusive.

    Each cart only needs to be compared with the last purchase of the same day and the first
    purchase of the next day.
    """
    dated = events.where("visitor_id IS NOT NULL").withColumn(
        "day", utc_date("event_ts")
    )
    purchases = (
        dated.where("event_type = 'purchase'")
        .selectExpr(
            "visitor_id",
            "stack(2, day, event_ts, NULL, date_sub(day, 1), NULL, event_ts)"
            " AS (day, same_day, next_day)",
        )
        .groupBy("visitor_id", "day")
        .agg(
            F.max("same_day").alias("last_today"),
            F.min("next_day").alias("first_tomorrow"),
        )
    )
    is_converted = F.expr("last_today >= event_ts") | (
        micros_between("event_ts", "first_tomorrow")
        <= timedelta(days=1) // _MICROSECOND
    )
    carts = lookup_join(
        dated.where("event_type = 'add_to_cart'"), purchases, ["visitor_id", "day"]
    )
    return carts.where(~is_converted.eqNullSafe(True)).selectExpr(
        "event_id", "visitor_id", "customer_id", "sku", "event_ts AS added_at"
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count daily visitors reaching each step of the ordered view, cart, checkout, purchase funnel.

    Steps are matched from both ends: a visitor completes the funnel if their earliest cart after a
    view is no later than their latest checkout before a purchase.
    """
    visit_keys = ["visitor_id", "event_date"]
    steps = checkpoint(
        events.where("visitor_id IS NOT NULL").select(
            "visitor_id",
            utc_date("event_ts").alias("event_date"),
            "event_type",
            "event_ts",
        )
    )
    bounds = steps.groupBy(*visit_keys).agg(
        F.expr("min(if(event_type = 'product_view', event_ts, NULL)) AS first_view"),
        F.expr("max(if(event_type = 'purchase', event_ts, NULL)) AS last_purchase"),
    )
    step_flags = (
        lookup_join(
            steps.where("event_type IN ('add_to_cart', 'checkout')"), bounds, visit_keys
        )
        .selectExpr(
            *visit_keys,
            "if(event_type = 'add_to_cart' AND event_ts >= first_view, event_ts, NULL) AS cart",
            "if(event_type = 'checkout', event_ts, NULL) AS checkout",
            "if(event_type = 'checkout' AND event_ts <= last_purchase, event_ts, NULL) AS paid",
        )
        .groupBy(*visit_keys)
        .agg(
            F.expr("count(cart) > 0 AS carted"),
            F.expr("min(cart) <= max(checkout) AS checked_out"),
            F.expr("min(cart) <= max(paid) AS purchased"),
        )
    )
    return (
        bounds.join(step_flags, visit_keys, "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_visitors"),
            F.count("first_view").alias("n_viewed"),
            F.count_if("carted").alias("n_carted"),
            F.count_if("checked_out").alias("n_checked_out"),
            F.count_if("purchased").alias("n_purchased"),
        )
    )


def attribute_purchases(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each transaction's first purchase event to the last touch within ``lookback``."""
    is_purchase = "event_type = 'purchase' AND transaction_id IS NOT NULL"
    is_touchpoint = "channel IS NOT NULL AND visitor_id IS NOT NULL"
    relevant_events = checkpoint(events.where(f"{is_purchase} OR {is_touchpoint}"))
    common_columns = ["visitor_id", "event_ts", "message_id"]
    purchases = min_row_per_key(
        relevant_events.where(is_purchase).select(*common_columns, "transaction_id"),
        ["transaction_id"],
        ["event_ts", "message_id"],
    )
    touchpoints = relevant_events.where(is_touchpoint).select(
        *common_columns, "channel"
    )
    # Touchpoints have a null transaction_id, so they sort before purchases with the same timestamp.
    journeys = in_order(
        touchpoints.unionByName(purchases, allowMissingColumns=True),
        ["visitor_id"],
        ["event_ts", "transaction_id", "message_id"],
    )
    touchpoint = F.expr("nvl2(channel, struct(event_ts, message_id, channel), NULL)")
    within_lookback = (
        micros_between("arrival.event_ts", "event_ts") <= lookback // _MICROSECOND
    )
    return (
        journeys.greatest_before("arrival", touchpoint)
        .rows.where("transaction_id IS NOT NULL")
        .withColumn("channel", F.when(within_lookback, F.col("arrival.channel")))
        .select("transaction_id", "event_ts", "channel")
    )


def revenue_by_channel(events: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate web purchases and revenue by day and channel.

    ``n_unmatched`` counts purchases whose transaction has not been loaded.
    """
    amounts = items.groupBy("transaction_id").agg(
        F.expr("coalesce(sum(item_qty * item_unit_price), 0) AS amount")
    )
    return (
        attribute_purchases(events)
        .join(amounts, "transaction_id", "left")
        .groupBy(utc_date("event_ts").alias("purchase_date"), "channel")
        .agg(
            F.count("*").alias("n_purchases"),
            F.expr("count_if(amount IS NULL) AS n_unmatched"),
            F.expr("coalesce(sum(amount), 0) AS revenue"),
        )
    )


def resolve_visitor_identities(events: DataFrame) -> DataFrame:
    """Resolve visitors into identities: groups of devices and customers connected by logins.

    Each device is represented in the graph by its minimum ``customer_id``, so only devices shared
    by multiple customers produce edges.
    """
    logins = checkpoint(
        events.where("visitor_id IS NOT NULL")
        .select("visitor_id", "customer_id")
        .distinct()
    )
    devices = logins.groupBy("visitor_id").agg(F.min("customer_id").alias("node"))
    edges = lookup_join(logins, devices, ["visitor_id"]).select("node", "customer_id")
    components = connected_components(edges)

    visitor_components = lookup_join(devices, components, ["node"]).selectExpr(
        "visitor_id", "coalesce(component, node) AS component"
    )
    identities = (
        visitor_components.where("component IS NOT NULL")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("visitor_id").alias("identity_id"),
            F.count("visitor_id").alias("n_visitors"),
            F.expr("greatest(count(node), 1) AS n_customers"),
        )
    )
    return lookup_join(visitor_components, identities, ["component"]).selectExpr(
        "visitor_id",
        "coalesce(identity_id, visitor_id) AS identity_id",
        "coalesce(n_visitors, 1) AS n_visitors",
        "coalesce(n_customers, 0) AS n_customers",
    )
