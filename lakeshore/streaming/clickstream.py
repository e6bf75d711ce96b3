"""Clickstream jobs for the raw message backup, cleaned events and materialized views."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.times import date_literals, utc_date, utc_midnight
from lakeshore.operators import clickstream
from lakeshore.operators.customers import customer_timeline
from lakeshore.operators.frames import spread
from lakeshore.operators.keyed import lookup_join
from lakeshore.schemas import (
    DATE,
    EVENTS,
    TIMESTAMP,
    LONG,
    STRING,
    WEB_MESSAGES,
    columns,
    optional,
    required,
)
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.location import Location
from lakeshore.storage.merge import reduce_into
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, partition_by_day
from lakeshore.streaming.increments import (
    AVAILABLE_NOW,
    Backlog,
    Trigger,
    for_each_batch,
    refresh_totals,
    shift_dates,
)

SESSION_GAP = timedelta(minutes=30)

_SESSION_MARGIN = timedelta(days=2) + SESSION_GAP


def message_backup(house: Lakehouse) -> AppendOnlyTable:
    schema = columns(*WEB_MESSAGES, required("ingest_date", DATE))
    return AppendOnlyTable(house.bronze / "web_events", schema, ["ingest_date"])


def back_up_messages(
    messages: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append every raw message to :func:`message_backup`, using a dedicated checkpoint."""
    backup_df = messages.withColumn("ingest_date", utc_date("published_at"))
    return _start_file_sink(
        backup_df, message_backup(house), house.checkpoints / "backup", trigger
    )


def recent_events(house: Lakehouse) -> AppendOnlyTable:
    schema = columns(*EVENTS, required("ingest_date", DATE))
    return AppendOnlyTable(house.silver / "recent_events", schema, ["ingest_date"])


def append_recent_events(
    messages: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append valid messages to :func:`recent_events`, deduplicating redeliveries of any age.

    This low-latency feed is append-only, so events republished as new messages are not
    deduplicated. Redeliveries keep their original ``published_at``, so each micro-batch is
    compared only with stored messages in the same time range.
    """
    target = recent_events(house)

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        events = clickstream.parse_messages(spread(batch_df)).where("reason IS NULL")
        with staged(events.select(EVENTS.names).distinct()) as incoming:
            published_micros = F.unix_micros("published_at")
            bounds = incoming.agg(
                F.min(published_micros), F.max(published_micros)
            ).first()
            time_range = [
                F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
            ]
            existing = target.read().where(
                F.col("ingest_date").between(*map(utc_date, time_range))
            )
            existing = existing.where(F.col("published_at").between(*time_range))
            new_events = incoming.join(existing, "message_id", "left_anti")
            output_df = new_events.withColumn("ingest_date", utc_date("published_at"))
            target.append(output_df.hint("rebalance", "ingest_date"), job_run)

    return for_each_batch(
        messages, house.checkpoints / "recent_events", process_batch, trigger
    )


def maintain_events(
    messages: DataFrame,
    house: Lakehouse,
    view_refreshers: Sequence[Callable[[Lakehouse], None]] = (),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge each micro-batch into the silver events table, then refresh the given views.

    ``view_refreshers`` can include :func:`refresh_traffic`, :func:`refresh_sessions` and
    :func:`refresh_carts`.
    """

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        with staged(clickstream.parse_messages(spread(batch_df))) as parsed:
            invalid = parsed.where("reason IS NOT NULL")
            run_concurrently(
                house.spark,
                lambda: house.dead_letters.append(
                    "events", invalid, job_run, ["message_id"]
                ),
                lambda: _merge_events(house.events, parsed.where("reason IS NULL")),
            )
        run_concurrently(
            house.spark, *(partial(refresh, house) for refresh in view_refreshers)
        )

    return for_each_batch(
        messages, house.checkpoints / "events", process_batch, trigger
    )


def hourly_traffic(house: Lakehouse) -> Table:
    count_fields = (
        required(name, LONG) for name in ("n_events", "n_visitors", "n_late")
    )
    schema = columns(
        required("hour_start", TIMESTAMP), optional("event_type", STRING), *count_fields
    )
    return Table(house.gold / "hourly_traffic", schema)


def refresh_traffic(house: Lakehouse) -> None:
    """Incrementally refresh :func:`hourly_traffic` from the events table."""
    refresh_totals(
        hourly_traffic(house),
        utc_date("hour_start"),
        house.events,
        clickstream.hourly_traffic,
    )


def abandoned_carts(house: Lakehouse) -> Table:
    event_fields = (
        EVENTS[name] for name in ("event_id", "visitor_id", "customer_id", "sku")
    )
    schema = columns(*event_fields, required("added_at", TIMESTAMP))
    return Table(house.gold / "abandoned_carts", schema, partition_by_day("added_at"))


def refresh_carts(house: Lakehouse) -> None:
    """Incrementally refresh :func:`abandoned_carts`.

    Each date partition depends on events from that date and the next.
    """
    backlog = Backlog.of(abandoned_carts(house), house.events)
    if backlog.dates:
        dates = backlog.dates | shift_dates(backlog.dates, -1)
        abandoned = clickstream.abandoned_carts(
            backlog.read_source(dates | shift_dates(dates, 1))
        )
        backlog.settle(
            abandoned.where(utc_date("added_at").isin(date_literals(dates))), dates
        )


def sessions(house: Lakehouse) -> Table:
    schema = columns(
        required("visitor_id", STRING),
        required("session_start", TIMESTAMP),
        required("session_end", TIMESTAMP),
        required("n_events", LONG),
        required("n_purchases", LONG),
    )
    return Table(house.gold / "sessions", schema, partition_by_day("session_start"))


def refresh_sessions(house: Lakehouse) -> None:
    """Incrementally refresh :func:`sessions`.

    Late events can merge sessions and corrections can split them, regardless of session length.
    Existing sessions within ``SESSION_GAP`` of a changed date are therefore recomputed by
    sessionizing their events together with the events from the changed dates.
    """
    view = sessions(house)
    backlog = Backlog.of(view, house.events)
    if not backlog.dates:
        return
    changed_events = backlog.read_source(backlog.dates)
    if not backlog.view_version.folders:
        backlog.settle(clickstream.sessions(changed_events, SESSION_GAP), backlog.dates)
        return

    start = F.col("session_start")
    end = F.col("session_end")
    padded_dates = F.sequence(
        utc_date(start - SESSION_GAP), utc_date(end + SESSION_GAP)
    )
    is_affected = F.arrays_overlap(padded_dates, F.array(date_literals(backlog.dates)))
    # Simple range predicates are pushed down to the scan, which skips files for other dates.
    min_ts, max_ts = map(
        utc_midnight, date_literals([min(backlog.dates), max(backlog.dates)])
    )
    is_in_range = (end >= min_ts - _SESSION_MARGIN) & (
        start <= max_ts + _SESSION_MARGIN
    )
    # collect_list is bounded because the session gap limits sessions per visitor per day.
    affected_spans = (
        view.read(version=backlog.view_version)
        .where(is_in_range)
        .where(is_affected)
        .withColumn("day", F.explode(F.sequence(utc_date(start), utc_date(end))))
        .groupBy("visitor_id", "day")
        .agg(F.collect_list(F.struct(start, end)).alias("spans"))
    )
    extra_dates = {
        row.day for row in affected_spans.select("day").distinct().collect()
    } - backlog.dates
    candidates = backlog.read_source(extra_dates).withColumn(
        "day", utc_date("event_ts")
    )
    affected_events = lookup_join(
        candidates, affected_spans, ["visitor_id", "day"], "inner"
    ).where("exists(spans, s -> event_ts BETWEEN s.session_start AND s.session_end)")
    events = changed_events.union(affected_events.select(changed_events.columns))
    dates = backlog.dates | extra_dates
    unchanged = view.read(dates, backlog.view_version).where(~is_affected)
    backlog.settle(
        unchanged.unionByName(clickstream.sessions(events, SESSION_GAP)), dates
    )


def enriched_events(house: Lakehouse) -> Table:
    event_fields = (
        EVENTS[name] for name in ("event_id", "message_id", "event_ts", "customer_id")
    )
    customer_fields = (
        optional(name, STRING) for name in ("customer_sk", "segment", "country")
    )
    return Table(
        house.silver / "enriched_events",
        columns(*event_fields, *customer_fields),
        partition_by_day("event_ts"),
    )


def enrich_events(
    messages: DataFrame,
    customer_dim: DataFrame,
    house: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain :func:`enriched_events` using a point-in-time join to the customer dimension.

    Events are deduplicated before the join, so only rows that will be written are enriched.
    """
    timeline = customer_timeline(customer_dim, "segment", "country")

    def enrich(events: DataFrame) -> DataFrame:
        enriched = timeline.attach(events, F.col("event_ts"), "version")
        return enriched.select(*events.columns, "version.*")

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        events = clickstream.clean_events(spread(batch_df), "event_ts", "customer_id")
        with staged(events) as staged_events:
            _merge_events(
                enriched_events(house), staged_events, reduced=True, complete=enrich
            )

    return for_each_batch(
        messages, house.checkpoints / "enriched_events", process_batch, trigger
    )


def _merge_events(table: Table, events: DataFrame, **options) -> None:
    reduce_into(table, events, ["event_id"], clickstream.first_publications, **options)


def _start_file_sink(
    stream: DataFrame, table: AppendOnlyTable, checkpoint: Location, trigger: Trigger
) -> StreamingQuery:
    """Start a Parquet file sink, whose per-batch metadata log gives exactly-once semantics."""
    writer = stream.writeStream.format("parquet").partitionBy(*table.partition_by)
    writer = writer.option("checkpointLocation", checkpoint.uri).trigger(**trigger)
    return writer.start(table.location.uri)
