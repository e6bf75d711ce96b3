"""Shared helpers for micro-batch processing and incremental view refresh.

The streaming jobs accept arbitrarily late data, which may retract earlier results, so they cannot
use watermarks. They keep state in tables instead of Spark's state store. Spark replays an
interrupted micro-batch on restart, so every step is idempotent: merges deduplicate across existing
and incoming rows, appends are keyed by batch ID, and views track the last source version processed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.times import date_literals
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.location import Location
from lakeshore.storage.table import Table, Version

# Arguments for ``DataStreamWriter.trigger``. Pass {"processingTime": "1 minute"} to keep running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def for_each_batch(
    stream: DataFrame,
    checkpoint: Location,
    batch_handler: Callable[[DataFrame, JobRun], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch.

    The handler also receives a :class:`JobRun` whose name is stable across replays of the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so run names stay unique.
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch_handler(batch_df, JobRun(name=f"{query_id}-{batch_id}"))

    writer = stream.writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint.uri).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class Backlog:
    """The source date partitions that changed since a materialized view was last refreshed."""

    view: Table
    view_version: Version
    source: Table
    source_version: Version
    dates: set[date]

    @classmethod
    def of(cls, view: Table, source: Table) -> Backlog:
        view_version = view.version()
        latest = source.version()
        last_processed = source.version(view_version.marks.get("source_version", 0))
        return cls(
            view,
            view_version,
            source,
            latest,
            source.changed_between(last_processed, latest) - {None},
        )

    def read_source(self, dates: Iterable[date]) -> DataFrame:
        return self.source.read(dates, self.source_version)

    def settle(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given view partitions and record the source version in a single commit."""
        self.view.replace_partitions(
            df, dates, self.view_version, source_version=self.source_version.number
        )


def refresh_totals(
    view: Table,
    date_col: Column,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the changed dates of an aggregate table that is too small to partition by date.

    ``date_col`` gives the date of each view row. A row must depend only on source rows from that
    date.
    """
    backlog = Backlog.of(view, source)
    if backlog.dates:
        is_changed = date_col.isin(date_literals(backlog.dates))
        unchanged = view.read(version=backlog.view_version).where(~is_changed)
        totals = unchanged.unionByName(
            aggregate(backlog.read_source(backlog.dates))
        ).hint("rebalance")
        view.replace(
            totals, backlog.view_version, source_version=backlog.source_version.number
        )


def shift_dates(dates: Iterable[date], days: int) -> set[date]:
    """Shift each date by ``days``, dropping results outside the supported date range."""
    ordinals = (day.toordinal() + days for day in dates)
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
