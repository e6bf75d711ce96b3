"""Jobs that write the bronze archive and write and compact the daily lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.times import utc_date
from lakeshore.operators.merge_reports import (
    summarize_compaction_by_date,
    winning_items,
)
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.daily_lake import DailyLake, logical_partition_path
from lakeshore.storage.lakehouse import Lakehouse

# Column names per raw source: (payload ID, arrival timestamp, payload text).
PAYLOAD_COLUMNS = {
    "api": ("response_id", "fetched_at", "body"),
    "drop": ("file_id", "landed_at", "content"),
    "document": ("upload_id", "uploaded_at", "body"),
}


def archive_payloads(
    sources: Mapping[str, DataFrame], house: Lakehouse, load: JobRun
) -> None:
    """Append raw payloads to bronze unchanged, storing any other columns as JSON attributes."""
    payloads = (_to_payloads(source, rows) for source, rows in sources.items())
    archive = reduce(DataFrame.unionByName, payloads).hint(
        "rebalance", "source", "ingest_date"
    )
    house.payloads.append(archive, load.step("-".join(sorted(sources))))


def restore_payloads(house: Lakehouse, source: str, schema: StructType) -> DataFrame:
    """Return a source's archived rows in their original schema for reprocessing."""
    column_mapping = dict(
        zip(PAYLOAD_COLUMNS[source], ("payload_id", "received_at", "payload"))
    )
    archived = house.payloads.read().where(F.col("source") == source)
    archived = archived.withColumn(
        "payload", F.expr("coalesce(payload, string(payload_bytes))")
    )
    return archived.withColumn("attributes", F.from_json("attributes", schema)).select(
        *(
            F.col(column_mapping.get(name, f"attributes.{name}")).alias(name)
            for name in schema.names
        )
    )


def append_to_lake(rows: DataFrame, house: Lakehouse, load: JobRun) -> None:
    """Append flattened rows partitioned by event date, quarantining rows with a null timestamp."""
    rejected = rows.where("event_ts IS NULL").selectExpr(
        "*", "'no_timestamp' AS reason"
    )
    run_concurrently(
        house.spark,
        lambda: house.lake.append(rows.where("event_ts IS NOT NULL"), load),
        lambda: house.dead_letters.append("lake", rejected, load),
    )


def build_lake_manifest(lake: DailyLake) -> DataFrame:
    """Compute row, transaction and unit totals for each date partition from the stored files."""
    by_date = lake.read().groupBy("event_date")
    totals = by_date.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.sum("item_qty").alias("units"),
    )
    partition_path = logical_partition_path("event_date").alias("folder")
    return totals.select(
        "event_date", partition_path, "n_rows", "n_transactions", "units"
    )


def compact_lake(
    source: DailyLake, target: DailyLake, order: Sequence[str]
) -> DataFrame:
    """Copy the latest row per key by ``order`` to a new lake and report rows removed per date.

    The source is not modified. The write is idempotent, so a rerun completes the target without
    duplicating rows.
    """
    rows = source.read().drop("event_date")
    deduplicated = winning_items(rows, order).unionByName(
        rows.where("transaction_id IS NULL")
    )
    target.append(deduplicated, JobRun(name="compaction"))
    return summarize_compaction_by_date(source.read(), target.read())


def _to_payloads(source: str, rows: DataFrame) -> DataFrame:
    id_col, received_at_col, payload_col = mapped_cols = PAYLOAD_COLUMNS[source]
    attributes = F.struct(*(name for name in rows.columns if name not in mapped_cols))
    return rows.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("payload_id"),
        F.col(received_at_col).alias("received_at"),
        utc_date(received_at_col).alias("ingest_date"),
        F.to_json(attributes).alias("attributes"),
        F.try_validate_utf8(payload_col).alias("payload"),
        F.when(~F.is_valid_utf8(payload_col), F.col(payload_col).cast("binary")).alias(
            "payload_bytes"
        ),
    )
