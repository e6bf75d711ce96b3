"""Queries that merge, store, validate and audit flattened item rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas
from lakeshore.functions.times import utc_date
from lakeshore.jobs.items import merge_items, merge_items_by_date, repair_items
from lakeshore.jobs.lake import append_to_lake, compact_lake, build_lake_manifest
from lakeshore.jobs.quality import (
    FACT_SOURCES_SCHEMA,
    item_rules,
    route_by_rules,
    write_complete_batches,
)
from lakeshore.operators import merge_reports
from lakeshore.operators.keyed import upsert
from lakeshore.operators.quality import profile_columns
from lakeshore.plans.common import LOAD, create_seeded_lakehouse
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.append_only import AppendOnlyTable
from lakeshore.storage.daily_lake import DailyLake
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming.transactions import daily_revenue, maintain_daily_revenue


def merge_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows on transaction id and SKU and return the stored transactions table."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "transaction_items")
    merge_items(read_table(spark, data_dir, "staged_items"), lakehouse, LOAD)
    return lakehouse.items.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows with SQL ``MERGE`` semantics: a null SKU never matches and is inserted."""
    staged_df, target_df = _read_staged_and_target(spark, data_dir)
    return upsert(
        target_df,
        merge_reports.winning_items(staged_df),
        schemas.ITEM_KEY,
        nulls_equal=False,
    )


def dedup_transaction_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transactions table by key and report each key's original row count."""
    return repair_items(
        create_seeded_lakehouse(spark, data_dir, "transaction_items"), LOAD
    )


def merge_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-date partitions rewritten by the upsert, with their row counts."""
    staged_df, target_df = _read_staged_and_target(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.items.replace(target_df)
    return merge_items_by_date(staged_df, lakehouse, LOAD)


def merge_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and unchanged rows in each batch."""
    return merge_reports.count_batch_outcomes(*_read_staged_and_target(spark, data_dir))


def stale_items_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that an upsert retains although their transaction was resent without them."""
    return merge_reports.find_stale_items(*_read_staged_and_target(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delay in days per source application, to size the reprocessing window."""
    staged_df, target_df = _read_staged_and_target(spark, data_dir)
    return merge_reports.profile_late_arrivals(
        target_df.union(staged_df.select(target_df.columns))
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per country by processing the staged rows as a stream of upserts."""
    lakehouse = Lakehouse.scratch(spark)
    maintain_daily_revenue(
        stream_table(spark, data_dir, "staged_items"), lakehouse
    ).awaitTermination()
    return daily_revenue(lakehouse).read()


def write_daily_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows to the daily lake and return its manifest."""
    lakehouse = Lakehouse.scratch(spark)
    append_to_lake(read_table(spark, data_dir, "staged_items"), lakehouse, LOAD)
    return build_lake_manifest(lakehouse.lake)


def compact_daily_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a lake of the staged rows into a deduplicated copy and return per-day row counts."""
    silver_dir = Lakehouse.scratch(spark).silver
    source_lake = DailyLake(silver_dir / "delivered", schemas.STAGED_ITEMS)
    source_lake.append(read_table(spark, data_dir, "staged_items"), LOAD)
    return compact_lake(
        source_lake, DailyLake(silver_dir / "compacted"), schemas.STAGING_ORDER
    )


def validate_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged rows against the standard rules and return each row's result.

    Valid rows are routed to silver and invalid rows to the dead-letter table.
    """
    lakehouse = Lakehouse.scratch(spark)
    silver_table = AppendOnlyTable(
        lakehouse.silver / "valid_items", schemas.STAGED_ITEMS
    )
    staged_df = read_table(spark, data_dir, "staged_items")
    validated_df = route_by_rules(
        staged_df, item_rules(), silver_table, lakehouse.dead_letters, LOAD
    )
    return validated_df.select("row_id", "is_valid", "failed_rules")


def enforce_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce NOT NULL on the fact table's required source columns and report results per batch."""
    table = AppendOnlyTable(
        Lakehouse.scratch(spark).silver / "fact_sources", FACT_SOURCES_SCHEMA
    )
    staged_df = read_table(spark, data_dir, "staged_items")
    return write_complete_batches(staged_df, "batch_id", table, LOAD)


def profile_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts for each flattened column, by ingest date."""
    items_df = read_table(spark, data_dir, "transaction_items")
    dated_items_df = items_df.withColumn("ingest_date", utc_date("ingested_at"))
    return profile_columns(dated_items_df, "ingest_date", schemas.FLAT_FIELDS.names)


def _read_staged_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "staged_items"),
        read_table(spark, data_dir, "transaction_items"),
    )
