"""Streaming jobs that ingest transactions from API pages, staged rows and landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore import schemas
from lakeshore.functions.times import utc_date
from lakeshore.jobs.drops import record_in_ledger
from lakeshore.jobs.ingest import RESPONSE_ORDER, quarantine_records
from lakeshore.jobs.sources import load_landing, load_sources
from lakeshore.operators.frames import spread
from lakeshore.operators.merge_reports import winning_items
from lakeshore.operators.pages import explode_page_records
from lakeshore.operators.records import convert_records, explode_items
from lakeshore.schemas import (
    DATE,
    DOUBLE,
    INT,
    ITEM_KEY,
    LONG,
    STRING,
    columns,
    optional,
    required,
)
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import reduce_into
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, partition_by_day
from lakeshore.streaming.increments import (
    AVAILABLE_NOW,
    Trigger,
    for_each_batch,
    refresh_totals,
)


def paged_items(house: Lakehouse) -> Table:
    """Return the transactions table populated from API pages.

    Rows store their source position so that newer pages take precedence in merges.
    """
    schema = columns(
        *schemas.ITEMS,
        required("response_id", LONG),
        required("record_pos", INT),
        optional("item_pos", INT),
    )
    return Table(house.silver / "paged_items", schema, partition_by_day("event_ts"))


def upsert_pages(
    responses: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Flatten API responses, append the items to the lake and upsert into :func:`paged_items`."""

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        records = explode_page_records(spread(batch_df))
        with staged(convert_records(records, require_id=True)) as converted:
            items = explode_items(converted).withColumn(
                "ingested_at", F.col("fetched_at")
            )
            run_concurrently(
                house.spark,
                lambda: quarantine_records(converted, house, job_run),
                lambda: house.lake.append(items, job_run),
                lambda: reduce_into(
                    paged_items(house), items, ITEM_KEY, _get_latest_items
                ),
            )

    return for_each_batch(
        responses, house.checkpoints / "pages", process_batch, trigger
    )


def ingest_pages(
    responses: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Run data quality checks on API responses and load them into the fact table's source."""

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        load_sources(house, job_run, responses=spread(batch_df))

    return for_each_batch(
        responses, house.checkpoints / "admitted_pages", process_batch, trigger
    )


def ingest_files(
    landing_dir: str, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest new landing files on each trigger, with the same checks as :func:`ingest_pages`.

    Spark's file source would skip empty and hidden files and read a large file in a single task.
    Instead, a rate source supplies only the batch IDs, and each micro-batch lists the directory.
    """
    rate_stream = house.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)

    def process_batch(_batch_df: DataFrame, job_run: JobRun) -> None:
        load_landing(landing_dir, house, job_run)

    return for_each_batch(
        rate_stream, house.checkpoints / "admitted_files", process_batch, trigger
    )


def daily_revenue(house: Lakehouse) -> Table:
    schema = columns(
        required("event_date", DATE),
        optional("customer_country", STRING),
        required("n_items", LONG),
        optional("units", LONG),
        optional("revenue", DOUBLE),
    )
    return Table(house.gold / "daily_revenue", schema)


def maintain_daily_revenue(
    staged_items: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain :func:`daily_revenue` from a stream of upserts.

    Totals are recomputed for both the old and new dates of a corrected row. Subtracting old values
    would accumulate floating-point error and could not retract an infinite amount.
    """
    latest_items = Table(
        house.silver / "winning_items",
        schemas.STAGED_ITEMS,
        partition_by_day("event_ts"),
    )

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        reduce_into(
            latest_items,
            batch_df.where("transaction_id IS NOT NULL"),
            ITEM_KEY,
            winning_items,
        )
        refresh_totals(
            daily_revenue(house),
            F.col("event_date"),
            latest_items,
            _aggregate_revenue_by_country,
        )

    return for_each_batch(
        staged_items, house.checkpoints / "revenue", process_batch, trigger
    )


def maintain_file_ledger(
    file_drops: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Record each micro-batch of landed files in the file ledger."""

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        record_in_ledger(batch_df, house)

    return for_each_batch(
        file_drops, house.checkpoints / "ledger", process_batch, trigger
    )


def _get_latest_items(rows: DataFrame) -> DataFrame:
    return winning_items(rows, RESPONSE_ORDER)


def _aggregate_revenue_by_country(items: DataFrame) -> DataFrame:
    valid_items = items.where("event_ts IS NOT NULL AND item_sku IS NOT NULL")
    return valid_items.groupBy(
        utc_date("event_ts").alias("event_date"), "customer_country"
    ).agg(
        F.count("*").alias("n_items"),
        F.sum("item_qty").alias("units"),
        F.expr("sum(item_qty * item_unit_price) AS revenue"),
    )
