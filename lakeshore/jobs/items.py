"""Upsert and deduplication jobs for the transactions table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.frames import conform_to_schema
from lakeshore.operators.keyed import max_row_per_key, lookup_join, upsert
from lakeshore.operators.merge_reports import summarize_affected_dates, winning_items
from lakeshore.schemas import FLAT_FIELDS, ITEM_KEY, ITEMS, STAGING_ORDER
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import upsert_into
from lakeshore.storage.scratch import checkpoint, checkpoint_with_stats, staged


def stage_latest_items(
    rows: DataFrame, order: Sequence[str] = STAGING_ORDER
) -> AbstractContextManager[DataFrame]:
    """Stage the latest row per key, with the ``ITEMS`` columns and the ``order`` columns."""
    return staged(winning_items(rows.select(*ITEMS.names, *order), order))


def merge_items(
    rows: DataFrame,
    house: Lakehouse,
    load: JobRun,
    order: Sequence[str] = STAGING_ORDER,
) -> None:
    """Upsert flattened rows on transaction ID and SKU, keeping the latest row by ``order``.

    ``order`` must uniquely identify each row. SKU matching is null-safe, so replaying a
    transaction with no items does not duplicate it. The table is created when its first rows are
    written, and updates are atomic.
    """
    with stage_latest_items(rows, order) as latest_items:
        run_concurrently(
            house.spark,
            lambda: upsert_into(
                house.items, conform_to_schema(latest_items, ITEMS), ITEM_KEY
            ),
            lambda: quarantine_rejected_items(rows, latest_items, house, load, order),
        )


def store_items(
    rows: DataFrame, house: Lakehouse, load: JobRun, order: Sequence[str]
) -> None:
    """Set ``ingested_at`` to the load time, append the rows to the daily lake and upsert them."""
    rows = rows.withColumn("ingested_at", F.lit(load.time))
    run_concurrently(
        house.spark,
        lambda: house.lake.append(rows, load),
        lambda: merge_items(rows, house, load, order),
    )


def merge_items_by_date(rows: DataFrame, house: Lakehouse, load: JobRun) -> DataFrame:
    """Upsert like :func:`merge_items` and return row counts for the rewritten date partitions."""
    base_version = house.items.version()
    with stage_latest_items(rows) as latest_items:
        report = checkpoint(
            summarize_affected_dates(
                house.items.read(version=base_version), latest_items
            )
        )
        dates = [row.event_date for row in report.collect()]
        merged = upsert(house.items.read(dates, base_version), latest_items, ITEM_KEY)
        run_concurrently(
            house.spark,
            lambda: quarantine_rejected_items(
                rows, latest_items, house, load.step("by-date")
            ),
            lambda: house.items.replace_partitions(merged, dates, base_version),
        )
    return report


def quarantine_rejected_items(
    rows: DataFrame,
    latest_items: DataFrame,
    house: Lakehouse,
    load: JobRun,
    order: Sequence[str] = STAGING_ORDER,
) -> None:
    """Append superseded rows and rows with no transaction ID to the dead-letter store."""
    rejected = lookup_join(rows, latest_items.select(*order), order, "left_anti")
    reason = F.expr("if(transaction_id IS NULL, 'no_transaction_id', 'superseded')")
    house.dead_letters.append(
        "merge", rejected.withColumn("reason", reason), load, order
    )


def repair_items(house: Lakehouse, load: JobRun) -> DataFrame:
    """Deduplicate the table, keeping the latest row per key and quarantining the rest.

    Only rows with duplicate keys are ranked. Returns the stored table with ``n_copies``, each
    key's row count before deduplication.
    """
    base_version = house.items.version()
    rows = house.items.read(version=base_version)
    by_key = rows.where("transaction_id IS NOT NULL").groupBy(*ITEM_KEY)
    duplicate_keys = checkpoint_with_stats(
        by_key.agg(F.count("*").alias("n_copies")).where("n_copies > 1")
    )

    # Only this ID distinguishes exact duplicates. Checkpoint it so recomputation cannot change it.
    with_row_id = rows.withColumn("_row", F.monotonically_increasing_id())
    duplicates = checkpoint(
        lookup_join(with_row_id, duplicate_keys, ITEM_KEY, "left_semi")
    )
    order_cols = [
        "ingested_at",
        *(name for name in FLAT_FIELDS.names if name not in ITEM_KEY),
        "_row",
    ]
    latest_items = max_row_per_key(duplicates, ITEM_KEY, order_cols)
    removed = duplicates.join(latest_items, "_row", "left_anti").drop("_row")

    # Write dead letters first: once the table is replaced, a rerun finds no duplicates to record.
    house.dead_letters.append(
        "repair", removed.selectExpr("*", "'repeated' AS reason"), load
    )
    unique_rows = lookup_join(rows, duplicate_keys, ITEM_KEY, "left_anti")
    house.items.replace(
        unique_rows.unionByName(latest_items.drop("_row")), base_version
    )
    return lookup_join(house.items.read(), duplicate_keys, ITEM_KEY).fillna(
        {"n_copies": 1}
    )
