"""Nightly ingestion of CSV and JSON file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.jobs.lake import archive_payloads
from lakeshore.operators.drops import (
    DELIVERY_ORDER,
    FILE_DEDUP_KEY,
    build_ledger_entries,
    mark_duplicates,
    parse_drops,
)
from lakeshore.operators.keyed import semi_join
from lakeshore.operators.merge_reports import winning_items
from lakeshore.schemas import (
    FILE_DROPS,
    FLAT_FIELDS,
    TIMESTAMP,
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
from lakeshore.storage.merge import reduce_into, upsert_into
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, partition_by_day, partition_by_month

LANDED_ITEMS_SCHEMA = columns(
    *FLAT_FIELDS,
    required("landed_at", TIMESTAMP),
    required("file_id", LONG),
    required("line_pos", LONG),
)


def dropped_items(house: Lakehouse) -> Table:
    """Return the silver table of items from file drops, with each row's source file and line."""
    return Table(
        house.silver / "dropped_items",
        LANDED_ITEMS_SCHEMA,
        partition_by_day("event_ts"),
    )


def drop_ledger(house: Lakehouse) -> Table:
    """Return the ledger of landed files, each marked as accepted or with a reason to skip it."""
    schema = columns(
        *(field for field in FILE_DROPS if field.name != "content"),
        required("status", STRING),
        optional("duplicate_of", LONG),
        optional("n_bytes", LONG),
        optional("digest", STRING),
    )
    return Table(house.silver / "drop_ledger", schema, partition_by_month("landed_at"))


def record_in_ledger(drops: DataFrame, house: Lakehouse) -> None:
    """Upsert files into :func:`drop_ledger` and recompute their duplicate status.

    If an earlier copy of a file arrives out of order, it becomes the original.
    """
    ledger = drop_ledger(house)
    with staged(build_ledger_entries(drops)) as new_entries:
        matching_entries = semi_join(
            ledger.read().where("digest IS NOT NULL"), new_entries, FILE_DEDUP_KEY
        )
        affected_entries = matching_entries.join(
            new_entries, "file_id", "left_anti"
        ).unionByName(new_entries)
        with staged(mark_duplicates(affected_entries)) as updates:
            upsert_into(ledger, updates, ["file_id"])


def quarantine_lines(lines: DataFrame, house: Lakehouse, load: JobRun) -> None:
    """Append parsed lines that have a rejection reason to the dead-letter table."""
    origin_columns = ["file_id", "file_path", "line_pos"]
    house.dead_letters.append(
        "drops", lines.where("reason IS NOT NULL"), load, origin_columns
    )


def load_drops(drops: DataFrame, house: Lakehouse, load: JobRun) -> None:
    """Archive the files, quarantine invalid lines, and store and merge valid ones.

    The latest line per key is kept regardless of load order, so files can be replayed safely.
    """
    load = load.step("drops")
    run_concurrently(
        house.spark,
        lambda: archive_payloads({"drop": drops}, house, load),
        lambda: _load_lines(drops, house, load),
    )


def _load_lines(drops: DataFrame, house: Lakehouse, load: JobRun) -> None:
    with staged(parse_drops(drops)) as lines:
        valid_lines = lines.where("reason IS NULL")
        run_concurrently(
            house.spark,
            lambda: quarantine_lines(lines, house, load),
            lambda: house.lake.append(
                valid_lines.withColumn("ingested_at", F.lit(load.time)), load
            ),
            lambda: reduce_into(
                dropped_items(house), valid_lines, ITEM_KEY, _deduplicate_lines
            ),
        )


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    return winning_items(rows, DELIVERY_ORDER)
