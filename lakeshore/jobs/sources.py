"""The single ingestion path that validates API pages and nightly files and loads them to silver."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame

from lakeshore.jobs.drops import drop_ledger, quarantine_lines, record_in_ledger
from lakeshore.jobs.ingest import quarantine_records
from lakeshore.jobs.lake import archive_payloads
from lakeshore.jobs.quality import admit_items
from lakeshore.operators.drops import FILE_DEDUP_KEY, parse_drops
from lakeshore.operators.frames import empty
from lakeshore.operators.keyed import anti_join
from lakeshore.operators.pages import explode_page_records
from lakeshore.operators.records import convert_records, explode_items
from lakeshore.schemas import (
    API_RESPONSES,
    FILE_DROPS,
    FLAT_FIELDS,
    LONG,
    columns,
    optional,
)
from lakeshore.session import run_concurrently
from lakeshore.sources.files import LISTING_SCHEMA, list_files, read_listed
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import staged

# Deduplication keeps the latest arrival. Ties prefer files over the API, then the later position.
ARRIVAL_ORDER = ("arrived_at", "from_file", "input_id", "position", "item_pos")


def loaded_inputs(house: Lakehouse) -> AppendOnlyTable:
    """Return the table of response and file IDs that :func:`load_sources` has fully processed."""
    schema = columns(optional("response_id", LONG), optional("file_id", LONG))
    return AppendOnlyTable(house.silver / "loaded_inputs", schema)


def load_sources(
    house: Lakehouse,
    load: JobRun,
    responses: DataFrame | None = None,
    drops: DataFrame | None = None,
) -> None:
    """Archive new responses and files, and merge their valid rows into the transactions table.

    Skips inputs that were already processed and files that the ledger does not accept. Malformed
    records and lines, rows that fail validation and superseded rows go to the dead-letter store.
    To ingest a landing directory incrementally, use :func:`load_landing`.
    """
    load, processed_ids = load.step("sources"), loaded_inputs(house).read()
    responses = empty(house.spark, API_RESPONSES) if responses is None else responses
    drops = empty(house.spark, FILE_DROPS) if drops is None else drops
    responses = responses.join(
        processed_ids.select("response_id").dropna(), "response_id", "left_anti"
    )
    drops = drops.join(processed_ids.select("file_id").dropna(), "file_id", "left_anti")
    run_concurrently(
        house.spark,
        lambda: archive_payloads({"api": responses, "drop": drops}, house, load),
        lambda: record_in_ledger(drops, house),
    )

    ledger = drop_ledger(house).read()
    # The ledger may mark a late-arriving duplicate as the original, but its content is already loaded.
    processed_files = ledger.join(
        processed_ids.select("file_id").dropna(), "file_id", "left_semi"
    )
    accepted = anti_join(
        ledger.where("status = 'accepted'"), processed_files, FILE_DEDUP_KEY
    )
    with (
        staged(convert_records(explode_page_records(responses))) as records,
        staged(parse_drops(drops.join(accepted, "file_id", "left_semi"))) as lines,
    ):
        items = _union_sources(records, lines)
        run_concurrently(
            house.spark,
            lambda: quarantine_records(records, house, load),
            lambda: quarantine_lines(lines, house, load),
            lambda: admit_items(
                items, house, load, ARRIVAL_ORDER, origin=ARRIVAL_ORDER[1:]
            ),
        )
    # Mark inputs as processed last, so retrying a failed run picks up the same inputs.
    input_ids = responses.selectExpr("response_id", "NULL AS file_id")
    input_ids = input_ids.union(drops.selectExpr("NULL", "file_id"))
    loaded_inputs(house).append(input_ids.hint("rebalance"), load)


def load_landing(landing_dir: str, house: Lakehouse, load: JobRun) -> None:
    """Read only the new files under ``landing_dir/<sender>/`` and pass them to :func:`load_sources`.

    The file listing is persisted on the first attempt and reused on retries. Files that arrive
    between a failure and its retry are deferred to the next load, because this load may have
    already committed its append to bronze.
    """
    load_hash = sha256(load.name.encode()).hexdigest()
    listing = AppendOnlyTable(
        house.checkpoints / "listings" / load_hash, LISTING_SCHEMA
    )
    processed_ids = loaded_inputs(house).read().select("file_id").dropna()
    listing.append(
        list_files(house.spark, landing_dir).join(
            processed_ids, "file_id", "left_anti"
        ),
        load,
    )
    pending_files = listing.read()
    if not pending_files.isEmpty():
        load_sources(house, load, drops=read_listed(pending_files, landing_dir))


def _union_sources(records: DataFrame, lines: DataFrame) -> DataFrame:
    api_items = explode_items(records).selectExpr(
        *FLAT_FIELDS.names,
        "fetched_at",
        "false",
        "response_id",
        "record_pos",
        "item_pos",
    )
    file_items = lines.where("reason IS NULL").selectExpr(
        *FLAT_FIELDS.names, "landed_at", "true", "file_id", "line_pos", "NULL"
    )
    return api_items.union(file_items).toDF(*FLAT_FIELDS.names, *ARRIVAL_ORDER)
