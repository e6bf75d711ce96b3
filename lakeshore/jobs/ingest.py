"""Jobs that ingest data from the paginated transaction API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeshore.jobs.items import stage_latest_items, store_items
from lakeshore.jobs.quality import admit_items
from lakeshore.operators.frames import with_parsed_json
from lakeshore.operators.keyed import lookup_join, semi_join, anti_join
from lakeshore.operators.pages import explode_page_records, get_responses_before_stop
from lakeshore.operators.records import (
    convert_records,
    explode_items,
    get_rejected_records,
)
from lakeshore.schemas import INT, ITEM_KEY, LONG, columns, required
from lakeshore.session import run_concurrently
from lakeshore.sources.api import PagedApi, crawl
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import upsert_into
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table

# Sort keys for the delivery order of item rows: by run and page, or by response.
PAGING_ORDER = ("run_id", "page", "record_pos", "item_pos")
RESPONSE_ORDER = ("response_id", "record_pos", "item_pos")


def ingest_api(
    api: PagedApi, run_id: int, house: Lakehouse, load: JobRun, **options
) -> Row:
    """Ingest one run with :func:`ingest_runs`, and return its ``stop_page`` and ``stop_reason``."""
    run_df = house.spark.range(run_id, run_id + 1).toDF("run_id")
    stop_page_df = ingest_runs(api, run_df, house, load, **options).where(
        "outcome != 'loaded'"
    )
    return stop_page_df.selectExpr(
        "page AS stop_page", "outcome AS stop_reason"
    ).first()


def ingest_runs(
    api: PagedApi,
    runs: DataFrame,
    house: Lakehouse,
    load: JobRun,
    wave: int = 64,
    tries: int = 1,
    lenient_times: bool = False,
    validate: bool = False,
) -> DataFrame:
    """Fetch API runs into the bronze layer, ingest them and return the pages from :func:`crawl`.

    Pages before a failed page are loaded, and rerunning with the same ``run_id`` resumes at the
    failed page. Each page range is checkpointed before and after loading, so it is written to the
    lake exactly once even if the job is interrupted. If ``validate`` is set, rows must first pass
    the data quality checks in :func:`admit_items`.
    """
    schema = columns(
        required("run_id", LONG), required("first", INT), required("stop", INT)
    )
    checkpoint_table = Table(house.checkpoints / "api_runs", schema)

    def load_pending_ranges() -> None:
        checkpoint = checkpoint_table.version()
        if checkpoint.marks.get("pending"):
            page_ranges = checkpoint_table.read(version=checkpoint)
            fetched_pages = lookup_join(
                house.fetch_log.read(), page_ranges.where("first < stop"), ["run_id"]
            )
            pending_pages = fetched_pages.where("first <= page AND page < stop")
            batch_load = JobRun(load.time, f"api-{checkpoint.number}")
            _ingest_pages(pending_pages, house, batch_load, lenient_times, validate)
            checkpoint_table.replace(
                page_ranges.withColumn("first", F.col("stop")),
                checkpoint,
                pending=False,
            )

    load_pending_ranges()
    crawled_pages = crawl(api, runs, house.fetch_log, wave, tries)
    page_bounds = checkpoint_table.read().selectExpr("run_id", "stop AS first", "stop")
    page_bounds = page_bounds.union(
        crawled_pages.selectExpr("run_id", "1", "page")
    ).groupBy("run_id")
    checkpoint_table.replace(
        page_bounds.agg(*(F.max(name).alias(name) for name in ("first", "stop"))),
        pending=True,
    )
    load_pending_ranges()
    return crawled_pages


def ingest_responses(responses: DataFrame, house: Lakehouse, load: JobRun) -> None:
    """Flatten logged API responses and load them into the daily lake and the transactions table."""
    _ingest_pages(get_responses_before_stop(responses), house, load.step("ingest"))


def quarantine_records(
    converted_records: DataFrame, house: Lakehouse, load: JobRun
) -> None:
    """Append records that failed conversion to the dead-letter table."""
    origin_columns = ["response_id", "record_pos", "transaction_id"]
    house.dead_letters.append(
        "records", get_rejected_records(converted_records), load, origin_columns
    )


def read_quarantined_records(house: Lakehouse) -> DataFrame:
    """Read the records written by :func:`quarantine_records`."""
    return house.dead_letters.read("records").selectExpr(
        "bigint(origin.response_id) AS response_id",
        "int(origin.record_pos) AS record_pos",
        "reason",
        "origin.transaction_id AS transaction_id",
        "raw",
        "rejected_at",
    )


def replay_records(
    house: Lakehouse, repair: Callable[[Column], Column], load: JobRun
) -> None:
    """Apply ``repair`` to the raw JSON of quarantined records and load those that now convert.

    Only items missing from the table are inserted, so a replay is idempotent and never overwrites
    newer data. The dead-letter table is not modified.
    """
    quarantined = read_quarantined_records(house).select(
        "response_id", "record_pos", "raw"
    )
    repaired = with_parsed_json(quarantined, "record", repair(F.col("raw"))).drop("raw")
    items = explode_items(convert_records(repaired, require_id=True))
    with stage_latest_items(
        items.withColumn("ingested_at", F.lit(load.time)), RESPONSE_ORDER
    ) as latest_items:
        missing_items = anti_join(
            latest_items,
            semi_join(house.items.read(), latest_items, ITEM_KEY),
            ITEM_KEY,
        )
        with staged(missing_items) as recovered_items:
            # Append to the lake first: after the upsert, a rerun finds no missing items.
            house.lake.append(recovered_items, load.step("replay"))
            upsert_into(house.items, recovered_items, ITEM_KEY)


def _ingest_pages(
    pages: DataFrame,
    house: Lakehouse,
    load: JobRun,
    lenient_times: bool = False,
    validate: bool = False,
) -> None:
    records = convert_records(
        explode_page_records(pages), require_id=True, lenient_times=lenient_times
    )
    write_items = admit_items if validate else store_items
    with staged(records) as converted_records:
        if not converted_records.isEmpty():
            run_concurrently(
                house.spark,
                lambda: quarantine_records(converted_records, house, load),
                lambda: write_items(
                    explode_items(converted_records), house, load, PAGING_ORDER
                ),
            )
