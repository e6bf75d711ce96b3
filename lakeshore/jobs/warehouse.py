"""End-to-end pipelines that load the silver and gold layers.

Every stage writes atomically and is idempotent, so a run that fails at any point can be recovered
by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.jobs.dimension import load_dimension, stage_from_items
from lakeshore.jobs.facts import rebuild_fact
from lakeshore.jobs.ingest import RESPONSE_ORDER, quarantine_records
from lakeshore.jobs.items import quarantine_rejected_items, stage_latest_items
from lakeshore.jobs.sources import load_sources
from lakeshore.operators.customers import STORED_TIE_BREAK, get_latest_attributes
from lakeshore.operators.frames import empty
from lakeshore.operators.pages import explode_page_records
from lakeshore.operators.records import convert_records, explode_items
from lakeshore.operators.sales_reports import aggregate_daily_sales, aggregate_sales
from lakeshore.operators.scd2 import build_new_versions
from lakeshore.schemas import CUSTOMERS, ITEM_KEY
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import upsert_into
from lakeshore.storage.scratch import staged


def refresh_warehouse(
    staged_items: DataFrame, regions: DataFrame, house: Lakehouse, load: JobRun
) -> DataFrame:
    """Run the nightly refresh.

    Upserts items, loads the customer dimension, rebuilds the fact table and publishes daily sales.
    """
    load = load.step("nightly")
    with stage_latest_items(staged_items) as latest_items:
        run_concurrently(
            house.spark,
            lambda: quarantine_rejected_items(staged_items, latest_items, house, load),
            lambda: upsert_into(house.items, latest_items, ITEM_KEY),
        )
        load_dimension(stage_from_items(latest_items, house, ["row_id"]), house, load)
    rebuild_fact(house, regions, load)
    return house.publish("daily_sales", aggregate_daily_sales(house.sales.read()))


def load_to_gold(
    responses: DataFrame,
    drops: DataFrame,
    regions: DataFrame,
    house: Lakehouse,
    load: JobRun,
) -> DataFrame:
    """Load API responses and file drops through one silver table to gold and return the fact table."""
    load = load.step("gold")
    load_sources(house, load, responses, drops)
    load_dimension(
        stage_from_items(house.items.read(), house, STORED_TIE_BREAK), house, load
    )
    rebuild_fact(house, regions, load)
    return house.sales.read()


def rebuild_from_responses(
    responses: DataFrame, regions: DataFrame, house: Lakehouse, load: JobRun
) -> DataFrame:
    """Fully rebuild the transactions, dimension and fact tables from raw API responses only.

    Returns revenue by region and segment.
    """
    load = load.step("rebuild")
    with staged(
        convert_records(explode_page_records(responses), require_id=True)
    ) as records:
        items = explode_items(records).withColumn("ingested_at", F.col("fetched_at"))
        with stage_latest_items(items, RESPONSE_ORDER) as latest_items:
            customers = get_latest_attributes(latest_items, RESPONSE_ORDER)
            versions = build_new_versions(
                customers, empty(house.spark, CUSTOMERS), F.lit(load.time)
            )
            run_concurrently(
                house.spark,
                lambda: quarantine_records(records, house, load),
                lambda: house.items.replace(latest_items),
                lambda: house.customers.replace(versions),
            )
    rebuild_fact(house, regions, load)
    return aggregate_sales(house.sales.read(), "region_id", "customer_segment")
