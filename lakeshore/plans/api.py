"""Queries over the logged responses of the paginated transaction API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.jobs import ingest
from lakeshore.jobs.warehouse import rebuild_from_responses
from lakeshore.operators import pages, records
from lakeshore.operators.drift import profile_json_paths
from lakeshore.plans.common import (
    LOAD,
    create_seeded_lakehouse,
    read_payloads,
    stream_payloads,
)
from lakeshore.schemas import API_RESPONSES, FLAT_FIELDS, ITEMS, columns
from lakeshore.session import prepare_for_json
from lakeshore.sources.api import fetch_pages, build_replay_api
from lakeshore.sources.exports import read_table
from lakeshore.storage.daily_lake import DailyLake
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming.transactions import paged_items, upsert_pages

_POSITION = ("response_id", "record_pos", "item_pos")


def ingest_api_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each API run up to the page where it stopped and return the transactions table."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "transaction_items")
    ingest.ingest_responses(
        read_payloads(spark, data_dir, "api_responses"), lakehouse, LOAD
    )
    return lakehouse.items.read()


def stream_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of all successful pages into an empty transactions table and return it."""
    lakehouse = Lakehouse.scratch(spark)
    upsert_pages(
        stream_payloads(spark, data_dir, "api_responses"), lakehouse
    ).awaitTermination()
    return paged_items(lakehouse).read().select(ITEMS.names)


def replay_bronze_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables from the raw responses alone and return revenue by region and segment."""
    responses = read_payloads(spark, data_dir, "api_responses")
    regions = read_table(spark, data_dir, "country_regions")
    return rebuild_from_responses(responses, regions, Lakehouse.scratch(spark), LOAD)


def fetch_pages_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetcher against recorded responses and return attempts and backoff time per page."""
    prepare_for_json(spark)
    fetch_log = Lakehouse.scratch(spark).fetch_log
    responses = read_table(spark, data_dir, "api_responses")
    fetch_pages(
        responses.select("run_id", "page").distinct(),
        build_replay_api(responses),
        fetch_log,
    )
    return pages.summarize_fetches(fetch_log.read())


def resume_api_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and row counts of each page reached when runs resume once on failure."""
    prepare_for_json(spark)
    lakehouse = Lakehouse.scratch(spark)
    responses = read_table(spark, data_dir, "api_responses")
    lineage_schema = columns(*ITEMS, API_RESPONSES["response_id"])
    lakehouse.lake = DailyLake(lakehouse.lake.folder.location, lineage_schema)
    api = build_replay_api(responses, 2 * pages.MAX_ATTEMPTS)
    outcomes = ingest.ingest_runs(
        api, responses.select("run_id").distinct(), lakehouse, LOAD, tries=2
    )

    summary = outcomes
    count_sources = {"n_rows": lakehouse.lake.read()}
    count_sources["n_rejected"] = ingest.read_quarantined_records(lakehouse)
    for count_col, df in count_sources.items():
        counts = df.groupBy("response_id").agg(F.count("*").alias(count_col))
        summary = summary.join(counts, "response_id", "left").fillna({count_col: 0})
    return summary.select(*outcomes.columns, *count_sources)


def unwrap_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of each run, up to its first failed or empty page."""
    responses = pages.get_responses_before_stop(
        read_payloads(spark, data_dir, "api_responses")
    )
    raw_records = records.serialize_raw_records(pages.explode_page_records(responses))
    return raw_records.select(
        "run_id", "page", "record_pos", "transaction_id", "record"
    )


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid record into one typed row per item."""
    items = records.explode_items(_read_converted_records(spark, data_dir))
    return items.select(
        *_POSITION, *FLAT_FIELDS.names, F.lit(LOAD.time).alias("ingested_at")
    )


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that fail conversion to the dead-letter directory and read them back."""
    lakehouse = Lakehouse.scratch(spark)
    ingest.quarantine_records(_read_converted_records(spark, data_dir), lakehouse, LOAD)
    return ingest.read_quarantined_records(lakehouse)


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover items from dead-letter records by treating null customer or metadata as empty."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "transaction_items")
    ingest.quarantine_records(_read_converted_records(spark, data_dir), lakehouse, LOAD)
    ingest.replay_records(lakehouse, records.empty_null_objects, LOAD)
    return lakehouse.lake.read().select(ITEMS.names)


def salvage_partial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items that precede the first invalid item of each rejected record."""
    items = records.recover_valid_items(_read_converted_records(spark, data_dir))
    return items.select(
        *_POSITION,
        "transaction_id",
        "item_sku",
        "item_qty",
        "item_unit_price",
        "n_lost",
    )


def api_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loaded record count, stop reason and page to resume from."""
    return pages.summarize_runs(read_payloads(spark, data_dir, "api_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the API payloads, including undeclared ones."""
    return profile_json_paths(read_payloads(spark, data_dir, "api_responses"))


def _read_converted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_payloads(spark, data_dir, "api_responses")
    return records.convert_records(pages.explode_page_records(responses))
