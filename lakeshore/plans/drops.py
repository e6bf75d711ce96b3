"""Queries over the nightly file drops and the bronze archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.jobs.drops import drop_ledger, dropped_items, load_drops
from lakeshore.jobs.lake import archive_payloads
from lakeshore.operators.drops import parse_csv_drops, parse_json_drops
from lakeshore.plans.common import LOAD, read_payloads, read_repartitioned
from lakeshore.schemas import FLAT_FIELDS
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming.transactions import maintain_file_ledger

_LINE_COLUMNS = (
    "file_id",
    *FLAT_FIELDS.names,
    "nvl2(reason, line, NULL) AS malformed_line",
)


def load_nightly_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, parse, validate and merge all landed files, and return the silver table."""
    lakehouse = Lakehouse.scratch(spark)
    load_drops(read_payloads(spark, data_dir, "file_drops"), lakehouse, LOAD)
    return dropped_items(lakehouse).read().select(*FLAT_FIELDS.names, "file_id")


def read_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files into typed fields, keeping bad records in ``malformed_line``."""
    return parse_csv_drops(
        read_repartitioned(spark, data_dir, "file_drops")
    ).selectExpr(*_LINE_COLUMNS)


def read_json_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON Lines files into typed fields, keeping bad records in ``malformed_line``."""
    return parse_json_drops(read_payloads(spark, data_dir, "file_drops")).selectExpr(
        *_LINE_COLUMNS
    )


def stream_drop_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into the ledger as accepted, duplicate, empty, unreadable or ignored."""
    lakehouse = Lakehouse.scratch(spark)
    maintain_file_ledger(
        stream_table(spark, data_dir, "file_drops"), lakehouse
    ).awaitTermination()
    return (
        drop_ledger(lakehouse)
        .read()
        .select("file_id", "status", "duplicate_of", "n_bytes")
    )


def archive_bronze_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each API body, file and document to bronze and return its stored size and SHA-256."""
    lakehouse = Lakehouse.scratch(spark)
    sources = {
        "api": read_table(spark, data_dir, "api_responses"),
        "drop": read_table(spark, data_dir, "file_drops"),
        "document": read_table(spark, data_dir, "support_docs"),
    }
    archive_payloads(sources, lakehouse, LOAD)
    return lakehouse.payloads.read().selectExpr(
        "source",
        "payload_id",
        "ingest_date",
        "bigint(octet_length(payload)) AS n_bytes",
        "sha2(payload, 256) AS sha256",
    )
