"""Shared readers and setup helpers for the named queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.frames import spread
from lakeshore.session import prepare_for_json
from lakeshore.sources.exports import read_table, stream_table, table_path
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse

# A fixed load timestamp keeps the results deterministic.
LOAD = JobRun(datetime(2026, 1, 1, tzinfo=timezone.utc), "2026-01-01")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read and repartition a table to parallelize expensive parsing, chunking or embedding."""
    return spread(read_table(spark, data_dir, table_name))


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session for JSON parsing and read a table of JSON payloads."""
    return read_repartitioned(prepare_for_json(spark), data_dir, table_name)


def stream_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Streaming equivalent of :func:`read_payloads`."""
    return stream_table(prepare_for_json(spark), data_dir, table_name)


def create_seeded_lakehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lakehouse:
    """Create a scratch lakehouse and seed the given tables from their exports."""
    lakehouse = Lakehouse.scratch(spark)
    tables = {
        "transaction_items": lakehouse.items,
        "dim_customers": lakehouse.customers,
        "doc_embeddings": lakehouse.loaded_vectors,
    }
    for name in table_names:
        tables[name].adopt(table_path(data_dir, name))
    return lakehouse
