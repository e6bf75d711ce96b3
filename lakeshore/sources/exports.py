"""Read exported tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas

TABLES = {
    "api_responses": schemas.API_RESPONSES,
    "file_drops": schemas.FILE_DROPS,
    "web_events": schemas.WEB_MESSAGES,
    "staged_items": schemas.STAGED_ITEMS,
    "transaction_items": schemas.ITEMS,
    "stg_customers": schemas.STAGED_CUSTOMERS,
    "dim_customers": schemas.CUSTOMERS,
    "fact_sales": schemas.SALES,
    "country_regions": schemas.REGIONS,
    "support_docs": schemas.UPLOADS,
    "doc_embeddings": schemas.LOADED_VECTORS,
    "support_questions": schemas.QUESTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream.

    By default a micro-batch includes all available files, so a backlog is merged in one pass.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
