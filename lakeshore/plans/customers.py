"""Queries that load, read and audit the SCD Type 2 customer dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeshore.jobs.dimension import (
    load_dimension,
    repair_dimension,
    replay_daily_loads,
    stage_from_items,
)
from lakeshore.models.segments import predict_segments
from lakeshore.operators import customers, scd2
from lakeshore.plans.common import LOAD, create_seeded_lakehouse
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming.customers import customer_history, track_history


def load_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged customers in a single batch and return the stored dimension."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "dim_customers")
    load_dimension(read_table(spark, data_dir, "stg_customers"), lakehouse, LOAD)
    return lakehouse.customers.read()


def refresh_dimension_from_transactions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Refresh the dimension from the staged transactions, using null-safe change detection."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "dim_customers")
    changes_df = stage_from_items(
        read_table(spark, data_dir, "staged_items"), lakehouse, ["row_id"]
    )
    load_dimension(
        changes_df, lakehouse, LOAD, scd2.TrackingConfig(null_is_change=True)
    )
    return lakehouse.customers.read()


def replay_customer_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimension by replaying the staged changes one day at a time."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "dim_customers")
    replay_daily_loads(read_table(spark, data_dir, "stg_customers"), lakehouse, LOAD)
    return lakehouse.customers.read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history by event time from a stream of staged changes."""
    lakehouse = Lakehouse.scratch(spark)
    track_history(
        stream_table(spark, data_dir, "stg_customers"), lakehouse
    ).awaitTermination()
    return customer_history(lakehouse).read()


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning the rows that would expire or insert a version."""
    return scd2.build_change_set(*_read_staged_and_dimension(spark, data_dir))


def scd2_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row once for every active version it differs from."""
    return scd2_new_or_changed(spark, data_dir).where("NOT is_new").drop("is_new")


def scd2_new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and changed staged rows. ``is_new`` flags those with no active version."""
    return scd2.compare_with_active(*_read_staged_and_dimension(spark, data_dir))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the customer staging table with the latest attributes in the transactions table."""
    items_df = read_table(spark, data_dir, "transaction_items")
    return stage_from_items(
        items_df, Lakehouse.scratch(spark), customers.STORED_TIE_BREAK
    )


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current version and number of active versions."""
    dimension_df = read_table(spark, data_dir, "dim_customers")
    output_columns = ("customer_sk", "segment", "country", "start_date")
    return customers.current_versions(
        dimension_df, *output_columns, count_as="n_active"
    )


def audit_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null ids, bad flags, empty intervals, gaps, overlaps and multiple active versions."""
    return customers.audit_versions(read_table(spark, data_dir, "dim_customers"))


def repair_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each customer's stored history contiguous and flag the repaired versions."""
    return repair_dimension(
        create_seeded_lakehouse(spark, data_dir, "dim_customers"), LOAD
    )


def monthly_segment_migrations(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2026, 1, 1),
) -> DataFrame:
    """Count the customers who stay in, enter and leave each segment month over month."""
    return customers.count_segment_migrations(
        read_table(spark, data_dir, "dim_customers"), first, last
    )


def predict_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's segment from their behaviour, holding their label out of training."""
    fact_df = read_table(spark, data_dir, "fact_sales")
    return predict_segments(fact_df, read_table(spark, data_dir, "dim_customers"))


def _read_staged_and_dimension(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "stg_customers"),
        read_table(spark, data_dir, "dim_customers"),
    )
