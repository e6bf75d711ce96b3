"""Queries that load and report on the sales fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.jobs.facts import (
    quarantine_unresolved,
    read_sales,
    rebuild_fact,
    refresh_fact,
)
from lakeshore.jobs.warehouse import load_to_gold, refresh_warehouse
from lakeshore.models.forecast import backtest_daily_sales
from lakeshore.operators import facts, sales_reports
from lakeshore.operators.baskets import count_product_pairs
from lakeshore.plans.common import LOAD, create_seeded_lakehouse, read_payloads
from lakeshore.sources.exports import read_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import checkpoint


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from transactions, the customer dimension and the region lookup."""
    lakehouse = create_seeded_lakehouse(
        spark, data_dir, "transaction_items", "dim_customers"
    )
    rebuild_fact(lakehouse, read_table(spark, data_dir, "country_regions"), LOAD)
    return lakehouse.sales.read()


def nightly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly staging-to-gold refresh and return daily totals by region and segment."""
    lakehouse = create_seeded_lakehouse(
        spark, data_dir, "transaction_items", "dim_customers"
    )
    staged_df = read_table(spark, data_dir, "staged_items")
    return refresh_warehouse(
        staged_df, read_table(spark, data_dir, "country_regions"), lakehouse, LOAD
    )


def load_all_sources_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API pages and nightly files into silver with shared validation; return the fact table."""
    lakehouse = create_seeded_lakehouse(
        spark, data_dir, "transaction_items", "dim_customers"
    )
    responses_df, file_drops_df = (
        read_payloads(spark, data_dir, name) for name in ("api_responses", "file_drops")
    )
    regions_df = read_table(spark, data_dir, "country_regions")
    return load_to_gold(responses_df, file_drops_df, regions_df, lakehouse, LOAD)


def refresh_fact_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the date partitions that have incoming sales and return the fact table."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "dim_customers")
    lakehouse.sales.replace(_read_fact(spark, data_dir))
    items_df = read_table(spark, data_dir, "transaction_items")
    refresh_fact(
        items_df, lakehouse, read_table(spark, data_dir, "country_regions"), LOAD
    )
    return lakehouse.sales.read()


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return line items rejected by the fact load, with the rejection reason."""
    resolved_df = facts.resolve_sales_dimensions(
        read_table(spark, data_dir, "transaction_items"),
        read_table(spark, data_dir, "dim_customers"),
        read_table(spark, data_dir, "country_regions"),
    )
    rejected_df = checkpoint(facts.get_rejected_sales(resolved_df))
    quarantine_unresolved(rejected_df, Lakehouse.scratch(spark), LOAD)
    return rejected_df.drop("item_qty", "item_unit_price")


def write_fact_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales partitioned by day and clustered by region and segment; return control totals."""
    table = Lakehouse.scratch(spark).sales
    table.replace(_read_fact(spark, data_dir))
    return sales_reports.aggregate_daily_sales(table.read())


def read_sales_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 9, 1),
    last: date = date(2025, 9, 30),
    region: str | None = "Costa Brumal",
    segment: str | None = "SMALL_BIZ",
) -> DataFrame:
    """Read the date-partitioned fact table, filtered by date range, region and segment."""
    table = Lakehouse.scratch(spark).sales
    table.replace(_read_fact(spark, data_dir))
    regions_df = None
    if region is not None:
        regions_df = read_table(spark, data_dir, "country_regions")
        regions_df = regions_df.where(F.col("region_name") == region)
    return read_sales(table, first, last, regions_df, segment)


def reconcile_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that differ between the transactions table and the fact table."""
    return facts.reconcile(
        read_table(spark, data_dir, "transaction_items"), _read_fact(spark, data_dir)
    )


def sales_by_region_segment(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 7, 1),
    last: date = date(2025, 9, 30),
) -> DataFrame:
    """Aggregate sales count, units and revenue by region and segment for a date range."""
    sales_df = sales_reports.filter_sales(_read_fact(spark, data_dir), first, last)
    return sales_reports.aggregate_sales(sales_df, "region_id", "customer_segment")


def sales_by_historic_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by customer segment as of the sale date and by current segment."""
    customers_df = read_table(spark, data_dir, "dim_customers")
    return sales_reports.aggregate_revenue_by_historic_segment(
        _read_fact(spark, data_dir), customers_df
    )


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold table of totals and subtotals by month, region and segment."""
    cube_df = sales_reports.build_dashboard_cube(_read_fact(spark, data_dir))
    return Lakehouse.scratch(spark).publish("sales_cube", cube_df)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region with rolling 7-day, month-to-date and week-ago values."""
    return sales_reports.compute_revenue_trend(_read_fact(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month, region and segment."""
    return sales_reports.get_top_products(_read_fact(spark, data_dir))


def customer_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a gold table of each customer's attributes, purchase history and top product."""
    customers_df = read_table(spark, data_dir, "dim_customers")
    profiles_df = sales_reports.build_purchase_profiles(
        _read_fact(spark, data_dir), customers_df
    )
    return Lakehouse.scratch(spark).publish("customer_profiles", profiles_df)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three transactions, with their lift."""
    return count_product_pairs(read_table(spark, data_dir, "transaction_items"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region, daily and over a rolling 30-day window."""
    return sales_reports.estimate_active_customers(_read_fact(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts by region and segment."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sales_reports.estimate_amount_percentiles(
        _read_fact(spark, data_dir), quantiles
    )


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of daily sales counts against the last two weeks of actuals."""
    return backtest_daily_sales(_read_fact(spark, data_dir))


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_sales")
