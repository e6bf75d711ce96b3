"""Dashboard metrics computed from the sales fact table.

Each report pre-aggregates before joins and window functions, which limits data skew from a
high-volume customer, product or region.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeshore.functions.times import utc_midnight
from lakeshore.operators.customers import current_versions, customer_timeline
from lakeshore.operators.keyed import lookup_join, top_k_per_key
from lakeshore.operators.quality import SKETCH_BITS


def filter_sales(
    fact: DataFrame,
    start_date: date,
    end_date: date,
    regions: DataFrame | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Filter sales to an inclusive date range and, optionally, to given regions and a segment."""
    sales = fact.where(F.col("sale_date").between(start_date, end_date))
    if segment is not None:
        sales = sales.where(F.col("customer_segment") == segment)
    if regions is not None:
        sales = sales.join(regions, "region_id", "left_semi").select(fact.columns)
    return sales


def aggregate_sales(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the sales count, units and revenue per group."""
    return fact.groupBy(*group_cols).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def aggregate_daily_sales(fact: DataFrame) -> DataFrame:
    return aggregate_sales(fact, "sale_date", "region_id", "customer_segment")


def build_dashboard_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct customer counts by month, region and segment.

    The eight grouping sets multiply the input, so sales are first aggregated by customer and
    the three dimensions.
    """
    dims = ["month", "region_id", "customer_segment"]
    sums = [F.sum(name).alias(name) for name in ("n_sales", "units", "revenue")]
    per_customer = aggregate_sales(
        fact.withColumn("month", _sale_month()), *dims, "customer_id"
    )
    grouping_sets = [
        ["customer_id", *(dim for bit, dim in enumerate(dims) if mask >> bit & 1)]
        for mask in range(2 ** len(dims))
    ]
    expanded = per_customer.groupingSets(grouping_sets, "customer_id", *dims).agg(
        F.grouping_id().cast("int").alias("level"), *sums
    )
    return expanded.groupBy("level", *dims).agg(
        F.count("customer_id").alias("n_customers"), *sums
    )


def compute_revenue_trend(fact: DataFrame) -> DataFrame:
    """Compute daily revenue per region with rolling 7-day, month-to-date and 7-day lag values."""
    daily = fact.groupBy("region_id", "sale_date").agg(
        _sum_or_zero("total_amount", "revenue")
    )
    mtd_window = Window.partitionBy("region_id", _sale_month()).orderBy("sale_date")
    return daily.select(
        "*",
        F.sum("revenue").over(_region_date_window(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(mtd_window).alias("revenue_mtd"),
        F.sum("revenue").over(_region_date_window(-7, -7)).alias("revenue_week_ago"),
    )


def get_top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue for each month, region and segment."""
    group_cols = ["month", "region_id", "customer_segment"]
    products = (
        fact.withColumn("month", _sale_month())
        .groupBy(*group_cols, "product_sku")
        .agg(_sum_or_zero("total_amount", "revenue"), _sum_or_zero("quantity", "units"))
        .withColumn("revenue", F.round("revenue", 2))
    )
    top_products = top_k_per_key(
        products, group_cols, [F.desc("revenue"), "product_sku"], k
    )
    return top_products.select(*group_cols, "rank", "product_sku", "revenue", "units")


def aggregate_revenue_by_historic_segment(
    fact: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by customer segment as of the sale date and by current segment."""
    daily = aggregate_sales(fact, "customer_id", "sale_date")
    timeline = customer_timeline(dimension, "segment")
    with_historic_segment = timeline.attach(daily, utc_midnight("sale_date"), "version")
    return (
        lookup_join(
            with_historic_segment,
            current_versions(dimension, "segment"),
            ["customer_id"],
        )
        .groupBy(
            _sale_month().alias("month"),
            F.col("version.segment").alias("segment_then"),
            F.col("segment").alias("segment_now"),
        )
        .agg(F.sum("n_sales").alias("n_sales"), F.sum("revenue").alias("revenue"))
    )


def build_purchase_profiles(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return attributes, purchase history and top product for each buyer or active customer."""
    history = (
        aggregate_sales(fact, "customer_id", "sale_date")
        .groupBy("customer_id")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.count("*").alias("n_days"),
            F.sum("revenue").alias("revenue"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    top_skus = (
        fact.groupBy("customer_id", "product_sku")
        .count()
        .groupBy("customer_id")
        .agg(F.expr("min(struct(-count, product_sku)).product_sku AS top_sku"))
    )
    buyers = history.join(top_skus, "customer_id")
    active_customers = current_versions(dimension, "segment", "country")
    customers = active_customers.join(buyers, "customer_id", "full")
    return customers.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_sales", "n_days", "revenue")}
    )


def estimate_active_customers(fact: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day distinct buyer counts per region.

    Builds one HyperLogLog sketch per region and day, then unions them for the rolling count.
    """
    daily = fact.groupBy("region_id", "sale_date").agg(
        F.count("*").alias("n_sales"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )
    rolling_sketch = F.hll_union_agg("buyers").over(_region_date_window(-29, 0))
    return daily.select(
        "region_id",
        "sale_date",
        "n_sales",
        F.hll_sketch_estimate("buyers").alias("customers_1d"),
        F.hll_sketch_estimate(rolling_sketch).alias("customers_30d"),
    )


def estimate_amount_percentiles(
    fact: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Estimate named quantiles of finite amounts per region and segment, within ``rank_error``."""
    finite_sales = fact.where("abs(total_amount) < double('infinity')")
    estimates = F.percentile_approx(
        "total_amount", list(quantiles.values()), int(1 / rank_error)
    )
    aggregated = finite_sales.groupBy("region_id", "customer_segment").agg(
        F.count("*").alias("n_amounts"), estimates.alias("estimates")
    )
    quantile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return aggregated.withColumns(quantile_cols).drop("estimates")


def _sale_month() -> Column:
    return F.trunc("sale_date", "month")


def _sum_or_zero(column: str, alias: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(alias)


def _region_date_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-region range window with offsets in calendar days from ``sale_date``."""
    window = Window.partitionBy("region_id").orderBy(F.unix_date("sale_date"))
    return window.rangeBetween(start_offset, end_offset)
