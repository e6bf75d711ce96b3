"""Build the sales fact table from flattened transactions and reconcile the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import first_matching_label
from lakeshore.functions.times import date_literals, utc_date
from lakeshore.operators.customers import current_versions
from lakeshore.operators.keyed import lookup_join

_SALE_ID_EXPR = "transaction_id || ':' || item_sku AS sale_id"
_TOTAL_AMOUNT_EXPR = "item_qty * item_unit_price AS total_amount"


def resolve_sales_dimensions(
    items: DataFrame, dimension: DataFrame, regions: DataFrame
) -> DataFrame:
    """Look up each line item's ``segment`` and ``region_id``, setting ``reason`` on rejected rows.

    Transactions with no items are not sales and are excluded.
    """
    sales = items.where("item_sku IS NOT NULL").select(
        "transaction_id",
        "item_sku",
        "event_ts",
        "customer_id",
        "customer_country",
        "item_qty",
        "item_unit_price",
    )
    customers = current_versions(dimension, "segment").withColumn("_known", F.lit(True))
    countries = regions.selectExpr("country AS customer_country", "region_id")
    reject_rules = {
        "no_transaction_id": "transaction_id IS NULL",
        "no_timestamp": "event_ts IS NULL",
        "no_customer_id": "customer_id IS NULL",
        "unknown_customer": "_known IS NULL",
        "no_segment": "segment IS NULL",
        "unknown_country": "region_id IS NULL",
    }
    resolved = lookup_join(
        lookup_join(sales, customers, ["customer_id"]), countries, ["customer_country"]
    )
    return resolved.withColumn("reason", first_matching_label(reject_rules)).drop(
        "_known"
    )


def build_fact_rows(resolved: DataFrame) -> DataFrame:
    """Project valid resolved items onto the fact table schema, omitting ``created_at``."""
    return resolved.where("reason IS NULL").select(
        F.expr(_SALE_ID_EXPR),
        utc_date("event_ts").alias("sale_date"),
        "customer_id",
        "region_id",
        F.expr("segment AS customer_segment"),
        F.expr("item_sku AS product_sku"),
        F.expr("item_qty AS quantity"),
        F.expr("item_unit_price AS unit_price"),
        F.expr(_TOTAL_AMOUNT_EXPR),
    )


def get_rejected_sales(resolved: DataFrame) -> DataFrame:
    """Return the line items rejected from the fact table, with their ``reason``."""
    return resolved.where("reason IS NOT NULL").drop("segment", "region_id")


def reconcile(items: DataFrame, fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return missing or mismatched sales for the dates present in both tables."""
    silver = items.dropna(subset=["transaction_id", "event_ts", "item_sku"]).select(
        utc_date("event_ts").alias("sale_date"),
        F.expr(_SALE_ID_EXPR),
        F.expr(_TOTAL_AMOUNT_EXPR),
    )
    gold = fact.select(silver.columns)
    combined = silver.selectExpr("*", "true AS silver").union(
        gold.selectExpr("*", "false")
    )

    # Only one value per day is collected. Filtering on literals lets the scans prune other dates.
    dates = combined.groupBy("sale_date").agg(
        F.expr("min(silver) != max(silver) AS shared")
    )
    common_dates = date_literals(
        row.sale_date for row in dates.where("shared").collect()
    )

    sales = combined.where(F.col("sale_date").isin(common_dates)).groupBy(
        "sale_date", "sale_id"
    )
    totals = sales.agg(
        F.expr("count_if(silver) AS silver_rows"),
        F.expr("count_if(NOT silver) AS gold_rows"),
        F.expr("coalesce(sum(total_amount) FILTER (WHERE silver), 0) AS silver_amount"),
        F.expr(
            "coalesce(sum(total_amount) FILTER (WHERE NOT silver), 0) AS gold_amount"
        ),
    )
    mismatch_rules = {
        "missing_in_gold": "gold_rows = 0",
        "missing_in_silver": "silver_rows = 0",
        "row_count": "silver_rows != gold_rows",
        "amount": F.expr("abs(silver_amount - gold_amount)") > tolerance,
    }
    problem = first_matching_label(mismatch_rules).alias("problem")
    return totals.select("sale_date", "sale_id", problem, *totals.columns[2:]).where(
        "problem IS NOT NULL"
    )
