"""DuckDB reference SQL for the sales queries."""

from lakeshore.plans.api_sql import FLATTEN_TRANSACTIONS
from lakeshore.plans.common_sql import (
    CURRENT_VERSIONS_CTE,
    FLAT_COLUMNS_SQL,
    ITEM_AGGREGATES,
    LOAD_TIME,
    LATEST_STAGED_CTE,
    day,
    merged,
    utc_midnight,
)
from lakeshore.plans.customers_sql import DIMENSION_AFTER_TRANSACTIONS
from lakeshore.plans.drops_sql import VALID_LINES, STREAM_DROP_LEDGER

_MONTH_EXPR = "date_trunc('month', sale_date)::DATE"
_SALES_AGGREGATES = (
    "count(*) AS n_sales, sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue"
)
_HAS_REQUIRED_FIELDS = (
    "transaction_id IS NOT NULL AND event_ts IS NOT NULL AND item_sku IS NOT NULL"
)

LOAD_FACT_SALES = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT transaction_id || ':' || item_sku AS sale_id, {day("event_ts")} AS sale_date, customer_id,
       region_id, segment AS customer_segment, item_sku AS product_sku, item_qty AS quantity,
       item_unit_price AS unit_price, item_qty * item_unit_price AS total_amount,
       {LOAD_TIME} AS created_at
FROM transaction_items JOIN current_versions USING (customer_id)
JOIN country_regions r ON r.country = customer_country
WHERE {_HAS_REQUIRED_FIELDS} AND segment IS NOT NULL
"""

NIGHTLY_WAREHOUSE_REFRESH = f"""
WITH {LATEST_STAGED_CTE}, {CURRENT_VERSIONS_CTE}, items AS ({merged("winners")}),
staged AS (
    FROM winners QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY event_ts DESC, row_id DESC) = 1),
opened AS (
    SELECT DISTINCT s.customer_id, customer_segment AS segment
    FROM staged s LEFT JOIN dim_customers d ON d.customer_id = s.customer_id AND is_active
    WHERE customer_sk IS NULL OR d.segment != customer_segment OR country != customer_country),
segments AS (
    FROM opened
    UNION ALL
    SELECT customer_id, segment FROM current_versions ANTI JOIN opened USING (customer_id))
SELECT {day("event_ts")} AS sale_date, region_id, segment AS customer_segment, {ITEM_AGGREGATES}
FROM items JOIN segments USING (customer_id) JOIN country_regions ON country = customer_country
WHERE {_HAS_REQUIRED_FIELDS} AND segment IS NOT NULL GROUP BY 1, 2, 3
"""


def _after(table: str, replacement_sql: str, query: str) -> str:
    """Build SQL that runs ``query`` with ``table`` shadowed by the result of ``replacement_sql``."""
    return f"""WITH new_{table} AS MATERIALIZED ({replacement_sql})
    FROM (WITH {table} AS (FROM new_{table}) FROM ({query}))"""


TRANSACTIONS_AFTER_ALL_SOURCES = f"""
WITH arrivals AS (
    SELECT {FLAT_COLUMNS_SQL}, (fetched_at, 0, response_id, record_pos::BIGINT, item_pos) AS arrival
    FROM ({FLATTEN_TRANSACTIONS}) JOIN api_responses USING (response_id)
    UNION ALL
    SELECT {FLAT_COLUMNS_SQL}, (landed_at, 1, file_id, line_number, 0)
    FROM ({VALID_LINES}) JOIN ({STREAM_DROP_LEDGER}) USING (file_id) WHERE status = 'accepted'),
winners AS (
    SELECT *, {LOAD_TIME} AS ingested_at FROM arrivals
    WHERE transaction_id IS NOT NULL AND event_ts IS NOT NULL AND customer_id IS NOT NULL
      AND (item_qty >= 1 AND item_unit_price >= 0
           AND regexp_full_match(customer_country, '[A-Z][A-Z]')
           AND customer_segment IN
               ('CONSUMER', 'SMALL_BIZ', 'MIDMARKET', 'PUBLIC_BODY', 'CORPORATE')
          ) IS NOT false
    QUALIFY row_number() OVER (PARTITION BY transaction_id, item_sku ORDER BY arrival DESC) = 1)
{merged("winners")}
"""

LOAD_ALL_SOURCES_TO_GOLD = _after(
    "transaction_items",
    TRANSACTIONS_AFTER_ALL_SOURCES,
    _after("dim_customers", DIMENSION_AFTER_TRANSACTIONS, LOAD_FACT_SALES),
)

REFRESH_FACT_INCREMENTALLY = f"""
WITH fresh AS ({LOAD_FACT_SALES})
FROM fresh UNION ALL FROM fact_sales ANTI JOIN fresh USING (sale_date)
"""

FACT_LOAD_REJECTS = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT transaction_id, item_sku, event_ts, customer_id, customer_country,
       CASE WHEN transaction_id IS NULL THEN 'no_transaction_id'
            WHEN event_ts IS NULL THEN 'no_timestamp'
            WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN customer_sk IS NULL THEN 'unknown_customer'
            WHEN segment IS NULL THEN 'no_segment'
            WHEN region_id IS NULL THEN 'unknown_country' END AS reason
FROM transaction_items LEFT JOIN current_versions USING (customer_id)
LEFT JOIN country_regions r ON r.country = customer_country
WHERE item_sku IS NOT NULL AND reason IS NOT NULL
"""

WRITE_FACT_CLUSTERED = f"""
SELECT sale_date, region_id, customer_segment, {_SALES_AGGREGATES} FROM fact_sales GROUP BY ALL
"""

READ_SALES_RANGE = """
SELECT * FROM fact_sales
WHERE sale_date BETWEEN '2025-09-01' AND '2025-09-30' AND customer_segment = 'SMALL_BIZ'
  AND region_id IN (SELECT region_id FROM country_regions WHERE region_name = 'Costa Brumal')
"""

RECONCILE_SILVER_GOLD = f"""
WITH silver AS (
    SELECT {day("event_ts")} AS sale_date, transaction_id || ':' || item_sku AS sale_id,
           count(*) AS n, sum(item_qty * item_unit_price) AS amount
    FROM transaction_items WHERE {_HAS_REQUIRED_FIELDS} GROUP BY ALL),
gold AS (
    SELECT sale_date, sale_id, count(*) AS n, sum(total_amount) AS amount
    FROM fact_sales GROUP BY ALL)
SELECT sale_date, sale_id,
       CASE WHEN g.n IS NULL THEN 'missing_in_gold' WHEN s.n IS NULL THEN 'missing_in_silver'
            WHEN s.n != g.n THEN 'row_count'
            WHEN abs(coalesce(s.amount, 0) - coalesce(g.amount, 0)) > 0.005 THEN 'amount'
       END AS problem,
       coalesce(s.n, 0) AS silver_rows, coalesce(g.n, 0) AS gold_rows,
       coalesce(s.amount, 0) AS silver_amount, coalesce(g.amount, 0) AS gold_amount
FROM silver s FULL JOIN gold g USING (sale_date, sale_id)
WHERE problem IS NOT NULL
  AND sale_date IN (SELECT sale_date FROM silver INTERSECT SELECT sale_date FROM gold)
"""

SALES_BY_REGION_SEGMENT = f"""
SELECT region_id, customer_segment, {_SALES_AGGREGATES}
FROM fact_sales WHERE sale_date BETWEEN '2025-07-01' AND '2025-09-30' GROUP BY ALL
"""

SALES_BY_HISTORIC_SEGMENT = f"""
WITH {CURRENT_VERSIONS_CTE},
dated AS (
    SELECT f.*, (SELECT segment FROM dim_customers d
                 WHERE d.customer_id = f.customer_id AND start_date <= {utc_midnight("sale_date")}
                   AND coalesce(end_date, 'infinity') > {utc_midnight("sale_date")}
                 ORDER BY start_date DESC, customer_sk DESC LIMIT 1) AS segment_then
    FROM fact_sales f)
SELECT {_MONTH_EXPR} AS month, segment_then, segment AS segment_now,
       count(*) AS n_sales, sum(total_amount) AS revenue
FROM dated LEFT JOIN current_versions USING (customer_id) GROUP BY ALL
"""

SALES_DASHBOARD_CUBE = f"""
SELECT grouping(month, region_id, customer_segment)::INTEGER AS level, month, region_id,
       customer_segment, count(DISTINCT customer_id) AS n_customers, {_SALES_AGGREGATES}
FROM (SELECT *, {_MONTH_EXPR} AS month FROM fact_sales)
GROUP BY CUBE (month, region_id, customer_segment) HAVING count(*) > 0
"""

DAILY_REVENUE_TREND = """
WITH daily AS (
    SELECT region_id, sale_date, coalesce(sum(total_amount), 0) AS revenue
    FROM fact_sales GROUP BY ALL)
SELECT d.region_id, d.sale_date, d.revenue,
       sum(e.revenue) FILTER (e.sale_date > d.sale_date - 7) AS revenue_7d,
       sum(e.revenue) FILTER (e.sale_date >= date_trunc('month', d.sale_date)) AS revenue_mtd,
       sum(e.revenue) FILTER (e.sale_date = d.sale_date - 7) AS revenue_week_ago
FROM daily d JOIN daily e ON e.region_id = d.region_id AND e.sale_date <= d.sale_date GROUP BY ALL
"""

TOP_PRODUCTS_BY_REGION = f"""
WITH products AS (
    SELECT {_MONTH_EXPR} AS month, region_id, customer_segment, product_sku,
           round(coalesce(sum(total_amount), 0), 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM fact_sales GROUP BY ALL)
SELECT month, region_id, customer_segment,
       row_number() OVER (PARTITION BY month, region_id, customer_segment
                          ORDER BY revenue DESC, product_sku)::INTEGER AS rank,
       product_sku, revenue, units
FROM products QUALIFY rank <= 10
"""

CUSTOMER_PURCHASE_PROFILE = f"""
WITH {CURRENT_VERSIONS_CTE},
buyers AS (
    SELECT customer_id, count(*) AS n_sales, count(DISTINCT sale_date) AS n_days,
           sum(total_amount) AS revenue, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
           first(product_sku ORDER BY times_bought DESC, product_sku) AS top_sku
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, product_sku) AS times_bought
          FROM fact_sales)
    GROUP BY customer_id)
SELECT customer_id, segment, country, coalesce(n_sales, 0) AS n_sales,
       coalesce(n_days, 0) AS n_days, coalesce(revenue, 0) AS revenue,
       first_sale, last_sale, top_sku
FROM buyers FULL JOIN current_versions USING (customer_id)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH lines AS (
    SELECT transaction_id, item_sku, count(*) OVER (PARTITION BY item_sku) AS n
    FROM (SELECT DISTINCT transaction_id, item_sku FROM transaction_items
          WHERE transaction_id IS NOT NULL AND item_sku IS NOT NULL))
SELECT a.item_sku AS sku_a, b.item_sku AS sku_b, count(*) AS n_baskets,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM lines) / (a.n * b.n) AS lift
FROM lines a JOIN lines b ON a.transaction_id = b.transaction_id AND a.item_sku < b.item_sku
GROUP BY a.item_sku, b.item_sku, a.n, b.n HAVING count(*) >= 3
"""

# The exact counts that ``approx_active_customers`` estimates.
EXACT_ACTIVE_CUSTOMERS = """
SELECT d.region_id, d.sale_date, d.n_sales, d.customers_1d,
       count(DISTINCT customer_id) AS customers_30d
FROM (SELECT region_id, sale_date, count(*) AS n_sales, count(DISTINCT customer_id) AS customers_1d
      FROM fact_sales GROUP BY ALL) d
JOIN fact_sales f
  ON f.region_id = d.region_id AND f.sale_date BETWEEN d.sale_date - 29 AND d.sale_date
GROUP BY ALL
"""
