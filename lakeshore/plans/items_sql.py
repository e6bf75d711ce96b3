"""DuckDB reference SQL for the item queries."""

from lakeshore.plans.common_sql import (
    FLAT_COLUMNS_SQL,
    LATEST_STAGED_CTE,
    day,
    merged,
    item_join_condition,
)

MERGE_STAGED_ITEMS = f"WITH {LATEST_STAGED_CTE} {merged('winners')}"

MERGE_UPSERT = f"""
WITH {LATEST_STAGED_CTE}
{merged("winners", "t.transaction_id = w.transaction_id AND t.item_sku = w.item_sku")}
"""

DEDUP_TRANSACTION_ITEMS = """
SELECT *, count(*) OVER (PARTITION BY transaction_id, item_sku) AS n_copies
FROM transaction_items WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, item_sku
    ORDER BY ingested_at DESC, event_ts DESC, customer_id DESC, customer_segment DESC,
             customer_country DESC, item_qty DESC, item_unit_price DESC, meta_source_app DESC,
             meta_ip_address DESC) = 1
UNION ALL
SELECT *, 1 FROM transaction_items WHERE transaction_id IS NULL
"""

MERGE_TOUCHED_DATES = f"""
WITH {LATEST_STAGED_CTE},
moves AS (
    SELECT {day("t.event_ts")} AS event_date, 1 AS stored, (w.row_id IS NOT NULL)::INT AS leaves,
           0 AS enters
    FROM transaction_items t LEFT JOIN winners w ON {item_join_condition("t", "w")}
    UNION ALL
    SELECT {day("w.event_ts")}, 0, 0, 1
    FROM winners w LEFT JOIN transaction_items t ON {item_join_condition("t", "w")})
SELECT event_date, sum(stored)::BIGINT AS rows_before, sum(leaves)::BIGINT AS rows_out,
       sum(enters)::BIGINT AS rows_in, sum(stored - leaves + enters)::BIGINT AS rows_after
FROM moves GROUP BY event_date HAVING sum(leaves + enters) > 0
"""

MERGE_BATCH_COUNTS = f"""
WITH winners AS (
    SELECT *, row({FLAT_COLUMNS_SQL}) AS fields FROM staged_items WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, transaction_id, item_sku ORDER BY row_id DESC) = 1),
sequenced AS (
    SELECT *, lag(fields) OVER (PARTITION BY transaction_id, item_sku ORDER BY batch_id) AS previous
    FROM winners),
stored AS (SELECT *, row({FLAT_COLUMNS_SQL}) AS fields FROM transaction_items),
compared AS (
    SELECT row_id, true AS won,
           CASE WHEN previous IS NOT NULL THEN fields IS NOT DISTINCT FROM previous
                ELSE (SELECT bool_and(t.fields IS NOT DISTINCT FROM w.fields)
                      FROM stored t WHERE {item_join_condition("t", "w")}) END AS same
    FROM sequenced w)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (transaction_id IS NULL) AS n_rejected,
       count(transaction_id) FILTER (won IS NULL) AS n_superseded,
       count(*) FILTER (won AND same IS NULL) AS n_inserted,
       count(*) FILTER (NOT same) AS n_updated, count(*) FILTER (same) AS n_unchanged
FROM staged_items LEFT JOIN compared USING (row_id) GROUP BY batch_id
"""

STALE_ITEMS_AFTER_RESEND = f"""
WITH latest AS (
    SELECT transaction_id, max(batch_id) AS latest_batch_id FROM staged_items GROUP BY 1),
seen AS (
    SELECT transaction_id, item_sku FROM staged_items
    UNION SELECT transaction_id, item_sku FROM transaction_items)
SELECT s.transaction_id, item_sku, latest_batch_id,
       EXISTS (FROM transaction_items t WHERE {item_join_condition("t", "s")}) AS in_target
FROM seen s JOIN latest USING (transaction_id)
WHERE NOT EXISTS (FROM staged_items d WHERE {item_join_condition("d", "s")} AND batch_id = latest_batch_id)
"""

LATE_ARRIVAL_PROFILE = f"""
WITH delays AS (
    SELECT meta_source_app, ({day("ingested_at")} - {day("event_ts")})::INTEGER AS days_late,
           count(*) AS n_rows
    FROM (FROM transaction_items UNION ALL BY NAME FROM staged_items)
    WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT *, sum(n_rows) OVER (PARTITION BY meta_source_app ORDER BY days_late)
          / sum(n_rows) OVER (PARTITION BY meta_source_app) AS share_arrived
FROM delays
"""

STREAM_DAILY_REVENUE = f"""
WITH {LATEST_STAGED_CTE}
SELECT {day("event_ts")} AS event_date, customer_country, count(*) AS n_items,
       sum(item_qty)::BIGINT AS units, sum(item_qty * item_unit_price) AS revenue
FROM winners WHERE event_ts IS NOT NULL AND item_sku IS NOT NULL GROUP BY ALL
"""

WRITE_DAILY_LAKE = f"""
SELECT event_date, strftime(event_date, 'raw_transactions/%Y/%m/%d') AS folder, count(*) AS n_rows,
       count(DISTINCT transaction_id) AS n_transactions, sum(item_qty)::BIGINT AS units
FROM (SELECT *, {day("event_ts")} AS event_date FROM staged_items WHERE event_ts IS NOT NULL)
GROUP BY event_date
"""

COMPACT_DAILY_LAKE = f"""
WITH ranked AS (
    SELECT transaction_id, event_date, row_number() OVER latest AS place,
           first_value(event_date) OVER latest AS surviving_date
    FROM (SELECT *, {day("event_ts")} AS event_date FROM staged_items)
    WINDOW latest AS (PARTITION BY transaction_id, item_sku ORDER BY batch_id DESC, row_id DESC))
SELECT event_date, count(*) AS rows_before,
       count(*) FILTER (transaction_id IS NULL OR place = 1) AS rows_after,
       count(transaction_id) FILTER (event_date IS DISTINCT FROM surviving_date) AS rows_moved
FROM ranked GROUP BY event_date
"""

VALIDATE_STAGED_ITEMS = """
SELECT row_id, failed_rules = '' AS is_valid, failed_rules
FROM (SELECT row_id, concat_ws(',',
    CASE WHEN transaction_id IS NULL THEN 'missing_id' END,
    CASE WHEN event_ts IS NULL THEN 'missing_time' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN item_qty < 1 THEN 'qty_range' END,
    CASE WHEN item_unit_price < 0 THEN 'price_range' END,
    CASE WHEN customer_segment NOT IN
        ('CONSUMER', 'SMALL_BIZ', 'MIDMARKET', 'PUBLIC_BODY', 'CORPORATE') THEN 'segment_set' END,
    CASE WHEN NOT regexp_full_match(customer_country, '[A-Z]{2}') THEN 'country_pattern' END,
    CASE WHEN count(transaction_id) OVER (PARTITION BY batch_id, transaction_id, item_sku) > 1
         THEN 'repeated_key' END) AS failed_rules
    FROM staged_items)
"""

ENFORCE_REQUIRED_COLUMNS = """
SELECT *, n_violating = 0 AS accepted, CASE WHEN n_violating = 0 THEN n_rows ELSE 0 END AS n_written
FROM (SELECT batch_id, count(*) AS n_rows,
    count(*) FILTER (transaction_id IS NULL OR event_ts IS NULL OR customer_id IS NULL
        OR customer_segment IS NULL OR customer_country IS NULL OR item_sku IS NULL) AS n_violating,
    concat_ws(',',
        CASE WHEN bool_or(transaction_id IS NULL) THEN 'transaction_id' END,
        CASE WHEN bool_or(event_ts IS NULL) THEN 'event_ts' END,
        CASE WHEN bool_or(customer_id IS NULL) THEN 'customer_id' END,
        CASE WHEN bool_or(customer_segment IS NULL) THEN 'customer_segment' END,
        CASE WHEN bool_or(customer_country IS NULL) THEN 'customer_country' END,
        CASE WHEN bool_or(item_sku IS NULL) THEN 'item_sku' END) AS null_columns
    FROM staged_items GROUP BY batch_id)
"""

# Exact counts; ``profile_silver_columns`` only approximates the distinct counts.
EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT {day("ingested_at")} AS ingest_date, '{name}' AS column_name, count(*) AS n_rows,
               count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct
        FROM transaction_items GROUP BY 1"""
    for name in FLAT_COLUMNS_SQL.replace(",", " ").split()
)
