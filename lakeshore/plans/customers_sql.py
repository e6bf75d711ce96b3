"""DuckDB reference SQL for the customer queries."""

from lakeshore.plans.common_sql import CURRENT_VERSIONS_CTE, LOAD_TIME, utc_midnight

_CHANGE_CONDITION = "(s.segment != d.segment OR s.country != d.country)"
_NULL_SAFE_CHANGE_CONDITION = (
    "[s.segment, s.country] IS DISTINCT FROM [d.segment, d.country]"
)
_ACTIVE_VERSIONS = "dim_customers d WHERE d.customer_id = s.customer_id AND d.is_active"


def _loaded(staged_sql: str, change_condition: str) -> str:
    """Return SQL for the dimension after a load. New surrogate keys are arbitrary, so left null."""
    return f"""
    WITH opening AS (
        FROM ({staged_sql}) s
        WHERE customer_id IS NOT NULL
          AND (NOT EXISTS (FROM {_ACTIVE_VERSIONS}) OR EXISTS (FROM {_ACTIVE_VERSIONS} AND {change_condition})))
    SELECT * EXCLUDE (closes) REPLACE (
        is_active AND NOT closes AS is_active,
        CASE WHEN closes THEN {LOAD_TIME} ELSE end_date END AS end_date)
    FROM (SELECT *, is_active AND EXISTS (FROM opening o WHERE o.customer_id = d.customer_id) closes
          FROM dim_customers d)
    UNION ALL
    SELECT NULL, customer_id, segment, country, true, {LOAD_TIME}, NULL FROM opening"""


DIMENSION_AFTER_STAGED_CUSTOMERS = _loaded(
    """FROM stg_customers QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY event_ts DESC, segment DESC, country DESC) = 1""",
    _CHANGE_CONDITION,
)

DIMENSION_AFTER_STAGED_ITEMS = _loaded(
    """SELECT customer_id, customer_segment AS segment, customer_country AS country
    FROM staged_items QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY event_ts DESC, row_id DESC) = 1""",
    _NULL_SAFE_CHANGE_CONDITION,
)

STREAM_CUSTOMER_HISTORY = """
WITH observed AS (
    FROM stg_customers WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, event_ts ORDER BY segment DESC, country DESC) = 1),
changes AS (
    FROM observed QUALIFY [segment, country] IS DISTINCT FROM
        lag([segment, country]) OVER (PARTITION BY customer_id ORDER BY event_ts))
SELECT customer_id, event_ts AS start_date,
       lead(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS end_date,
       segment, country, end_date IS NULL AS is_active
FROM changes
"""

SCD2_CHANGED = f"""
SELECT s.* FROM stg_customers s JOIN dim_customers d USING (customer_id)
WHERE d.is_active AND {_CHANGE_CONDITION}
"""

SCD2_NEW_OR_CHANGED = f"""
SELECT *, false AS is_new FROM ({SCD2_CHANGED})
UNION ALL SELECT *, true FROM stg_customers s WHERE NOT EXISTS (FROM {_ACTIVE_VERSIONS})
"""

SCD2_CHANGE_SET = f"""
SELECT unnest(CASE WHEN is_new THEN [NULL] ELSE [customer_id, NULL] END) AS merge_key,
       * EXCLUDE (is_new)
FROM ({SCD2_NEW_OR_CHANGED})
"""

STAGE_CUSTOMERS = """
SELECT customer_id, customer_segment AS segment, customer_country AS country, event_ts
FROM transaction_items WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY event_ts DESC, transaction_id DESC, customer_segment DESC, customer_country DESC) = 1
"""

DIMENSION_AFTER_TRANSACTIONS = _loaded(STAGE_CUSTOMERS, _CHANGE_CONDITION)

CURRENT_CUSTOMERS = f"""
WITH {CURRENT_VERSIONS_CTE}
SELECT customer_id, customer_sk, segment, country, start_date, n_active FROM current_versions
"""

AUDIT_CUSTOMER_DIMENSION = """
WITH versions AS (
    SELECT *, count(customer_id) FILTER (is_active) OVER (PARTITION BY customer_id) AS n_active,
           max(coalesce(end_date, 'infinity')) FILTER (customer_id IS NOT NULL) OVER (
               PARTITION BY customer_id ORDER BY start_date, customer_sk
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM dim_customers)
FROM (SELECT customer_sk, unnest([
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
    CASE WHEN is_active != (end_date IS NULL) THEN 'flag_mismatch' END,
    CASE WHEN end_date <= start_date THEN 'empty_interval' END,
    CASE WHEN is_active AND n_active > 1 THEN 'multiple_active' END,
    CASE WHEN start_date < covered_until THEN 'overlap' END,
    CASE WHEN start_date > covered_until THEN 'gap' END]) AS problem, customer_id
    FROM versions)
WHERE problem IS NOT NULL
"""

REPAIR_CUSTOMER_DIMENSION = """
WITH kept AS (
    FROM dim_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY is_active DESC, customer_sk DESC) = 1),
mended AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start,
           coalesce(NOT is_active AND end_date > start_date, false) AS closed,
           next_start IS NULL AND NOT closed AS now_active,
           CASE WHEN next_start IS NULL AND closed THEN end_date ELSE next_start END AS new_end
    FROM kept)
SELECT customer_sk, customer_id, segment, country, now_active AS is_active, start_date,
       new_end AS end_date,
       now_active != m.is_active OR new_end IS DISTINCT FROM m.end_date AS repaired
FROM mended m
"""

MONTHLY_SEGMENT_MIGRATIONS = f"""
WITH months AS (SELECT (DATE '2024-01-01' + to_months(n))::DATE AS month FROM range(25) r(n)),
states AS (
    SELECT customer_id, month, coalesce(segment, '(unknown)') AS state
    FROM dim_customers JOIN months
      ON start_date <= {utc_midnight("month")} AND coalesce(end_date, 'infinity') > {utc_midnight("month")}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, month ORDER BY start_date DESC, customer_sk DESC) = 1),
next_states AS (SELECT customer_id, (month - to_months(1))::DATE AS month, state FROM states)
SELECT month, coalesce(a.state, '(absent)') AS from_segment,
       coalesce(b.state, '(absent)') AS to_segment, count(*) AS n_customers
FROM states a FULL JOIN next_states b USING (customer_id, month)
WHERE month BETWEEN '2024-01-01' AND '2025-12-01' GROUP BY ALL
"""
