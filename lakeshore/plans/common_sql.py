"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

LOAD_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

FLAT_COLUMNS_SQL = """transaction_id, event_ts, customer_id, customer_segment, customer_country,
    item_sku, item_qty, item_unit_price, meta_source_app, meta_ip_address"""

INTEGER = r"'[+-]?\d+'"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def utc_midnight(date: str) -> str:
    return f"(CAST({date} AS TIMESTAMP) AT TIME ZONE 'UTC')"


def instant(text: str) -> str:
    local_ts_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{local_ts_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{local_ts_pattern}') THEN ({text}) || 'Z' END AS TIMESTAMPTZ)"""


def json_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CAST({text} AS JSON) END"


def json_string_field(json_expr: str, field: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{field}') = 'VARCHAR' THEN {json_expr} ->> '$.{field}' END"


def item_join_condition(left: str, right: str) -> str:
    return f"""{left}.transaction_id = {right}.transaction_id
        AND {left}.item_sku IS NOT DISTINCT FROM {right}.item_sku"""


def merged(source: str, join_condition: str = item_join_condition("t", "w")) -> str:
    """Return SQL for the transactions table after upserting ``source`` (one row per key)."""
    return f"""
    SELECT * FROM transaction_items t WHERE NOT EXISTS (FROM {source} w WHERE {join_condition})
    UNION ALL
    SELECT w.* FROM (SELECT {FLAT_COLUMNS_SQL}, ingested_at FROM {source}) w
    LEFT JOIN transaction_items t ON {join_condition}"""


LATEST_STAGED_CTE = """winners AS (
    SELECT * FROM staged_items WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, item_sku ORDER BY batch_id DESC, row_id DESC) = 1)"""

CURRENT_VERSIONS_CTE = """current_versions AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_active
    FROM dim_customers WHERE is_active AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY start_date DESC, customer_sk DESC) = 1)"""

ITEM_AGGREGATES = """count(*) AS n_sales, sum(item_qty)::BIGINT AS units,
    sum(item_qty * item_unit_price) AS revenue"""
