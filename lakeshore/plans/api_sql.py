"""DuckDB reference SQL for the API queries."""

from lakeshore.plans.common_sql import (
    DECIMAL_PATTERN,
    FLAT_COLUMNS_SQL,
    INTEGER,
    ITEM_AGGREGATES,
    JSON_NUMERIC_TYPES,
    LOAD_TIME,
    instant,
    json_or_null,
    merged,
    item_join_condition,
    json_string_field,
)

ENVELOPES_CTE = f"""envelopes AS (
    SELECT * EXCLUDE (body), doc IS NOT NULL AS answered,
           coalesce((doc ->> '$.status') = 'success', false) AS succeeded,
           CASE WHEN succeeded AND json_type(doc, '$.data') = 'ARRAY'
                THEN json_extract(doc, '$.data[*]') END AS data
    FROM (SELECT *, CASE WHEN http_status < 400 THEN {json_or_null("body")} END AS doc
          FROM api_responses))"""

_RUN_STOPS_CTES = """answers AS (
    SELECT * FROM envelopes WHERE answered AND attempt BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt, response_id) = 1),
walk AS (
    SELECT run_id, unnest(range(1, count(*) + 2)) AS page FROM api_responses GROUP BY run_id),
stops AS (
    SELECT run_id, page::INTEGER AS stop_page,
           CASE WHEN response_id IS NULL THEN 'fetch_failed'
                WHEN NOT succeeded THEN 'bad_status' ELSE 'end_of_data' END AS stop_reason
    FROM walk LEFT JOIN answers USING (run_id, page) WHERE coalesce(len(data), 0) = 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) = 1),
pages_read AS (
    SELECT answers.* FROM answers JOIN stops USING (run_id) WHERE page >= 1 AND page < stop_page)"""


def _records_cte(source_table: str) -> str:
    return f"""records AS (
    SELECT response_id, run_id, page, fetched_at, unnest(data) AS record,
           (generate_subscripts(data, 1) - 1)::INTEGER AS record_pos
    FROM {source_table})"""


_CONVERSION_CTES = f"""items AS (
    SELECT response_id, record_pos, item_pos, item ->> '$.sku' AS item_sku,
           coalesce(json_type(item, '$.qty'), 'NULL') AS qty_type, item ->> '$.qty' AS qty,
           coalesce(json_type(item, '$.unit_price'), 'NULL') AS price_type,
           item ->> '$.unit_price' AS price,
           CASE WHEN qty_type = 'BOOLEAN' THEN (qty = 'true')::BIGINT
                WHEN qty_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(qty AS DOUBLE)) AS BIGINT)
                WHEN regexp_full_match(trim(qty), {INTEGER}) THEN TRY_CAST(qty AS BIGINT)
           END AS item_qty,
           CASE WHEN price_type = 'BOOLEAN' THEN (price = 'true')::DOUBLE
                WHEN regexp_full_match(trim(price), {DECIMAL_PATTERN}) THEN TRY_CAST(price AS DOUBLE)
           END AS item_unit_price,
           json_type(item) IS DISTINCT FROM 'OBJECT' AS bad_shape,
           qty_type != 'NULL' AND item_qty IS NULL AS bad_qty,
           price_type != 'NULL' AND item_unit_price IS NULL AS bad_price
    FROM (SELECT response_id, record_pos, unnest(list) AS item,
                 (generate_subscripts(list, 1) - 1)::INTEGER AS item_pos
          FROM (SELECT *, json_extract(record, '$.items[*]') AS list FROM records))),
faults AS (
    SELECT response_id, record_pos, count(*) AS n_items, bool_or(bad_shape) AS any_shape,
           bool_or(bad_qty) AS any_qty, bool_or(bad_price) AS any_price,
           min(item_pos) FILTER (bad_shape OR bad_qty OR bad_price) AS first_bad
    FROM items GROUP BY ALL),
checked AS (
    SELECT *, record ->> '$.transaction_id' AS transaction_id,
           {instant("record ->> '$.timestamp'")} AS event_ts,
           record ->> '$.customer.id' AS customer_id,
           record ->> '$.customer.segment' AS customer_segment,
           record ->> '$.customer.country' AS customer_country,
           record ->> '$.metadata.source_app' AS meta_source_app,
           record ->> '$.metadata.ip_address' AS meta_ip_address,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(record, '$.customer') != 'OBJECT' THEN 'bad_customer'
                WHEN json_type(record, '$.metadata') != 'OBJECT' THEN 'bad_metadata'
                WHEN event_ts IS NULL THEN 'bad_timestamp'
                WHEN json_type(record, '$.items') NOT IN ('ARRAY', 'NULL') OR any_shape
                THEN 'bad_items'
                WHEN any_qty THEN 'bad_qty'
                WHEN any_price THEN 'bad_price' END AS reason
    FROM records LEFT JOIN faults USING (response_id, record_pos)),
flat AS (
    SELECT * FROM checked LEFT JOIN items USING (response_id, record_pos) WHERE reason IS NULL)"""

_FLATTEN_ALL_CTES = f"{ENVELOPES_CTE}, {_records_cte('envelopes')}, {_CONVERSION_CTES}"


def _dedup_cte(order_by: str) -> str:
    return f"""kept AS (
    SELECT * FROM flat WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, item_sku
        ORDER BY {order_by}, record_pos DESC, item_pos DESC) = 1)"""


INGEST_API_TRANSACTIONS = f"""
WITH {ENVELOPES_CTE}, {_RUN_STOPS_CTES}, {_records_cte("pages_read")}, {_CONVERSION_CTES},
{_dedup_cte("run_id DESC, page DESC")},
stamped AS (SELECT *, {LOAD_TIME} AS ingested_at FROM kept)
{merged("stamped")}
"""

STREAM_PAGE_UPSERT = f"""
WITH {_FLATTEN_ALL_CTES}, {_dedup_cte("response_id DESC")}
SELECT {FLAT_COLUMNS_SQL}, fetched_at AS ingested_at FROM kept
"""

REPLAY_BRONZE_TO_SALES = f"""
WITH {_FLATTEN_ALL_CTES}, {_dedup_cte("response_id DESC")},
segments AS (
    SELECT customer_id, customer_segment AS segment FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY event_ts DESC, response_id DESC, record_pos DESC, item_pos DESC) = 1)
SELECT region_id, segment AS customer_segment, {ITEM_AGGREGATES}
FROM kept JOIN segments USING (customer_id) JOIN country_regions ON country = customer_country
WHERE item_sku IS NOT NULL AND segment IS NOT NULL
GROUP BY region_id, segment
"""

_REPLIES_SUBQUERY = """(FROM envelopes
    QUALIFY row_number() OVER (PARTITION BY run_id, page, attempt ORDER BY response_id) = 1)"""

FETCH_PAGES_WITH_RETRY = f"""
WITH {ENVELOPES_CTE},
tries AS (
    SELECT run_id, page, attempt, answered, response_id,
           coalesce(min(attempt) FILTER (answered) OVER (PARTITION BY run_id, page), 5) AS tried,
           greatest([2, 2, 4, 8, 0][attempt], CASE WHEN http_status = 429 THEN
               CASE WHEN regexp_full_match(retry_after, '[0-9]{{1,9}}')
                    THEN TRY_CAST(retry_after AS BIGINT) ELSE 10 END END) AS pause
    FROM (SELECT DISTINCT run_id, page, unnest(range(1, 6)) AS attempt FROM api_responses)
    LEFT JOIN {_REPLIES_SUBQUERY} USING (run_id, page, attempt))
SELECT run_id, page, tried::INTEGER AS attempts, coalesce(bool_or(answered), false) AS fetched,
       min(response_id) FILTER (answered AND attempt = tried) AS response_id,
       coalesce(sum(pause) FILTER (attempt < tried), 0)::BIGINT AS wait_seconds
FROM tries GROUP BY run_id, page, tried
"""

RESUME_API_RUN = f"""
WITH {_FLATTEN_ALL_CTES}, replies AS (FROM {_REPLIES_SUBQUERY} WHERE answered),
walk AS (
    SELECT run_id, unnest(range(1, count(*) + 2))::INTEGER AS page FROM api_responses GROUP BY 1),
first_tries AS (
    SELECT w.*, attempt, NOT coalesce(succeeded, false) AS resumed
    FROM walk w LEFT JOIN replies r ON r.run_id = w.run_id AND r.page = w.page
        AND attempt BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY w.run_id, w.page ORDER BY attempt) = 1),
last_tries AS (
    SELECT f.run_id, f.page,
           CASE WHEN response_id IS NULL THEN 'fetch_failed' WHEN NOT succeeded THEN 'bad_status'
                WHEN len(data) > 0 THEN 'loaded' ELSE 'end_of_data' END AS outcome,
           resumed, response_id
    FROM first_tries f LEFT JOIN replies r ON r.run_id = f.run_id AND r.page = f.page
        AND r.attempt - IF(resumed, coalesce(f.attempt, 5), 0) BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY f.run_id, f.page ORDER BY r.attempt) = 1)
SELECT *,
       (SELECT count(transaction_id) FROM flat WHERE response_id = t.response_id) AS n_rows,
       (SELECT count(*) FROM checked WHERE response_id = t.response_id
           AND (reason IS NOT NULL OR transaction_id IS NULL)) AS n_rejected
FROM last_tries t
QUALIFY page <= min(page) FILTER (outcome != 'loaded') OVER (PARTITION BY run_id)
"""

UNWRAP_PAGE_RECORDS = f"""
WITH {ENVELOPES_CTE}, {_RUN_STOPS_CTES}, {_records_cte("pages_read")}
SELECT run_id, page, record_pos, {json_string_field("record", "transaction_id")} AS transaction_id,
       coalesce(record::VARCHAR, 'null') AS record
FROM records
"""

FLATTEN_TRANSACTIONS = f"""
WITH {_FLATTEN_ALL_CTES}
SELECT response_id, record_pos, item_pos, {FLAT_COLUMNS_SQL}, {LOAD_TIME} AS ingested_at FROM flat
"""

DEAD_LETTER_RECORDS = f"""
WITH {_FLATTEN_ALL_CTES}
SELECT response_id, record_pos, reason,
       {json_string_field("record", "transaction_id")} AS transaction_id,
       coalesce(record::VARCHAR, 'null') AS raw, {LOAD_TIME} AS rejected_at
FROM checked WHERE reason IS NOT NULL
"""

REPLAY_DEAD_LETTERS = f"""
WITH records AS (
    SELECT response_id, record_pos,
           replace(replace(raw, '"customer":null', '"customer":{{}}'),
                   '"metadata":null', '"metadata":{{}}')::JSON AS record
    FROM ({DEAD_LETTER_RECORDS})),
{_CONVERSION_CTES}, {_dedup_cte("response_id DESC")}
SELECT {FLAT_COLUMNS_SQL}, {LOAD_TIME} AS ingested_at FROM kept
WHERE NOT EXISTS (FROM transaction_items t WHERE {item_join_condition("t", "kept")})
"""

SALVAGE_PARTIAL_RECORDS = f"""
WITH {_FLATTEN_ALL_CTES}
SELECT response_id, record_pos, item_pos, transaction_id, item_sku, item_qty, item_unit_price,
       (n_items - first_bad)::INTEGER AS n_lost
FROM checked JOIN items USING (response_id, record_pos)
WHERE reason IN ('bad_items', 'bad_qty', 'bad_price') AND item_pos < first_bad
"""

API_RUN_OUTCOMES = f"""
WITH {ENVELOPES_CTE}, {_RUN_STOPS_CTES}
SELECT run_id, stop_page, stop_reason,
       (SELECT coalesce(sum(len(data)), 0)::BIGINT FROM pages_read p WHERE p.run_id = s.run_id)
           AS records_loaded,
       (SELECT count(DISTINCT page) FROM api_responses r
        WHERE r.run_id = s.run_id AND page > stop_page) AS pages_ignored,
       (SELECT count(*) FROM api_responses r WHERE r.run_id = s.run_id) AS n_requests,
       CASE WHEN stop_reason != 'end_of_data' THEN stop_page END AS resume_page
FROM stops s
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE {ENVELOPES_CTE}, {_records_cte("envelopes")},
visited(path, value, fetched_at) AS (
    SELECT '$', record, fetched_at FROM records
    UNION ALL
    SELECT path || coalesce('.' || name, '[]'), child, fetched_at
    FROM (SELECT path, fetched_at, unnest(json_keys(value)) AS name,
                 unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
          FROM visited))
SELECT path,
       CASE WHEN json_type(value) IN {JSON_NUMERIC_TYPES} THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
       count(*) AS n_values, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       path IN ('$', '$.transaction_id', '$.timestamp', '$.customer', '$.customer.id',
                '$.customer.segment', '$.customer.country', '$.items', '$.items[]',
                '$.items[].sku', '$.items[].qty', '$.items[].unit_price', '$.metadata',
                '$.metadata.source_app', '$.metadata.ip_address') AS declared
FROM visited GROUP BY 1, 2
"""
