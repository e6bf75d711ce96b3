"""DuckDB reference SQL for the file-drop queries."""

from lakeshore.plans.common_sql import (
    DECIMAL_PATTERN,
    FLAT_COLUMNS_SQL,
    INTEGER,
    JSON_NUMERIC_TYPES,
    day,
    instant,
    json_or_null,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_TEXT_FIELD_POSITIONS = {
    "transaction_id": 1,
    "customer_id": 3,
    "customer_segment": 4,
    "customer_country": 5,
    "item_sku": 6,
    "meta_source_app": 9,
    "meta_ip_address": 10,
}

_LINES_CTES = rf"""lines AS (
    SELECT file_id, file_path, landed_at, unnest(list) AS line,
           generate_subscripts(list, 1) AS line_number
    FROM (SELECT *, list_filter(
              string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
              lambda line: line != '') AS list
          FROM file_drops)),
csv_fields AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1), lambda field: nullif(
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM lines WHERE ends_with(file_path, '.csv') AND line_number > 1),
csv_lines AS (
    SELECT * EXCLUDE (f), {", ".join(f"f[{n}] AS {name}" for name, n in _TEXT_FIELD_POSITIONS.items())},
           {instant("f[2]")} AS event_ts,
           CASE WHEN regexp_full_match(f[7], {INTEGER}) THEN TRY_CAST(f[7] AS BIGINT) END
               AS item_qty,
           CASE WHEN regexp_full_match(f[8], {DECIMAL_PATTERN}) THEN TRY_CAST(f[8] AS DOUBLE) END
               AS item_unit_price,
           regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{9}}')
               AND (f[2] IS NULL) = (event_ts IS NULL) AND (f[7] IS NULL) = (item_qty IS NULL)
               AND (f[8] IS NULL) = (item_unit_price IS NULL) AS sound
    FROM csv_fields),
json_lines AS (
    SELECT * EXCLUDE (j), {", ".join(f"j ->> '$.{name}' AS {name}" for name in _TEXT_FIELD_POSITIONS)},
           {instant("j ->> '$.event_ts'")} AS event_ts,
           CASE WHEN json_type(j, '$.item_qty') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.item_qty' AS BIGINT) END AS item_qty,
           CASE WHEN json_type(j, '$.item_unit_price') IN {JSON_NUMERIC_TYPES}
                THEN TRY_CAST(j ->> '$.item_unit_price' AS DOUBLE) END AS item_unit_price,
           json_type(j) IS NOT DISTINCT FROM 'OBJECT'
               AND ((j ->> '$.event_ts') IS NULL) = (event_ts IS NULL)
               AND ((j ->> '$.item_qty') IS NULL) = (item_qty IS NULL)
               AND ((j ->> '$.item_unit_price') IS NULL) = (item_unit_price IS NULL) AS sound
    FROM (SELECT *, {json_or_null("line")} AS j FROM lines WHERE ends_with(file_path, '.json')))"""


def _parsed_lines_sql(cte_name: str) -> str:
    return f"""
    WITH {_LINES_CTES}
    SELECT file_id, {FLAT_COLUMNS_SQL} FROM {cte_name} WHERE sound
    UNION ALL BY NAME
    SELECT file_id, line AS malformed_line FROM {cte_name} WHERE NOT sound"""


READ_CSV_DROPS = _parsed_lines_sql("csv_lines")

READ_JSON_DROPS = _parsed_lines_sql("json_lines")

VALID_LINES = f"WITH {_LINES_CTES} FROM (FROM csv_lines UNION ALL BY NAME FROM json_lines) WHERE sound"

LOAD_NIGHTLY_DROPS = f"""
SELECT {FLAT_COLUMNS_SQL}, file_id FROM ({VALID_LINES})
WHERE transaction_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, item_sku
    ORDER BY landed_at DESC, file_id DESC, line_number DESC) = 1
"""

STREAM_DROP_LEDGER = r"""
WITH checked AS (
    SELECT *, CASE WHEN NOT regexp_matches(file_path, '\.(csv|json)\z') THEN 'ignored'
                   WHEN content IS NULL THEN 'unreadable'
                   WHEN content = '' THEN 'empty' END AS unusable
    FROM file_drops),
grouped AS (
    SELECT *, first_value(file_id) OVER (
        PARTITION BY unusable, sender, content ORDER BY landed_at, file_id) AS original
    FROM checked)
SELECT file_id,
       coalesce(unusable, CASE WHEN original = file_id THEN 'accepted' ELSE 'duplicate' END)
           AS status,
       CASE WHEN status = 'duplicate' THEN original END AS duplicate_of, strlen(content) AS n_bytes
FROM grouped
"""

ARCHIVE_BRONZE_PAYLOADS = f"""
WITH payloads(source, payload_id, received_at, payload) AS (
    SELECT 'api', response_id, fetched_at, body FROM api_responses
    UNION ALL SELECT 'drop', file_id, landed_at, content FROM file_drops
    UNION ALL SELECT 'document', upload_id, uploaded_at, body FROM support_docs)
SELECT source, payload_id, {day("received_at")} AS ingest_date,
       strlen(payload) AS n_bytes, sha256(payload) AS sha256
FROM payloads
"""
