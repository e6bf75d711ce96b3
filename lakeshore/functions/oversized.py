"""Mask records that exceed Spark's JSON parser limits so the rest of the page can be parsed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only key of the placeholder object for an oversized record. Its value is the raw record text.
OVERSIZED = "__oversized__"

# Matches a JSON string, a sequence without quotes, brackets or commas, or any single character.
_TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\[\]{},]++|.'

# The parser's strictest limits are 1,000 nesting levels and 1,000 digits per number.
_SIZE_CHECK_THRESHOLD = 990


def mask_oversized_records(body_sql: str) -> Column:
    """Replace oversized records with placeholders in the text of SQL expression ``body_sql``.

    Records are the values at nesting depth two. A record is oversized if it is deeply nested or
    has a very long token, and the parser rejects it. All other text is preserved, so a malformed
    body remains malformed.
    """
    record_sql = "array_join(slice(tokens, s.first, s.at - s.first), '')"
    is_oversized_sql = (
        f"s.suspect AND try_parse_json('[[[' || {record_sql} || ']]]') IS NULL"
    )
    depth_sql = "s.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    return F.expr(
        f"""transform(array(regexp_extract_all({body_sql}, r'{_TOKEN}', 0)), tokens ->
        aggregate(
            tokens,
            struct(1 AS at, 0 AS depth, 1 AS first, false AS suspect, '' AS done),
            (s, token) -> IF(s.depth < 2 OR s.depth = 2 AND token IN (',', ']', '}}'),
                struct(s.at + 1 AS at, {depth_sql} AS depth, s.at + 1 AS first, false AS suspect,
                    s.done || IF({is_oversized_sql}, to_json(map('{OVERSIZED}', {record_sql})), {record_sql})
                    || token AS done),
                struct(s.at + 1 AS at, {depth_sql} AS depth, s.first AS first,
                    s.suspect OR greatest(s.depth, octet_length(token)) > {_SIZE_CHECK_THRESHOLD} AS suspect,
                    s.done AS done))
        ).done)[0]"""
    )
