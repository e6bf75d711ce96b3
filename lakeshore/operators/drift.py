"""Detect schema drift by profiling every JSON path and type in API records, at any depth."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.pages import explode_page_records
from lakeshore.storage.scratch import checkpoint_with_stats

# Paths of the ten leaf fields in the declared record schema.
DECLARED_LEAF_PATHS = (
    "$.transaction_id",
    "$.timestamp",
    "$.customer.id",
    "$.customer.segment",
    "$.customer.country",
    "$.items[].sku",
    "$.items[].qty",
    "$.items[].unit_price",
    "$.metadata.source_app",
    "$.metadata.ip_address",
)

_LEVELS_PER_PASS = 6
_STATS_COLUMNS = ("n_values", "first_seen", "last_seen")

_JSON_TYPE_EXPR = """CASE WHEN value IS NULL THEN json_type
    WHEN members IS NOT NULL THEN 'object'
    WHEN elements IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant(value),
        'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'number') END"""
_CHILDREN_EXPR = """coalesce(
    transform(map_entries(members), m -> struct(path || '.' || m.key AS path, m.value AS value)),
    transform(elements, element -> struct(path || '[]' AS path, element AS value)),
    array())"""


def profile_json_paths(
    responses: DataFrame, leaf_paths: Iterable[str] = DECLARED_LEAF_PATHS
) -> DataFrame:
    """Return the value count, first and last seen times, and declared flag per JSON path and type.

    Each pass expands several nesting levels and counts their values map-side. Only values nested
    more deeply are stored for the next pass, until none remain.
    """
    pending = explode_page_records(responses).selectExpr(
        "'$' AS path",
        "string(NULL) AS json_type",
        "record AS value",
        "1L AS n_values",
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
    )
    partial_stats = []
    while not partial_stats or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_json_level(pending)
        # Variants cannot be grouping keys, so serialize the unexpanded values to JSON.
        stats = checkpoint_with_stats(
            _aggregate_path_stats(
                pending.withColumn("rest", F.to_json("value")), "rest"
            )
        )
        partial_stats.append(stats.where("rest IS NULL"))
        pending = stats.where("rest IS NOT NULL").withColumn(
            "value", F.try_parse_json("rest")
        )
    totals = _aggregate_path_stats(reduce(DataFrame.union, partial_stats))
    return totals.withColumn(
        "declared", F.col("path").isin(sorted(_expand_ancestor_paths(leaf_paths)))
    )


def _expand_json_level(df: DataFrame) -> DataFrame:
    """Replace each ``value`` with its ``json_type``, and add a row for each of its children."""
    containers = df.selectExpr(
        "*",
        "try_cast(value AS map<string, variant>) AS members",
        "try_cast(value AS array<variant>) AS elements",
    )
    expanded = containers.withColumn("json_type", F.expr(_JSON_TYPE_EXPR)).selectExpr(
        "json_type",
        *_STATS_COLUMNS,
        f"inline(array(struct(path, NULL AS value)) || {_CHILDREN_EXPR})",
    )
    return expanded.withColumn(
        "json_type", F.expr("IF(value IS NULL, json_type, NULL)")
    )


def _aggregate_path_stats(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("path", "json_type", *extra_keys).agg(
        F.sum("n_values").alias("n_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _expand_ancestor_paths(leaf_paths: Iterable[str]) -> set[str]:
    return {
        path[: match.start()]
        for path in leaf_paths
        for match in re.finditer(r"\.|\[|$", path)
    }
