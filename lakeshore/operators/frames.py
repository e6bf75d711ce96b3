"""DataFrame helpers for schema enforcement, JSON parsing and partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshore.functions.variants import parse_json_strict
from lakeshore.session import ALLOW_DUPLICATE_KEYS_CONF


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate downstream joins and unions."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).where("false")


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly before writing.

    Missing columns are filled from ``defaults``. Parquet does not enforce NOT NULL, so it is
    enforced here: a null in a required column fails the action that evaluates it.
    """
    for name, value in (defaults or {}).items():
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(value))
    return rows.selectExpr(*map(_conform_field_expr, schema))


def _conform_field_expr(field: StructField) -> str:
    expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('null in required column {field.name}'))"
    return f"{expr} AS `{field.name}`"


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not re-evaluate them.

    Predicate pushdown makes Catalyst inline an expression into each filter it moves below a
    projection. A generator acts as a barrier, since filters on its output are not pushed below it.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_parsed_json(
    rows: DataFrame,
    name: str,
    text: Column,
    data_type: str = "variant",
    retry: Column | None = None,
) -> DataFrame:
    """Parse ``text`` into a new column, null unless it is a single JSON value of ``data_type``.

    ``retry`` is fallback text, evaluated and parsed only where ``text`` fails to parse. Raises
    ``RuntimeError`` if the session treats duplicate JSON keys as malformed, as rows would be lost.
    """
    if rows.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_CONF} to true, as session.prepare_for_json does"
        )
    attempts = (
        parse_json_strict(col, data_type) for col in (text, retry) if col is not None
    )
    return with_columns_evaluated_once(rows, **{name: F.coalesce(*attempts)})


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Each Parquet row group is read by a single task. Scans with at least one file per core, or with
    more partitions than cores, are returned unchanged.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        scan.rdd.getNumPartitions() <= n_cores and len(scan.inputFiles()) < n_cores
    )
    return scan.repartition(n_cores) if needs_repartition else scan


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that is compute-heavy relative to its data size.

    Without an explicit count, adaptive query execution would coalesce the partitions by size.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
