"""Data quality checks: row-level rules, required columns and column profiling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import all_matching_labels
from lakeshore.operators.keyed import lookup_join

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Rule:
    """A validation rule that a row violates when ``fails`` is true.

    If ``repeated`` is set, the row must also be a duplicate on those key columns.
    Null values pass every rule except :func:`not_null`.
    """

    name: str
    fails: Column
    repeated: Sequence[str] = ()


def not_null(name: str, column: str) -> Rule:
    return Rule(name, F.col(column).isNull())


def in_range(
    name: str, column: str, least: object = None, greatest: object = None
) -> Rule:
    """Require values to be within a range. Both bounds are inclusive and optional."""
    return Rule(
        name, (F.col(column) < F.lit(least)) | (F.col(column) > F.lit(greatest))
    )


def one_of(name: str, column: str, allowed: Iterable[object]) -> Rule:
    return Rule(name, ~F.col(column).isin(list(allowed)))


def matches(name: str, column: str, pattern: str) -> Rule:
    """Require the entire value to match the regular expression."""
    return Rule(name, ~F.col(column).rlike(rf"\A(?:{pattern})\z"))


def unique(name: str, key_cols: Sequence[str], condition: str = "true") -> Rule:
    """Require unique keys among rows matching the SQL ``condition``. All duplicate rows fail."""
    return Rule(name, F.expr(condition), key_cols)


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` (comma-separated names of violated rules) and ``is_valid``."""
    checked, failures = df, {}
    for index, rule in enumerate(rules):
        if rule.name in failures:
            raise ValueError(f"two rules are called {rule.name}")
        failures[rule.name] = rule.fails
        if rule.repeated:
            flag_col = f"_repeated_{index}"
            grouped = df.where(rule.fails).groupBy(*rule.repeated)
            duplicate_keys = grouped.agg((F.count("*") > 1).alias(flag_col)).where(
                flag_col
            )
            checked = lookup_join(checked, duplicate_keys, rule.repeated)
            failures[rule.name] &= F.col(flag_col)
    failed_rules = F.array_join(all_matching_labels(failures), ",").alias(
        "failed_rules"
    )
    return checked.select(*df.columns, failed_rules).selectExpr(
        "*", "failed_rules = '' AS is_valid"
    )


def build_null_report(
    df: DataFrame, batch_col: str, required: Sequence[str]
) -> DataFrame:
    """Report nulls in required columns per batch. A batch is ``accepted`` if it has none."""
    null_columns = all_matching_labels(
        {name: f"count(`{name}`) < count(*)" for name in required}
    )
    any_null = " OR ".join(f"`{name}` IS NULL" for name in required)
    report = df.groupBy(batch_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.expr(any_null)).alias("n_violating"),
        F.array_join(null_columns, ",").alias("null_columns"),
    )
    return report.selectExpr("*", "n_violating = 0 AS accepted")


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per group and column."""

    def build_profile_expr(name: str) -> str:
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count(*) - count(`{name}`) AS n_nulls,
            hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS})) AS approx_distinct)"""

    profiles = F.expr(
        f"array({', '.join(map(build_profile_expr, columns))}) AS profiles"
    )
    return df.groupBy(group_col).agg(profiles).select(group_col, F.inline("profiles"))
