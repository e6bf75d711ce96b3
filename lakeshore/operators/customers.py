"""Query, audit and repair the SCD Type 2 customer dimension, and build its staging rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import all_matching_labels
from lakeshore.functions.times import utc_date
from lakeshore.operators.keyed import max_row_per_key, lookup_join
from lakeshore.operators.ordered import in_order
from lakeshore.operators.timeline import Timeline

# When multiple versions match, the one that sorts last by these columns takes precedence.
PRECEDENCE = ("start_date", "customer_sk")

# Tie-breaker columns for stored item rows, which no longer have a source position.
STORED_TIE_BREAK = ("transaction_id", "customer_segment", "customer_country")

ABSENT = "(absent)"
UNKNOWN = "(unknown)"


def get_latest_attributes(items: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Build staging rows with each customer's latest attributes from flattened transactions."""
    attributes = ["customer_id", "customer_segment", "customer_country", "event_ts"]
    df = items.where("customer_id IS NOT NULL").select(
        *dict.fromkeys([*attributes, *tie_break])
    )
    return max_row_per_key(df, ["customer_id"], ["event_ts", *tie_break]).selectExpr(
        "customer_id",
        "customer_segment AS segment",
        "customer_country AS country",
        "event_ts",
    )


def current_versions(
    dimension: DataFrame, *columns: str, count_as: str | None = None
) -> DataFrame:
    """Return ``columns`` of each customer's current version, based on ``is_active``, not dates."""
    active = dimension.where("is_active AND customer_id IS NOT NULL")
    df = active.select(*dict.fromkeys(["customer_id", *columns, *PRECEDENCE]))
    current = max_row_per_key(df, ["customer_id"], PRECEDENCE, count_as)
    return current.drop(*(name for name in PRECEDENCE if name not in columns))


def customer_timeline(dimension: DataFrame, *columns: str) -> Timeline:
    """Build an as-of lookup for ``customer_sk`` and ``columns`` using dates, not ``is_active``."""
    return Timeline(dimension, "customer_id", ["customer_sk", *columns])


def history_from_observations(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 history by observation time.

    Requires at most one observation per customer and ``event_ts``.
    """
    versions = (
        in_order(observations, ["customer_id"], ["event_ts"])
        .greatest_before("previous", F.struct("event_ts", "segment", "country"))
        .where(
            "previous IS NULL OR previous.segment IS DISTINCT FROM segment"
            " OR previous.country IS DISTINCT FROM country"
        )
        .least_after("end_date", F.col("event_ts"))
    )
    return versions.rows.selectExpr(
        "customer_id",
        "event_ts AS start_date",
        "end_date",
        "segment",
        "country",
        "end_date IS NULL AS is_active",
    )


def audit_versions(dimension: DataFrame) -> DataFrame:
    """Check the SCD Type 2 invariants and return one row per version and violation."""
    versions = dimension.select(
        "customer_sk", "customer_id", "is_active", "start_date", "end_date"
    )
    multiple_active = (
        versions.where("is_active AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("count(*) > 1 AS several_active"))
        .where("several_active")
    )
    end = F.coalesce(F.unix_micros("end_date"), F.lit(2**63 - 1))
    coverage = in_order(versions, ["customer_id"], PRECEDENCE).greatest_before(
        "covered_until", end
    )
    audit_rules = {
        "no_customer_id": "customer_id IS NULL",
        "flag_mismatch": "is_active = (end_date IS NOT NULL)",
        "empty_interval": "end_date <= start_date",
        "multiple_active": "is_active AND several_active",
        "overlap": "customer_id IS NOT NULL AND unix_micros(start_date) < covered_until",
        "gap": "customer_id IS NOT NULL AND unix_micros(start_date) > covered_until",
    }
    return lookup_join(coverage.rows, multiple_active, ["customer_id"]).select(
        "customer_sk",
        F.explode(all_matching_labels(audit_rules)).alias("problem"),
        "customer_id",
    )


def repair_versions(dimension: DataFrame) -> DataFrame:
    """Rebuild a contiguous history for each customer that passes :func:`audit_versions`.

    Versions with the same start date are deduplicated, preferring the active one and then the
    highest surrogate key. Each version ends where the next starts. The latest stays open unless
    it is inactive and has a valid end date.
    """
    with_id = dimension.where("customer_id IS NOT NULL")
    deduped = max_row_per_key(
        with_id, ["customer_id", "start_date"], ["is_active", "customer_sk"]
    )
    history = in_order(deduped, ["customer_id"], ["start_date"])
    closed_at = "if(NOT is_active AND end_date > start_date, end_date, NULL)"
    return (
        history.least_after("next_start", F.col("start_date"))
        .rows.withColumn("end_date", F.expr(f"coalesce(next_start, {closed_at})"))
        .withColumn("is_active", F.col("end_date").isNull())
        .select(dimension.columns)
    )


def count_segment_migrations(dimension: DataFrame, start: date, end: date) -> DataFrame:
    """Count customers by segment transition between consecutive month-start snapshots.

    Snapshots run from the month of ``start`` through the month of ``end``.
    """
    start = start.replace(day=1)
    n_months = (end.year - start.year) * 12 + end.month - start.month

    def get_previous_snapshot_index(ts_column: str):
        day = utc_date(F.timestamp_micros(F.unix_micros(ts_column) - 1))
        return (F.year(day) - start.year) * 12 + F.month(day) - start.month

    spans = dimension.where("customer_id IS NOT NULL").select(
        "customer_id",
        F.greatest(get_previous_snapshot_index("start_date") + 1, F.lit(0)).alias(
            "first"
        ),
        F.least(get_previous_snapshot_index("end_date"), F.lit(n_months)).alias("last"),
        *PRECEDENCE,
        F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"),
    )
    # Keep one version per snapshot range, so the month count bounds each customer's list size.
    deduped = max_row_per_key(
        spans.where("first <= last"), ["customer_id", "first", "last"], PRECEDENCE
    )
    customers = deduped.groupBy("customer_id").agg(
        F.collect_list(F.struct(*PRECEDENCE, "segment", "first", "last")).alias("spans")
    )
    states_expr = f"""
        transform(sequence(0, {n_months}), n -> coalesce(
            array_max(filter(spans, s -> s.first <= n AND n <= s.last)).segment, '{ABSENT}'))
    """
    segment_histories = customers.groupBy(F.expr(states_expr).alias("states")).count()
    transitions = segment_histories.selectExpr(
        "states",
        "count",
        f"posexplode(slice(states, 1, {n_months})) AS (step, from_segment)",
    )
    return (
        transitions.withColumn("to_segment", F.expr("states[step + 1]"))
        .where((F.col("from_segment") != ABSENT) | (F.col("to_segment") != ABSENT))
        .groupBy(
            F.add_months(F.lit(start), "step").alias("month"),
            "from_segment",
            "to_segment",
        )
        .agg(F.sum("count").alias("n_customers"))
    )
