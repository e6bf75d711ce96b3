"""Data quality checks applied before writing to silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.jobs.items import store_items
from lakeshore.operators import quality
from lakeshore.operators.frames import conform_to_schema
from lakeshore.operators.keyed import lookup_join
from lakeshore.schemas import (
    DOUBLE,
    TIMESTAMP,
    ITEM_KEY,
    LONG,
    STRING,
    columns,
    optional,
    required,
)
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.dead_letters import DeadLetterStore
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import checkpoint, checkpoint_with_stats

# Allowed customer segments.
SEGMENTS = ("CONSUMER", "SMALL_BIZ", "MIDMARKET", "PUBLIC_BODY", "CORPORATE")

# Schema for item rows that can populate every required column of the fact table.
FACT_SOURCES_SCHEMA = columns(
    optional("batch_id", LONG),
    required("transaction_id", STRING),
    required("event_ts", TIMESTAMP),
    required("customer_id", STRING),
    required("customer_segment", STRING),
    required("customer_country", STRING),
    required("item_sku", STRING),
    optional("item_qty", LONG),
    optional("item_unit_price", DOUBLE),
    optional("created_at", TIMESTAMP),
)


def item_rules() -> list[quality.Rule]:
    """Return the standard validation rules for staged item rows."""
    return [
        quality.not_null("missing_id", "transaction_id"),
        quality.not_null("missing_time", "event_ts"),
        quality.not_null("missing_customer", "customer_id"),
        quality.in_range("qty_range", "item_qty", least=1),
        quality.in_range("price_range", "item_unit_price", least=0),
        quality.one_of("segment_set", "customer_segment", SEGMENTS),
        quality.matches("country_pattern", "customer_country", "[A-Z]{2}"),
        quality.unique(
            "repeated_key", ["batch_id", *ITEM_KEY], "transaction_id IS NOT NULL"
        ),
    ]


def admit_items(
    rows: DataFrame,
    house: Lakehouse,
    load: JobRun,
    order: Sequence[str],
    origin: Sequence[str] = (),
) -> None:
    """Store flattened rows that pass the standard validation rules and quarantine the rest.

    ``order`` determines the latest row per key. The ``origin`` columns trace a dead-letter record
    back to its source and default to ``order``.
    """
    # Skip uniqueness rules: duplicate keys are redeliveries, which the merge deduplicates.
    rules = [rule for rule in item_rules() if not rule.repeated]
    # Checkpoint so the lake, merge and both dead-letter writes don't each re-flatten and revalidate.
    checked = checkpoint(quality.check_rules(rows, rules))
    invalid = checked.where("NOT is_valid").selectExpr(
        *rows.columns, "failed_rules AS reason"
    )
    run_concurrently(
        house.spark,
        lambda: house.dead_letters.append("validation", invalid, load, origin or order),
        lambda: store_items(
            checked.where("is_valid").select(rows.columns), house, load, order
        ),
    )


def route_by_rules(
    rows: DataFrame,
    rules: Sequence[quality.Rule],
    silver: AppendOnlyTable,
    dead_letters: DeadLetterStore,
    load: JobRun,
) -> DataFrame:
    """Append valid rows to silver, quarantine the rest and return all with validation results."""
    checked = checkpoint(quality.check_rules(rows, rules))
    invalid = checked.where("NOT is_valid").select(
        *rows.columns, F.expr("failed_rules AS reason")
    )
    run_concurrently(
        rows.sparkSession,
        lambda: silver.append(checked.where("is_valid"), load),
        lambda: dead_letters.append("validation", invalid, load),
    )
    return checked


def write_complete_batches(
    rows: DataFrame, batch_col: str, table: AppendOnlyTable, load: JobRun
) -> DataFrame:
    """Append batches with no nulls in the table's required columns and reject the rest.

    A rejected batch writes no rows and does not block other batches. ``created_at`` defaults to
    the load time. Returns each batch's validation result and its row count in the table after
    the write.
    """
    required_cols = [field.name for field in table.schema if not field.nullable]
    null_report = checkpoint_with_stats(
        quality.build_null_report(rows, batch_col, required_cols)
    )
    accepted = lookup_join(
        rows, null_report.where("accepted").select(batch_col), [batch_col], "left_semi"
    )
    table.create()
    table.append(
        conform_to_schema(accepted, table.schema, {"created_at": load.time}), load
    )
    return lookup_join(
        null_report, table.read().groupBy(batch_col).count(), [batch_col]
    ).selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS n_written")
