"""Jobs that load the SCD Type 2 customer dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import first_matching_label
from lakeshore.functions.times import utc_date, utc_midnight
from lakeshore.operators.customers import get_latest_attributes, repair_versions
from lakeshore.operators.scd2 import TrackingConfig, apply_versions, build_new_versions
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, Version


def stage_from_items(
    items: DataFrame, house: Lakehouse, tie_breakers: Sequence[str]
) -> DataFrame:
    """Overwrite the customer staging table with each customer's latest attributes and return it."""
    house.staged_customers.replace(get_latest_attributes(items, tie_breakers))
    return house.staged_customers.read()


def load_dimension(
    changes: DataFrame,
    house: Lakehouse,
    load: JobRun,
    tracking: TrackingConfig = TrackingConfig(),
) -> None:
    """Atomically expire changed customers' versions and insert new ones as of the load time.

    Staged rows with a null key are written to the dead-letter table. The load is idempotent.
    """
    null_key_rows = changes.where(F.col(tracking.key).isNull())
    null_key_rows = null_key_rows.withColumn("reason", F.lit(f"no_{tracking.key}"))
    table = house.customers
    run_concurrently(
        house.spark,
        lambda: house.dead_letters.append("dimension", null_key_rows, load),
        lambda: _apply_scd2_changes(
            changes, table, table.version(), F.lit(load.time), tracking
        ),
    )


def replay_daily_loads(
    changes: DataFrame,
    house: Lakehouse,
    load: JobRun,
    tracking: TrackingConfig = TrackingConfig(),
) -> None:
    """Apply one load per UTC date of ``event_ts``, each effective at the following midnight.

    The last applied date is committed with the dimension as a high-water mark, so no date is
    applied twice. Rows on or before that date, and rows with a null key or timestamp, are written
    to the dead-letter table.
    """
    table = house.customers
    event_date = utc_date("event_ts")
    base_version = table.version()
    if base_version.marks.get("replayed_by") == load.name:
        return
    rejection_rules = {
        f"no_{tracking.key}": F.col(tracking.key).isNull(),
        "no_timestamp": event_date.isNull(),
        "day_already_replayed": event_date
        <= F.lit(base_version.marks.get("replayed_through")).cast("date"),
    }
    validated = changes.withColumn("reason", first_matching_label(rejection_rules))
    house.dead_letters.append(
        "dimension", validated.dropna(subset="reason"), load.step("replay")
    )
    pending = validated.where("reason IS NULL").drop("reason")
    max_date = pending.agg(F.max(event_date)).first()[0]
    if max_date is not None:
        marks = {"replayed_through": max_date.isoformat(), "replayed_by": load.name}
        _apply_scd2_changes(
            pending,
            table,
            base_version,
            utc_midnight(F.date_add(event_date, 1)),
            tracking,
            **marks,
        )


def repair_dimension(house: Lakehouse, load: JobRun) -> DataFrame:
    """Repair customer histories and quarantine versions with a null key or duplicate start date.

    Returns the stored dimension with a ``repaired`` column that is true where ``is_active`` or
    ``end_date`` changed.
    """
    base_version = house.customers.version()
    original_df = house.customers.read(version=base_version)
    with staged(repair_versions(original_df)) as repaired_df:
        rejected_df = original_df.join(
            repaired_df, "customer_sk", "left_anti"
        ).withColumn(
            "reason",
            F.expr("if(customer_id IS NULL, 'no_customer_id', 'same_start_date')"),
        )
        # Write dead letters first: a rerun cannot find these rows once the table is overwritten.
        house.dead_letters.append(
            "dimension", rejected_df, load.step("repair"), ["customer_sk"]
        )
        house.customers.replace(repaired_df, base_version)
    old_values = original_df.selectExpr(
        "customer_sk", "is_active AS was_active", "end_date AS old_end"
    )
    repaired_sql = (
        "is_active != was_active OR end_date IS DISTINCT FROM old_end AS repaired"
    )
    return (
        house.customers.read()
        .join(old_values, "customer_sk")
        .selectExpr(*original_df.columns, repaired_sql)
    )


def _apply_scd2_changes(
    changes: DataFrame,
    table: Table,
    base_version: Version,
    load_time: Column,
    tracking: TrackingConfig,
    **marks: object,
) -> None:
    dimension = table.read(version=base_version)
    with staged(
        build_new_versions(changes, dimension, load_time, tracking)
    ) as new_versions:
        table.replace(
            apply_versions(dimension, new_versions, tracking), base_version, **marks
        )
