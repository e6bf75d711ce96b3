"""Reports on merging staged item rows into the transactions table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.times import utc_date
from lakeshore.operators.keyed import max_row_per_key, lookup_join, semi_join
from lakeshore.operators.ordered import in_order
from lakeshore.schemas import FLAT_FIELDS, ITEM_KEY, STAGING_ORDER
from lakeshore.storage.scratch import checkpoint


def winning_items(rows: DataFrame, order: Sequence[str] = STAGING_ORDER) -> DataFrame:
    """Deduplicate to the latest row per transaction and SKU, dropping null transaction IDs."""
    return max_row_per_key(rows.where("transaction_id IS NOT NULL"), ITEM_KEY, order)


def count_batch_outcomes(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and unchanged rows in each batch.

    All batches are evaluated at once, without replaying them. A batch's latest row for a key
    overwrites the row from the previous batch with that key, or the target rows if there is none,
    so each row needs only one comparison. The target is compared first because that resolves
    every key that is staged only once.
    """
    compared = checkpoint(_compare_with_target(staged, target))
    unique_rows = compared.where("transaction_id IS NOT NULL AND NOT is_resent")
    duplicates = compared.where("is_resent").drop("is_resent")
    deduplicated = max_row_per_key(
        duplicates, [*ITEM_KEY, "batch_id"], ["row_id"]
    ).drop("row_id")
    ordered = in_order(deduplicated, ITEM_KEY, ["batch_id"])
    with_previous = ordered.greatest_before(
        "previous", F.struct("batch_id", "fields")
    ).rows

    unchanged_expr = (
        "nvl2(previous, fields = previous.fields, equals_target) AS unchanged"
    )
    outcome_counts = (
        with_previous.selectExpr("batch_id", unchanged_expr)
        .union(unique_rows.select("batch_id", "equals_target"))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_winners"),
            F.expr("count_if(unchanged IS NULL) AS n_inserted"),
            F.count_if("unchanged").alias("n_unchanged"),
        )
    )
    batch_sizes = compared.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.count("transaction_id").alias("n_keyed")
    )
    counts = batch_sizes.join(outcome_counts, "batch_id", "left").fillna(0)
    return counts.selectExpr(
        "batch_id",
        "n_rows",
        "n_rows - n_keyed AS n_rejected",
        "n_keyed - n_winners AS n_superseded",
        "n_inserted",
        "n_winners - n_inserted - n_unchanged AS n_updated",
        "n_unchanged",
    )


def summarize_affected_dates(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return before, removed, added and after row counts for each event date a merge affects."""
    existing = target.select(*ITEM_KEY, utc_date("event_ts").alias("old_date"))
    incoming = upserts.select(*ITEM_KEY, utc_date("event_ts").alias("new_date"))
    overwritten = (
        lookup_join(existing, incoming, ITEM_KEY, "left_semi")
        .groupBy(*ITEM_KEY, "old_date")
        .agg(F.count("*").alias("n"))
    )
    # Each deduplicated incoming row matches at most one row per date.
    deltas = lookup_join(incoming, overwritten, ITEM_KEY).selectExpr(
        "stack(2, old_date, 0L, coalesce(n, 0), 0L, new_date, 0L, 0L, coalesce(n, 1))"
        " AS (event_date, rows_before, rows_out, rows_in)"
    )
    return (
        deltas.union(existing.selectExpr("old_date", "1L", "0L", "0L"))
        .groupBy("event_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_before", "rows_out", "rows_in")
            )
        )
        .where("rows_out + rows_in > 0")
        .selectExpr("*", "rows_before - rows_out + rows_in AS rows_after")
    )


def find_stale_items(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Find staged or target items missing from their transaction's latest staged batch."""
    keyed = staged.where("transaction_id IS NOT NULL")
    latest = keyed.groupBy("transaction_id").agg(
        F.max("batch_id").alias("latest_batch_id")
    )
    all_items = keyed.select(*ITEM_KEY, "batch_id").union(
        target.selectExpr(*ITEM_KEY, "NULL")
    )
    return (
        lookup_join(all_items, latest, ["transaction_id"], "inner")
        .groupBy(*ITEM_KEY, "latest_batch_id")
        .agg(
            F.max("batch_id").alias("last_seen"),
            F.expr("bool_or(batch_id IS NULL) AS in_target"),
        )
        .where("last_seen IS DISTINCT FROM latest_batch_id")
        .drop("last_seen")
    )


def profile_late_arrivals(items: DataFrame) -> DataFrame:
    """Count rows by source application and days late, with each application's cumulative share."""
    days_late = F.datediff(utc_date("ingested_at"), utc_date("event_ts")).alias(
        "days_late"
    )
    delays = items.where("event_ts IS NOT NULL").groupBy("meta_source_app", days_late)
    window = Window.partitionBy("meta_source_app")
    share = F.sum("n_rows").over(window.orderBy("days_late")) / F.sum("n_rows").over(
        window
    )
    return delays.agg(F.count("*").alias("n_rows")).withColumn("share_arrived", share)


def summarize_compaction_by_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows per date before and after compaction, and rows whose key moved to another date."""
    surviving_dates = after.where("transaction_id IS NOT NULL").selectExpr(
        *ITEM_KEY, "event_date AS surviving_date"
    )
    moved = "transaction_id IS NOT NULL AND event_date IS DISTINCT FROM surviving_date"
    key_counts = before.groupBy(*ITEM_KEY, "event_date").count()
    date_counts = (
        lookup_join(key_counts, surviving_dates, ITEM_KEY)
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("rows_before"),
            F.expr(f"sum(if({moved}, count, 0)) rows_moved"),
        )
    )
    return lookup_join(
        date_counts, after.groupBy("event_date").count(), ["event_date"]
    ).selectExpr(
        "event_date", "rows_before", "coalesce(count, 0) AS rows_after", "rows_moved"
    )


def _compare_with_target(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Return each staged row's key, staging order and ``equals_target`` (null for a new key).

    ``is_resent`` flags keys that are staged more than once. Only those rows keep their ``fields``.
    """
    fields = F.struct(*(name for name in FLAT_FIELDS.names if name not in ITEM_KEY))
    # A struct join key is null-safe, so null SKUs compare equal.
    key = F.struct(*ITEM_KEY).alias("key")
    key_counts = staged.groupBy(*ITEM_KEY).agg(
        F.count("transaction_id").alias("n_keyed")
    )
    bounds = (
        semi_join(target, key_counts.where("n_keyed > 0"), ITEM_KEY)
        .groupBy(*ITEM_KEY)
        .agg(F.min(fields).alias("least"), F.max(fields).alias("greatest"))
        .select(key, "least", "greatest")
    )
    dup_keys = key_counts.where("n_keyed > 1").select(
        key, F.lit(True).alias("is_resent")
    )
    lookup = bounds.join(dup_keys, "key", "full").select(
        "key.*", "least", "greatest", "is_resent"
    )
    # A staged row equals all target rows for its key if and only if it equals their min and max.
    equals_target = (fields == F.col("least")) & (fields == F.col("greatest"))
    return lookup_join(staged, lookup, ITEM_KEY).select(
        *ITEM_KEY,
        *STAGING_ORDER,
        equals_target.alias("equals_target"),
        F.expr("is_resent IS TRUE AS is_resent"),
        F.when(F.col("is_resent"), fields).alias("fields"),
    )
