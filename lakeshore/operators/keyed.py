"""Skew-tolerant deduplication, joins and upserts by key.

Deduplication uses aggregates, so each task shuffles one row per key. Joins put the side with
duplicate keys on the left, where adaptive query execution can split skewed partitions. No join
forces a broadcast: Spark chooses one when the right side is below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), optionally with its row count."""
    return _select_row_per_key(df, keys, order_by, F.max_by, count_as)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first), optionally with its row count."""
    return _select_row_per_key(df, keys, order_by, F.min_by, count_as)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    choose: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    # This aggregate sorts by its grouping keys. IDs often share a prefix, so lead with a hash to
    # keep the sort's prefix comparison effective.
    deduped = df.groupBy(F.xxhash64(*keys), *keys).agg(
        choose(F.struct(*value_columns), F.struct(*order_by)).alias("_chosen"),
        F.count("*").alias("_rows"),
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_chosen.`{name}`" for name in df.columns
    ]
    return deduped.selectExpr(
        *select_exprs, *([f"_rows AS `{count_as}`"] if count_as else [])
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``.

    Spark applies the limit before shuffling.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table with one or a few rows per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. With a plain ``=``
    it would reuse the partitioning of the aggregate that produced ``lookup`` and leave the hot key
    in one task. Null-safe join keys are partitioned differently, so skew handling still applies.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, using null-safe equality."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using null-safe equality."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def update_matched(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update target rows from a batch with one row per key, leaving unmatched rows unchanged."""
    value_columns = [name for name in target.columns if name not in keys]
    updates = batch.select(*keys, F.struct(*value_columns).alias("_update"))
    return lookup_join(target, updates, keys).selectExpr(
        *(f"`{key}`" for key in keys),
        *(
            f"if(_update IS NULL, `{name}`, _update.`{name}`) AS `{name}`"
            for name in value_columns
        ),
    )


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], nulls_equal: bool = True
) -> DataFrame:
    """Upsert a batch with one row per key into the target.

    Each batch row overwrites all matching target rows, including with null values, or is inserted
    if there is no match. No rows are deleted. If ``nulls_equal`` is false, keys containing a null
    never match, as in a SQL ``MERGE``, so each replay inserts those rows again.
    """
    batch = batch.select(target.columns)
    matchable = batch if nulls_equal else batch.dropna(subset=list(keys))
    # If the batch is small enough to broadcast, Spark pushes this join below the shuffle.
    matched_keys = lookup_join(
        target.select(*keys).distinct(), matchable.select(*keys), keys, "left_semi"
    )
    inserts = lookup_join(batch, matched_keys, keys, "left_anti")
    return inserts.unionByName(update_matched(target, matchable, keys))
