"""Skew-resistant running aggregates that avoid sending all rows for a key to a single task.

Rows are split into range partitions (slices) of roughly equal size, so a hot key spans many of
them. A window function aggregates within each slice. Only a slice's first and last keys can span
other slices, and a broadcast table with one row per slice propagates their values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.storage.scratch import checkpoint


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned by ``keys`` and ``order``. Create with :func:`in_order`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> OrderedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def greatest_before(self, name: str, value: Column) -> OrderedRows:
        """Add the maximum non-null value over the preceding rows with the same key.

        To get the previous row, as with ``lag``, pass a struct that starts with the order columns.
        """
        return self._running(name, value, forward=True)

    def least_after(self, name: str, value: Column) -> OrderedRows:
        """Add the minimum non-null value over the following rows with the same key."""
        return self._running(name, value, forward=False)

    def numbered(self, name: str) -> OrderedRows:
        """Add a 1-based row number within each key."""
        key = F.struct(*self.keys)
        counts = self.sliced.groupBy("_slice", key.alias("_key")).count()
        cumulative = F.sum("count").over(Window.partitionBy("_key").orderBy("_slice"))
        offsets = counts.select(
            "_slice", "_key", (cumulative - F.col("count")).alias("_carried")
        )
        slice_offsets = offsets.where("_carried > 0")

        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        row_offset = F.when(key == F.col("_key"), F.col("_carried")).otherwise(0)
        sliced = (
            self.sliced.withColumn(name, F.row_number().over(slice_window))
            .join(F.broadcast(slice_offsets), "_slice", "left")
            .withColumn(name, F.col(name) + row_offset)
            .drop("_key", "_carried")
        )
        return replace(self, sliced=sliced)

    def _running(self, name: str, value: Column, forward: bool) -> OrderedRows:
        first_agg, last_agg = (F.min, F.max) if forward else (F.max, F.min)
        direction, combine = (F.asc, F.greatest) if forward else (F.desc, F.least)
        key = F.struct(*self.keys)

        keyed_value = F.when(
            value.isNotNull(), F.struct(key.alias("key"), value.alias("value"))
        )
        boundaries = self.sliced.groupBy("_slice").agg(
            first_agg(key).alias("entering"), last_agg(keyed_value).alias("leaving")
        )
        boundary_rows = boundaries.selectExpr(
            "_slice",
            "stack(2, true, entering, NULL, false, leaving.key, leaving.value)"
            " AS (enters, _key, value)",
        )
        boundary_window = (
            Window.partitionBy("_key")
            .orderBy(direction("_slice"), F.desc("enters"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        propagated = boundary_rows.withColumn(
            "_carried", last_agg("value").over(boundary_window)
        )
        initial_values = propagated.where("enters").select("_slice", "_key", "_carried")

        slice_window = (
            Window.partitionBy(F.xxhash64(*self.keys), *self.keys, "_slice")
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_value = F.when(key == F.col("_key"), F.col("_carried"))
        sliced = (
            self.sliced.withColumn(name, last_agg(value).over(slice_window))
            .join(F.broadcast(initial_values), "_slice", "left")
            .withColumn(name, combine(name, initial_value))
            .drop("_key", "_carried")
        )
        return replace(self, sliced=sliced)


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> OrderedRows:
    """Range-partition the rows. ``order`` must uniquely identify each row within a key."""
    sliced = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to give every consumer the same partitioning.
    return OrderedRows(checkpoint(sliced), keys, order)
