"""As-of lookup of the version that was valid at a given time, where versions may overlap.

Joining rows to all versions of their key is quadratic for a key that has many of both. Instead,
each row joins to one short list of intervals. A typical key has a single list. A skewed key's time
range is split into buckets (``_cell``), and oversized buckets are split recursively. Versions with
the same interval within a bucket are deduplicated by precedence, so the lists keep shrinking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.keyed import lookup_join, semi_join, anti_join
from lakeshore.storage.scratch import checkpoint

_MAX_END_TIME = 2**63 - 1

# An oversized bucket is split into 2**4 smaller ones.
_SPLIT_BITS = 4


class Timeline:
    """An interval index of versions valid over ``[start_date, end_date)``, for as-of lookups.

    When versions overlap, the latest ``start_date`` takes precedence, then the greatest ``values``.
    """

    def __init__(
        self,
        versions: DataFrame,
        key: str,
        values: Sequence[str],
        max_bucket_size: int = 32,
    ):
        self._cell = [key, "_cell"]
        self._horizon = _MAX_END_TIME
        self._levels: list[tuple[int | None, DataFrame]] = []

        intervals = versions.where(F.col(key).isNotNull()).select(
            key,
            F.lit(0).alias("_cell"),
            F.unix_micros("start_date").alias("first"),
            F.coalesce(F.unix_micros("end_date") - 1, F.lit(_MAX_END_TIME)).alias(
                "last"
            ),
            F.struct("start_date", *values).alias("version"),
        )
        intervals = intervals.where("first <= last")
        bucket_bits = None
        while True:
            oversized = self._crowded_cells(intervals, max_bucket_size)
            earliest, latest = oversized.agg(F.min("earliest"), F.max("latest")).first()
            if earliest is None:
                self._add_level(bucket_bits, intervals)
                return
            self._add_level(bucket_bits, anti_join(intervals, oversized, self._cell))
            if bucket_bits is None:
                # Nothing changes after the last interval boundary, so later times share its bucket.
                self._horizon = latest
                bucket_bits = (latest - earliest).bit_length()
            bucket_bits = max(bucket_bits - _SPLIT_BITS, 0)
            intervals = checkpoint(
                self._divide(semi_join(intervals, oversized, self._cell), bucket_bits)
            )

    def attach(self, df: DataFrame, timestamp: Column, output_col: str) -> DataFrame:
        """Add the version valid at ``timestamp`` as a struct column, or null if there is none."""
        micros = F.unix_micros(timestamp)
        valid_version = F.expr(
            "array_max(filter(_spans, s -> s.first <= _at AND _at <= s.last).version)"
        )
        df = df.withColumn(output_col, F.lit(None))
        for bucket_bits, interval_lists in self._levels:
            if bucket_bits is None:
                as_of, bucket = micros, F.lit(0)
            else:
                as_of = F.when(micros > self._horizon, self._horizon).otherwise(micros)
                bucket = F.shiftright(as_of, bucket_bits)
            df = (
                lookup_join(
                    df.withColumns({"_at": as_of, "_cell": bucket}),
                    interval_lists,
                    self._cell,
                )
                .withColumn(output_col, F.coalesce(output_col, valid_version))
                .drop("_at", "_cell", "_spans")
            )
        return df

    def _crowded_cells(self, intervals: DataFrame, max_bucket_size: int) -> DataFrame:
        bucket_stats = intervals.groupBy(*self._cell).agg(
            F.count("*").alias("n_spans"),
            F.min("first").alias("earliest"),
            F.expr(f"max(if(last = {_MAX_END_TIME}, first, last + 1)) AS latest"),
        )
        return bucket_stats.where(F.col("n_spans") > max_bucket_size)

    def _divide(self, intervals: DataFrame, bucket_bits: int) -> DataFrame:
        """Split the intervals into buckets of ``2**bucket_bits`` microseconds."""
        bounded = intervals.withColumn("last", F.least("last", F.lit(self._horizon)))
        buckets = F.sequence(
            F.shiftright("first", bucket_bits), F.shiftright("last", bucket_bits)
        )
        start = F.shiftleft("_cell", bucket_bits)
        clipped = bounded.withColumn("_cell", F.explode(buckets)).withColumns(
            {
                "first": F.greatest("first", start),
                "last": F.least("last", start + 2**bucket_bits - 1),
            }
        )
        return clipped.groupBy(*self._cell, "first", "last").agg(
            F.max("version").alias("version")
        )

    def _add_level(self, bucket_bits: int | None, intervals: DataFrame) -> None:
        interval_list = F.collect_list(F.struct("first", "last", "version")).alias(
            "_spans"
        )
        self._levels.append(
            (bucket_bits, intervals.groupBy(*self._cell).agg(interval_list))
        )
