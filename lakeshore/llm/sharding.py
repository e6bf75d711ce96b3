"""Split an ordered table into contiguous shards of roughly equal byte size.

Rows are range-partitioned, and the partition totals give each partition its global offset. A
window within each partition completes the prefix sums, so no task needs the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.storage.scratch import checkpoint_with_stats


def text_size(text_column: str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one byte for a separator."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a consecutive zero-based row index within the shard.

    The ordered rows are divided into equal byte ranges, and each row is assigned to the range that
    contains its midpoint. A shard therefore deviates from its target size by at most the largest
    row, and may be empty next to a row that exceeds the target. ``size`` defaults to
    :func:`text_size`.

    All rows are kept. Null keys sort first, and null or negative sizes are treated as 0. Rows with
    equal keys are ordered by size and get adjacent slots. Empty input returns an empty result.
    Existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(text_size() if size is None else size, F.lit(0)).cast("bigint")
    sized = df.withColumn("size", size).drop("shard", "slot")
    keyed = sized.select(
        F.struct(*order_by).alias("key"), "size", F.struct("*").alias("row")
    )
    partitioned = keyed.repartitionByRange("key", "size")
    # Range boundaries are sampled, so checkpoint to keep the partition ids consistent across reads.
    checkpointed = checkpoint_with_stats(
        partitioned.withColumn("slice", F.spark_partition_id())
    )

    window = Window.partitionBy("slice").orderBy("key", "size")
    cumulative_bytes = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = checkpointed.join(
        F.broadcast(_compute_slice_offsets(checkpointed)), "slice"
    ).withColumns(
        {
            "end": F.col("bytes_before") + cumulative_bytes,
            "position": F.col("rows_before") + F.row_number().over(window),
        }
    )
    shard_expr = f"CAST(2 * `end` - size AS decimal(20)) * {num_shards} DIV greatest(2 * total, 1)"
    with_offsets = with_offsets.withColumn(
        "shard", F.expr(f"int(least({shard_expr}, {num_shards - 1}))")
    )
    shard_starts = with_offsets.groupBy("shard").agg(F.min("position").alias("first"))
    with_shard_starts = with_offsets.join(F.broadcast(shard_starts), "shard")
    return with_shard_starts.selectExpr("row.*", "shard", "position - first AS slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new path as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_slice_offsets(df: DataFrame) -> DataFrame:
    """Return one row per range partition, with its byte and row offsets and the table's total bytes."""
    totals = df.groupBy("slice").agg(F.sum("size"), F.count("*")).collect()
    offsets, byte_offset, row_offset = [], 0, 0
    for partition_id, size, count in sorted(totals):
        offsets.append((partition_id, byte_offset, row_offset))
        byte_offset = byte_offset + size
        row_offset = row_offset + count
    schema = "slice int, bytes_before bigint, rows_before bigint"
    offsets_df = df.sparkSession.createDataFrame(offsets, schema)
    return offsets_df.withColumn("total", F.lit(byte_offset).cast("bigint"))
