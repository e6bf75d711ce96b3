"""Temporary tables for multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession

from lakeshore.operators.frames import get_shuffle_partitions
from lakeshore.storage.location import UniquePath
from lakeshore.storage.scratch import get_checkpoint_dir

MaterializeFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame as Parquet in the checkpoint directory.

    The tables survive executor loss and are deleted on exit. Within the context, Spark cleans up
    shuffle files as soon as each pass finishes instead of waiting for garbage collection.
    """
    temp_dir = UniquePath(get_checkpoint_dir(spark), "workspace-")

    def materialize(df: DataFrame) -> DataFrame:
        path = UniquePath(temp_dir, "table-").uri
        # Rows can be several megabytes, so the writer must check the page size after every row.
        options = {
            "parquet.enable.dictionary": False,
            "parquet.page.size.row.check.min": 1,
        }
        df.write.options(**options).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield materialize
    finally:
        if original_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
        temp_dir.remove()


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` across all shuffle partitions, for small but compute-heavy data."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
