"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore.storage.location import UniquePath, Location


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lakeshore-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for later reuse and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_stats(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but with accurate size statistics for a possibly small join input.

    A regular checkpoint keeps Spark's earlier size estimate, so the other side of the join would be
    shuffled regardless. A Parquet table reports its actual size, and is broadcast if that is below
    the broadcast threshold. The files are deleted when the application exits.
    """
    path = UniquePath(get_checkpoint_dir(rows.sparkSession), "measured-")
    try:
        return _materialize_to_parquet(rows, path)
    finally:
        path.remove_at_exit()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows in a staging table, which is dropped on exit even after a failure.

    Every sink then sees the same rows and reads only the columns it needs.
    """
    path = UniquePath(get_checkpoint_dir(rows.sparkSession), "staging-")
    try:
        yield _materialize_to_parquet(rows, path)
    finally:
        path.remove()


def _materialize_to_parquet(rows: DataFrame, path: UniquePath) -> DataFrame:
    # Dictionary encoding costs more than it saves for a short-lived table.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(path.uri)
