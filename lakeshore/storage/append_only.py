"""Append-only Parquet tables with Hive-style ``name=value`` partitions that any engine can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeshore.operators.frames import conform_to_schema, empty
from lakeshore.storage.location import UniquePath, Location

_WRITE_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class JobRun:
    """One run of a job: the load timestamp for its rows and an idempotency key for its appends.

    To resume an interrupted run, call the job again with the same input and the same ``JobRun``.
    Different jobs may share a ``JobRun``, but a job needs a new ``name`` for each new input.
    """

    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        if self.time.tzinfo is None:
            raise ValueError("the load time needs a time zone")

    def step(self, name: object) -> JobRun:
        """Derive a ``JobRun`` for a step that appends separately to the same table."""
        return JobRun(self.time, f"{self.name}-{name}")


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with a fixed schema, whose files are never modified or deleted."""

    location: Location
    schema: StructType
    partition_by: Sequence[str] = ()

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self.location.make_folder()

    def read(self) -> DataFrame:
        spark = self.location.spark
        if not self.location.exists():
            return empty(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(self.location.uri)
            .select(self.schema.names)
        )

    def append(self, df: DataFrame, job_run: JobRun) -> None:
        """Append rows exactly once per job run. A null in a required column fails the whole write.

        Files are written to a hidden staging directory and then moved into the table. A retry
        reuses the completed write attempt and moves only its remaining files.
        """
        staging_dir = self.location / "_loads" / f"load-{quote(job_run.name, safe='')}"
        prior_attempts = (staging_dir / name for name in staging_dir.names())
        attempt_dir = next(
            (path for path in prior_attempts if (path / "_SUCCESS").exists()), None
        )
        if attempt_dir is None:
            attempt_dir = UniquePath(staging_dir, "attempt-")
            writer = conform_to_schema(df, self.schema).write.option(
                _WRITE_SUCCESS_FILE, "true"
            )
            writer.partitionBy(*self.partition_by).parquet(attempt_dir.uri)
            if not attempt_dir.names():
                attempt_dir.remove()
        _move_contents(attempt_dir, self.location)


def _move_contents(source: Location, target: Location) -> None:
    """Move a directory's contents level by level, in parallel because renames block on I/O."""
    pending = _plan_moves(source, target)
    with ThreadPoolExecutor() as pool:
        while pending:
            pending = [
                move
                for child_moves in pool.map(_move_entry, *zip(*pending))
                for move in child_moves
            ]


def _move_entry(entry: Location, place: Location) -> list[tuple[Location, Location]]:
    """Move a file or partition. If the target partition exists, return moves for its children."""
    moved = not place.exists() and entry.move_to(place)
    return [] if moved or "=" not in entry.name else _plan_moves(entry, place)


def _plan_moves(source: Location, target: Location) -> list[tuple[Location, Location]]:
    return [(source / name, target / name) for name in source.names()]
