"""Dead-letter storage: records rejected by jobs, retained for inspection and replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.location import Location

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class DeadLetterStore:
    """An append-only table of rejected rows from all jobs, partitioned by stage."""

    def __init__(self, location: Location):
        self.folder = AppendOnlyTable(location, schemas.DEAD_LETTERS, ["stage"])

    def append(
        self,
        stage: str,
        rejects: DataFrame,
        job_run: JobRun,
        origin_cols: Sequence[str] = (),
    ) -> None:
        """Append rejected rows, which must have a ``reason`` column.

        The ``raw`` column is stored as is; if there is none, the row is serialized as JSON.
        ``origin_cols`` names the columns that identify each row's source.
        """
        if "raw" not in rejects.columns:
            row = F.struct(*(name for name in rejects.columns if name != "reason"))
            rejects = rejects.withColumn("raw", F.to_json(row, _LOSSLESS_JSON))
        map_args = [
            arg
            for name in origin_cols
            for arg in (F.lit(name), F.col(name).cast("string"))
        ]
        dead_letters = rejects.select(
            F.lit(stage).alias("stage"),
            "reason",
            F.create_map(*map_args).alias("origin"),
            "raw",
            F.lit(job_run.time).alias("rejected_at"),
        )
        self.folder.append(dead_letters.hint("rebalance"), job_run.step(stage))

    def read(self, stage: str | None = None) -> DataFrame:
        dead_letters = self.folder.read()
        return (
            dead_letters
            if stage is None
            else dead_letters.where(F.col("stage") == stage)
        )
