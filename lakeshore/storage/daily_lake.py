"""The daily lake: the full history of flattened rows, partitioned by UTC event date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore import schemas
from lakeshore.functions.times import utc_date
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.location import Location

LAKE_NAME = "raw_transactions"

# Partition columns and their date format patterns.
_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}


def logical_partition_path(event_date: Column | str) -> Column:
    """Return a date's partition path as used in manifests: ``raw_transactions/yyyy/mm/dd``."""
    return F.concat(
        F.lit(f"{LAKE_NAME}/"),
        F.date_format(event_date, "/".join(_PARTITION_FORMATS.values())),
    )


class DailyLake:
    """An append-only Parquet table partitioned as ``year=yyyy/month=mm/day=dd``.

    The data files contain only the columns in ``schema``.
    """

    def __init__(self, location: Location, schema: StructType = schemas.ITEMS):
        self.schema = schema
        partition_fields = [
            schemas.optional(name, schemas.STRING) for name in _PARTITION_FORMATS
        ]
        self.folder = AppendOnlyTable(
            location,
            schemas.columns(*schema, *partition_fields),
            list(_PARTITION_FORMATS),
        )

    def append(self, df: DataFrame, job_run: JobRun) -> None:
        dated_df = df.select(
            *self.schema.names, utc_date("event_ts").alias("event_date")
        )
        partition_cols = {
            name: F.date_format("event_date", fmt)
            for name, fmt in _PARTITION_FORMATS.items()
        }
        self.folder.append(
            dated_df.hint("rebalance", "event_date").withColumns(partition_cols),
            job_run,
        )

    def read(self) -> DataFrame:
        """Read the rows with an ``event_date`` column that supports partition pruning."""
        event_date = F.make_date(
            *(F.col(name).cast("int") for name in _PARTITION_FORMATS)
        )
        return self.folder.read().select(
            *self.schema.names, event_date.alias("event_date")
        )
