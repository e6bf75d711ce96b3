"""The table layout of a lakehouse under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import schemas
from lakeshore.storage.append_only import AppendOnlyTable
from lakeshore.storage.daily_lake import LAKE_NAME, DailyLake
from lakeshore.storage.dead_letters import DeadLetterStore
from lakeshore.storage.location import UniquePath, Location
from lakeshore.storage.scratch import get_checkpoint_dir
from lakeshore.storage.table import (
    Partitioning,
    Table,
    partition_by_day,
    partition_by_hash,
)

# Reindexing a manual rewrites only the export bucket that contains it.
_EXPORT_BUCKETS = 16


class Lakehouse:
    """The tables and paths shared by jobs. Reassign an attribute to store its data elsewhere."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = root = Location(spark, root)
        self.bronze = bronze = root / "bronze"
        self.silver = silver = root / "silver"
        self.gold = gold = root / "gold"
        self.retrieval = retrieval = root / "retrieval"
        self.checkpoints = root / "checkpoints"

        self.dead_letters = DeadLetterStore(root / "dead_letters")

        self.fetch_log = AppendOnlyTable(bronze / "api_responses", schemas.FETCH_LOG)
        self.payloads = AppendOnlyTable(
            bronze / "payloads", schemas.PAYLOADS, ["source", "ingest_date"]
        )

        self.lake = DailyLake(silver / LAKE_NAME)
        self.items = Table(
            silver / "transaction_items",
            schemas.ITEMS,
            partition_by_day("event_ts"),
            ["transaction_id"],
        )
        self.staged_customers = Table(
            silver / "stg_customers", schemas.STAGED_CUSTOMERS
        )
        self.events = Table(
            silver / "events", schemas.EVENTS, partition_by_day("event_ts")
        )

        self.customers = Table(gold / "dim_customers", schemas.CUSTOMERS)
        self.sales = Table(
            gold / "fact_sales",
            schemas.SALES,
            Partitioning("sale_date"),
            cluster_by=["region_id", "customer_segment"],
        )

        self.embedding_export = Table(
            retrieval / "embeddings",
            schemas.EXPORTED_RECORDS,
            partition_by_hash("metadata.source_uri", _EXPORT_BUCKETS),
            file_format="json",
            options={"ignoreNullFields": "false", "mode": "FAILFAST"},
        )
        self.embedding_records = AppendOnlyTable(
            retrieval / "records", schemas.EMBEDDING_RECORDS
        )
        self.vectors = Table(retrieval / "vectors", schemas.VECTORS)
        self.loaded_vectors = Table(
            retrieval / "doc_embeddings", schemas.LOADED_VECTORS
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return a new, empty lakehouse under the session's checkpoint directory."""
        return cls(spark, UniquePath(get_checkpoint_dir(spark), "lakehouse-"))

    def create_tables(self) -> None:
        """Create any missing warehouse tables as empty tables with their declared schemas."""
        for table in self._warehouse_tables():
            table.create()

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view named after its directory."""
        for table in self._warehouse_tables():
            table.read().createOrReplaceTempView(table.location.name)
        self.lake.read().createOrReplaceTempView(LAKE_NAME)
        self.dead_letters.read().createOrReplaceTempView("dead_letters")

    def publish(self, name: str, report: DataFrame) -> DataFrame:
        """Overwrite the named gold table with a report, and return the stored rows."""
        table = Table(self.gold / name, report.schema.toNullable())
        table.replace(report)
        return table.read()

    def _warehouse_tables(self) -> list[Table]:
        silver = [self.items, self.staged_customers, self.events]
        return [*silver, self.customers, self.sales, self.vectors, self.loaded_vectors]
