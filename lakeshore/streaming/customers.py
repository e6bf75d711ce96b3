"""SCD Type 2 customer history by observation time, maintained from a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeshore import schemas
from lakeshore.operators.customers import history_from_observations
from lakeshore.operators.keyed import max_row_per_key, semi_join
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import reduce_into, replace_groups
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, partition_by_month
from lakeshore.streaming.increments import AVAILABLE_NOW, Trigger, for_each_batch

_OBSERVATION_KEY = ["customer_id", "event_ts"]


def customer_history(house: Lakehouse) -> Table:
    column_names = [
        "customer_id",
        "start_date",
        "end_date",
        "segment",
        "country",
        "is_active",
    ]
    schema = schemas.columns(*(schemas.CUSTOMERS[name] for name in column_names))
    return Table(
        house.gold / "customer_history", schema, partition_by_month("start_date")
    )


def track_history(
    changes: DataFrame, house: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain :func:`customer_history`, applying late-arriving changes in event-time order.

    No-op observations are also stored, because a late arrival with an earlier timestamp can turn
    them into changes. History is rebuilt only for the customers in each micro-batch.
    """
    location = house.silver / "customer_observations"
    observations = Table(
        location, schemas.STAGED_CUSTOMERS, partition_by_month("event_ts")
    )

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        valid_df = batch_df.dropna(subset=_OBSERVATION_KEY)
        reduce_into(observations, valid_df, _OBSERVATION_KEY, _deduplicate_observations)
        affected_observations = semi_join(
            observations.read(), valid_df, ["customer_id"]
        )
        with staged(history_from_observations(affected_observations)) as versions:
            replace_groups(
                customer_history(house), versions, versions.select("customer_id")
            )

    return for_each_batch(
        changes, house.checkpoints / "customer_history", process_batch, trigger
    )


def _deduplicate_observations(rows: DataFrame) -> DataFrame:
    return max_row_per_key(rows, _OBSERVATION_KEY, ["segment", "country"])
