"""Jobs that load and read the sales fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from lakeshore.operators.facts import (
    build_fact_rows,
    resolve_sales_dimensions,
    get_rejected_sales,
)
from lakeshore.operators.frames import conform_to_schema
from lakeshore.operators.sales_reports import filter_sales
from lakeshore.schemas import SALES
from lakeshore.session import run_concurrently
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table


def rebuild_fact(house: Lakehouse, regions: DataFrame, load: JobRun) -> None:
    """Create or replace the fact table from the full transactions table."""
    _load_fact(house.items.read(), regions, house, load, house.sales.replace)


def refresh_fact(
    items: DataFrame, house: Lakehouse, regions: DataFrame, load: JobRun
) -> None:
    """Overwrite only the date partitions for which ``items`` produces at least one sale."""
    _load_fact(
        items, regions, house, load.step("refresh"), house.sales.replace_partitions
    )


def quarantine_unresolved(
    resolved_sales: DataFrame, house: Lakehouse, load: JobRun
) -> None:
    """Append sold items with a missing value or a failed lookup to the dead-letter table."""
    house.dead_letters.append("fact", get_rejected_sales(resolved_sales), load)


def read_sales(
    fact_table: Table,
    start_date: date,
    end_date: date,
    regions: DataFrame | None = None,
    segment: str | None = None,
) -> DataFrame:
    """Read sales in an inclusive date range without listing or opening other partitions' files."""
    partitions = [
        day for day in fact_table.partitions() if start_date <= day <= end_date
    ]
    return filter_sales(
        fact_table.read(partitions), start_date, end_date, regions, segment
    )


def _load_fact(
    items: DataFrame,
    regions: DataFrame,
    house: Lakehouse,
    load: JobRun,
    write_fact: Callable[[DataFrame], None],
) -> None:
    # Stage the result so the second sink avoids the job's largest shuffle (all items by customer).
    with staged(
        resolve_sales_dimensions(items, house.customers.read(), regions)
    ) as resolved_sales:
        run_concurrently(
            house.spark,
            lambda: quarantine_unresolved(resolved_sales, house, load),
            lambda: write_fact(
                conform_to_schema(
                    build_fact_rows(resolved_sales), SALES, {"created_at": load.time}
                )
            ),
        )
