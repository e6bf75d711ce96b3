"""Test helpers for building small tables and comparing results against DuckDB."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshore.sources.exports import TABLES, table_path
from lakeshore.storage.location import Location


def sample_data_path(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], part: object = 0
) -> str:
    """Write a Parquet part file to an exported table and return the root data directory."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows), table_dir / f"part-{part}.parquet"
    )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def list_data_files(directory: object) -> set[Path]:
    return set(Path(str(directory)).rglob("part-*"))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the final plans of the actions run in the block."""

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        return {
            run.executionId(): run for run in map(recent.apply, range(recent.size()))
        }

    plans = []
    last_seen_id = max(get_executions(), default=-1)
    yield plans
    descriptions = (
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id > last_seen_id
    )
    plans += [
        description.partition("== Initial Plan ==")[0] for description in descriptions
    ]


@contextmanager
def failing_once(table_name: str) -> Iterator[None]:
    """Inject a one-time failure just before a job publishes the table's next version."""
    original_publish = Location.publish
    failed_files = []

    def fail_or_publish(location: Location, name: str, text: str) -> bool:
        if f"/{table_name}/" in location.uri and not failed_files:
            failed_files.append(name)
            raise InterruptedError("stopped")
        return original_publish(location, name, text)

    with patch.object(Location, "publish", fail_or_publish):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, json_columns: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and comparing JSON columns by value."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(*(_rows(table, json_columns) for table in (actual, expected)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _columns(table: pa.Table) -> list[tuple[str, object]]:
    def normalize_type(data_type: pa.DataType) -> object:
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else data_type
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table, json_columns: Sequence[str]) -> list[tuple]:
    columns = table.to_pydict()
    for name in json_columns:
        parsed = (json.loads(text, parse_int=float) for text in columns[name])
        columns[name] = [json.dumps(value, sort_keys=True) for value in parsed]
    return list(zip(*columns.values()))


def _sort_key(value: object) -> tuple:
    if isinstance(value, (tuple, list)):
        # Floats are inexact, so compare them last, only to break ties between otherwise equal rows.
        keys = list(map(_sort_key, value))
        return 1, [key[:1] if key[0] > 1 else key for key in keys], keys
    if isinstance(value, float):
        return (3,) if math.isnan(value) else (2, value)
    return (0,) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False
