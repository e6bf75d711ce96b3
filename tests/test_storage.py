from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore.operators.keyed import max_row_per_key
from lakeshore.schemas import TIMESTAMP, LONG, columns, optional, required
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.location import Location
from lakeshore.storage.merge import reduce_into, upsert_into
from lakeshore.storage.scratch import get_checkpoint_dir, staged
from lakeshore.storage.table import (
    ConcurrentWriteError,
    Table,
    Version,
    partition_by_day,
)
from tests.support import at, list_data_files, make_df, collect_tuples

SCHEMA = columns(required("id", LONG), optional("seen", TIMESTAMP))
MONDAY = at("2025-11-03")
TUESDAY = at("2025-11-04T23:59:59")
FRIDAY = at("2025-11-07")


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA.names, pair)) for pair in pairs]
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        Location(spark, tmp_path / "a table"), SCHEMA, partition_by_day("seen")
    )


def test_create_is_idempotent_and_empty_table_has_schema(table, rows):
    table.create()
    assert table.read().dtypes == [("id", "bigint"), ("seen", "timestamp")]
    table.replace(rows((1, MONDAY)))
    table.create()
    assert collect_tuples(table.read()) == [(1, MONDAY)]


def test_null_in_required_column_fails_write_and_preserves_existing_rows(table, rows):
    table.replace(rows((1, MONDAY)))
    with pytest.raises(Exception, match="null in required column id"):
        table.replace(rows((2, MONDAY), (None, TUESDAY)))
    assert collect_tuples(table.read()) == [(1, MONDAY)]


def test_reads_are_snapshot_isolated_from_replace(table, rows):
    table.replace(rows((1, MONDAY)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (collect_tuples(snapshot_df, "id"), collect_tuples(table.read(), "id")) == (
        [(1,)],
        [(2,)],
    )


def test_version_returns_latest_commit_and_retains_earlier_metadata(table, rows):
    table.replace(rows(), first=True)
    for version in range(2, 10):
        table.replace(rows(), last=version)
        assert table.version() == Version(
            version, [], marks={"first": True, "last": version}
        )


def test_write_from_stale_version_raises_concurrent_write_error(table, rows):
    base_version = table.create()
    table.replace(rows((1, MONDAY)))
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows((2, MONDAY)), base_version)
    assert collect_tuples(table.read()) == [(1, MONDAY)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((1, MONDAY), (2, TUESDAY), (3, None)))
    base_version = table.version()
    unaffected_files = table.read([TUESDAY.date()]).inputFiles()
    upsert_into(table, rows((1, FRIDAY), (3, FRIDAY)), ["id"])

    assert collect_tuples(table.read()) == [(1, FRIDAY), (2, TUESDAY), (3, FRIDAY)]
    assert table.partitions() == {TUESDAY.date(), FRIDAY.date()}
    assert table.read([TUESDAY.date()]).inputFiles() == unaffected_files
    assert table.changed_between(base_version, table.version()) == {
        MONDAY.date(),
        FRIDAY.date(),
        None,
    }
    assert table.superseded_paths() == []
    assert len(table.superseded_paths(keep_versions=1)) == 2
    assert not set(table.superseded_paths(keep_versions=1)) & set(table.paths())


def test_upsert_appends_new_keys_and_compacts_fragmented_partition(
    table, rows, monkeypatch
):
    monkeypatch.setattr("lakeshore.storage.merge.MAX_FOLDERS", 3)
    table.replace(rows((1, MONDAY)))
    (initial_path,) = table.paths()
    for row_id in (2, 3):
        upsert_into(table, rows((row_id, MONDAY)), ["id"])
    assert len(table.paths()) == 3 and initial_path in table.paths()

    upsert_into(table, rows((4, MONDAY)), ["id"])
    assert len(table.paths()) == 1
    assert collect_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,)]


def test_reduce_into_ignores_stale_and_duplicate_rows(table, rows):
    def get_latest_records(df):
        return max_row_per_key(df, ["id"], ["seen"])

    reduce_into(table, rows((1, TUESDAY), (2, TUESDAY)), ["id"], get_latest_records)
    base_version = table.version()
    reduce_into(
        table, rows((1, MONDAY), (2, TUESDAY), (2, None)), ["id"], get_latest_records
    )
    assert table.version() == base_version

    reduce_into(table, rows((1, MONDAY), (2, FRIDAY)), ["id"], get_latest_records)
    assert collect_tuples(table.read()) == [(1, TUESDAY), (2, FRIDAY)]


def test_upsert_matches_null_key_despite_key_range_filter(table, rows):
    table.replace(rows((1, None), (2, MONDAY)))
    upsert_into(table, rows((3, None), (4, FRIDAY)), ["seen"])
    assert collect_tuples(table.read()) == [(2, MONDAY), (3, None), (4, FRIDAY)]


def test_adopted_external_dataset_is_not_modified(table, rows, tmp_path):
    export_dir = tmp_path / "export"
    rows((1, MONDAY), (2, TUESDAY), (3, None)).write.parquet(str(export_dir))
    original_files = list_data_files(export_dir)
    table.adopt(export_dir)
    assert collect_tuples(table.read([None, MONDAY.date()]), "id") == [(1,), (3,)]

    table.replace_partitions(rows((4, MONDAY)), cleared=[date(2025, 11, 4)])
    assert collect_tuples(table.read()) == [(3, None), (4, MONDAY)]
    assert list_data_files(export_dir) == original_files


def test_fact_sales_files_are_sorted_by_region_and_segment(spark, house, odd_data):
    house.sales.replace(spark.read.parquet(f"{odd_data}/fact_sales.parquet"))
    for file in list_data_files(house.sales.location):
        column_values = (
            pq.ParquetFile(file).read(["region_id", "customer_segment"]).to_pydict()
        )
        sort_keys = list(zip(*column_values.values()))
        assert file.parent.name.startswith("sale_date=")
        assert sort_keys == sorted(sort_keys)


def test_append_is_idempotent_per_job_run_after_partial_failure(
    spark, tmp_path, rows, monkeypatch
):
    append_table = AppendOnlyTable(Location(spark, tmp_path), SCHEMA, ["id"])
    batch_df = rows((1, MONDAY), (2, MONDAY), (3, MONDAY))
    job_run = JobRun(name="night: 1/2")
    original_move_to = Location.move_to
    moved_paths = []

    def fail_after_first_move(source, target):
        if moved_paths:
            raise OSError("stopped")
        moved_paths.append(source)
        return original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_after_first_move)
        append_table.append(batch_df, job_run)
    for _ in range(2):
        append_table.append(batch_df, job_run)
        assert collect_tuples(append_table.read(), "id") == [(1,), (2,), (3,)]

    existing_files = list_data_files(tmp_path)
    append_table.append(batch_df, JobRun())
    assert append_table.read().count() == 6
    assert existing_files < list_data_files(tmp_path)


def test_empty_or_invalid_append_writes_no_rows(spark, tmp_path, rows):
    append_table = AppendOnlyTable(Location(spark, tmp_path), SCHEMA, ["id"])
    append_table.append(rows(), JobRun())
    assert not any(path.is_file() for path in tmp_path.rglob("*"))
    with pytest.raises(Exception, match="null in required column id"):
        append_table.append(rows((1, MONDAY), (None, MONDAY)), JobRun())
    assert append_table.read().isEmpty()


def test_staging_uses_checkpoint_dir_and_cleans_up_on_failure(spark, rows):
    with pytest.raises(KeyError), staged(rows((1, MONDAY))) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
        raise KeyError
    assert str(staging_dir.parent) == spark.conf.get("spark.checkpoint.dir")
    assert not staging_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_run_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        JobRun(MONDAY.replace(tzinfo=None))
