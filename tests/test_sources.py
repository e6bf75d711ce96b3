"""Tests for landing directories and file and API ingestion to gold. All test data is synthetic."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.jobs.drops import drop_ledger
from lakeshore.jobs.lake import restore_payloads
from lakeshore.jobs.sources import load_landing, load_sources
from lakeshore.jobs.warehouse import load_to_gold
from lakeshore.plans import sales_sql
from lakeshore.sources.exports import read_table, stream_table, table_path
from lakeshore.sources.files import read_landing, read_listed
from lakeshore.storage.append_only import JobRun
from lakeshore.streaming.transactions import ingest_files, ingest_pages
from tests.support import (
    assert_matches_sql,
    at,
    failing_once,
    make_df,
    collect_tuples,
    write_table,
)
from tests.test_api import page, make_transaction

JOB_RUN = JobRun(at("2026-01-01"), "night")


def csv(*sales):
    lines = (
        f"{txn_id},2025-11-01T10:00:00,C1,CONSUMER,XA,S1,{qty},2.5,till,"
        for txn_id, qty in sales
    )
    return "\r\n".join(["header", *lines])


def test_load_archives_all_bytes_in_bronze_and_routes_lines_to_silver_or_dead_letters(
    spark, house, tmp_path
):
    files = {
        "latin.csv": csv(("T1", 1), ("Té", 1), ("T2", 0)).encode("latin-1"),
        "_first.csv": csv(("T3", 1)).encode(),
        ".hidden.json": b"not json",
        "empty.csv": b"",
        "large.csv": csv(
            *((f"Ñ{n % 40}", n) for n in range(1, 81)), ("L" * 700, 1)
        ).encode(),
    }
    (tmp_path / "landing" / "north").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "landing" / "north" / name).write_bytes(content)

    for step_name in ("first", "second"):
        landing_df = read_landing(spark, tmp_path / "landing", part_bytes=256)
        load_sources(house, JOB_RUN.step(step_name), drops=landing_df)
    large_file_df = landing_df.where(F.col("file_path").endswith("large.csv"))
    assert large_file_df.select(F.spark_partition_id()).distinct().count() > 1

    archived_files = dict.fromkeys(files, b"")
    restored_df = restore_payloads(house, "drop", landing_df.schema)
    for path, _, content in collect_tuples(
        restored_df.selectExpr("file_path", "part", "binary(content)")
    ):
        archived_files[path.rpartition("/")[2]] += content
    assert archived_files == files
    assert collect_tuples(drop_ledger(house).read(), "status") == [
        ("accepted",)
    ] * 4 + [("empty",)]

    expected = [(f"Ñ{n % 40}", n) for n in range(41, 81)] + [
        ("L" * 700, 1),
        ("T1", 1),
        ("T3", 1),
    ]
    assert collect_tuples(house.items.read(), "transaction_id", "item_qty") == sorted(
        expected
    )
    assert house.lake.read().count() == 83
    assert collect_tuples(
        house.dead_letters.read().groupBy("stage", "reason").count()
    ) == [
        ("drops", "bad_encoding", 1),
        ("drops", "not_object", 1),
        ("merge", "superseded", 40),
        ("validation", "qty_range", 1),
    ]


def test_file_arriving_between_failure_and_retry_is_deferred_to_next_run(
    house, tmp_path
):
    sender_dir = tmp_path / "landing" / "north"
    sender_dir.mkdir(parents=True)
    (sender_dir / "a.csv").write_text(csv(("T1", 1)))
    with failing_once("transaction_items"), pytest.raises(InterruptedError):
        load_landing(sender_dir.parent, house, JOB_RUN)
    (sender_dir / "b.csv").write_text(csv(("T2", 1)))
    load_landing(sender_dir.parent, house, JOB_RUN)
    assert collect_tuples(house.items.read(), "transaction_id") == [("T1",)]

    with patch("lakeshore.jobs.sources.read_listed", wraps=read_listed) as read_spy:
        load_landing(sender_dir.parent, house, JOB_RUN.step("next"))
    assert collect_tuples(read_spy.call_args.args[0], "path") == [
        (f"file:{sender_dir}/b.csv",)
    ]
    for table in (house.items, house.lake):
        assert collect_tuples(table.read(), "transaction_id") == [("T1",), ("T2",)]
    assert house.payloads.read().count() == 2


def test_ingest_files_includes_empty_and_hidden_files(house, tmp_path):
    sender_dir = tmp_path / "landing" / "north"
    sender_dir.mkdir(parents=True)
    for files in (
        {"_a.csv": csv(("T1", 1)), "empty.csv": ""},
        {},
        {".b.csv": csv(("T2", 1))},
    ):
        for name, content in files.items():
            (sender_dir / name).write_text(content)
        ingest_files(sender_dir.parent, house).awaitTermination()
    for table in (house.items, house.lake):
        assert collect_tuples(table.read(), "transaction_id") == [("T1",), ("T2",)]
    assert collect_tuples(drop_ledger(house).read(), "status") == [
        ("accepted",)
    ] * 2 + [("empty",)]
    assert house.payloads.read().count() == 3


def test_late_duplicate_file_with_earlier_timestamp_is_not_reloaded(spark, house):
    base_row = {"sender": "north", "file_path": "a.csv", "content": csv(("T1", 1))}
    for file_id, day in enumerate(["2025-11-05", "2025-11-01"]):
        row = base_row | {"file_id": file_id, "landed_at": at(day)}
        drops_df = make_df(spark, schemas.FILE_DROPS, [row])
        load_sources(house, JOB_RUN.step(file_id), drops=drops_df)
    assert (house.lake.read().count(), house.payloads.read().count()) == (1, 2)


def test_ingest_pages_loads_valid_records_and_dead_letters_invalid_ones(
    spark, house, tmp_path
):
    body = page(make_transaction(), make_transaction(transaction_id="T2", customer={}))
    response = {
        "response_id": 1,
        "fetched_at": JOB_RUN.time,
        "http_status": 200,
        "body": body,
    }
    data_dir = write_table(tmp_path, "api_responses", [response])
    ingest_pages(
        stream_table(spark, data_dir, "api_responses"), house
    ).awaitTermination()
    assert collect_tuples(house.items.read(), "transaction_id") == [("T1",)]
    [(reason, raw)] = collect_tuples(house.dead_letters.read(), "reason", "raw")
    assert (reason, json.loads(raw)["transaction_id"]) == ("missing_customer", "T2")


def test_load_to_gold_recovers_on_retry_after_failure_at_each_stage(
    spark, house, odd_data
):
    house.items.adopt(table_path(odd_data, "transaction_items"))
    house.customers.adopt(table_path(odd_data, "dim_customers"))
    input_names = ("api_responses", "file_drops", "country_regions")
    inputs = [read_table(spark, odd_data, name) for name in input_names]
    lake_row_counts = set()
    for table_name in ("transaction_items", "fact_sales"):
        with failing_once(table_name), pytest.raises(InterruptedError):
            load_to_gold(*inputs, house, JOB_RUN)
        lake_row_counts.add(house.lake.read().count())

    sales_df = load_to_gold(*inputs, house, JOB_RUN)
    assert_matches_sql(sales_df, sales_sql.LOAD_ALL_SOURCES_TO_GOLD, odd_data)
    assert_matches_sql(
        house.items.read(), sales_sql.TRANSACTIONS_AFTER_ALL_SOURCES, odd_data
    )
    assert lake_row_counts == {house.lake.read().count()} != {0}
    assert house.payloads.read().count() == inputs[0].count() + inputs[1].count()
