"""Tests for the side outputs and rerun behavior of batch jobs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.jobs import (
    dimension,
    drops,
    facts,
    indexing,
    items,
    lake,
    quality,
    warehouse,
)
from lakeshore.jobs.ingest import ingest_responses
from lakeshore.models.embedding import HashingModel
from lakeshore.operators.drops import parse_drops
from lakeshore.operators.quality import in_range, not_null, unique
from lakeshore.operators.scd2 import TrackingConfig
from lakeshore.plans import drops_sql, items_sql, sales_sql
from lakeshore.sources.exports import read_table, table_path
from lakeshore.sources.files import read_documents, read_landing
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.lakehouse import Lakehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    executed_plans,
    failing_once,
    make_df,
    records,
    collect_tuples,
)

JOB_RUN = JobRun(at("2026-01-01"), "night")


@pytest.fixture
def odd(spark, odd_data):
    return lambda name: read_table(spark, odd_data, name)


@pytest.fixture
def filled(house, odd_data):
    house.items.adopt(table_path(odd_data, "transaction_items"))
    house.customers.adopt(table_path(odd_data, "dim_customers"))
    house.loaded_vectors.adopt(table_path(odd_data, "doc_embeddings"))
    return house


def test_incremental_and_repeated_merges_match_full_merge(filled, odd, odd_data):
    staged_df = odd("staged_items")
    for predicate in ("batch_id < 3", "batch_id >= 3", "batch_id >= 3"):
        items.merge_items(staged_df.where(predicate), filled, JobRun())
    assert_matches_sql(filled.items.read(), items_sql.MERGE_STAGED_ITEMS, odd_data)


def test_every_staged_row_is_merged_or_dead_lettered_intact(house, odd):
    staged_df = odd("staged_items")
    items.merge_items(staged_df, house, JOB_RUN)
    dead_letters_df = house.dead_letters.read("merge")
    rejected_df = dead_letters_df.select(
        F.from_json("raw", schemas.ITEMS).alias("row")
    ).select("row.*")
    assert collect_tuples(house.items.read().union(rejected_df)) == collect_tuples(
        staged_df, *schemas.ITEMS.names
    )
    assert collect_tuples(dead_letters_df.select("reason").distinct()) == [
        ("no_transaction_id",),
        ("superseded",),
    ]


def test_admit_items_validates_and_deduplicates_only_once(spark, filled, odd):
    with executed_plans(spark) as plans:
        quality.admit_items(odd("staged_items"), filled, JOB_RUN, schemas.STAGING_ORDER)
    assert sum("RLIKE" in plan for plan in plans) == 1
    assert sum("partial_max_by" in plan for plan in plans) == 1


def test_admit_items_handles_null_keys_duplicates_and_empty_batches(spark, house):
    def load_batch(batch_id, *rows):
        defaults = {
            "batch_id": batch_id,
            "event_ts": at("2025-11-01"),
            "customer_id": "C1",
        }
        staged_rows = [
            defaults | dict(zip(["row_id", *schemas.ITEM_KEY, "item_qty"], row))
            for row in rows
        ]
        staged_df = make_df(spark, schemas.STAGED_ITEMS, staged_rows)
        quality.admit_items(
            staged_df, house, JOB_RUN.step(batch_id), schemas.STAGING_ORDER
        )

    duplicates = [(1, "T1", None, 1), (2, "T1", None, 2)] * 2
    load_batch(
        1, *duplicates, (3, "T1", None, 0), (4, "T1", "", None), (5, None, "A", 1)
    )
    load_batch(2)
    assert collect_tuples(house.items.read(), "item_sku", "item_qty") == [
        (None, 2),
        ("", None),
    ]
    assert house.lake.read().count() == 5
    assert collect_tuples(
        house.dead_letters.read(), "origin.row_id", "stage", "reason"
    ) == [
        *[("1", "merge", "superseded")] * 2,
        ("3", "validation", "qty_range"),
        ("5", "validation", "missing_id"),
    ]


def test_merge_by_date_rewrites_exactly_the_reported_partitions(house, odd):
    house.items.replace(odd("transaction_items"))
    version_before = house.items.version()
    batch_df = odd("staged_items").where("row_id < 2")
    report = records(items.merge_items_by_date(batch_df, house, JOB_RUN))

    changed_partitions = house.items.changed_between(
        version_before, house.items.version()
    )
    assert changed_partitions == {row["event_date"] for row in report}
    assert changed_partitions and changed_partitions < house.items.partitions()
    for row in report:
        assert house.items.read([row["event_date"]]).count() == row["rows_after"]


def test_repair_writes_removed_rows_to_dead_letters(filled, odd):
    items.repair_items(filled, JOB_RUN)
    dead_letters_df = filled.dead_letters.read("repair")
    removed_df = dead_letters_df.select(
        F.from_json("raw", schemas.ITEMS).alias("row")
    ).select("row.*")
    assert collect_tuples(filled.items.read().union(removed_df)) == collect_tuples(
        odd("transaction_items")
    )


def test_lake_append_writes_only_item_columns_and_rejects_null_timestamps(house, odd):
    staged_df = odd("staged_items")
    lake.append_to_lake(staged_df, house, JOB_RUN)
    for file in list_data_files(house.lake.folder.location):
        assert pq.read_schema(file).names == schemas.ITEMS.names
    assert (
        house.dead_letters.read("lake").count()
        == staged_df.where("event_ts IS NULL").count()
    )


def test_archived_payloads_round_trip(house, odd):
    tables = {"api": "api_responses", "drop": "file_drops", "document": "support_docs"}
    source_dfs = {source: odd(name) for source, name in tables.items()}
    lake.archive_payloads(source_dfs, house, JOB_RUN)
    for source, df in source_dfs.items():
        assert collect_tuples(
            lake.restore_payloads(house, source, df.schema)
        ) == collect_tuples(df)


def test_load_drops_is_order_independent_and_idempotent(house, odd, odd_data):
    files_df = odd("file_drops")
    is_late = F.col("landed_at") > at("2025-10-31")
    for step_name, predicate in [
        ("second", is_late),
        ("first", ~is_late),
        ("first", ~is_late),
    ]:
        drops.load_drops(files_df.where(predicate), house, JOB_RUN.step(step_name))

    loaded_df = (
        drops.dropped_items(house).read().select(*schemas.FLAT_FIELDS.names, "file_id")
    )
    assert_matches_sql(loaded_df, drops_sql.LOAD_NIGHTLY_DROPS, odd_data)
    assert house.payloads.read().count() == files_df.count()
    dead_letters_df = house.dead_letters.read("drops").where(
        "origin.file_path IS NOT NULL"
    )
    assert (
        dead_letters_df.count() + house.lake.read().count()
        == parse_drops(files_df).count()
    )


def test_jobs_sharing_a_job_run_all_append_to_lake(house, odd):
    row_counts = [0]
    for job, table_name in [
        (lake.append_to_lake, "staged_items"),
        (drops.load_drops, "file_drops"),
        (ingest_responses, "api_responses"),
    ]:
        job(odd(table_name), house, JOB_RUN)
        row_counts.append(house.lake.read().count())
    assert row_counts == sorted(set(row_counts))


def test_custom_rules_route_each_row_to_exactly_one_table(spark, house):
    schema = schemas.columns(schemas.optional("n", schemas.LONG))
    df = make_df(spark, schema, [{"n": n} for n in (1, 5, 6, 6, None)])
    rules = [
        not_null("missing", "n"),
        in_range("range", "n", 1, 5),
        unique("twice", ["n"]),
    ]
    silver_table = AppendOnlyTable(house.silver / "numbers", schema)
    quality.route_by_rules(df, rules, silver_table, house.dead_letters, JOB_RUN)
    assert collect_tuples(silver_table.read()) == [(1,), (5,)]
    assert collect_tuples(house.dead_letters.read("validation"), "reason", "raw") == [
        ("missing", '{"n":null}'),
        *[("range,twice", '{"n":6}')] * 2,
    ]


def test_accepted_batches_use_run_time_as_created_at(house, odd):
    table = AppendOnlyTable(house.silver / "sources", quality.FACT_SOURCES_SCHEMA)
    quality.write_complete_batches(odd("staged_items"), "batch_id", table, JOB_RUN)
    assert collect_tuples(table.read().select("created_at").distinct()) == [
        (JOB_RUN.time,)
    ]


@pytest.mark.parametrize("null_is_change", [False, True])
def test_dimension_load_is_idempotent(filled, odd, null_is_change):
    config = TrackingConfig(null_is_change=null_is_change)
    staged_df = odd("stg_customers")
    dimension.load_dimension(staged_df, filled, JOB_RUN, config)
    loaded_rows = collect_tuples(filled.customers.read())
    null_key_count = staged_df.where("customer_id IS NULL").count()
    assert filled.dead_letters.read("dimension").count() == null_key_count

    dimension.load_dimension(staged_df, filled, JobRun(at("2026-01-02")), config)
    assert collect_tuples(filled.customers.read()) == loaded_rows


def test_scd2_versions_only_on_tracked_changes_and_includes_untracked_columns(
    spark, house
):
    config = TrackingConfig(tracked=["segment"])
    for segment, country in [("A", "XA"), ("A", "XB"), ("B", "XC"), ("A", "XA")]:
        change = {"customer_id": "C1", "segment": segment, "country": country}
        staged_df = make_df(spark, schemas.STAGED_CUSTOMERS, [change])
        dimension.load_dimension(staged_df, house, JOB_RUN, config)
    versions_df = house.customers.read()
    assert collect_tuples(versions_df, "is_active", "segment", "country") == [
        (False, "A", "XA"),
        (False, "B", "XC"),
        (True, "A", "XA"),
    ]
    assert versions_df.select("customer_sk").distinct().count() == 3


def test_replay_applies_each_day_only_once(filled, odd):
    changes_df = odd("stg_customers")
    baseline = Lakehouse.scratch(filled.spark)
    baseline.customers.replace(odd("dim_customers"))
    dimension.replay_daily_loads(changes_df, baseline, JOB_RUN)

    early_df = changes_df.where(F.col("event_ts") < at("2025-11-03")).dropna(
        subset="customer_id"
    )
    for step_name, pending_df in [
        ("early", early_df),
        ("all", changes_df),
        ("all", changes_df),
    ]:
        dimension.replay_daily_loads(pending_df, filled, JOB_RUN.step(step_name))
    assert collect_tuples(filled.customers.read()) == collect_tuples(
        baseline.customers.read()
    )
    late_df = filled.dead_letters.read("dimension").where(
        "reason = 'day_already_replayed'"
    )
    assert late_df.count() == early_df.count()


@pytest.mark.parametrize("stopped_at", ["dim_customers", "fact_sales"])
def test_interrupted_nightly_refresh_completes_on_rerun(
    filled, odd, odd_data, stopped_at
):
    def run_refresh():
        regions_df = odd("country_regions")
        return warehouse.refresh_warehouse(
            odd("staged_items"), regions_df, filled, JOB_RUN
        )

    with failing_once(stopped_at), pytest.raises(InterruptedError):
        run_refresh()
    assert_matches_sql(run_refresh(), sales_sql.NIGHTLY_WAREHOUSE_REFRESH, odd_data)
    dead_letters_df = filled.dead_letters.read("merge").select("origin.row_id")
    assert dead_letters_df.count() == dead_letters_df.distinct().count() > 0


def test_fact_refresh_and_range_read_skip_unrelated_partitions(filled, odd):
    filled.sales.replace(odd("fact_sales"))
    september_args = (filled.sales, date(2025, 9, 1), date(2025, 9, 30))
    files = facts.read_sales(*september_args).inputFiles()
    assert files and all("/sale_date=2025-09-" in file for file in files)

    facts.refresh_fact(
        odd("transaction_items"), filled, odd("country_regions"), JOB_RUN
    )
    assert sorted(facts.read_sales(*september_args).inputFiles()) == sorted(files)
    assert not filled.dead_letters.read("fact").isEmpty()


def test_vector_compaction_is_idempotent(filled, odd):
    indexing.compact_vectors(filled, JobRun())
    compacted_rows = collect_tuples(filled.loaded_vectors.read())
    indexing.compact_vectors(filled, JobRun())
    assert_same_rows(collect_tuples(filled.loaded_vectors.read()), compacted_rows)
    null_key_df = odd("doc_embeddings").where(
        "source_uri IS NULL OR chunk_index IS NULL"
    )
    assert filled.dead_letters.read("vectors").count() == null_key_df.count()


def test_indexing_directory_overwrites_export_and_appends_records(house, tmp_path):
    manuals_dir = tmp_path / "manuals"
    manuals_dir.mkdir()
    (manuals_dir / "pump v1.2.txt").write_text("Prime the pump.")
    indexing.index_documents(
        manuals_dir, HashingModel(), house, JobRun(), append_records=False
    )
    assert house.embedding_records.read().isEmpty()
    for _ in range(2):
        indexing.index_documents(manuals_dir, HashingModel(), house, JobRun())

    (path,) = house.embedding_export.paths()
    (line,) = [
        line for file in list_data_files(path) for line in file.read_text().splitlines()
    ]
    record = json.loads(line)
    assert record["id"] == "pump v1.2.txt_chunk_0"
    assert record["output_name"] == "embeddings/pump v1_2_txt_embeddings.jsonl"
    assert record["metadata"]["character_count"] == 15
    stored_metadata = [
        json.loads(row["metadata"]) for row in records(house.embedding_records.read())
    ]
    assert stored_metadata == [record["metadata"]] * 2


def test_partial_reindex_preserves_other_document_exports(spark, house):
    def run_indexing(*manuals):
        documents_df = spark.createDataFrame(manuals, "source_uri string, body string")
        indexing.index_documents(
            documents_df, HashingModel(), house, JobRun(), append_records=False
        )
        return set(house.embedding_export.paths())

    manuals = [(f"{i:02}/notes.txt", "old") for i in range(40)]
    paths_before = run_indexing(*manuals)
    paths_after = run_indexing(("00/notes.txt", "new"), ("01/notes.txt", ""))
    exported_rows = collect_tuples(
        house.embedding_export.read(), "metadata.source_uri", "text"
    )
    assert exported_rows == [("00/notes.txt", "new"), *manuals[2:]]
    assert len(paths_before) <= 16 and len(paths_before - paths_after) <= 2


def test_vector_refresh_embeds_only_changed_documents_and_recovers_from_failure(
    spark, house
):
    class InputCheckingModel(HashingModel):
        def __call__(self, texts, task):
            assert set(texts) <= {"edited", "added"}
            return super().__call__(texts, task)

    def make_uploads_df(day, **bodies):
        defaults = {"uploaded_at": at(f"2026-02-0{day}")}
        rows = (
            defaults
            | {"upload_id": 10 * day + n, "source_uri": name, "body": bodies[name]}
            for n, name in enumerate(bodies)
        )
        return make_df(spark, schemas.UPLOADS, rows)

    initial_df = make_uploads_df(
        1, same="kept", changed="old", emptied="old", gone="old"
    )
    indexing.refresh_vectors(initial_df, HashingModel(), house, JOB_RUN)
    updates_df = make_uploads_df(
        2, same="kept", changed="edited", emptied="", new="added"
    )
    combined_df = initial_df.where("source_uri != 'gone'").union(updates_df)
    with failing_once("doc_embeddings"), pytest.raises(InterruptedError):
        indexing.refresh_vectors(combined_df, InputCheckingModel(), house, JOB_RUN)
    snapshots = []
    for _ in range(2):
        indexing.refresh_vectors(combined_df, InputCheckingModel(), house, JOB_RUN)
        snapshots.append(collect_tuples(house.loaded_vectors.read()))

    expected = [("changed", "edited"), ("new", "added"), ("same", "kept")]
    assert snapshots[0] == snapshots[1]
    assert (
        collect_tuples(house.loaded_vectors.read(), "source_uri", "content") == expected
    )
    assert (
        collect_tuples(house.embedding_export.read(), "metadata.source_uri", "text")
        == expected
    )


def test_indexing_raises_on_null_source_uri(spark, house):
    documents_df = spark.createDataFrame(
        [(None, "text")], "source_uri string, body string"
    )
    with pytest.raises(Exception, match="null in required column id"):
        indexing.index_documents(
            documents_df, HashingModel(), house, JOB_RUN, export=False
        )


def test_reads_whole_files_verbatim(spark, tmp_path):
    text = "\ufeff  uno\r\n\r\ndos e\u0301 \n"
    (tmp_path / "north shop" / "day").mkdir(parents=True)
    (tmp_path / "north shop" / "day" / "guía 100%.csv").write_bytes(text.encode())
    (tmp_path / "north shop" / "latin.csv").write_bytes(b"\xe9")
    (tmp_path / "north shop" / "_empty").touch()

    assert collect_tuples(read_documents(spark, tmp_path), "body", "source_uri") == [
        ("", f"file:{tmp_path}/north shop/_empty"),
        (text, f"file:{tmp_path}/north shop/day/guía 100%.csv"),
        ("\ufffd", f"file:{tmp_path}/north shop/latin.csv"),
    ]
    landing_df = read_landing(spark, tmp_path)
    assert landing_df.columns == [*schemas.FILE_DROPS.names, "part"]
    expected = [("north shop", content) for content in (b"", b"\xe9", text.encode())]
    assert (
        collect_tuples(landing_df.selectExpr("sender", "binary(content)")) == expected
    )
