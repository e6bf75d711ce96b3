"""Tests for data skew handling and query plans, covering paths only large or skewed data hits."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.operators.baskets import count_product_pairs
from lakeshore.operators.components import connected_components
from lakeshore.operators.keyed import max_row_per_key, lookup_join, upsert
from lakeshore.operators.merge_reports import count_batch_outcomes, winning_items
from lakeshore.operators.ordered import in_order
from lakeshore.operators.retrieval import search_area
from lakeshore.operators.timeline import Timeline
from lakeshore.plans import api, customers, documents, items, sales, search, web
from lakeshore.schemas import CUSTOMERS, ITEM_KEY, STAGED_ITEMS
from lakeshore.sources.exports import read_table
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.merge import reduce_into, upsert_into
from lakeshore.storage.table import Table, partition_by_day
from tests.expectations import verify_query_result
from tests.support import (
    assert_same_rows,
    at,
    executed_plans,
    get_final_plan,
    make_df,
    records,
    collect_tuples,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "30",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key_expr = "nullif(if(id % 3 = 0, 0, id % 5000), 7) AS key"
    return spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "id", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_uses_skew_join_for_hot_key(skewed, configure, how):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    assert "skew=true" in get_final_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
    )


def test_upsert_uses_skew_join_for_hot_key(skewed, configure):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    updates_df = max_row_per_key(skewed.where("id < 3000"), ["key"], ["id"])
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        upsert(skewed, updates_df, ["key"])
    )


def test_count_batch_outcomes_uses_skew_join_for_hot_staged_key(
    spark, skewed, configure
):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    empty_df = make_df(spark, STAGED_ITEMS, [])
    df = skewed.selectExpr(
        "id AS row_id", "id % 2 AS batch_id", "string(key) AS transaction_id"
    )
    with executed_plans(spark) as plans:
        counts = count_batch_outcomes(
            df.unionByName(empty_df, allowMissingColumns=True), empty_df
        )
    assert any("SortMergeJoin(skew=true)" in plan for plan in plans)
    assert collect_tuples(counts, "n_rows", "n_inserted") == [
        (30_000, 2499),
        (30_000, 2500),
    ]


def test_max_row_per_key_partially_aggregates_before_shuffle(skewed):
    assert "partial_max_by" in get_final_plan(max_row_per_key(skewed, ["key"], ["id"]))


def test_running_aggregates_span_partitions_of_hot_key(skewed, configure):
    configure(MANY_PARTITIONS_CONF)
    df = skewed.where("id < 3000").withColumn(
        "value", F.expr("if(id % 700 < 50, value, NULL)")
    )
    ordered = in_order(df, ["key"], ["id"])
    assert ordered.sliced.where("key = 0").select("_slice").distinct().count() >= 4

    result = ordered.greatest_before("before", F.col("value")).least_after(
        "after", F.col("value")
    )
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.max("value")
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.min("value")
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("after"),
    )
    assert collect_tuples(result.rows) == collect_tuples(expected_df)


def test_row_numbers_span_partitions_of_null_hot_key(skewed, configure):
    configure(MANY_PARTITIONS_CONF)
    df = skewed.where("id < 3000").selectExpr("id", "nullif(key, 0) AS key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    numbered_df = in_order(df, ["key"], ["id"]).numbered("place").rows
    assert collect_tuples(numbered_df) == collect_tuples(
        df.withColumn("place", row_number)
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.audit_customer_dimension,
        customers.stream_customer_history,
        items.merge_batch_counts,
        web.web_revenue_by_channel,
    ],
)
def test_ordered_queries_are_correct_with_many_partitions(
    spark, odd_data, configure, query
):
    configure(MANY_PARTITIONS_CONF | NO_BROADCAST_CONF)
    verify_query_result(query, query(spark, odd_data), odd_data)


def test_point_in_time_join_with_overlapping_versions_matches_brute_force(spark):
    rng = random.Random(0)

    def from_micros(micros):
        return at("1970-01-01") + timedelta(microseconds=micros)

    versions = []
    for i in range(150):
        start = rng.randrange(-300, 300)
        end = (
            None
            if i % 70 == 0
            else from_micros(start + rng.choice([-1, 0, 1, 2, 5, 40]))
        )
        interval = {"start_date": from_micros(start), "end_date": end}
        versions.append({"customer_sk": f"K{i}", "customer_id": "hot", **interval})
    timeline = Timeline(
        make_df(spark, CUSTOMERS, versions), "customer_id", ["customer_sk"], 2
    )
    events_df = spark.range(-320, 400).selectExpr(
        "'hot' customer_id", "timestamp_micros(id) time"
    )

    joined_rows = records(timeline.attach(events_df, F.col("time"), "version"))
    assert len(joined_rows) == 720
    for row in joined_rows:
        matches = [
            (version["start_date"], version["customer_sk"])
            for version in versions
            if version["start_date"]
            <= row["time"]
            < (version["end_date"] or from_micros(999))
        ]
        assert (row["version"] and tuple(row["version"].values())) == max(
            matches, default=None
        )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    groups = [range(0, 400), range(400, 402), range(500, 700)]
    chain_edges = [pair for group in groups[:2] for pair in itertools.pairwise(group)]
    edges = (
        chain_edges + [(500, node) for node in groups[2]] + [(900, 900), (901, None)]
    )
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_tuples(members_df, "nodes") == [(list(group),) for group in groups]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_product_pair_counts_are_exact_for_salted_and_unexpanded_baskets(
    spark, min_baskets
):
    rng = random.Random(0)
    skus = [f"S{i:02}" for i in range(40)]
    baskets = [
        sorted(rng.sample(skus, size)) for size in (40, 30, 25, 20, 9, 3, 2, 2, 1)
    ]
    line_items = [
        (f"T{i}", sku) for i, basket in enumerate(baskets) for sku in basket * 2
    ]
    df = spark.createDataFrame(line_items, "transaction_id string, item_sku string")

    sku_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (a, b, count, count * len(baskets) / (sku_counts[a] * sku_counts[b]))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(
        collect_tuples(count_product_pairs(df, min_baskets, block_size=4)), expected
    )


def test_sales_scan_pushes_down_date_filter_and_prunes_columns(
    spark, odd_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(sales.sales_by_region_segment(spark, odd_data))
    assert "GreaterThanOrEqual(sale_date,2025-07-01)" in plan
    assert "sale_id" not in plan


def test_lake_date_filter_prunes_partitions(spark, odd_data, house):
    house.lake.append(read_table(spark, odd_data, "staged_items"), JobRun())
    filtered_df = house.lake.read().where(F.col("event_date") == date(2025, 11, 1))
    assert "PartitionFilters: [isnotnull(year" in get_final_plan(filtered_df)


def test_flatten_transactions_parses_each_body_once_without_python_udfs(
    spark, odd_data
):
    plan = get_final_plan(api.flatten_transactions(spark, odd_data))
    # All parsing is in one operator. Two of its three calls are fallbacks, run only if the first fails.
    assert [
        line.count("parseJson") for line in plan.splitlines() if "parseJson" in line
    ] == [3]
    assert plan.count("as timestamp)") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_chunking_avoids_python_udfs_and_hash_partitioning(spark, odd_data):
    plan = get_final_plan(documents.chunk_with_overlap(spark, odd_data))
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_vector_topk_excludes_text_from_scoring_and_limits_before_shuffle(
    spark, odd_data
):
    plan = get_final_plan(search.vector_topk(spark, odd_data))
    (scoring_node,) = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert "embedding" in scoring_node and "content" not in scoring_node
    assert (
        plan.count("Join") == plan.count("BroadcastHashJoin") == 1
        and "Cartesian" not in plan
    )
    assert "row_number(), 5, Partial" in plan


def test_search_area_scores_questions_per_area(spark, odd_data):
    questions = read_table(spark, odd_data, "support_questions").dropna(subset="area")
    plan = get_final_plan(
        search_area(questions, read_table(spark, odd_data, "doc_embeddings"))
    )
    assert plan.count("MapInArrow") == 1 and "[1] AS cell" in plan


def test_schema_drift_counts_avoid_python_udfs(spark, odd_data):
    with executed_plans(spark) as plans:
        api.payload_schema_drift(spark, odd_data).collect()
    drift_plans = [plan for plan in plans if "json_type" in plan]
    assert len(drift_plans) > 2 and not any(
        "Python" in plan or "InArrow" in plan for plan in drift_plans
    )


@pytest.mark.parametrize(
    "merge", [upsert_into, partial(reduce_into, choose=winning_items)]
)
def test_merge_scans_target_keys_once_with_key_range_pushdown(
    spark, house, configure, merge
):
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "9000"})
    table = Table(house.silver / "merged", STAGED_ITEMS, partition_by_day("event_ts"))

    def make_batch(batch_id, *days):
        defaults = {"batch_id": batch_id, "row_id": 0, "ingested_at": at("2025-12-01")}
        rows = (
            {"transaction_id": f"T{day}", "event_ts": at(f"2025-11-0{day}")}
            for day in days
        )
        return make_df(spark, STAGED_ITEMS, [defaults | row for row in rows])

    table.replace(make_batch(1, *range(1, 9)))
    with executed_plans(spark) as plans:
        merge(table, make_batch(2, 1, 8, 9), ITEM_KEY)
    plan_lines = (line for plan in plans for line in plan.splitlines())
    (scan,) = [line for line in plan_lines if "event_date=2025-11-05" in line]
    assert "LessThanOrEqual(transaction_id,T1)" in scan
    assert "GreaterThanOrEqual(transaction_id,T8)" in scan
    assert collect_tuples(table.read().groupBy("batch_id").count()) == [(1, 6), (2, 3)]
