import random
from itertools import groupby

from pyspark.sql import functions as F

from lakeshore.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import collect_tuples


def test_shards_are_contiguous_balanced_and_without_gaps(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + ["é" * rng.randint(0, 300) for _ in range(900)]
    sharded_df = assign_shards(
        documents(spark, texts, "size", "shard", "slice", "a.b"), 7
    )
    rows = collect_sorted_by_id(sharded_df)
    sizes = [len((text or "").encode()) + 1 for text in texts]
    assert [(row["text"], row["size"]) for row in rows] == list(zip(texts, sizes))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "size",
        "slice",
        "a.b",
        "shard",
        "slot",
    ]

    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row["shard"])
    ]
    assert [shard_rows[0]["shard"] for shard_rows in shards] == list(range(7))
    for shard_rows in shards:
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 7) <= 601

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert collect_tuples(written_df, "doc_id") == [
        (row["doc_id"],) for row in shards[3]
    ]


def test_oversized_row_is_assigned_to_shard_containing_its_midpoint(spark):
    sharded_df = assign_shards(documents(spark, ["a", "b" * 1_000_000, "c", "d"]), 3)
    assert collect_tuples(sharded_df, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 2, 1),
    ]


def test_assigns_shards_to_null_keys_invalid_sizes_and_duplicate_rows(spark):
    rows = [(None, 2), (1, 2), (1, 2), (1, 2), (2, None), (3, -5)]
    sharded_df = assign_shards(
        spark.createDataFrame(rows, "key int, n int"), 2, ["key"], F.col("n")
    )
    assert collect_tuples(sharded_df, "shard", "slot", "key") == [
        (0, 0, None),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 3),
    ]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
