import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm.arrays import mix64
from lakeshore.llm.census import (
    BLOCK_BYTES,
    FAN_OUT,
    ShardedKeyCounter,
    compute_hop_spans,
)
from lakeshore.llm.workspace import workspace
from tests.support import collect_tuples


def extract_keys(texts):
    return mix64(
        np.array([int(x) for text in texts for x in (text or "").split()])
    ).view(np.int64)


def run_key_count(spark, texts, key_counter):
    """Return each key's count and ID, and the max messages a block sent or received per hop."""
    max_messages_per_hop = []

    def count_block_keys(block):
        keys, counts = np.unique(
            extract_keys(block["text"].to_pylist()), return_counts=True
        )
        return keys, counts, [keys]

    def build_result(totals, key_ids, block_state):
        return pa.table({"key": block_state[0], "total": totals, "number": key_ids})

    with workspace(spark) as materialize:

        def materialize_and_measure(messages_df):
            messages_df = materialize(messages_df)
            block_counts_df = messages_df.where("shard >= 0").groupBy("block").count()
            max_messages_per_hop.append(block_counts_df.agg(F.max("count")).first()[0])
            return messages_df

        df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
        result_df = key_counter.take(
            df,
            count_block_keys,
            build_result,
            "key long, total long, number long",
            materialize_and_measure,
        )
        return collect_tuples(result_df.distinct()), max_messages_per_hop


def test_multi_hop_routing_limits_messages_per_block_and_preserves_counts_and_ids(
    spark,
):
    rng = random.Random(0)
    words = [[0, *(rng.randrange(1_500) for _ in range(40))] for _ in range(90)]
    texts = [" ".join(map(str, text)) for text in words] + [None, "", " " * 2_000]
    single_hop, _ = run_key_count(spark, texts, ShardedKeyCounter(50, 400, min_count=2))
    multi_hop, max_messages_per_hop = run_key_count(
        spark, texts, ShardedKeyCounter(50, 400, fan_out=4, min_count=2)
    )

    totals = Counter(extract_keys(texts).tolist())
    assert [row[:2] for row in single_hop] == sorted(
        (key, n * (n > 1)) for key, n in totals.items()
    )
    key_ids = [key_id for _, total, key_id in single_hop if total]
    assert len(set(key_ids)) == len(key_ids)
    assert multi_hop == single_hop
    assert max_messages_per_hop == [4] * 4


@pytest.mark.parametrize(
    ("destinations", "fan_out", "spans"),
    [
        (1, 2, [1]),
        (8, 8, [1]),
        (9, 8, [3, 1]),
        (50, 4, [16, 4, 1]),
        (10**14 // BLOCK_BYTES, FAN_OUT, [3_987, 1]),
    ],
)
def test_hop_spans_minimize_hops_and_balance_fan_out(destinations, fan_out, spans):
    assert compute_hop_spans(destinations, fan_out) == spans


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        compute_hop_spans(5, 1)
