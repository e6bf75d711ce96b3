"""Exact top-k maximum inner product search, using one ball tree per shard.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size. Each
task searches one tile, a (shard, block) pair. Shards are processed in rounds that grow eightfold.
Each round uses every query's current k-th best score as a threshold, so nearly all shards are
pruned with a tight bound and return only the hits that improve on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from lakeshore.llm.arrays import lengths_to_parent_indices, concat_ranges
from lakeshore.llm.ball_tree import TopKSearch
from lakeshore.llm.workspace import repartition_and_group, workspace
from lakeshore.operators.frames import empty
from lakeshore.storage.scratch import checkpoint_with_stats

_INT64_MAX = np.iinfo(np.int64).max
_TILE_KEYS = ("shard", "block")


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    skip_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 32_768,
    leaf_size: int = 256,
) -> DataFrame:
    """Return ``query_id, rank, <id>, score`` for each query's top ``k`` vectors by inner product.

    Both inputs have an integer id and a vector; other columns are ignored. Scores are exact
    integers if both have integer elements, and doubles otherwise. Ties are broken by smaller id.
    ``skip_own_id`` excludes the vector with the same id as the query. Each shard or block holds up
    to about ``tile_rows`` rows.

    A row is dropped if its id or vector is null, an element is null or non-finite, or its squared
    norm overflows the score type. Shorter vectors are zero-padded, so an empty vector scores 0.
    Rows are deduplicated by id, keeping the lexicographically largest vector. A query with fewer
    than ``k`` candidates returns all of them. Empty input returns an empty result.
    """
    if min(k, tile_rows, leaf_size) < 1:
        raise ValueError("k, tile_rows and leaf_size must be positive")
    spark = vectors.sparkSession
    element_types = [
        x.schema[vector_column].dataType.elementType for x in (vectors, queries)
    ]
    score_type = (
        "bigint"
        if all(isinstance(x, IntegralType) for x in element_types)
        else "double"
    )
    hits_schema = f"query_id bigint, id bigint, score {score_type}"

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, skip_own_id, leaf_size)

    with workspace(spark) as materialize:
        valid_vectors = materialize(
            _select_valid_vectors(vectors, id_column, vector_column, score_type)
        )
        valid_queries = materialize(
            _select_valid_vectors(queries, id_column, vector_column, score_type)
        )
        num_shards = max(
            valid_vectors.count() // tile_rows + 1,
            spark.sparkContext.defaultParallelism,
        )
        num_blocks = valid_queries.count() // tile_rows + 1
        valid_vectors = valid_vectors.withColumn(
            "shard", F.pmod(F.hash("id"), F.lit(num_shards))
        )
        valid_queries = valid_queries.withColumn(
            "block", F.pmod(F.hash("id"), F.lit(num_blocks))
        )

        hits, first_shard = (
            empty(spark, StructType.fromDDL(f"{hits_schema}, rank int")),
            0,
        )
        while first_shard < num_shards:
            last_shard = min(8 * first_shard, num_shards - 1)
            thresholds = (
                hits.where(F.col("rank") == k)
                .drop("rank")
                .toDF("id", "mark_id", "mark")
            )
            round_vectors = valid_vectors.where(
                F.col("shard").between(first_shard, last_shard)
            )
            round_vectors = _replicate_rows(round_vectors, "block", 0, num_blocks - 1)
            round_queries = _replicate_rows(
                valid_queries.join(thresholds, "id", "left"),
                "shard",
                first_shard,
                last_shard,
            )
            tiles = repartition_and_group(round_vectors, *_TILE_KEYS).cogroup(
                repartition_and_group(round_queries, *_TILE_KEYS)
            )
            new_hits = tiles.applyInArrow(search_tile, hits_schema)
            hits, first_shard = (
                materialize(_select_top_k(hits.drop("rank").union(new_hits), k)),
                last_shard + 1,
            )
        return checkpoint_with_stats(
            hits.select("query_id", "rank", F.col("id").alias(id_column), "score")
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("bigint"),
        F.col(vector_column).cast(f"array<{element_type}>"),
    )
    # The norm check also rejects nulls and NaNs: a null makes the sum null, and NaN exceeds any limit.
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))"
    )
    is_valid = F.col("id").isNotNull() & (
        squared_norm < (9.2e18 if element_type == "bigint" else 1e300)
    )
    return (
        df.toDF("id", "vector")
        .where(is_valid)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _replicate_rows(
    df: DataFrame, column_name: str, first: int, last: int
) -> DataFrame:
    return df.withColumn(column_name, F.explode(F.sequence(F.lit(first), F.lit(last))))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool, leaf_size: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table({})
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    min_score = -_INT64_MAX if pa.types.is_integer(block["mark"].type) else -np.inf
    query_ids = block["id"].to_numpy()
    thresholds = block["mark"].fill_null(min_score).to_numpy()[:, None]
    threshold_ids = block["mark_id"].fill_null(_INT64_MAX).to_numpy()[:, None]

    excluded_ids = query_ids if skip_own_id else None
    queries = _to_padded_matrix(block["vector"], dim)
    search = TopKSearch(
        queries, thresholds.repeat(k, 1), threshold_ids.repeat(k, 1), excluded_ids
    )
    search.run(
        _to_padded_matrix(shard["vector"], dim), shard["id"].to_numpy(), leaf_size
    )
    is_new_hit = (search.scores != thresholds) | (search.ids != threshold_ids)
    return pa.table(
        [
            query_ids[is_new_hit.nonzero()[0]],
            search.ids[is_new_hit],
            search.scores[is_new_hit],
        ],
        ["query_id", "id", "score"],
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix
