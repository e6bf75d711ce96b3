"""Exact cosine search using block matrix multiplication. Only hits are materialized as rows.

Queries have ``query_id`` and ``embedding``. Passages have ``embedding`` and any columns to return;
only ids and vectors go through scoring, and the rest is joined to the final hits. If both have a
``cell`` column, a query row is compared only with passages in the same cell. Invalid vectors are
skipped, and distances are rounded to six decimals before they are compared.

A query batch within the size limits is broadcast, and the passages are scanned once without a
shuffle. Larger searches are split into tiles of bounded size, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshore.functions.vectors import DIMENSIONS, is_valid_vector, unit_vectors
from lakeshore.operators.frames import empty, get_shuffle_partitions
from lakeshore.operators.keyed import min_row_per_key, lookup_join, top_k_per_key
from lakeshore.schemas import DOUBLE, columns, optional
from lakeshore.storage.scratch import checkpoint, checkpoint_with_stats

TOP_K = 5

_DISTANCE_SCALE = 10**6
_MAX_SCORES_PER_BATCH = 2**18
_EXCLUDED_COLUMNS = ("embedding", "cell", "scope")

# A pre-filter applied before ranking. It receives query ``scope`` values as a column vector and
# passage ``scope`` values as a row vector, encoded as order-preserving integers with 0 for null.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def other_scope(query: np.ndarray, passage: np.ndarray) -> np.ndarray:
    return query != passage


def scope_not_later(query: np.ndarray, passage: np.ndarray) -> np.ndarray:
    return passage <= query


@dataclass(frozen=True)
class SearchLimits:
    """Row and byte thresholds for broadcasting queries, and the target rows per side of a tile."""

    broadcast_rows: int = 20_000
    broadcast_bytes: int = 64 * 2**20
    tile_rows: int = 8_192


def nearest(
    queries: DataFrame,
    passages: DataFrame,
    k: int = TOP_K,
    *,
    tie_break: Sequence[str] = ("vector_id",),
    allows: PairFilter | None = None,
    one_per: str | None = None,
    dimensions: int = DIMENSIONS,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the ``k`` nearest passages for each query.

    The result has ``query_id``, ``rank``, the passage columns and ``distance``. ``tie_break`` must
    uniquely identify a passage. With ``one_per``, hits are deduplicated on that column before
    ranking, keeping the nearest passage for each value.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    scorer = _BlockScorer(dimensions, tie_break, allows, k=k, one_per=one_per)
    id_cols = list(dict.fromkeys([*tie_break, *([one_per] if one_per else [])]))
    payload_cols = [name for name in _carried(passages.columns) if name not in id_cols]
    hits, n_queries = _score_pairs(
        queries, passages.drop(*payload_cols), scorer, limits
    )
    order_by = ["distance", *tie_break]
    if one_per:
        hits = min_row_per_key(hits, ["query_id", one_per], order_by)
    hits = top_k_per_key(hits, ["query_id"], order_by, k)
    if payload_cols:
        can_broadcast = n_queries * k <= limits.broadcast_rows * TOP_K
        hits = F.broadcast(hits) if can_broadcast else hits
        hits = lookup_join(
            passages.select(*tie_break, *payload_cols), hits, tie_break, "inner"
        )
    return hits.select("query_id", "rank", *_carried(passages.columns), "distance")


def range_search(
    queries: DataFrame,
    passages: DataFrame,
    max_distance: float,
    *,
    dimensions: int = DIMENSIONS,
    limits: SearchLimits = SearchLimits(tile_rows=2_048),
) -> DataFrame:
    """Return all pairs of a query and a passage (``vector_id``) at most ``max_distance`` apart.

    The default tile size is smaller here because every pair in a tile may be a hit.
    """
    scorer = _BlockScorer(dimensions, ["vector_id"], max_distance=max_distance)
    return _score_pairs(queries, passages, scorer, limits)[0]


@dataclass(frozen=True)
class _VectorBlock:
    """Rows with valid embeddings, and a matrix of those embeddings normalized to unit length."""

    rows: pa.Table
    matrix: np.ndarray


@dataclass(frozen=True)
class _BlockScorer:
    """Scores a block of queries against a block of passages within a single task."""

    dimensions: int
    tie_break: Sequence[str]
    allows: PairFilter | None = None
    k: int | None = None
    one_per: str | None = None
    max_distance: float | None = None

    def by_cell(self, table: pa.Table) -> dict[object, _VectorBlock]:
        valid_idx, matrix = unit_vectors(table["embedding"], self.dimensions)
        table = table.drop_columns("embedding").take(valid_idx)
        cells = table["cell"].to_numpy()
        order = np.argsort(cells, kind="stable")
        cell_ids, starts = np.unique(cells[order], return_index=True)
        cell_groups = zip(cell_ids, np.split(order, starts[1:]))
        return {
            cell: _VectorBlock(table.take(idx), matrix[idx])
            for cell, idx in cell_groups
        }

    def hits(
        self, queries: dict[object, _VectorBlock], passages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        sorted_passages = passages.sort_by(
            [(name, "ascending") for name in self.tie_break]
        )
        for cell, block in self.by_cell(sorted_passages).items():
            if cell not in queries:
                continue
            projected = block.rows.select(_carried(block.rows.column_names))
            for query_idx, passage_idx, scaled_distances in self._select(
                queries[cell], block
            ):
                query_ids = queries[cell].rows["query_id"].take(query_idx)
                matches = projected.take(passage_idx).add_column(
                    0, "query_id", query_ids
                )
                yield from matches.append_column(
                    "distance", [scaled_distances / _DISTANCE_SCALE]
                ).to_batches()

    def _select(
        self, queries: _VectorBlock, passages: _VectorBlock
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices and scaled distances of hits, batching queries to bound memory use."""
        if self.allows:
            query_scopes, passage_scopes = _encode_as_ranks(
                queries.rows["scope"], passages.rows["scope"]
            )
        groups = (
            _encode_as_ranks(passages.rows[self.one_per])[0] if self.one_per else None
        )
        scaled_passages = passages.matrix.T * -_DISTANCE_SCALE
        batch_size = max(_MAX_SCORES_PER_BATCH // len(passages.matrix), 1)
        for start in range(0, len(queries.matrix), batch_size):
            batch = slice(start, start + batch_size)
            scaled_distances = queries.matrix[batch] @ scaled_passages
            # Add slightly more than 0.5 so exact halves round up despite floating-point error.
            scaled_distances += _DISTANCE_SCALE + 0.50000001
            np.floor(scaled_distances, out=scaled_distances)
            if self.allows:
                scaled_distances[
                    ~self.allows(query_scopes[batch, None], passage_scopes)
                ] = np.inf
            if self.k:
                query_idx, passage_idx = _smallest_k_per_row(
                    scaled_distances, self.k, groups
                )
            else:
                query_idx, passage_idx = np.nonzero(
                    scaled_distances / _DISTANCE_SCALE <= self.max_distance
                )
            yield query_idx + start, passage_idx, scaled_distances[
                query_idx, passage_idx
            ]


def _smallest_k_per_row(
    distances: np.ndarray, k: int, groups: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` smallest finite distances in each row.

    Distances must be integer-valued. Ties are broken by the lower column index.
    """
    n_cols = distances.shape[1]
    sort_keys = distances * n_cols
    sort_keys += np.arange(n_cols, dtype=np.float64)
    if groups is not None:
        order = np.argsort(groups)
        _, starts = np.unique(groups[order], return_index=True)
        sort_keys = np.minimum.reduceat(sort_keys[:, order], starts, axis=1)
    if sort_keys.shape[1] > k:
        sort_keys.partition(k - 1, axis=1)
    row_idx, key_idx = np.nonzero(np.isfinite(sort_keys[:, :k]))
    return row_idx, sort_keys[row_idx, key_idx].astype(np.int64) % n_cols


def _encode_as_ranks(*arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode values as dense ranks that are comparable across all arrays, with 0 for null."""
    combined = pa.concat_arrays([array.combine_chunks() for array in arrays])
    ranks = pc.if_else(
        combined.is_valid(), pc.rank(combined, tiebreaker="dense"), 0
    ).to_numpy()
    return np.split(ranks, np.cumsum([len(array) for array in arrays])[:-1])


def _carried(column_names: Sequence[str]) -> list[str]:
    return [name for name in column_names if name not in _EXCLUDED_COLUMNS]


def _score_pairs(
    queries: DataFrame, passages: DataFrame, scorer: _BlockScorer, limits: SearchLimits
) -> tuple[DataFrame, int]:
    """Return the hits from all tasks and the query row count, evaluating ``queries`` only once."""
    if "cell" not in queries.columns or "cell" not in passages.columns:
        queries, passages = (
            df.withColumn("cell", F.lit(0)) for df in (queries, passages)
        )
    queries = queries.where(is_valid_vector("embedding", scorer.dimensions)).select(
        "query_id", "embedding", "cell", *(["scope"] if scorer.allows else [])
    )
    schema = columns(
        queries.schema["query_id"],
        *(passages.schema[name] for name in _carried(passages.columns)),
        optional("distance", DOUBLE),
    ).toNullable()

    queries = checkpoint(queries)
    metadata_bytes = F.octet_length(F.concat_ws("", *queries.drop("embedding").columns))
    n_rows, n_bytes = queries.agg(
        F.count("*"), F.sum(metadata_bytes + 8 * scorer.dimensions)
    ).first()
    if n_rows == 0:
        return empty(queries.sparkSession, schema), n_rows
    if n_rows > limits.broadcast_rows or n_bytes > limits.broadcast_bytes:
        return _score_tiles(queries, passages, scorer, schema, limits.tile_rows), n_rows
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_blocks = scorer.by_cell(broadcast_queries.value)
        for batch in batches:
            yield from scorer.hits(query_blocks, pa.Table.from_batches([batch]))

    return passages.mapInArrow(score_partition, schema), n_rows


def _score_tiles(
    queries: DataFrame,
    passages: DataFrame,
    scorer: _BlockScorer,
    schema: StructType,
    tile_rows: int,
) -> DataFrame:
    """Score each cell as a tile grid sized by its row counts, spreading skewed cells over tasks."""
    cell_rows = queries.selectExpr("cell", "true AS asks").union(
        passages.selectExpr("cell", "false")
    )
    grid_sizes = cell_rows.groupBy("cell").agg(
        F.ceil(F.expr("count_if(asks)") / tile_rows).alias("_rows"),
        F.ceil(F.expr("count_if(NOT asks)") / tile_rows).alias("_columns"),
    )
    grid_sizes = checkpoint_with_stats(grid_sizes.where("_rows > 0 AND _columns > 0"))
    tile_keys = ["cell", "_row", "_column"]

    def group_by_tile(
        df: DataFrame, keys: Sequence[str], hash_axis: str, replica_axis: str
    ) -> GroupedData:
        # Aliasing assigns new expression IDs, avoiding ambiguous columns in a self-join.
        replicated = lookup_join(df, grid_sizes, ["cell"], "inner").select(
            *(F.col(name).alias(name) for name in df.columns),
            F.pmod(F.xxhash64(*keys), f"{hash_axis}s").alias(hash_axis),
            F.expr(f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}"),
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    arrow_schema = to_arrow_schema(schema)

    def score_tile(query_rows: pa.Table, passage_rows: pa.Table) -> pa.Table:
        hits = scorer.hits(
            scorer.by_cell(query_rows), passage_rows.drop_columns(tile_keys[1:])
        )
        return pa.Table.from_batches(
            (batch.cast(arrow_schema) for batch in hits), arrow_schema
        )

    query_tiles = group_by_tile(queries, ["query_id"], "_row", "_column")
    passage_tiles = group_by_tile(passages, scorer.tie_break, "_column", "_row")
    return query_tiles.cogroup(passage_tiles).applyInArrow(score_tile, schema)
