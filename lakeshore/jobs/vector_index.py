"""A persisted two-level inverted file (IVF) index for approximate nearest neighbour search.

Vectors are partitioned by cell (Jégou, Douze and Schmid, 2011). Within a cell, one in
``group_rows`` vectors is sampled as a pivot and each vector is assigned to its nearest pivot, so
the number of groups scales with cell size (Chierichetti et al., "Finding near neighbors through
cluster pruning", 2007). A query probes its nearest cells, then the nearest groups within them, and
scores only those groups' vectors. The number of cells and groups to probe depends on how well the
data clusters, so both are calibrated at build time.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.vectors import DIMENSIONS, is_valid_vector, to_lists, to_matrix
from lakeshore.models.cells import VoronoiCells, train_cells
from lakeshore.operators.keyed import lookup_join, top_k_per_key
from lakeshore.operators.similarity import TOP_K, PairFilter, nearest, other_scope
from lakeshore.operators.vector_upkeep import filter_by_loads, get_latest_loads
from lakeshore.schemas import TIMESTAMP, INT, LONG, STRING, VECTOR, columns, required
from lakeshore.session import run_concurrently
from lakeshore.storage.location import Location
from lakeshore.storage.merge import replace_groups
from lakeshore.storage.scratch import checkpoint, checkpoint_with_stats, staged
from lakeshore.storage.table import Partitioning, Table, Version

_CENTROIDS_SCHEMA = columns(
    required("cell", INT), required("centre", VECTOR), required("mean", VECTOR)
)
_PIVOTS_SCHEMA = columns(
    required("pivot", LONG), required("cell", INT), required("embedding", VECTOR)
)
_VERSIONS_SCHEMA = columns(
    required("source_uri", STRING), required("loaded_at", TIMESTAMP)
)
_CELL_PARTITIONING = Partitioning("cell", parse=int)

# Target fraction of true nearest neighbours retained at each pruning level.
TARGET_RECALL = 0.98
ROWS_PER_GROUP = 64

_MIN_PROBES = 4


class VectorIndex:
    """A snapshot of the index at a location, pinned to the version current at construction."""

    def __init__(self, location: Location):
        self._location = location
        self._version: Version = _vector_table(location, StructType()).version()
        if not self._version.number:
            raise FileNotFoundError(f"no vector index has been built at {location}")
        metadata = self._version.marks
        self._vectors = _vector_table(location, StructType.fromJson(metadata["schema"]))
        self.n_probes = metadata["n_probes"]
        self.n_groups = metadata["n_groups"]

        centroids, pivots = _model_tables(location)
        self._pivots = pivots.read(version=pivots.version(metadata["pivots"]))
        rows = centroids.read(
            version=centroids.version(metadata["centroids"])
        ).toArrow()
        rows = rows.sort_by("cell")
        self.cells = VoronoiCells(
            *(
                to_matrix(rows[name], metadata["dimensions"])
                for name in ("centre", "mean")
            )
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: Location,
        n_cells: int | None = None,
        recall: float | None = TARGET_RECALL,
        dimensions: int = DIMENSIONS,
        group_rows: int = ROWS_PER_GROUP,
        n_calibration_queries: int = 256,
    ) -> VectorIndex:
        """Index all valid vectors, keeping their ``vector_id`` and any other columns.

        Cell and group probe counts are calibrated to reach the target ``recall`` on a sample of
        ``n_calibration_queries`` vectors. Pass ``recall=None`` to skip calibration.
        """
        centroids, pivots = _model_tables(location)
        with staged(
            vectors.where(is_valid_vector("embedding", dimensions))
        ) as valid_vectors:
            cells = train_cells(valid_vectors, n_cells, dimensions)
            centres = _centroids_to_df(location, cells)
            # Use each cell's centre as a pivot too, so every cell has at least one.
            centre_pivots = centres.selectExpr(
                "bigint(cell) AS pivot", "cell", "centre AS embedding"
            )
            sampled = valid_vectors.where(
                F.pmod(F.xxhash64("vector_id"), F.lit(group_rows)) == 0
            )
            sampled = sampled.select(
                F.xxhash64("vector_id"), cells.nearest(1)[0], "embedding"
            )
            run_concurrently(
                location.spark,
                lambda: centroids.replace(centres.hint("rebalance")),
                lambda: pivots.replace(
                    _deduplicate_pivots(centre_pivots.union(sampled))
                ),
            )
            with staged(
                _assign_cells_and_pivots(valid_vectors, cells, pivots.read())
            ) as assigned:
                search_params = {"n_probes": _MIN_PROBES, "n_groups": _MIN_PROBES}
                if recall and len(cells.centres):
                    search_params = _calibrate_probes(
                        assigned,
                        centre_pivots,
                        pivots.read(),
                        recall,
                        n_calibration_queries,
                    )
                # This commit records the centroid and pivot versions, so all tables switch atomically.
                _vector_table(location, assigned.schema).replace(
                    assigned,
                    schema=assigned.schema.jsonValue(),
                    centroids=centroids.version().number,
                    pivots=pivots.version().number,
                    dimensions=dimensions,
                    **search_params,
                )
        return cls(location)

    def read(self) -> DataFrame:
        """Return the indexed rows with their ``cell`` and ``pivot``."""
        return self._vectors.read(version=self._version)

    def assignments(self) -> DataFrame:
        """Return each indexed vector's cell and its distance from that cell's centroid."""
        distance = self.cells.distance_to_mean().alias("distance")
        return self.read().select("vector_id", "cell", distance)

    def update(self, inserts: DataFrame, deletes: DataFrame) -> VectorIndex:
        """Atomically insert valid vectors not yet indexed and remove ``deletes`` by ``vector_id``.

        New vectors are assigned to existing cells and groups, and only cells with deletions are
        rewritten. An index built from no vectors has no cells, so it is rebuilt from ``inserts``.
        """
        existing = self.read()
        dimensions = self.cells.dimensions
        inserts = inserts.select(existing.drop("cell", "pivot").columns)
        if not len(self.cells.centres):
            return self.build(inserts, self._location, dimensions=dimensions)
        valid_vectors = inserts.where(is_valid_vector("embedding", dimensions))
        new_vectors = valid_vectors.join(existing, "vector_id", "left_anti")
        with staged(
            _assign_cells_and_pivots(new_vectors, self.cells, self._pivots)
        ) as assigned:
            changed_ids = checkpoint_with_stats(
                deletes.select("vector_id").union(assigned.select("vector_id"))
            )
            replace_groups(self._vectors, assigned, changed_ids, self._version)
        return VectorIndex(self._location)

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        n_probes: int | None = None,
        n_groups: int | None = None,
        allows: PairFilter | None = None,
    ) -> DataFrame:
        """Approximate :func:`nearest` by scoring only ``n_groups`` groups from ``n_probes`` cells.

        Queries with fewer than ``k`` hits are retried with more cells and groups, up to a full scan.
        """
        (n_cells, dimensions), n_pivots = self.cells.centres.shape, self._pivots.count()
        n_probes = n_probes or self.n_probes
        n_groups = n_groups or self.n_groups
        query_cols = ["query_id", "embedding", *(["scope"] if allows else [])]
        queries = queries.where(is_valid_vector("embedding", dimensions)).select(
            query_cols
        )
        if not n_cells:
            return nearest(queries, self.read().drop("pivot"), k, dimensions=dimensions)
        results = []
        while True:
            routed = checkpoint(
                queries.withColumn("cell", self.cells.nearest(n_probes))
            )
            probes = routed.withColumn("cell", F.explode("cell"))
            groups = _find_nearest_pivots(probes, self._pivots, n_groups, dimensions)
            passages = self._vectors.read(
                self._vectors.partitions_of(probes), self._version
            )
            join_inputs = (routed.join(groups.drop("rank"), "query_id"), passages)
            by_group = (
                df.drop("cell").withColumnRenamed("pivot", "cell") for df in join_inputs
            )
            hits = checkpoint(
                nearest(*by_group, k, allows=allows, dimensions=dimensions)
            )
            completed_ids = hits.where(F.col("rank") == k).select("query_id")
            is_full_scan = n_probes >= n_cells and n_groups >= n_pivots
            if is_full_scan or completed_ids.count() == routed.count():
                return reduce(DataFrame.unionByName, results, hits)
            results.append(hits.join(completed_ids, "query_id", "left_semi"))
            queries = routed.drop("cell").join(completed_ids, "query_id", "left_anti")
            n_probes, n_groups = 4 * n_probes, 8 * n_groups


def build_versioned_index(vectors: DataFrame, location: Location) -> VectorIndex:
    """Build an index from each document's latest load, plus all vectors with no source document."""
    version_table = _version_table(location)
    version_table.replace(get_latest_loads(vectors))
    return VectorIndex.build(
        _with_scope(filter_by_loads(vectors, version_table.read())), location
    )


def update_versioned_index(vectors: DataFrame, location: Location) -> VectorIndex:
    """Add newly loaded vectors to a versioned index and remove vectors from superseded loads.

    The latest loads are tracked in a separate table, because a load with no valid vectors leaves
    no rows in the index to supersede an older load. This makes updates idempotent and safe to
    apply out of order.
    """
    index = VectorIndex(location)
    version_table = _version_table(location)
    version_table.replace(
        get_latest_loads(
            version_table.read().union(vectors.select(_VERSIONS_SCHEMA.names))
        )
    )
    existing = (
        index.read()
        .select("vector_id", *_VERSIONS_SCHEMA.names)
        .where("source_uri IS NOT NULL")
    )
    outdated = lookup_join(
        existing, version_table.read(), _VERSIONS_SCHEMA.names, "left_anti"
    )
    return index.update(
        _with_scope(filter_by_loads(vectors, version_table.read())), outdated
    )


def find_related_passages(
    vectors: DataFrame,
    location: Location,
    k: int = TOP_K,
    group_rows: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Find each passage's approximate ``k`` nearest neighbours in other documents.

    Duplicate embeddings are indexed only if they could appear in a top-k result. Ties are broken
    by lowest ID and a passage excludes only its own document, so it is enough to keep at most
    ``k`` duplicates per document and then the first ``2k`` overall.
    """
    passages = vectors.where(
        F.col("source_uri").isNotNull() & is_valid_vector("embedding")
    ).selectExpr("vector_id", "embedding", "source_uri AS scope")
    dedup_key = [F.xxhash64("embedding"), "embedding"]
    per_document = top_k_per_key(passages, [*dedup_key, "scope"], ["vector_id"], k)
    candidates = top_k_per_key(per_document, dedup_key, ["vector_id"], 2 * k).drop(
        "rank"
    )
    index = VectorIndex.build(candidates, location, group_rows=group_rows)
    hits = index.search(
        passages.withColumnRenamed("vector_id", "query_id"), k, allows=other_scope
    )
    return hits.selectExpr(
        "query_id AS vector_id", "rank", "vector_id AS neighbor_id", "distance"
    )


def _vector_table(location: Location, schema: StructType) -> Table:
    return Table(location / "vectors", schema, _CELL_PARTITIONING, cluster_by=["pivot"])


def _model_tables(location: Location) -> tuple[Table, Table]:
    return Table(location / "centroids", _CENTROIDS_SCHEMA), Table(
        location / "pivots", _PIVOTS_SCHEMA
    )


def _version_table(location: Location) -> Table:
    return Table(location / "editions", _VERSIONS_SCHEMA)


def _with_scope(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("scope", F.col("source_uri"))


def _centroids_to_df(location: Location, cells: VoronoiCells) -> DataFrame:
    cell_ids = np.arange(len(cells.centres), dtype=np.int32)
    values = [cell_ids, to_lists(cells.centres), to_lists(cells.means)]
    return location.spark.createDataFrame(pa.table(values, _CENTROIDS_SCHEMA.names))


def _deduplicate_pivots(pivots: DataFrame) -> DataFrame:
    """Keep one pivot per cell and embedding, as duplicates create empty groups that waste probes."""
    return pivots.groupBy("cell", "embedding").agg(F.min("pivot").alias("pivot"))


def _find_nearest_pivots(
    probes: DataFrame, pivots: DataFrame, k: int, dimensions: int
) -> DataFrame:
    return nearest(probes, pivots, k, tie_break=["pivot"], dimensions=dimensions).drop(
        "distance"
    )


def _assign_cells_and_pivots(
    vectors: DataFrame, cells: VoronoiCells, pivots: DataFrame
) -> DataFrame:
    """Assign each valid vector to a ``cell`` and to the nearest ``pivot`` within that cell."""
    assigned = checkpoint_with_stats(vectors.withColumn("cell", cells.nearest(1)[0]))
    probes = assigned.withColumnRenamed("vector_id", "query_id")
    nearest_pivots = _find_nearest_pivots(probes, pivots, 1, cells.dimensions)
    return assigned.join(
        nearest_pivots.selectExpr("query_id AS vector_id", "pivot"), "vector_id"
    )


def _calibrate_probes(
    assigned: DataFrame,
    centre_pivots: DataFrame,
    pivots: DataFrame,
    recall: float,
    n_queries: int,
) -> dict[str, int]:
    """Estimate the probe counts needed for ``recall``, using exact search on sampled vectors.

    Neighbours in the query's own ``scope``, if it has one, are excluded as trivial matches.
    """
    scope_expr = "scope" if "scope" in assigned.columns else "vector_id AS scope"
    queries = assigned.selectExpr("vector_id AS query_id", "embedding", scope_expr)
    queries = checkpoint(
        queries.orderBy(F.xxhash64("query_id", F.lit("trial"))).limit(n_queries)
    )
    dimensions = len(queries.first().embedding)
    candidates = assigned.selectExpr(
        "vector_id", "embedding", scope_expr, "cell AS home", "pivot"
    )
    ground_truth = checkpoint_with_stats(
        nearest(queries, candidates, allows=other_scope, dimensions=dimensions)
    )

    def estimate_probe_count(ranked: DataFrame, column: str) -> int:
        matched = ranked.join(
            ground_truth.select("query_id", column), ["query_id", column]
        )
        return max(
            matched.agg(F.percentile_approx("rank", recall)).first()[0] or 0,
            _MIN_PROBES,
        )

    cells = checkpoint_with_stats(
        _find_nearest_pivots(queries, centre_pivots, centre_pivots.count(), dimensions)
    )
    n_probes = estimate_probe_count(cells.withColumnRenamed("pivot", "home"), "home")
    probed = cells.where(F.col("rank") <= n_probes).selectExpr(
        "query_id", "int(pivot) AS cell"
    )
    groups = _find_nearest_pivots(
        queries.join(probed, "query_id"), pivots, pivots.count(), dimensions
    )
    return {"n_probes": n_probes, "n_groups": estimate_probe_count(groups, "pivot")}
