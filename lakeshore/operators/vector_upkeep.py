"""Vector table maintenance: compaction, audits and index refresh planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import DIMENSIONS, is_valid_vector
from lakeshore.operators.keyed import lookup_join

HAS_CHUNK_POSITION = "source_uri IS NOT NULL AND chunk_index IS NOT NULL"

_MAX_ID_ATTEMPTS = 16


def get_latest_loads(vectors: DataFrame) -> DataFrame:
    """Return the latest ``loaded_at`` for each ``source_uri``."""
    by_document = vectors.where("source_uri IS NOT NULL").groupBy("source_uri")
    return by_document.agg(F.max("loaded_at").alias("loaded_at"))


def filter_by_loads(vectors: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep rows that belong to the given loads or have a null ``source_uri``."""
    flagged = lookup_join(
        vectors, loads.withColumn("_listed", F.lit(True)), loads.columns
    )
    return flagged.where("_listed OR source_uri IS NULL").drop("_listed")


def assign_vector_ids(passages: DataFrame, vectors: DataFrame) -> DataFrame:
    """Assign each stored passage a unique ``vector_id`` that is deterministic across reruns."""
    for salt in range(_MAX_ID_ATTEMPTS):
        vector_id = F.xxhash64("source_uri", "upload_id", "chunk_index", F.lit(salt))
        with_ids = passages.withColumn("vector_id", F.shiftrightunsigned(vector_id, 1))
        all_ids = with_ids.select("vector_id").union(
            vectors.select("vector_id").distinct()
        )
        if all_ids.groupBy("vector_id").count().where("count > 1").isEmpty():
            return with_ids
    raise ValueError("the passages cannot be told apart; is an upload repeated?")


def get_latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per chunk from each document's latest load.

    Deduplication does not read the text or embedding columns.
    """
    chunks = vectors.where(HAS_CHUNK_POSITION)
    latest_ids = (
        lookup_join(
            chunks, get_latest_loads(chunks), ["source_uri", "loaded_at"], "left_semi"
        )
        .groupBy("source_uri", "chunk_index")
        .agg(F.max("vector_id").alias("vector_id"))
    )
    return chunks.join(latest_ids, "vector_id", "left_semi")


def audit_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Count loads, invalid vectors, duplicate and missing chunks, and id collisions per document."""
    chunks = vectors.select(
        "source_uri",
        "chunk_id",
        "chunk_index",
        "loaded_at",
        is_valid_vector("embedding", dimensions).alias("usable"),
    )
    # A chunk id occurs in another document exactly when its min or max source_uri is not the row's.
    source_bounds = vectors.groupBy("chunk_id").agg(
        F.min("source_uri").alias("first_owner"),
        F.max("source_uri").alias("last_owner"),
    )
    has_collision = """first_owner IS NOT NULL
        AND (first_owner IS DISTINCT FROM source_uri OR last_owner IS DISTINCT FROM source_uri)"""
    valid_index = "if(chunk_index >= 0, chunk_index, NULL)"
    by_document = lookup_join(chunks, source_bounds, ["chunk_id"]).groupBy("source_uri")
    return by_document.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_loads"),
        F.expr("count_if(NOT usable) AS n_unusable"),
        F.expr("count(chunk_index) - count(DISTINCT chunk_index) AS n_repeated"),
        F.expr(
            f"coalesce(max({valid_index}) - count(DISTINCT {valid_index}) + 1, 0) AS n_missing"
        ),
        F.expr(f"count_if({has_collision}) AS n_colliding"),
    )


def build_refresh_plan(uploads: DataFrame, vectors: DataFrame) -> DataFrame:
    """Choose an action for each document: ``index``, ``reindex``, ``delete`` or ``none``.

    Document bodies are compared by SHA-256 hash to avoid shuffling the full text.
    """
    loads = (
        vectors.where("source_uri IS NOT NULL")
        .groupBy("source_uri")
        .agg(F.count("*").alias("n_vectors"), F.max("loaded_at").alias("loaded_at"))
    )
    upload_hashes = uploads.selectExpr(
        "source_uri",
        "upload_id",
        "uploaded_at",
        "sha2(nullif(body, ''), 256) AS digest",
    )
    documents = (
        lookup_join(upload_hashes, loads, ["source_uri"])
        .groupBy("source_uri")
        .agg(
            F.max("upload_id").alias("upload_id"),
            F.expr("max_by(digest, upload_id) AS current"),
            F.expr(
                "max_by(digest, if(uploaded_at <= loaded_at, upload_id, NULL)) AS indexed"
            ),
        )
    )
    return documents.join(loads, "source_uri", "full").selectExpr(
        "source_uri",
        "upload_id",
        "coalesce(n_vectors, 0) AS n_vectors",
        """CASE WHEN current IS NULL THEN if(n_vectors > 0, 'delete', 'none')
                WHEN n_vectors IS NULL THEN 'index'
                WHEN indexed = current THEN 'none'
                ELSE 'reindex' END AS action""",
    )
