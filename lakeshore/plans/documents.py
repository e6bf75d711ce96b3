"""Queries that chunk and embed the support documents and maintain the vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.jobs import indexing
from lakeshore.models.embedding import EmbeddingModel, HashingModel, embed
from lakeshore.operators import passages, vector_upkeep
from lakeshore.operators.volumes import compute_load_volumes
from lakeshore.plans.common import (
    LOAD,
    create_seeded_lakehouse,
    read_payloads,
    read_repartitioned,
)
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.streaming.retrieval import current_vectors, index_uploads


def index_support_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each document's latest upload and return the stored embedding records."""
    lakehouse = Lakehouse.scratch(spark)
    latest_uploads_df = passages.get_latest_uploads(
        read_repartitioned(spark, data_dir, "support_docs")
    )
    indexing.index_documents(latest_uploads_df, HashingModel(), lakehouse, LOAD)
    return passages.deserialize_metadata(lakehouse.embedding_records.read()).select(
        "metadata.source_uri",
        "metadata.chunk_index",
        "id",
        "text",
        "metadata.character_count",
        "embedding",
    )


def build_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append embedding records for every upload and publish them as the vector table."""
    lakehouse = Lakehouse.scratch(spark)
    uploads_df = read_repartitioned(spark, data_dir, "support_docs")
    indexing.index_documents(uploads_df, HashingModel(), lakehouse, LOAD, export=False)
    indexing.publish_vectors(lakehouse)
    return lakehouse.vectors.read()


def stream_index_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stream of uploads and return the chunks of each document's latest upload."""
    lakehouse = Lakehouse.scratch(spark)
    uploads_df = stream_table(spark, data_dir, "support_docs")
    index_uploads(uploads_df, HashingModel(), lakehouse).awaitTermination()
    output_columns = [
        "source_uri",
        "chunk_index",
        "upload_id",
        "chunk_id",
        "doc_id",
        "content",
        "embedding",
    ]
    return current_vectors(lakehouse).read().select(output_columns)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each upload by paragraph, line and word into chunks of up to 800 characters."""
    chunks_df = passages.split_documents(
        read_repartitioned(spark, data_dir, "support_docs"), overlap=0
    )
    return chunks_df.selectExpr(
        "upload_id", "chunk_index", "text", "bigint(length(text)) AS n_chars"
    )


def chunk_with_overlap(
    spark: SparkSession, data_dir: str, size: int = 200, overlap: int = 30
) -> DataFrame:
    """Split each upload into small chunks, each prefixed with the end of the previous chunk."""
    chunks_df = passages.split_documents(
        read_repartitioned(spark, data_dir, "support_docs"), size, overlap
    )
    length_expr = "bigint(length(text)) AS character_count"
    return chunks_df.selectExpr(
        "upload_id", "chunk_index", "text", "overlap_chars", length_expr
    )


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every stored chunk with the offline hashing model."""
    chunks_df = read_repartitioned(spark, data_dir, "doc_embeddings").select(
        "vector_id", "content"
    )
    return embed(chunks_df, HashingModel()).drop("content")


def embed_chunks_with_model(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Store embeddings for all chunks and questions, using the offline hashing model by default."""
    return indexing.embed_with_model(
        read_repartitioned(spark, data_dir, "doc_embeddings"),
        read_table(spark, data_dir, "support_questions"),
        model or HashingModel(),
        Lakehouse.scratch(spark),
        "default",
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per API response, chunks per upload and vectors per document."""
    return compute_load_volumes(
        read_payloads(spark, data_dir, "api_responses"),
        read_repartitioned(spark, data_dir, "support_docs"),
        read_table(spark, data_dir, "doc_embeddings"),
    )


def export_embeddings_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored vectors as JSON Lines and read them back."""
    export = Lakehouse.scratch(spark).embedding_export
    export.replace(
        passages.build_export_records(
            read_repartitioned(spark, data_dir, "doc_embeddings")
        )
    )
    return export.read().select("output_name", "id", "text", "embedding", "metadata.*")


def compact_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vector table after removing duplicate and stale rows left by reloads."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "doc_embeddings")
    indexing.compact_vectors(lakehouse, LOAD)
    return lakehouse.loaded_vectors.read().select(
        "source_uri", "chunk_index", "vector_id", "chunk_id", "content", "embedding"
    )


def audit_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid vectors, duplicate loads, missing chunks and id collisions per document."""
    return vector_upkeep.audit_vectors(read_table(spark, data_dir, "doc_embeddings"))


def plan_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which documents to index, reindex or delete, avoiding unnecessary model calls."""
    uploads_df = read_table(spark, data_dir, "support_docs")
    return vector_upkeep.build_refresh_plan(
        uploads_df, read_table(spark, data_dir, "doc_embeddings")
    )


def apply_index_refresh(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Refresh the stored vector table, embedding only new and changed documents."""
    lakehouse = create_seeded_lakehouse(spark, data_dir, "doc_embeddings")
    uploads_df = read_repartitioned(spark, data_dir, "support_docs")
    indexing.refresh_vectors(uploads_df, model or HashingModel(), lakehouse, LOAD)
    return lakehouse.loaded_vectors.read()
