"""Chunk documents into passages and build embedding records and vector table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.chunks import chunk_overlaps, split_text
from lakeshore.functions.text import file_name
from lakeshore.operators.frames import with_columns_evaluated_once
from lakeshore.schemas import CHUNK_METADATA

# Chunk size and overlap, in code points.
CHUNK_SIZE = 800
CHUNK_OVERLAP = 100


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the upload with the highest ``upload_id`` for each manual.

    Only IDs are aggregated, so no single task has to hold every version of a manual's text.
    """
    latest = uploads.groupBy("source_uri").agg(F.max("upload_id").alias("upload_id"))
    return uploads.join(latest, ["upload_id", "source_uri"], "left_semi")


def split_documents(
    documents: DataFrame, chunk_size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split ``body`` into one row per chunk, with ``chunk_index``, ``text`` and ``overlap_chars``.

    The overlap is prepended after splitting, so ``text`` can be up to ``chunk_size + overlap`` long.
    """
    chunked = with_columns_evaluated_once(
        documents, _chunks=split_text(F.col("body"), chunk_size)
    )
    pairs = F.arrays_zip(
        chunk_overlaps(F.col("_chunks"), overlap).alias("prefix"), "_chunks"
    )
    other_cols = [name for name in documents.columns if name != "body"]
    return chunked.select(
        *other_cols, F.posexplode(pairs).alias("_position", "_pair")
    ).selectExpr(
        "* EXCEPT (_position, _pair)",
        "bigint(_position) AS chunk_index",
        "_pair.prefix || _pair._chunks AS text",
        "bigint(length(_pair.prefix)) AS overlap_chars",
    )


def count_chunks(chunk_size: int = CHUNK_SIZE) -> Column:
    """Return the number of chunks in a document's ``body``."""
    return F.array_size(split_text(F.col("body"), chunk_size)).cast("long")


def chunks_to_passages(chunks: DataFrame) -> DataFrame:
    """Convert chunks to passages, deriving ``doc_id`` and ``chunk_id`` from the file name.

    Unlike ``source_uri``, these IDs can collide across directories.
    """
    doc_id = file_name("source_uri")
    id_cols = {
        "doc_id": doc_id,
        "chunk_id": F.concat(doc_id, F.lit("_chunk_"), "chunk_index"),
    }
    return (
        chunks.withColumns(id_cols)
        .withColumnRenamed("text", "content")
        .drop("overlap_chars")
    )


def build_export_records(passages: DataFrame) -> DataFrame:
    """Convert embedded passages to records with nested metadata for vector store import."""
    return passages.selectExpr(
        "chunk_id AS id",
        "content AS text",
        "embedding",
        "struct(source_uri, chunk_index, bigint(length(content)) AS character_count) AS metadata",
        "'embeddings/' || replace(doc_id, '.', '_') || '_embeddings.jsonl' AS output_name",
    )


def serialize_metadata(records: DataFrame) -> DataFrame:
    """Serialize ``metadata`` to a JSON string, as stored in the records table."""
    return records.withColumn("metadata", F.to_json("metadata"))


def deserialize_metadata(records: DataFrame) -> DataFrame:
    return records.withColumn("metadata", F.from_json("metadata", CHUNK_METADATA))


def build_vector_rows(records: DataFrame) -> DataFrame:
    """Flatten records with nested metadata into the six columns used by vector search."""
    return records.select(
        F.col("id").alias("chunk_id"),
        file_name("metadata.source_uri").alias("doc_id"),
        "metadata.source_uri",
        "metadata.chunk_index",
        F.col("text").alias("content"),
        "embedding",
    )
