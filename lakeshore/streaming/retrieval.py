"""Streaming jobs that index uploaded manuals and run vector search for incoming questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeshore.jobs.indexing import chunk_and_embed
from lakeshore.models.embedding import EmbeddingModel
from lakeshore.operators.frames import spread
from lakeshore.operators.keyed import max_row_per_key
from lakeshore.operators.retrieval import HIT_COLUMNS, search_as_asked
from lakeshore.schemas import (
    DOUBLE,
    INT,
    LOADED_VECTORS,
    LONG,
    UPLOADS,
    VECTORS,
    columns,
    required,
)
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.merge import replace_groups, upsert_into
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table, partition_by_month
from lakeshore.streaming.increments import AVAILABLE_NOW, Trigger, for_each_batch

_DOC_VERSION_FIELDS = (UPLOADS["upload_id"], UPLOADS["uploaded_at"])


def current_vectors(house: Lakehouse) -> Table:
    schema = columns(*VECTORS, *_DOC_VERSION_FIELDS)
    return Table(
        house.retrieval / "current_vectors", schema, partition_by_month("uploaded_at")
    )


def index_uploads(
    uploads: DataFrame,
    model: EmbeddingModel,
    house: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Index each manual's latest version (highest ``upload_id``) in :func:`current_vectors`.

    Only uploads newer than the indexed version are embedded. Versions are tracked in a separate
    table because an empty document produces no chunks but must still supersede older uploads.
    """
    schema = columns(UPLOADS["source_uri"], *_DOC_VERSION_FIELDS)
    doc_versions = Table(
        house.retrieval / "indexed_editions", schema, partition_by_month("uploaded_at")
    )

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        indexed = doc_versions.read().selectExpr(
            "source_uri", "upload_id AS indexed_id"
        )
        new_uploads = (
            max_row_per_key(batch_df, ["source_uri"], ["upload_id"])
            .join(indexed, "source_uri", "left")
            .where("indexed_id IS NULL OR upload_id > indexed_id")
        )
        with staged(new_uploads) as docs, staged(
            chunk_and_embed(spread(docs), model)
        ) as chunks:
            # Commit the version last, so a failure between the writes triggers reindexing on retry.
            replace_groups(current_vectors(house), chunks, docs.select("source_uri"))
            upsert_into(doc_versions, docs, ["source_uri"])

    return for_each_batch(
        uploads, house.checkpoints / "uploads", process_batch, trigger
    )


def question_hits(house: Lakehouse) -> AppendOnlyTable:
    chunk_fields = (LOADED_VECTORS[name] for name in HIT_COLUMNS)
    schema = columns(
        required("query_id", LONG),
        required("rank", INT),
        *chunk_fields,
        required("distance", DOUBLE),
    )
    return AppendOnlyTable(house.retrieval / "question_hits", schema)


def search_questions(
    questions: DataFrame,
    vectors: DataFrame,
    house: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the nearest chunks for each incoming question to :func:`question_hits`."""

    def process_batch(batch_df: DataFrame, job_run: JobRun) -> None:
        question_hits(house).append(search_as_asked(batch_df, vectors), job_run)

    return for_each_batch(
        questions, house.checkpoints / "questions", process_batch, trigger
    )
