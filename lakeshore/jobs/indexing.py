"""Jobs that index manuals and maintain their vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.models.embedding import QUERY_TASK, EmbeddingModel, embed
from lakeshore.operators import passages, vector_upkeep
from lakeshore.operators.keyed import anti_join
from lakeshore.schemas import LONG, STRING, VECTOR, columns, optional, required
from lakeshore.session import run_concurrently
from lakeshore.sources.files import read_documents
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.scratch import staged
from lakeshore.storage.table import Table

_MODEL_VECTORS_SCHEMA = columns(
    required("kind", STRING), required("id", LONG), optional("embedding", VECTOR)
)


def chunk_and_embed(
    documents: DataFrame,
    model: EmbeddingModel,
    chunk_size: int = passages.CHUNK_SIZE,
    overlap: int = passages.CHUNK_OVERLAP,
) -> DataFrame:
    """Split documents (``source_uri, body``) into passages and embed them without a shuffle."""
    return embed(
        passages.chunks_to_passages(
            passages.split_documents(documents, chunk_size, overlap)
        ),
        model,
    )


def index_documents(
    documents: DataFrame | str,
    model: EmbeddingModel,
    house: Lakehouse,
    load: JobRun,
    *,
    size: int = passages.CHUNK_SIZE,
    overlap: int = passages.CHUNK_OVERLAP,
    export: bool = True,
    append_records: bool = True,
) -> None:
    """Chunk and embed documents from a DataFrame or directory, and write the records.

    The records replace those of the same manuals in the JSON Lines export and are appended to the
    records table. If both sinks are enabled, they are staged so each passage is embedded only once.
    """
    if not isinstance(documents, DataFrame):
        documents = read_documents(house.spark, documents)
    records = passages.build_export_records(
        chunk_and_embed(documents, model, size, overlap)
    )
    if export and append_records:
        with staged(records) as staged_records:
            run_concurrently(
                house.spark,
                lambda: _replace_exports(staged_records, documents, house),
                lambda: _append_records(staged_records, house, load),
            )
    elif export:
        _replace_exports(records, documents, house)
    elif append_records:
        _append_records(records, house, load)


def refresh_vectors(
    uploads: DataFrame,
    model: EmbeddingModel,
    house: Lakehouse,
    load: JobRun,
    prune: bool = True,
) -> None:
    """Sync the vector search table and the export to hold only each manual's latest version.

    Only new and changed manuals are embedded. Manuals that are now empty are removed, as are those
    with no upload when ``prune`` is enabled. The refresh is idempotent.
    """
    table = house.loaded_vectors
    base_version = table.version()
    vectors = table.read(version=base_version)
    plan = vector_upkeep.build_refresh_plan(uploads, vectors).where("action != 'none'")
    with staged(
        plan if prune else plan.where("upload_id IS NOT NULL")
    ) as affected_manuals:
        changed_uploads = uploads.join(
            affected_manuals, ["upload_id", "source_uri"], "left_semi"
        )
        timestamped_uploads = changed_uploads.withColumn(
            "loaded_at", F.greatest("uploaded_at", F.lit(load.time))
        )
        with staged(chunk_and_embed(timestamped_uploads, model)) as embedded_passages:
            # Write the export first: once the table is overwritten, a rerun detects no changes.
            _replace_exports(
                passages.build_export_records(embedded_passages),
                affected_manuals,
                house,
            )
            unchanged_loads = anti_join(
                vector_upkeep.get_latest_loads(vectors),
                affected_manuals,
                ["source_uri"],
            )
            new_vectors = vector_upkeep.assign_vector_ids(
                embedded_passages, vectors
            ).select(vectors.columns)
            table.replace(
                vector_upkeep.filter_by_loads(vectors, unchanged_loads).union(
                    new_vectors
                ),
                base_version,
            )


def publish_vectors(house: Lakehouse) -> None:
    """Create or replace the vector table using only the stored embedding records."""
    records = passages.deserialize_metadata(house.embedding_records.read())
    house.vectors.replace(passages.build_vector_rows(records))


def compact_vectors(house: Lakehouse, load: JobRun) -> None:
    """Drop duplicate and stale vectors, and quarantine any missing a source URI or chunk index."""
    table = house.loaded_vectors
    base_version = table.version()
    vectors = table.read(version=base_version)
    rejected_vectors = vectors.where(
        f"NOT ({vector_upkeep.HAS_CHUNK_POSITION})"
    ).selectExpr(
        "*", "if(source_uri IS NULL, 'no_source_uri', 'no_chunk_index') AS reason"
    )
    # Write dead letters first: a rerun cannot find these rows once the table is overwritten.
    house.dead_letters.append("vectors", rejected_vectors, load, ["vector_id"])
    table.replace(vector_upkeep.get_latest_vectors(vectors), base_version)


def embed_with_model(
    vectors: DataFrame,
    questions: DataFrame,
    model: EmbeddingModel,
    house: Lakehouse,
    table_name: str,
) -> DataFrame:
    """Embed all passages and questions with ``model``, overwrite ``table_name`` and return it."""
    passage_texts = vectors.selectExpr(
        "'passage' AS kind", "vector_id AS id", "content"
    )
    question_texts = questions.selectExpr(
        "'question' AS kind", "query_id AS id", "content"
    )
    table = Table(house.retrieval / "models" / table_name, _MODEL_VECTORS_SCHEMA)
    table.replace(
        embed(passage_texts, model).unionByName(
            embed(question_texts, model, QUERY_TASK)
        )
    )
    return table.read()


def _append_records(records: DataFrame, house: Lakehouse, load: JobRun) -> None:
    house.embedding_records.create()
    house.embedding_records.append(passages.serialize_metadata(records), load)


def _replace_exports(records: DataFrame, manuals: DataFrame, house: Lakehouse) -> None:
    """Replace the exported records of the given manuals, rewriting only the affected buckets."""
    export = house.embedding_export
    manuals = manuals.select("source_uri")
    base_version = export.version()
    manual_metadata = manuals.selectExpr("struct(source_uri) AS metadata")
    buckets = export.partitions_of(manual_metadata) if base_version.folders else set()
    existing_records = export.read(buckets, base_version).selectExpr(
        "*", "metadata.source_uri"
    )
    unchanged_records = anti_join(existing_records, manuals, ["source_uri"]).drop(
        "source_uri"
    )
    export.replace_partitions(
        unchanged_records.unionByName(records), buckets, base_version
    )
