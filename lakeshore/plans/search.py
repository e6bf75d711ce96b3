"""Vector search and retrieval queries over document passages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeshore.jobs.indexing import index_documents, publish_vectors
from lakeshore.jobs.vector_index import (
    VectorIndex,
    build_versioned_index,
    find_related_passages,
    update_versioned_index,
)
from lakeshore.models.answers import AnswerModel, quote_passages, generate_answers
from lakeshore.models.corpus import CorpusModel, train_corpus_model
from lakeshore.models.embedding import QUERY_TASK, EmbeddingModel, HashingModel, embed
from lakeshore.operators import retrieval
from lakeshore.operators.passages import get_latest_uploads
from lakeshore.operators.retrieval import HIT_COLUMNS
from lakeshore.operators.similarity import range_search
from lakeshore.plans.common import LOAD, read_repartitioned
from lakeshore.sources.exports import read_table, stream_table
from lakeshore.storage.lakehouse import Lakehouse
from lakeshore.storage.location import Location
from lakeshore.streaming.retrieval import question_hits, search_questions


def semantic_search(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Return the five nearest passages per question, embedding both with the same model."""
    model = model or HashingModel()
    passages_df = embed(
        read_repartitioned(spark, data_dir, "doc_embeddings").select(*HIT_COLUMNS),
        model,
    )
    return retrieval.search_text(
        read_table(spark, data_dir, "support_questions"), passages_df, model
    )


def documents_to_search_hits(
    spark: SparkSession, data_dir: str, model: EmbeddingModel | None = None
) -> DataFrame:
    """Publish a vector table from the uploads and return the five nearest passages per question."""
    model = model or HashingModel()
    lakehouse = Lakehouse.scratch(spark)
    documents_df = get_latest_uploads(
        read_repartitioned(spark, data_dir, "support_docs")
    )
    index_documents(documents_df, model, lakehouse, LOAD, export=False)
    publish_vectors(lakehouse)
    hits_df = retrieval.search_text(
        read_table(spark, data_dir, "support_questions"),
        lakehouse.vectors.read(),
        model,
        tie_break=["source_uri", "chunk_index"],
    )
    output_columns = [
        "query_id",
        "rank",
        "source_uri",
        "doc_id",
        "chunk_id",
        "content",
        "distance",
    ]
    return hits_df.select(output_columns)


def train_corpus_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder on the passages; return the top five per question that contains a letter."""
    corpus_df = (
        read_repartitioned(spark, data_dir, "doc_embeddings")
        .select("vector_id", "content")
        .dropna()
    )
    location = _create_scratch_location(spark, "corpus_model")
    train_corpus_model(corpus_df).save(location)
    model = CorpusModel.load(location)
    questions_df = read_table(spark, data_dir, "support_questions").select(
        "query_id", "content"
    )
    valid_questions_df = questions_df.where(questions_df["content"].rlike(r"\p{L}"))
    return retrieval.search_with_zero_vectors(
        embed(valid_questions_df, model, QUERY_TASK),
        embed(corpus_df, model).drop("content"),
        model.dimensions,
    )


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest passages per question by exact search over stored embeddings."""
    return retrieval.search_vectors(*_read_questions_and_vectors(spark, data_dir))


def cosine_range_join(
    spark: SparkSession, data_dir: str, max_distance: float = 0.2
) -> DataFrame:
    """Return all question-passage pairs with a cosine distance of at most ``max_distance``."""
    questions_df, vectors_df = _read_questions_and_vectors(spark, data_dir)
    return range_search(
        questions_df,
        vectors_df.select("vector_id", "chunk_id", "embedding"),
        max_distance,
    )


def search_within_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest passages per question, filtered by the question's area if set."""
    return retrieval.search_area(*_read_questions_and_vectors(spark, data_dir))


def search_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five distinct documents per question so no document dominates the results."""
    return retrieval.search_manuals(*_read_questions_and_vectors(spark, data_dir))


def expand_hit_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's hits with their adjacent passages to provide contiguous context."""
    return retrieval.search_with_neighbours(
        *_read_questions_and_vectors(spark, data_dir)
    )


def retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's ranked passages and join the customer's current attributes."""
    questions_df, vectors_df = _read_questions_and_vectors(spark, data_dir)
    hits_df = retrieval.search_vectors(questions_df, vectors_df)
    return retrieval.build_context(
        hits_df, questions_df, read_table(spark, data_dir, "dim_customers")
    )


def generate_support_answers(
    spark: SparkSession, data_dir: str, model: AnswerModel = quote_passages
) -> DataFrame:
    """Answer each question from its retrieved context. The default model quotes the passages."""
    answers_df = generate_answers(retrieval_context(spark, data_dir), model)
    output_df = answers_df.select(
        "query_id", "question", "answer", "grounded", "n_passages"
    )
    return Lakehouse.scratch(spark).publish("support_answers", output_df)


def stream_question_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits for each streamed question among passages loaded as of the time it was asked."""
    lakehouse = Lakehouse.scratch(spark)
    questions_df = stream_table(spark, data_dir, "support_questions")
    vectors_df = read_table(spark, data_dir, "doc_embeddings")
    search_questions(questions_df, vectors_df, lakehouse).awaitTermination()
    return question_hits(lakehouse).read()


def vector_topk_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate five nearest passages per question using a persisted index."""
    location = _create_scratch_location(spark, "index")
    vectors_df = read_repartitioned(spark, data_dir, "doc_embeddings")
    passages_df = vectors_df.selectExpr(
        *HIT_COLUMNS, "embedding", "source_uri AS scope"
    )
    VectorIndex.build(passages_df, location)
    questions_df = read_table(spark, data_dir, "support_questions")
    return VectorIndex(location).search(questions_df.select("query_id", "embedding"))


def update_vector_index(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2025, 9, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build an index as of ``built_at``, apply later loads and return each question's top five hits."""
    location = _create_scratch_location(spark, "index")
    vectors_df = read_repartitioned(spark, data_dir, "doc_embeddings")
    vectors_df = vectors_df.select("vector_id", "source_uri", "loaded_at", "embedding")
    build_versioned_index(
        vectors_df.where(vectors_df["loaded_at"] < built_at), location
    )
    index = update_versioned_index(
        vectors_df.where(vectors_df["loaded_at"] >= built_at), location
    )
    return index.search(read_table(spark, data_dir, "support_questions"))


def train_vector_cells(
    spark: SparkSession, data_dir: str, n_cells: int = 16
) -> DataFrame:
    """Build an index and return each valid vector's cell and distance to the cell centroid."""
    vectors_df = read_repartitioned(spark, data_dir, "doc_embeddings").select(
        "vector_id", "embedding"
    )
    index = VectorIndex.build(
        vectors_df, _create_scratch_location(spark, "index"), n_cells, recall=None
    )
    return index.assignments()


def related_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage's five approximate nearest neighbours from other documents."""
    vectors_df = read_repartitioned(spark, data_dir, "doc_embeddings")
    return find_related_passages(vectors_df, _create_scratch_location(spark, "index"))


def _read_questions_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "support_questions"),
        read_table(spark, data_dir, "doc_embeddings"),
    )


def _create_scratch_location(spark: SparkSession, name: str) -> Location:
    return Lakehouse.scratch(spark).retrieval / name
