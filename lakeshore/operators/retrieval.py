"""Search the vector table and build context for the support agent from the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.models.embedding import QUERY_TASK, EmbeddingModel, embed
from lakeshore.operators.customers import current_versions
from lakeshore.operators.keyed import lookup_join, semi_join
from lakeshore.operators.similarity import TOP_K, nearest, scope_not_later
from lakeshore.storage.scratch import checkpoint_with_stats

# Passage columns returned with each search hit.
HIT_COLUMNS = ("vector_id", "doc_id", "chunk_id", "content")

# Columns that identify a passage's position within a single load of a manual.
_CHUNK_POSITION_COLUMNS = ("source_uri", "loaded_at", "chunk_index")


def search_vectors(
    questions: DataFrame, vectors: DataFrame, k: int = TOP_K, **options
) -> DataFrame:
    """Find the passages nearest each question's ``embedding``. See :func:`nearest` for options."""
    return nearest(questions, vectors.select(*HIT_COLUMNS, "embedding"), k, **options)


def search_text(
    questions: DataFrame,
    passages: DataFrame,
    model: EmbeddingModel,
    k: int = TOP_K,
    tie_break: Sequence[str] = ("vector_id",),
) -> DataFrame:
    """Embed each question's ``content`` and search passages embedded with the same model."""
    embedded = embed(questions.select("query_id", "content"), model, QUERY_TASK)
    return nearest(
        embedded, passages, k, tie_break=tie_break, dimensions=model.dimensions
    )


def search_with_zero_vectors(
    questions: DataFrame, passages: DataFrame, dimensions: int, k: int = TOP_K
) -> DataFrame:
    """Search with zero vectors at distance 1 from every vector instead of excluding them.

    Zero question vectors and zero passage vectors each get a separate extra dimension, which
    makes them orthogonal to every vector they are compared with.
    """
    is_zero = "double(array_min(embedding) = 0 AND array_max(embedding) = 0)"
    return nearest(
        questions.withColumn("embedding", F.expr(f"embedding || array({is_zero}, 0)")),
        passages.withColumn("embedding", F.expr(f"embedding || array(0, {is_zero})")),
        k,
        dimensions=dimensions + 2,
    )


def search_area(
    questions: DataFrame, vectors: DataFrame, k: int = TOP_K, **options
) -> DataFrame:
    """Search manuals under ``<root>/<area>/``, or all manuals if a question's ``area`` is null."""
    area_expr = "get(split(source_uri, '/'), 1) AS cell"
    passages = vectors.selectExpr(*HIT_COLUMNS, "embedding", area_expr)
    area_questions = questions.where("area IS NOT NULL").withColumnRenamed(
        "area", "cell"
    )
    area_hits = nearest(
        area_questions, passages.where("cell IS NOT NULL"), k, **options
    )
    return area_hits.union(
        nearest(questions.where("area IS NULL"), passages, k, **options)
    )


def search_as_asked(
    questions: DataFrame, vectors: DataFrame, k: int = TOP_K, **options
) -> DataFrame:
    """Run a point-in-time search over the passages loaded as of each question's ``asked_at``."""
    passages = vectors.selectExpr(
        *HIT_COLUMNS, "embedding", "unix_micros(loaded_at) AS scope"
    )
    scoped_questions = questions.withColumn("scope", F.unix_micros("asked_at"))
    return nearest(scoped_questions, passages, k, allows=scope_not_later, **options)


def search_manuals(
    questions: DataFrame, vectors: DataFrame, k: int = TOP_K, **options
) -> DataFrame:
    """Return the top ``k`` manuals per question, each represented by its nearest passage."""
    passages = vectors.where("source_uri IS NOT NULL").select(
        "source_uri", "vector_id", "chunk_id", "embedding"
    )
    return nearest(questions, passages, k, one_per="source_uri", **options)


def search_with_neighbours(
    questions: DataFrame, vectors: DataFrame, k: int = TOP_K, **options
) -> DataFrame:
    """Return each question's hits plus the previous and next passages from the same load."""
    output_cols = ["source_uri", "chunk_index", "content"]
    passages = vectors.select(
        "vector_id", *_CHUNK_POSITION_COLUMNS, "content", "embedding"
    )
    hits = checkpoint_with_stats(
        nearest(questions, passages, k, **options).drop("distance")
    )
    adjacent_positions = (
        hits.dropna(subset=list(_CHUNK_POSITION_COLUMNS))
        .withColumn(
            "chunk_index", F.expr("explode(array(chunk_index - 1, chunk_index + 1))")
        )
        .groupBy("query_id", *_CHUNK_POSITION_COLUMNS)
        .agg(F.min("rank").alias("rank"))
    )
    # Every joined row appears in the output, so join fan-out is bounded by the result size.
    neighbours = passages.drop("embedding").join(
        adjacent_positions, list(_CHUNK_POSITION_COLUMNS)
    )
    combined = hits.selectExpr("*", "true AS is_hit").unionByName(
        neighbours.selectExpr("*", "false AS is_hit")
    )
    return (
        combined.groupBy("query_id", "vector_id", *output_cols)
        .agg(F.bool_or("is_hit").alias("is_hit"), F.min("rank").alias("best_rank"))
        .select("query_id", "vector_id", "is_hit", "best_rank", *output_cols)
    )


def build_context(
    hits: DataFrame, questions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Concatenate each question's passages by rank and add the customer's current attributes."""
    ranked_content = "sort_array(collect_list(struct(rank, content))).content"
    contexts = hits.groupBy("query_id").agg(
        F.count("*").alias("n_passages"),
        F.array_join(F.expr(ranked_content), "\n\n").alias("context"),
        F.min("distance").alias("best_distance"),
    )
    attrs = current_versions(
        semi_join(dimension, questions, ["customer_id"]), "segment", "country"
    )
    with_context = questions.join(contexts, "query_id", "left")
    return lookup_join(with_context, attrs, ["customer_id"]).selectExpr(
        "query_id",
        "content AS question",
        "int(coalesce(n_passages, 0)) AS n_passages",
        "coalesce(context, '') AS context",
        "best_distance",
        "segment",
        "country",
    )
