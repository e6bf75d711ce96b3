"""Queries that run each operator on a full table from a directory of ``<table>.parquet`` exports.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.decontamination import compile_benchmark
from lakeshore.llm.jaccard_join import near_duplicate_groups
from lakeshore.llm.language_id import train_language_model
from lakeshore.llm.language_model import score_documents
from lakeshore.llm.quality import train_quality_model
from lakeshore.llm.sharding import assign_shards, text_size
from lakeshore.llm.tokenizer import PieceModel, decode, encode, load_model
from lakeshore.llm.top_k import top_inner_products
from lakeshore.llm.toxicity import train_toxicity_model
from lakeshore.operators.frames import spread
from lakeshore.sources.exports import table_path

# Ordinal grades derived from the quality and toxic labels.
JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = range(3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, assigning folds by the CRC-32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Return ``doc_id, grade``, with a null grade where the labels do not determine one."""
    toxicity_grade = F.when(F.col("toxic") == 0, WELL_FORMED_AND_CIVIL).when(
        F.col("toxic") == 1, WELL_FORMED
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece BPE model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the top five other quantised vectors by inner product."""
    # Map non-finite components to null so that their vectors are excluded from the search.
    component_sql = "IF(abs(x) < double('infinity'), floor(256 * double(x)), NULL)"
    quantised_sql = f"transform(embedding, x -> {component_sql})"
    vectors = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantised_sql} AS embedding"
    )
    return top_inner_products(
        vectors, vectors.where("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    model = load_piece_model()
    documents = spread(read(spark, data_dir, "documents"))
    return decode(encode(documents, model, packed=True), model).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on 80% of the documents."""
    held_out = in_fold(1, 5)
    scores = score_documents(read(spark, data_dir, "documents"), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight contiguous shards balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), checksum
    )
    return assign_shards(doc_sizes, 8, size=F.col("size")).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and which items it matches."""
    matcher = compile_benchmark(read(spark, data_dir, "benchmark"))
    return matcher.scan(spread(read(spark, data_dir, "documents"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = train_toxicity_model(documents, labels).score(spread(documents))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.expr("int(toxicity >= 0.5) AS predicted"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being well formed.

    The model is trained on 80% of the labels.
    """
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(
        documents, labels_to_grades(read(spark, data_dir, "labels").where(~held_out))
    )
    return model.score(spread(documents), min_grade=WELL_FORMED).select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        F.expr("tail_probability >= 0.5 AS keep"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_language_model(
        documents, documents.where(~held_out).select("doc_id", "lang")
    )
    return model.identify(spread(documents)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "ambiguous",
    )
