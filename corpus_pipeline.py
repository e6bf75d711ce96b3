"""Pipeline that filters raw documents in four stages and tokenizes them for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of ``<table>.parquet``
exports. The classifiers are trained on that directory's labelled documents and score all ``docs``.

Filters return retained rows unchanged, including extra columns, even if their names collide with
an operator's output columns. Text is never truncated, null text is treated as empty, and nulls in
other columns do not affect filtering. Identical rows are kept or dropped together, and empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.decontamination import compile_benchmark
from lakeshore.llm.jaccard_join import drop_near_duplicates
from lakeshore.llm.quality import train_quality_model
from lakeshore.llm.queries import WELL_FORMED, labels_to_grades, load_piece_model, read
from lakeshore.llm.tokenizer import encode
from lakeshore.llm.toxicity import train_toxicity_model
from lakeshore.llm.workspace import workspace
from lakeshore.operators.frames import spread
from lakeshore.storage.scratch import checkpoint_with_stats


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Empty text is scored from the model intercept alone."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity_model(read(spark, sf_dir, "documents"), labels)
    return _filter_documents(docs, lambda df: model.score(df).where("toxicity < 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being well formed is >= 0.5. Empty text is scored too."""
    ratings = labels_to_grades(read(spark, sf_dir, "labels"))
    model = train_quality_model(read(spark, sf_dir, "documents"), ratings)
    return _filter_documents(
        docs, lambda df: model.score(df, WELL_FORMED).where("tail_probability >= 0.5")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty documents are kept."""
    matcher = compile_benchmark(read(spark, sf_dir, "benchmark"))
    return _filter_documents(
        docs, lambda df: matcher.scan(df).where("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens``. Empty text yields the two boundary tokens."""
    return encode(spread(docs), load_piece_model()).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_with_stats(final_stage(spark, docs, sf_dir))


def _filter_documents(
    docs: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    wrapped = spread(docs).select("text", F.struct("*").alias("document"))
    return choose(wrapped).select("document.*")
