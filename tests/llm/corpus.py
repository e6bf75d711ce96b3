"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": [("doc_id", "int64"), ("text", "string"), ("lang", "string")],
    "labels": [("doc_id", "int64"), ("quality", "int32"), ("toxic", "int32")],
    "benchmark": [("item_id", "int64"), ("text", "string")],
    "embeddings": [("vec_id", "int64"), ("embedding", pa.list_(pa.float32()))],
    "conversations": [
        ("conv_id", "int64"),
        ("turn", "int64"),
        ("role", "string"),
        ("text", "string"),
    ],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "12 + 34 = 46!",
    "one",
    "One",
    "ÄPFEL äpfel İstanbul ſ K",
    "no break space \x00 nul \x1f unit 😀 é",
    "again " * 40,
    "again " * 40,
    "x" * 5_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra so ti"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def words_of(text: str | None, separators: str = r"\x20\x09-\x0D") -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(f"[^{separators}]+", lowercased)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_cols: str
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and a constant column per `extra_cols` name."""
    df = spark.createDataFrame(
        table("documents", enumerate(texts)).select(["doc_id", "text"])
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def make_labelled_dfs(
    spark: SparkSession, examples: Sequence[tuple], label_type: str
) -> list[DataFrame]:
    """Build the documents and labels DataFrames from (text, label) pairs."""
    ids = pa.array(range(len(examples)), "int64")
    labels = [label for _, label in examples]
    return [
        documents(spark, [text for text, _ in examples]),
        spark.createDataFrame(
            pa.table({"doc_id": ids, "label": pa.array(labels, label_type)})
        ),
    ]


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
