"""Draw a size-limited sample of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.storage.scratch import staged

# Per-row overhead, so that empty texts also count toward the byte limit.
_ROW_BYTES = 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and text bytes in a training sample. Texts are never truncated."""

    documents: int = 20_000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Training texts and their class indices into the sorted ``labels``.

    ``weights`` has mean 1 and reweights the sample to the label distribution of the full table.
    """

    texts: pa.Array
    classes: np.ndarray
    labels: list
    weights: np.ndarray


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> Sample:
    """Draw a stratified sample of the documents with a non-null label in ``labels`` (id, label).

    Classes are roughly balanced, so rare labels are kept in full. Sampling uses id hashes and is
    independent of partitioning. Texts that exceed the remaining byte budget are skipped. If an id
    has several labels, the maximum is used. Only ids and sizes are shuffled, never texts.
    """
    text_df = documents.select(id_column, F.coalesce(text_column, F.lit(""))).toDF(
        "id", "text"
    )
    sizes = text_df.groupBy("id").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
    )
    deduped_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    with (
        staged(sizes.join(deduped_labels, "id")) as labelled,
        staged(labelled.groupBy("label").count()) as label_counts,
    ):
        # Scale the hash by the label count to approximate a per-label rank without sorting.
        approx_rank = F.pmod(F.xxhash64("id"), F.lit(2**53)) / 2**53 * F.col("count")
        candidates = (
            labelled.join(label_counts, "label")
            .orderBy(approx_rank, "id")
            .limit(limits.documents)
            .toArrow()
        )

    remaining_bytes = limits.text_bytes
    fits_budget = []
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = candidates.filter(pa.array(fits_budget, pa.bool_()))
    table = text_df.join(
        F.broadcast(text_df.sparkSession.createDataFrame(selected)), "id"
    ).toArrow()
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    texts = table["text"].combine_chunks()
    table = table.drop_columns("text")
    pa.default_memory_pool().release_unused()

    class_labels = pc.unique(table["label"]).sort()
    classes = pc.index_in(table["label"], class_labels).to_numpy()
    weights = table["count"].to_numpy() / np.bincount(classes)[classes]
    return Sample(
        texts, classes, class_labels.to_pylist(), weights / weights.sum() * len(texts)
    )
