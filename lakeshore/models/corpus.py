"""Latent semantic analysis (LSA) embedding model trained on the manuals.

Texts are represented as TF-IDF vectors over hashed words. The model consists of their leading right
singular vectors (Deerwester et al., 1990), computed by subspace iteration (Halko, Martinsson and
Tropp, 2011). Each iteration is one pass over the corpus. The model has ``buckets * dimensions``
parameters regardless of corpus or vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import DIMENSIONS, to_lists, to_matrix
from lakeshore.models.embedding import WordHasher
from lakeshore.models.sums import sum_matrix
from lakeshore.schemas import LONG, VECTOR, columns, required
from lakeshore.storage.location import Location
from lakeshore.storage.scratch import checkpoint
from lakeshore.storage.table import Table

_WORD_VECTORS_SCHEMA = columns(required("bucket", LONG), required("vector", VECTOR))
_EXTRA_DIMENSIONS = 8
_TEXTS_PER_BLOCK = 64


class CorpusModel:
    """Embeds a text as the weighted sum of its word vectors."""

    def __init__(self, word_vectors: np.ndarray):
        self.word_vectors = word_vectors.astype(np.float32)
        self.buckets, self.dimensions = word_vectors.shape
        self._hasher = WordHasher()

    def __call__(self, texts: Sequence[str], task: str) -> np.ndarray:
        vectors = np.zeros((len(texts), self.dimensions))
        text_indices, buckets, weights = _compute_term_weights(
            self._hasher, texts, self.buckets
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for vector, start, end in zip(vectors, offsets, offsets[1:]):
            vector[:] = weights[start:end] @ self.word_vectors[buckets[start:end]]
        return vectors

    def save(self, location: Location) -> None:
        used_buckets = np.flatnonzero(self.word_vectors.any(axis=1))
        rows = pa.table(
            {
                "bucket": used_buckets,
                "vector": to_lists(self.word_vectors[used_buckets]),
            }
        )
        Table(location, _WORD_VECTORS_SCHEMA).replace(
            location.spark.createDataFrame(rows), shape=self.word_vectors.shape
        )

    @classmethod
    def load(cls, location: Location) -> CorpusModel:
        table = Table(location, _WORD_VECTORS_SCHEMA)
        version = table.version()
        word_vectors = np.zeros(version.marks["shape"])
        rows = table.read(version=version).toArrow()
        word_vectors[rows["bucket"].to_numpy()] = to_matrix(
            rows["vector"], word_vectors.shape[1]
        )
        return cls(word_vectors)


def train_corpus_model(
    passages: DataFrame,
    dimensions: int = DIMENSIONS,
    n_buckets: int = 2**15,
    iterations: int = 3,
) -> CorpusModel:
    """Train an LSA model using only the non-null values of the ``content`` column."""
    bags_of_words = checkpoint(
        _build_bags_of_words(passages.select("content").dropna(), n_buckets)
    )
    doc_freqs_df = (
        bags_of_words.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    doc_freqs = doc_freqs_df.toArrow()
    idf = np.zeros(n_buckets)
    idf[doc_freqs["bucket"].to_numpy()] = np.log(
        (bags_of_words.count() + 1) / doc_freqs["count"].to_numpy()
    )

    used_buckets = np.flatnonzero(idf)
    basis = np.zeros((n_buckets, dimensions + _EXTRA_DIMENSIONS))
    basis[used_buckets] = np.random.default_rng(0).standard_normal(
        (len(used_buckets), basis.shape[1])
    )
    for _ in range(iterations):
        basis, singular_values = _orthonormalize(
            _multiply_by_gram(bags_of_words, idf, basis)
        )
    # Upweighting the dominant components favours a text's topic over its exact wording.
    word_vectors = idf[:, None] * basis * np.sqrt(singular_values)
    return CorpusModel(word_vectors[:, :dimensions])


def _compute_term_weights(
    hasher: WordHasher, texts: Sequence[str], n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse ``(text index, bucket, 1 + log(count))`` entries, sorted by text index."""
    text_indices, hashes = hasher.hashes(texts)
    flat_indices, counts = np.unique(
        text_indices * n_buckets + hashes % n_buckets, return_counts=True
    )
    return flat_indices // n_buckets, flat_indices % n_buckets, 1 + np.log(counts)


def _build_bags_of_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            text_indices, buckets, weights = _compute_term_weights(
                hasher, batch[0].to_pylist(), n_buckets
            )
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.astype(np.int32)
                    ),
                    "weights": pa.ListArray.from_arrays(
                        offsets, weights.astype(np.float32)
                    ),
                }
            )

    return texts.mapInArrow(count_words, "buckets array<int>, weights array<float>")


def _multiply_by_gram(
    bags_of_words: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of A are the L2-normalized TF-IDF vectors."""
    broadcast_arrays = bags_of_words.sparkSession.sparkContext.broadcast(
        (idf, basis.astype(np.float32))
    )

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        idf, basis = broadcast_arrays.value
        for start in range(0, len(batch), _TEXTS_PER_BLOCK):
            texts = batch.slice(start, _TEXTS_PER_BLOCK)
            buckets = texts["buckets"].flatten().to_numpy()
            weights = texts["weights"].flatten().to_numpy() * idf[buckets]
            row_indices = pc.list_parent_indices(texts["buckets"]).to_numpy()
            # A small block has few distinct words, so its submatrix of A fits in a dense array.
            used_buckets, column_indices = np.unique(buckets, return_inverse=True)
            block = np.zeros((len(texts), len(used_buckets)), dtype=np.float32)
            block[row_indices, column_indices] = (
                weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
            )
            acc[used_buckets] += block.T @ (block @ basis[used_buckets])

    try:
        return sum_matrix(bags_of_words, accumulate, basis.shape)
    finally:
        broadcast_arrays.destroy()


def _orthonormalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return left singular vectors and singular values, largest first, zeroed beyond the rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[0], eigenvalues, 0)
    )
    scale = np.divide(
        1,
        singular_values,
        out=np.zeros_like(singular_values),
        where=singular_values > 0,
    )
    return matrix @ (eigenvectors * scale), singular_values
