"""Text embedding with a pluggable model."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import DIMENSIONS, to_lists
from lakeshore.schemas import VECTOR

# Maximum batch size per model call, and the task types that distinguish documents from queries.
MAX_TEXTS_PER_CALL = 250
DOCUMENT_TASK = "RETRIEVAL_DOCUMENT"
QUERY_TASK = "RETRIEVAL_QUERY"

# Matches a run of Unicode letters and numbers.
WORD = re.compile(r"[^\W_]+")

_TOKEN_CACHE_SIZE = 500_000


class EmbeddingModel(Protocol):
    """A picklable callable that returns one vector of length ``dimensions`` per text."""

    dimensions: int

    def __call__(
        self, texts: Sequence[str], task: str
    ) -> Sequence[Sequence[float]]: ...


@dataclass
class LazyModel:
    """Lazily initializes a model's client or weights with ``load``, once per executor task."""

    load: Callable[[], Callable[[Sequence[str], str], Sequence[Sequence[float]]]]
    dimensions: int

    def __call__(self, texts: Sequence[str], task: str) -> Sequence[Sequence[float]]:
        return self._loaded(texts, task)

    @cached_property
    def _loaded(self):
        return self.load()


class WordHasher(dict):
    """Hashes the words in texts, caching the result for each whitespace-delimited token."""

    def __missing__(self, token: str) -> bytes:
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        words = WORD.findall(token.lower())
        self[token] = hashes = b"".join(
            hashlib.md5(word.encode()).digest()[:4] for word in words
        )
        return hashes

    def hashes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and the first 32 bits of its MD5 hash, in input order."""
        packed = [b"".join(map(self.__getitem__, text.split())) for text in texts]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(hash_bytes) // 4 for hash_bytes in packed]
        )
        return text_indices, np.frombuffer(b"".join(packed), dtype=">u4").astype(
            np.int64
        )


class HashingModel:
    """Default offline model, based on signed feature hashing (Weinberger et al., 2009).

    Captures word overlap rather than semantic similarity.
    """

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self._hasher = WordHasher()

    def __call__(self, texts: Sequence[str], task: str) -> np.ndarray:
        text_indices, hashes = self._hasher.hashes(texts)
        flat_indices = text_indices * self.dimensions + hashes % self.dimensions
        signs = np.where(hashes >= 2**31, -1.0, 1.0)
        sums = np.bincount(flat_indices, signs, minlength=len(texts) * self.dimensions)
        return sums.reshape(len(texts), self.dimensions)


def embed(
    df: DataFrame,
    model: EmbeddingModel,
    task: str = DOCUMENT_TASK,
    column: str = "content",
    batch_size: int = MAX_TEXTS_PER_CALL,
) -> DataFrame:
    """Compute ``embedding`` from a text column. Null texts skip the model and get a null embedding.

    The job fails unless the model returns one finite vector of its declared length per text.
    """
    if not 1 <= batch_size <= MAX_TEXTS_PER_CALL:
        raise ValueError(
            f"batch_size must be from 1 to {MAX_TEXTS_PER_CALL}, got {batch_size}"
        )

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.drop_null().to_pylist()
            matrix = np.empty((len(texts), model.dimensions))
            for start in range(0, len(texts), batch_size):
                text_slice = slice(start, start + batch_size)
                matrix[text_slice] = _embed_and_validate(model, texts[text_slice], task)
            is_not_null = batch.is_valid()
            row_indices = np.cumsum(is_not_null.to_numpy(zero_copy_only=False)) - 1
            yield to_lists(matrix).take(pc.if_else(is_not_null, row_indices, None))

    # Mark the UDF nondeterministic so that filter pushdown cannot duplicate expensive model calls.
    embed_udf = F.arrow_udf(embed_batches, VECTOR).asNondeterministic()
    return df.withColumn("embedding", embed_udf(column))


def _embed_and_validate(
    model: EmbeddingModel, texts: list[str], task: str
) -> np.ndarray:
    vectors = model(texts, task)
    if len(vectors) != len(texts):
        raise ValueError(
            f"the model returned {len(vectors)} vectors for {len(texts)} texts"
        )
    matrix = np.asarray(vectors, dtype=np.float64)
    if matrix.shape != (len(texts), model.dimensions) or not np.isfinite(matrix).all():
        raise ValueError(
            f"the model must return vectors of {model.dimensions} finite numbers"
        )
    return matrix
