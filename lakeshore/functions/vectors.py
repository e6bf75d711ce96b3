"""Helpers for vectors stored as Spark columns or as NumPy matrices inside tasks.

A vector is *valid* if it has the expected dimensions, is nonzero and has only finite components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64


def is_valid_vector(column: str, dimensions: int = DIMENSIONS) -> Column:
    """Return whether the vector is valid. The result is never null."""
    # NaN sorts above all other doubles, and array_contains returns null if there is no match and
    # the array contains a null.
    return F.expr(f"""coalesce(
        array_size(`{column}`) = {int(dimensions)}
        AND array_max(`{column}`) < double('infinity')
        AND NOT array_contains(`{column}`, double('-infinity'))
        AND (array_max(`{column}`) > 0 OR array_min(`{column}`) < 0), false)""")


def unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid vectors and a matrix of those vectors, L2-normalized."""
    has_expected_size = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(
        False
    )
    matrix = to_matrix(vectors.filter(has_expected_size), dimensions)
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    indices = np.flatnonzero(has_expected_size.to_numpy(zero_copy_only=False))[is_valid]
    return indices, normalize_rows(matrix[is_valid] / max_abs[is_valid, None])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null components become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(-1, dimensions)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
