"""Voronoi cells for the vector index, trained with spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import (
    DIMENSIONS,
    is_valid_vector,
    normalize_rows,
    to_lists,
    unit_vectors,
)
from lakeshore.models.sums import add_rows, sum_matrix

# Limits the number of centres sent to every task. The index subdivides each cell based on its size.
MAX_CELLS = 2**14

_SEEDING_ROUNDS = 6
_MAX_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class VoronoiCells:
    """Trained cells: ``centres`` determine vector assignment, and ``means`` are the cell centroids.

    Both matrices have L2-normalized rows and are nearly equal once training has converged.
    """

    centres: np.ndarray
    means: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def nearest(self, n_cells: int) -> Column:
        """Return an array column of the ``n_cells`` cells nearest to a valid ``embedding``."""
        centres = self.centres

        def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                _, matrix = unit_vectors(vectors, centres.shape[1])
                yield to_lists(find_nearest_centres(matrix, centres, n_cells))

        return F.arrow_udf(find_nearest_cells, "array<int>").asNondeterministic()(
            "embedding"
        )

    def distance_to_mean(self) -> Column:
        """Return the cosine distance from a valid ``embedding`` to the centroid of its ``cell``."""
        means = self.means

        def compute_distances(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            _, matrix = unit_vectors(vectors, means.shape[1])
            return pa.array(
                np.maximum(1 - (matrix * means[cells.to_numpy()]).sum(axis=1), 0)
            )

        return F.arrow_udf(compute_distances, "double")("embedding", "cell")


def train_cells(
    vectors: DataFrame,
    n_cells: int | None = None,
    dimensions: int = DIMENSIONS,
    convergence_threshold: float = 0.98,
    max_iterations: int = 40,
) -> VoronoiCells:
    """Train up to ``n_cells`` cells, defaulting to ``sqrt(number of vectors) / 4``.

    Each iteration assigns all vectors and moves the centres to the cell means. Training stops when
    the fraction of unchanged assignments reaches ``convergence_threshold``, and warns if it has not
    converged after ``max_iterations``. The result does not depend on the input partitioning.
    """
    valid_vectors = vectors.where(is_valid_vector("embedding", dimensions)).select(
        "vector_id", "embedding"
    )
    if n_cells is None:
        n_cells = min(max(math.isqrt(valid_vectors.count()) // 4, 1), MAX_CELLS)
    if not 1 <= n_cells <= MAX_CELLS:
        raise ValueError(f"n_cells must be from 1 to {MAX_CELLS}, got {n_cells}")
    centres = _seed_centres(valid_vectors, n_cells, dimensions)
    if not len(centres):
        return VoronoiCells(centres, centres)

    embeddings = vectors.select("embedding")
    means, _ = _run_kmeans_iteration(embeddings, centres)
    for _ in range(max_iterations):
        next_means, unchanged_fraction = _run_kmeans_iteration(
            embeddings, means, previous=centres
        )
        if unchanged_fraction >= convergence_threshold:
            break
        centres, means = means, next_means
    else:
        warnings.warn(
            f"the cells have not settled after {max_iterations} passes", stacklevel=2
        )
    return VoronoiCells(centres, means)


def find_nearest_centres(
    matrix: np.ndarray, centres: np.ndarray, n_cells: int = 1
) -> np.ndarray:
    """Return the indices of each normalized row's nearest centres, in no particular order."""
    n_cells = min(n_cells, len(centres))
    indices = np.empty((len(matrix), n_cells), dtype=np.int32)
    batch_size = _MAX_SCORES_PER_BATCH // max(len(centres), 1)
    for start in range(0, len(matrix), batch_size):
        # Quantize the scores so identical vectors get the same cell regardless of batch position.
        scores = np.floor(matrix[start : start + batch_size] @ (centres.T * 2**30))
        if n_cells == 1:
            indices[start : start + batch_size, 0] = scores.argmax(axis=1)
        else:
            indices[start : start + batch_size] = np.argpartition(-scores, n_cells - 1)[
                :, :n_cells
            ]
    return indices


def _seed_centres(vectors: DataFrame, n_cells: int, dimensions: int) -> np.ndarray:
    """Sample the initial centres in a few rounds (Bahmani et al., "Scalable k-means++", 2012).

    Each round samples from all vectors, weighted by distance to the nearest existing seed. It
    divides an exponential variate by that distance and takes the vectors with the smallest results.
    """
    seeds = np.empty((0, dimensions))
    for rounds_left in range(min(_SEEDING_ROUNDS, n_cells), 0, -1):
        exp_variate = F.expr(
            f"-ln((pmod(xxhash64(vector_id, {rounds_left}), {2**40}) + 1) / {2**40}D)"
        )
        distance = _distance_to_seeds(seeds) if len(seeds) else F.lit(1.0)
        candidates = vectors.withColumn("distance", distance).where("distance > 0")
        ranked = candidates.orderBy(exp_variate / F.col("distance"), "vector_id")
        sampled = ranked.limit((n_cells - len(seeds)) // rounds_left).toArrow()
        new_seeds = unit_vectors(sampled["embedding"], dimensions)[1]
        seeds = np.vstack(
            [seeds, normalize_rows(np.unique(new_seeds.round(9), axis=0))]
        )
    return seeds


def _distance_to_seeds(seeds: np.ndarray) -> Column:
    def compute_distances(vectors: pa.Array) -> pa.Array:
        _, matrix = unit_vectors(vectors, seeds.shape[1])
        return pa.array(
            (
                1
                - (matrix * seeds[find_nearest_centres(matrix, seeds)[:, 0]]).sum(
                    axis=1
                )
            ).round(9)
        )

    return F.arrow_udf(compute_distances, "double").asNondeterministic()("embedding")


def _run_kmeans_iteration(
    embeddings: DataFrame, centres: np.ndarray, previous: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Return the cell means and the fraction of assignments unchanged from ``previous``."""
    n_cells, dimensions = centres.shape

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        _, matrix = unit_vectors(batch[0], dimensions)
        cells = find_nearest_centres(matrix, centres)
        is_unchanged = cells == (
            cells if previous is None else find_nearest_centres(matrix, previous)
        )
        add_rows(
            acc, cells[:, 0], np.hstack([matrix, is_unchanged, np.ones_like(cells)])
        )

    totals = sum_matrix(embeddings, accumulate, (n_cells, dimensions + 2))
    n_unchanged, n_vectors = totals[:, dimensions:].sum(axis=0)
    return (
        _normalize_centroids(totals[:, :dimensions], centres),
        n_unchanged / n_vectors,
    )


def _normalize_centroids(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """L2-normalize the per-cell sums. Empty cells keep their current centre."""
    return np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centres)
