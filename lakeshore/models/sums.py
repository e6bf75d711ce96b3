"""Distributed matrix aggregation shared by the model trainers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import to_lists, to_matrix


def sum_matrix(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build one matrix per task with ``accumulate(batch, acc)`` and return their sum.

    Each task emits only its nonzero matrix rows, which are shuffled and summed by row index. The
    data collected to the driver is bounded by ``shape``, regardless of table or cluster size.
    """
    n_cols = shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in batches:
            accumulate(batch, acc)
        row_indices = np.flatnonzero(acc.any(axis=1))
        yield pa.record_batch(
            {"position": row_indices, "values": to_lists(acc[row_indices])}
        )

    sum_exprs = ", ".join(f"sum(`values`[{column}])" for column in range(n_cols))
    row_sums = (
        df.mapInArrow(sum_partition, "position bigint, `values` array<double>")
        .groupBy("position")
        .agg(F.expr(f"array({sum_exprs}) AS `values`"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix[row_sums["position"].to_numpy()] = to_matrix(row_sums["values"], n_cols)
    return matrix


def add_rows(acc: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add ``rows`` into ``acc[indices]`` in place, accumulating duplicate indices."""
    order = np.argsort(indices, kind="stable")
    unique_indices, offsets = np.unique(indices[order], return_index=True)
    acc[unique_indices] += np.add.reduceat(rows[order], offsets)
