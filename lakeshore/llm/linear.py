"""Hashed text features and linear model training shared by the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from lakeshore.llm.arrays import lengths_to_offsets, run_offsets
from lakeshore.llm.texts import iter_slices

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse CSR matrix with one row per text and one column per hash bucket."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def count(
        cls, features: Iterable[tuple[np.ndarray, np.ndarray]], rows: int, bits: int
    ) -> SparseFeatures:
        """Count (row index, hash) features, bucketed by the top ``bits`` bits of the hash."""
        dtype = np.uint32 if (rows + 1) << bits < 1 << 32 else np.uint64
        parts = [
            row_idx.astype(dtype) << bits | (hashes >> 64 - bits).astype(dtype)
            for row_idx, hashes in features
        ]
        keys = np.sort(np.concatenate(parts))
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        counts = np.diff(key_offsets).astype(np.float32)
        row_offsets = np.searchsorted(keys, np.arange(rows + 1, dtype=dtype) << bits)
        return cls(
            row_offsets, (keys & (1 << bits) - 1).astype(np.int32), counts, 1 << bits
        )

    @classmethod
    def of(
        cls, texts: pa.Array, featurise: Callable[[pa.Array], SparseFeatures]
    ) -> SparseFeatures:
        """Featurise texts in batches and concatenate the results."""
        parts = [
            featurise(texts[batch_slice]) for batch_slice in iter_slices(texts)
        ] or [featurise(texts)]
        lengths, buckets, values = zip(
            *((x.lengths, x.buckets, x.values) for x in parts)
        )
        row_offsets = lengths_to_offsets(np.concatenate(lengths))
        return cls(
            row_offsets, np.concatenate(buckets), np.concatenate(values), parts[0].width
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def unit_roots(self) -> SparseFeatures:
        """L1-normalise each row and take square roots, giving unit L2 norm at any text length."""
        totals = np.repeat(self._row_sums(self.values), self.lengths)
        return replace(self, values=np.sqrt(self.values / totals))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the per-bucket weights."""
        products = weights.astype(np.float32, copy=False).take(self.buckets)
        products *= self.values
        return self._row_sums(products).astype(np.float64)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of all rows."""
        total = np.zeros(self.width)
        for rows in np.array_split(
            np.arange(len(row_weights)), len(self.values) // (1 << 20) + 1
        ):
            if len(rows):
                chunk = slice(self.bounds[rows[0]], self.bounds[rows[-1] + 1])
                scaled = (
                    np.repeat(row_weights[rows], self.lengths[rows])
                    * self.values[chunk]
                )
                total += np.bincount(self.buckets[chunk], scaled, self.width)
        return total

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths), values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(values, self.bounds[:-1][non_empty])
        return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    bags: SparseFeatures, positive: np.ndarray, weights: np.ndarray
) -> Objective:
    """Build an objective that returns the weighted log loss and its gradient.

    The parameter vector holds one coefficient per bucket, followed by the intercept.
    """

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = bags.times(params[:-1]) + params[-1]
        errors = weights * (sigmoid(logits) - positive)
        value = weights @ np.logaddexp(0, np.where(positive, -logits, logits))
        return value, np.append(bags.weighted_sum(errors), errors.sum())

    return loss


def minimise(loss: Objective, prior_stds: np.ndarray, steps: int) -> np.ndarray:
    """Find the MAP estimate with L-BFGS, under Gaussian priors with the given standard deviations.

    Parameters with a standard deviation of 0 are fixed at 0. Optimisation stops on convergence or
    after ``steps`` iterations.
    """
    free = np.flatnonzero(prior_stds)

    def to_params(scaled: np.ndarray) -> np.ndarray:
        params = np.zeros(len(prior_stds))
        params[free] = scaled * prior_stds[free]
        return params

    def regularised_loss(scaled: np.ndarray) -> tuple[float, np.ndarray]:
        value, grad = loss(to_params(scaled))
        return value + scaled @ scaled / 2, grad[free] * prior_stds[free] + scaled

    scaled, history = np.zeros(len(free)), deque(maxlen=6)
    value, grad = regularised_loss(scaled)
    for _ in range(steps):
        step = -_newton_step(grad, history)
        while (trial := regularised_loss(scaled + step))[
            0
        ] > value and -grad @ step > 1e-6 * value:
            step /= 2
        if value - trial[0] <= 1e-5 * value:
            break
        history.append((step.astype(np.float32), (trial[1] - grad).astype(np.float32)))
        scaled, (value, grad) = scaled + step, trial
    return to_params(scaled)


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
