"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process.

Customers with the same dish sit at one or more tables. Predictions depend on the seating
arrangement only through the table count per dish, so these counts are the sampler state.
Generalised Stirling numbers marginalise over all arrangements of ``c`` customers at ``t`` tables
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006; Buntine and Hutter, "A Bayesian
view of the Poisson-Dirichlet process", 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Dishes with more customers are split into equal sections of at most this size, which share one
# draw. This bounds the work per dish while still counting every customer.
SECTION_SIZE = 256

# Sampling grid for the discount and concentration, with a uniform prior over grid points.
DISCOUNTS = np.concatenate([np.arange(5, 70, 5), np.arange(70, 100, 2)]) / 100
CONCENTRATIONS = 2.0 ** np.arange(-2, 14)


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must be between 0 and 1, and the concentration positive"
            )

    def own_share(self, customers, tables, total_customers):
        """Return the probability that the next customer joins an existing table for a dish."""
        return (customers - self.discount * tables) / (
            self.concentration + total_customers
        )

    def parent_share(self, total_customers, total_tables):
        """Return the backoff weight: the probability of a new table with a dish from the parent."""
        new_table_weight = self.concentration + self.discount * total_tables
        return new_table_weight / (self.concentration + total_customers)

    def draw_opening_weight(self, total_tables, rng: np.random.Generator):
        """Sample the auxiliary variable that makes a restaurant's dishes conditionally independent."""
        shape = self.concentration / self.discount + total_tables
        return self.discount * rng.standard_gamma(shape)


def resample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray | float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a new table count for each dish from its conditional distribution.

    Each weight is the restaurant's auxiliary variable times the parent's probability of the dish.
    The conditional probability of ``t`` tables is proportional to ``S(customers, t) * weight ** t``.
    """
    sections = _count_sections(customers)
    sizes = customers // sections
    log_weights = np.log(np.maximum(weights / sections, 1e-300))
    stirling = log_stirling(np.array([discount]))[0]
    tables = np.minimum(sizes, 1)
    for width in 2 ** np.arange(1, SECTION_SIZE.bit_length()):
        size_bucket = np.flatnonzero((sizes > width // 2) & (sizes <= width))
        for dishes in np.array_split(
            size_bucket, len(size_bucket) * width // 65536 + 1
        ):
            logits = stirling[sizes[dishes], 1 : width + 1]
            logits += log_weights[dishes, None] * np.arange(1, width + 1)
            logits -= np.log(rng.standard_exponential(logits.shape))
            tables[dishes] = 1 + logits.argmax(axis=1)
    return tables * sections


def log_stirling(discounts: np.ndarray) -> np.ndarray:
    """Tabulate ``log S(customers, tables)`` up to ``SECTION_SIZE`` for each discount."""
    table = np.full((len(discounts), SECTION_SIZE + 1, SECTION_SIZE + 1), -np.inf)
    table[:, 0, 0] = 0
    for customers in range(SECTION_SIZE):
        occupied = slice(1, customers + 1)
        log_join_weight = np.log(
            customers - discounts[:, None] * np.arange(1, customers + 1)
        )
        log_new = table[:, customers, :customers]
        log_existing = table[:, customers, occupied] + log_join_weight
        table[:, customers + 1, occupied] = np.logaddexp(log_new, log_existing)
        table[:, customers + 1, customers + 1] = 0
    return table


def dish_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Sum the per-dish terms of the seating log-likelihood for each discount in the grid."""
    sections = _count_sections(customers)
    states = customers // sections * (SECTION_SIZE + 1) + np.maximum(
        tables // sections, 1
    )
    state_counts = np.bincount(states, sections)
    observed = np.flatnonzero(state_counts)
    return (
        log_stirling(DISCOUNTS).reshape(len(DISCOUNTS), -1)[:, observed]
        @ state_counts[observed]
    )


def restaurant_log_likelihood(
    total_customers: np.ndarray, total_tables: np.ndarray
) -> np.ndarray:
    """Sum the per-restaurant log-likelihood terms for each discount and concentration in the grid."""
    non_empty = total_customers > 0
    extra_tables = total_tables[non_empty] - 1
    extra_customers = total_customers[non_empty] - 1
    discounts = DISCOUNTS[:, None]
    table_term = _sum_log_rising_factorials(
        CONCENTRATIONS / discounts + 1, extra_tables
    )
    customer_term = _sum_log_rising_factorials(CONCENTRATIONS + 1, extra_customers)
    return extra_tables.sum() * np.log(discounts) + table_term - customer_term


def sample_prior(log_likelihood: np.ndarray, rng: np.random.Generator) -> Prior:
    """Sample hyperparameters, given the total seating log-likelihood at each grid point."""
    grid_index = np.argmax(
        log_likelihood.ravel() + rng.gumbel(size=log_likelihood.size)
    )
    row, column = divmod(grid_index, len(CONCENTRATIONS))
    return Prior(float(DISCOUNTS[row]), float(CONCENTRATIONS[column]))


def _count_sections(customers: np.ndarray) -> np.ndarray:
    return np.maximum(-(-customers // SECTION_SIZE), 1)


def _sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``log(base * (base + 1) * ...)`` over all lengths, for each base."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    return log_gamma(bases[..., None] + unique_lengths) @ counts - len(
        lengths
    ) * log_gamma(bases)
