"""Customer segment prediction from purchase behaviour.

The model is quadratic discriminant analysis (QDA): each segment is a Gaussian over a few
behavioural features. Its sufficient statistics are sums, so training is a single aggregation.
Subtracting a customer's own contribution gives a leave-one-out model without label leakage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.vectors import to_matrix
from lakeshore.operators.customers import current_versions
from lakeshore.operators.keyed import lookup_join
from lakeshore.storage.scratch import checkpoint_with_stats

# Approximate number of customers and segments per scoring task, regardless of input size.
_TILE_CUSTOMERS = 50_000
_TILE_SEGMENTS = 256

# Pseudo-count that shrinks each segment's Gaussian toward the global distribution.
_PRIOR_CUSTOMERS = 2.0


def _mean_log(column: str) -> str:
    return f"avg(if(abs({column}) < double('infinity'), log1p(abs({column})), NULL))"


_FEATURES = (
    _mean_log("double(quantity)"),
    _mean_log("unit_price"),
    _mean_log("total_amount"),
    _mean_log("sku_sales"),
    "avg(int(weekday(sale_date) >= 5))",
    "ln(count(*))",
)
_FEATURE_VECTOR_SIZE = len(_FEATURES) + 1


def predict_segments(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Return ``known_segment`` and ``predicted_segment`` for each active customer with a sale."""
    active_customers = current_versions(customer_dim, "segment")
    customers = checkpoint_with_stats(
        _build_customer_features(sales).join(active_customers, "customer_id")
    )
    segments = checkpoint_with_stats(
        customers.dropna(subset="segment").groupBy("segment").agg(_moments())
    )
    n_customers, flat_moments = customers.agg(F.count("*"), _moments()).first()
    global_moments = np.array(flat_moments, float).reshape(
        _FEATURE_VECTOR_SIZE, _FEATURE_VECTOR_SIZE
    )

    def predict_tile(customer_tile: pa.Table, segment_tile: pa.Table) -> pa.Table:
        return _select_best_segments(
            customer_tile, segment_tile.sort_by("segment"), global_moments
        )

    n_tile_rows = n_customers // _TILE_CUSTOMERS + 1
    n_tile_columns = segments.count() // _TILE_SEGMENTS + 1
    tiled_customers = customers.selectExpr(
        "*",
        f"pmod(hash(customer_id), {n_tile_rows}) AS tile_row",
        f"explode(sequence(0, {n_tile_columns - 1})) AS tile_column",
    )
    tiled_segments = segments.selectExpr(
        "*",
        f"explode(sequence(0, {n_tile_rows - 1})) AS tile_row",
        f"pmod(hash(segment), {n_tile_columns}) AS tile_column",
    )
    tile_keys = ["tile_row", "tile_column"]
    tiles = tiled_customers.groupBy(tile_keys).cogroup(
        tiled_segments.groupBy(tile_keys)
    )
    schema = "customer_id string, known_segment string, loss double, segment string"
    by_customer = tiles.applyInArrow(predict_tile, schema).groupBy(
        "customer_id", "known_segment"
    )
    return by_customer.agg(
        F.expr("min(struct(loss, segment)).segment AS predicted_segment")
    )


def _build_customer_features(sales: DataFrame) -> DataFrame:
    """Build a feature vector for each customer.

    Vectors start with a constant 1, so their summed outer products contain the count, sums and
    cross-products. SKUs are frequency-encoded to distinguish buyers of popular products from
    buyers of long-tail products.
    """
    sku_counts = checkpoint_with_stats(
        sales.groupBy("product_sku").agg(F.count("*").alias("sku_sales"))
    )
    # Round to multiples of 2**-10, which sum exactly, so the model is independent of row order.
    features = (f"coalesce(rint(1024 * {feature}) / 1024, 0)" for feature in _FEATURES)
    by_customer = lookup_join(sales, sku_counts, ["product_sku"]).groupBy("customer_id")
    return by_customer.agg(F.expr(f"array(1D, {', '.join(features)}) AS features"))


def _moments() -> Column:
    products = (
        f"sum(features[{i}] * features[{j}])"
        for i in range(_FEATURE_VECTOR_SIZE)
        for j in range(_FEATURE_VECTOR_SIZE)
    )
    return F.expr(f"array({', '.join(products)}) AS moments")


def _select_best_segments(
    customers: pa.Table, segments: pa.Table, global_moments: np.ndarray
) -> pa.Table:
    """Select each customer's most likely segment in this tile, using leave-one-out scoring.

    The segment is null if no segment in the tile has any other members.
    """
    features = to_matrix(customers["features"], _FEATURE_VECTOR_SIZE)
    segment_names = segments["segment"].combine_chunks()
    known_indices = (
        pc.index_in(customers["segment"], segment_names).fill_null(-1).to_numpy()
    )
    best_scores = np.full(len(features), -np.inf)
    best_indices = np.zeros(len(features), np.int64)
    for segment_index, moments in enumerate(
        to_matrix(segments["moments"], _FEATURE_VECTOR_SIZE**2)
    ):
        moments = moments.reshape(1, _FEATURE_VECTOR_SIZE, _FEATURE_VECTOR_SIZE)
        members = features[known_indices == segment_index]
        scores = _log_posterior(features, moments, global_moments)
        leave_one_out_moments = moments - members[:, :, None] * members[:, None, :]
        scores[known_indices == segment_index] = _log_posterior(
            members, leave_one_out_moments, global_moments
        )
        best_indices[scores > best_scores] = segment_index
        best_scores = np.maximum(best_scores, scores)
    predictions = segments["segment"].take(
        pa.array(best_indices, mask=np.isinf(best_scores))
    )
    columns = [
        customers["customer_id"],
        customers["segment"],
        -best_scores,
        predictions,
    ]
    return pa.table(columns, ["customer_id", "known_segment", "loss", "segment"])


def _log_posterior(
    features: np.ndarray, moments: np.ndarray, global_moments: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized log posterior of each feature vector.

    ``moments`` defines either one shared Gaussian or one per vector. Empty segments score -inf.
    """
    n_members = moments[:, 0, 0]
    smoothed_moments = moments + global_moments * (
        _PRIOR_CUSTOMERS / global_moments[0, 0]
    )
    smoothed_moments = smoothed_moments / smoothed_moments[:, :1, :1]
    mean = smoothed_moments[:, 0, 1:]
    covariance = smoothed_moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]
    covariance += 1e-4 * np.eye(mean.shape[1])
    deviations = (features[:, 1:] - mean)[:, :, None]
    squared_mahalanobis = (deviations * (np.linalg.inv(covariance) @ deviations)).sum(
        axis=(1, 2)
    )
    with np.errstate(divide="ignore"):
        return (
            np.log(n_members)
            - (np.linalg.slogdet(covariance)[1] + squared_mahalanobis) / 2
        )
