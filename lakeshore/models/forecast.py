"""Daily sales count forecasts by region and customer segment.

All series share the same calendar factors (day-of-week seasonality times trend), which can be
estimated far more reliably from the aggregate than from any single series. Only the level is
estimated per series. For high-volume series, a seasonal naive forecast that repeats the last week
may be more accurate, so it is blended in with a weight chosen by backtesting on the training
period. The fact table is aggregated to daily counts first, so each series has at most one row per
day.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.storage.scratch import checkpoint

_SERIES_KEYS = ["region_id", "customer_segment"]

# Candidate weights for the seasonal naive forecast.
_BLEND_WEIGHTS = np.linspace(0, 1, 11)


@dataclass(frozen=True)
class LookbackConfig:
    """Candidate lookback windows for the level (in days) and the trend window (in weeks)."""

    level_spans: tuple[int, ...] = (4, 7, 14, 28, 56)
    trend_weeks: int = 26


def backtest_daily_sales(
    sales: DataFrame, horizon: int = 14, lookback: LookbackConfig = LookbackConfig()
) -> DataFrame:
    """Forecast the last ``horizon`` days from all earlier data and return forecasts and actuals."""
    daily_counts = checkpoint(
        sales.groupBy(*_SERIES_KEYS, F.unix_date("sale_date").alias("day")).count()
    )
    totals = (
        daily_counts.groupBy("day")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    end = int(totals["day"].max()) + 1 if len(totals) else 0
    split = end - horizon
    start = min(int(totals["day"].min()), split) if len(totals) else split
    validation_cutoffs = range(split - start - horizon, 4 * 7, -7)
    factors_by_cutoff = {
        n_days: _estimate_calendar_factors(
            _fill_missing_days(totals, start, start + n_days), horizon, lookback
        )
        for n_days in (*validation_cutoffs, split - start)
    }

    def blend_forecasts(history: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
        past_factors, future_factors = np.split(
            factors_by_cutoff[len(history)], [len(history)]
        )
        seasonal_naive = np.resize(np.pad(history, (7, 0))[-7:], horizon)
        return (
            weights * seasonal_naive
            + (1 - weights)
            * _estimate_level(history, past_factors, lookback)
            * future_factors
        )

    def evaluate_weights(counts: pd.DataFrame) -> pd.DataFrame:
        history = _fill_missing_days(counts, start, split)
        errors = np.zeros(len(_BLEND_WEIGHTS))
        for n_days in validation_cutoffs:
            predictions = blend_forecasts(history[:n_days], _BLEND_WEIGHTS[:, None])
            errors += np.abs(predictions - history[n_days : n_days + horizon]).sum(
                axis=1
            )
        # Convert errors to integers so that their sum does not depend on aggregation order.
        return pd.DataFrame(
            {"weight": _BLEND_WEIGHTS, "error": np.rint(1000 * errors).astype(np.int64)}
        )

    errors = daily_counts.groupBy(*_SERIES_KEYS).applyInPandas(
        evaluate_weights, "weight double, error bigint"
    )
    ranked_weights = (
        errors.groupBy("weight")
        .agg(F.sum("error").alias("error"))
        .orderBy("error", "weight")
    )
    best_weight = next((row.weight for row in ranked_weights.take(1)), 0.0)

    def forecast_series(counts: pd.DataFrame) -> pd.DataFrame:
        history = _fill_missing_days(counts, start, split)
        if not history.any():
            return pd.DataFrame()
        return pd.DataFrame(
            {
                **counts[_SERIES_KEYS].iloc[0],
                "day": np.arange(split, end),
                "actual": _fill_missing_days(counts, split, end),
                "forecast": blend_forecasts(history, best_weight),
            }
        )

    schema = "region_id bigint, customer_segment string, day int, actual bigint, forecast double"
    forecasts = daily_counts.groupBy(*_SERIES_KEYS).applyInPandas(
        forecast_series, schema
    )
    sale_date = F.date_from_unix_date("day").alias("sale_date")
    return forecasts.select(*_SERIES_KEYS, sale_date, "actual", "forecast")


def _fill_missing_days(counts: pd.DataFrame, start: int, end: int) -> np.ndarray:
    return (
        counts.set_index("day")["count"]
        .reindex(range(start, end), fill_value=0)
        .to_numpy()
    )


def _estimate_calendar_factors(
    totals: np.ndarray, horizon: int, lookback: LookbackConfig
) -> np.ndarray:
    """Estimate the relative sales volume for each day of the history and forecast horizon."""
    n_days, n_weeks = len(totals), len(totals) // 7
    weeks = totals[n_days - 7 * n_weeks :].reshape(n_weeks, 7)
    if not weeks.any():
        return np.ones(n_days + horizon)
    day_offsets = np.arange(-n_days, horizon)
    weekday_factors = weeks.sum(axis=0) / weeks.sum() * 7
    growth = _estimate_weekly_growth(weeks.sum(axis=1)[-lookback.trend_weeks :])
    return weekday_factors[day_offsets % 7] * growth ** (
        np.maximum(day_offsets, -7 * lookback.trend_weeks) / 7
    )


def _estimate_weekly_growth(volumes: np.ndarray) -> float:
    """Estimate the weekly growth factor from the median ratio at a lag of half the window.

    Returns 1.0 (no growth) if there are fewer than 8 weeks or any week has no sales.
    """
    if len(volumes) < 8 or not volumes.all():
        return 1.0
    lag = len(volumes) // 2
    return float(np.median(volumes[lag:] / volumes[:-lag]) ** (1 / lag))


def _estimate_level(
    history: np.ndarray, factors: np.ndarray, lookback: LookbackConfig
) -> float:
    """Return the median level over the longest recent window consistent with all shorter ones.

    Longer windows reduce noise, while non-overlapping confidence intervals indicate a level shift,
    such as a large customer changing segment (Lepski, 1991). The median is robust to one-off orders.
    """
    is_trading_day = factors > 0
    levels = (history[is_trading_day] / factors[is_trading_day])[
        -lookback.level_spans[-1] :
    ]
    noise = np.abs(np.diff(levels)).mean() if len(levels) > 1 else 0.0
    low, high, level = -np.inf, np.inf, 0.0
    for window_days in lookback.level_spans:
        estimate = float(np.median(levels[-window_days:]))
        margin = 2 * noise / np.sqrt(window_days)
        low = max(low, estimate - margin)
        high = min(high, estimate + margin)
        if low > high:
            break
        level = estimate
    return level
