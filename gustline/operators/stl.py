"""Robust seasonal-trend decomposition by local regression, with daily and weekly seasonality.

The method is STL (Cleveland, Cleveland, McRae and Terpenning, 1990), applied to each period in turn
as in MSTL (Bandara, Hyndman and Bergmeir, 2021). Missing hours get zero weight and are never imputed.

Spark aggregates the readings by hour and fits each turbine in a single task. That is at most 8,784 rows per turbine
per year, regardless of the reporting rate.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gustline.functions.numeric import TOLERANCE, is_above, is_finite
from gustline.functions.times import hours_since_epoch

DAY, WEEK = 24, 168

# Anomaly threshold in robust standard deviations. It is high because remainders are heavy-tailed.
REMAINDER_SIGMAS = 6.0

# Half-widths of the smoothing windows: in cycles for the seasonal components, in hours for the trend.
SEASONAL_HALF_WINDOW = 8
TREND_HALF_WINDOW = 140

_ROBUST_ITERATIONS = 3
_MIN_WEEKS = 3
_MIN_WEIGHT = 1e-6
_MIN_SCALE = 0.025
_P90_SIGMAS = 1.645
_MAX_GAP_HOURS = (SEASONAL_HALF_WINDOW + 2) * WEEK
_COMPONENTS = ("trend", "daily_seasonal", "weekly_seasonal")


def decompose(hourly: DataFrame, sigmas: float = REMAINDER_SIGMAS) -> DataFrame:
    """Add ``trend``, ``daily_seasonal``, ``weekly_seasonal`` and ``remainder``, which sum to ``mean_power``.

    ``is_anomaly`` flags remainders beyond ``sigmas`` robust standard deviations. The scale uses the 90th percentile of
    the turbine's absolute remainders, so outliers cannot mask each other. The median would be too small, because a
    turbine spends most hours idle or at full power. The scale is floored at 2.5% of its median operating power.
    """
    valid_df = hourly.where(is_finite("mean_power") & col("hour_start").isNotNull())
    schema = hourly.withColumns(
        {name: lit(None).cast("double") for name in (*_COMPONENTS, "spread")}
    ).schema
    return (
        valid_df.withColumn("hour", hours_since_epoch(col("hour_start")))
        .groupBy("turbine_id")
        .applyInArrow(_fit_turbine, schema)
        .withColumn("remainder", col("mean_power") - sum(map(col, _COMPONENTS)))
        .withColumn("is_anomaly", is_above(F.abs("remainder"), col("spread") * sigmas))
        .drop("spread")
    )


def _fit_turbine(turbine: pa.Table) -> pa.Table:
    """Fit on an hourly grid padded to whole weeks. Gaps too long for any smoother are shortened by whole weeks."""
    turbine = turbine.sort_by("hour")
    gaps = np.diff(turbine["hour"].to_numpy())
    indices = np.r_[0, np.cumsum(np.minimum(gaps, _MAX_GAP_HOURS + gaps % WEEK))]
    power, observed = np.zeros((2, (indices[-1] // WEEK + 1) * WEEK))
    power[indices], observed[indices] = turbine["mean_power"].to_numpy(), 1.0
    components = [component[indices] for component in _fit_components(power, observed)]
    robust_std = (
        np.quantile(np.abs(power[indices] - sum(components)), 0.9, method="lower")
        / _P90_SIGMAS
    )
    spread = np.full(
        indices.size, max(robust_std, _MIN_SCALE * _median_operating_power(power))
    )
    fitted = turbine.drop_columns("hour")
    for name, values in zip((*_COMPONENTS, "spread"), (*components, spread)):
        fitted = fitted.append_column(name, pa.array(values))
    return fitted


def _median_operating_power(power: np.ndarray) -> float:
    """Return the median absolute power over the hours with non-zero output."""
    return np.median(np.abs(power[power != 0])) if power.any() else 0.0


def _robust_weights(residuals: np.ndarray, scale: float) -> np.ndarray:
    """Return bisquare weights that keep decaying past the cutoff, so the largest outliers get the least weight."""
    scaled = np.abs(residuals) / (6 * scale + TOLERANCE)
    return np.maximum(
        (1 - np.minimum(scaled, 1) ** 2) ** 2, _MIN_WEIGHT / np.maximum(scaled, 1) ** 2
    )


def _fit_components(
    power: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # One or two observations of an hour of the week are too few to distinguish seasonality from noise.
    has_min_weeks = np.resize(
        observed.reshape(-1, WEEK).sum(axis=0) >= _MIN_WEEKS, power.size
    )
    weights = observed * _robust_weights(power, _median_operating_power(power))
    weekly = np.zeros_like(power)
    trend = _local_linear_regression(power, weights, TREND_HALF_WINDOW)
    for iteration in range(_ROBUST_ITERATIONS + 1):
        daily = _smooth_seasonal(power - trend - weekly, weights, DAY)
        # The weekly component has the fewest samples, so fit it only after outliers have been downweighted.
        if iteration > 0:
            weekly = has_min_weeks * _smooth_seasonal(
                power - trend - daily, weights * has_min_weeks, WEEK
            )
        trend = _local_linear_regression(
            power - daily - weekly, weights, TREND_HALF_WINDOW
        )
        residuals = power - trend - daily - weekly
        weights = observed * _robust_weights(
            residuals, np.median(np.abs(residuals[observed > 0]))
        )
    return trend, daily, weekly


def _smooth_seasonal(
    values: np.ndarray, weights: np.ndarray, period: int
) -> np.ndarray:
    """Smooth each cycle-subseries, then subtract the low-frequency drift, which belongs to the trend."""
    kernel = _tricube(
        np.arange(-SEASONAL_HALF_WINDOW, SEASONAL_HALF_WINDOW + 1)
        / SEASONAL_HALF_WINDOW
    )

    def convolve_cycles(series: np.ndarray) -> np.ndarray:
        cycles = np.pad(series, SEASONAL_HALF_WINDOW * period).reshape(-1, period)
        return (sliding_window_view(cycles, kernel.size, axis=0) @ kernel).ravel()

    weight_sum = convolve_cycles(weights)
    smoothed = _safe_divide(convolve_cycles(values * weights), weight_sum)
    return smoothed - _safe_divide(
        _rolling_period_sums(smoothed, period),
        _rolling_period_sums(weight_sum > 0, period),
    )


def _rolling_period_sums(values: np.ndarray, period: int) -> np.ndarray:
    """Return the centred rolling sum over one period, repeating the edge values at both ends."""
    sums = np.convolve(values, np.ones(period), "valid")
    return sums[np.clip(np.arange(values.size) - period // 2, 0, sums.size - 1)]


def _local_linear_regression(
    values: np.ndarray, weights: np.ndarray, half_window: int
) -> np.ndarray:
    """Fit a weighted linear regression around every hour, vectorized by computing the sums as convolutions."""
    offsets = np.arange(-half_window, half_window + 1) / half_window
    kernel = _tricube(offsets)

    def moment(series: np.ndarray, degree: int) -> np.ndarray:
        return np.convolve(series, kernel * offsets**degree)[half_window:-half_window]

    weight_sum = moment(weights, 0)
    mean_x = _safe_divide(moment(weights, 1), weight_sum)
    mean_y = _safe_divide(moment(values * weights, 0), weight_sum)
    variance = _safe_divide(moment(weights, 2), weight_sum) - mean_x**2
    covariance = _safe_divide(moment(values * weights, 1), weight_sum) - mean_x * mean_y
    # Readings clustered within a few hours cannot determine a slope over days, so fall back to the weighted mean.
    return mean_y - mean_x * _safe_divide(
        covariance, np.where(variance > 1e-3, variance, 0)
    )


def _tricube(distance: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.abs(distance) ** 3, 0) ** 3


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
