"""Floating-point comparisons and statistics whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    cos,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    when,
    xxhash64,
)

# Rounding error depends on summation order, so a value must exceed a bound by this margin.
TOLERANCE = 1e-9

# A standard deviation this small relative to the mean is rounding error from summing equal values.
_RELATIVE_TOLERANCE = 1e-13


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Sensors send NaN for missing values, but Spark sorts it above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def is_below(value: Column, bound: Column) -> Column:
    return value < bound - TOLERANCE


def is_above(value: Column, bound: Column) -> Column:
    return value > bound + TOLERANCE


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether a value is out of bounds. A null value or null bounds give null, which the caller must handle."""
    return is_below(value, lower) | is_above(value, upper)


def sigma_bounds(
    mean: Column, stddev: Column, sigmas: Column | float
) -> tuple[Column, Column]:
    return mean - stddev * sigmas, mean + stddev * sigmas


def quartile_fences(q1: Column, q3: Column, factor: float) -> tuple[Column, Column]:
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def snap_stddev_to_zero(stddev: Column, mean: Column) -> Column:
    """Round a negligible standard deviation to zero, so that equal values give exactly 0."""
    return when(stddev <= F.abs(mean) * _RELATIVE_TOLERANCE, 0.0).otherwise(stddev)


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform value in [0, 1]. Unlike ``rand``, it is stable across runs and retries."""
    return xxhash64(*key_cols) / 2.0**64 + 0.5


def circular_mean(degrees: Column | str) -> Column:
    """Aggregate angles to the direction of their mean unit vector, in [0, 360); null if the vectors cancel out."""
    mean_sin = avg(sin(radians(degrees)))
    mean_cos = avg(cos(radians(degrees)))
    angle = F.degrees(atan2(mean_sin, mean_cos))
    bearing = (
        when(F.abs(angle) <= 1e-6, 0.0).when(angle < 0, angle + 360).otherwise(angle)
    )
    return when(hypot(mean_sin, mean_cos) >= TOLERANCE, bearing)
