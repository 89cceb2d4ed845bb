"""Range checks against physical sensor limits. Bounds are inclusive, and missing values pass."""

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gustline.functions.numeric import is_finite, nan_to_null
from gustline.operators.series import look_up
from gustline.schema import DEFAULT_LIMITS, SENSORS, TURBINE_KEY, Limits

logger = logging.getLogger(__name__)


def limit_violation_flags(
    sensor: str, low: Column | float | None, high: Column | float | None
) -> tuple[Column, Column]:
    """Return two non-null flags: whether the sensor value is below ``low`` and whether it is above ``high``."""
    value = nan_to_null(sensor)
    return coalesce(value < lit(low), lit(False)), coalesce(
        value > lit(high), lit(False)
    )


def within_limits(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return a predicate for rows within ``limits``. Limits on missing columns are skipped with a warning."""
    _warn_missing_sensors(
        [sensor for sensor in limits if sensor not in readings.columns]
    )
    violations = [
        flag
        for name in limits
        if name in readings.columns
        for flag in limit_violation_flags(name, *limits[name])
    ]
    return ~reduce(operator.or_, violations, lit(False))


def has_usable_power() -> Column:
    """Return a predicate for finite, non-negative power output, for jobs that use no other sensor."""
    return is_finite("power_output") & (col("power_output") >= 0)


def enforce_limits(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Drop out-of-range readings. Custom ``limits`` replace the defaults rather than extend them."""
    return readings.where(within_limits(readings, limits))


def enforce_model_limits(
    readings: DataFrame, turbines: DataFrame, model_limits: DataFrame
) -> DataFrame:
    """Drop readings that are out of range for their turbine's model.

    ``model_limits`` has columns ``model_name, sensor, min_value, max_value``. A model listed there is checked
    only against its own limits; all other turbines use the defaults.
    """
    unknown_sensors = (
        model_limits.where(~col("sensor").isin(*SENSORS)).select("sensor").distinct()
    )
    _warn_missing_sensors(
        [row.sensor for row in unknown_sensors.orderBy("sensor").toLocalIterator()]
    )

    def aggregate_bound(sensor: str, side: str) -> Column:
        return F.max(when(col("sensor") == sensor, nan_to_null(f"{side}_value"))).alias(
            f"{sensor}_{side}"
        )

    bounds_struct = struct(
        *[
            aggregate_bound(sensor, side)
            for sensor in SENSORS
            for side in ("min", "max")
        ]
    )
    limits_by_model = model_limits.groupBy("model_name").agg(bounds_struct.alias("own"))
    # This side has one row per model, not per turbine, so it is small enough for an automatic broadcast join.
    limits_by_turbine = turbines.join(limits_by_model, "model_name").select(
        "turbine_id", "own"
    )

    bounds = col("own")
    violations = [
        flag
        for name in SENSORS
        for flag in limit_violation_flags(
            name, bounds[f"{name}_min"], bounds[f"{name}_max"]
        )
    ]
    is_valid = when(bounds.isNull(), within_limits(readings)).otherwise(
        ~reduce(operator.or_, violations)
    )
    return (
        look_up(readings, TURBINE_KEY, limits_by_turbine)
        .where(is_valid)
        .select(*readings.columns)
    )


def _warn_missing_sensors(sensors: list[str]) -> None:
    if sensors:
        logger.warning(
            "Limits are set for sensors that the readings lack: %s", ", ".join(sensors)
        )
