"""Power curves: measure and predict output by wind speed, and compare expected with actual output."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    try_divide,
)

from gustline.functions.numeric import is_below, is_finite, nan_to_null
from gustline.operators.series import Quantiles, look_up, apply_per_series
from gustline.operators.summaries import with_date
from gustline.schema import TURBINE_KEY, TURBINE_DAY_KEY
from gustline.sources.folders import ScratchSpace

BINS_PER_METRE = 2
SHORTFALL_RATIO = 0.8

# The fleet curve is stored on an evenly spaced wind speed grid; higher speeds are clamped to the last point.
_CURVE_STEP = 0.25
_CURVE_POINTS = 161


def speed_bin() -> Column:
    """Return the wind speed bin index. For example, bin 15 covers [7.5, 8) m/s."""
    return floor(nan_to_null("wind_speed") * BINS_PER_METRE).alias("speed_bin")


def compute_power_curves(readings: DataFrame) -> DataFrame:
    """Compute the reading count, mean power and exact median power per turbine and 0.5 m/s wind speed bin."""
    power = nan_to_null("power_output")
    statistics = {
        "n_readings": count("*"),
        "mean_power": avg(power),
        "median_power": Quantiles(power, (0.5,)),
    }
    curves = apply_per_series(
        readings.select("turbine_id", speed_bin(), "power_output"),
        ["turbine_id", "speed_bin"],
        lambda df, series: series.aggregate(df, statistics),
    )
    return curves.withColumn("median_power", get("median_power", 0))


def compute_power_shortfalls(
    readings: DataFrame, history: DataFrame, min_ratio: float = SHORTFALL_RATIO
) -> DataFrame:
    """Compare each turbine's daily power with the output expected from its power curve in ``history``.

    Readings in speed bins missing from the curve are excluded. Both sides are aggregated by bin before the join.
    """
    curves = history.groupBy("turbine_id", speed_bin()).agg(
        avg("power_output").alias("promised")
    )
    binned = with_date(readings).groupBy(*TURBINE_DAY_KEY, speed_bin())
    return (
        binned.agg(count("*").alias("n"), F.sum("power_output").alias("power"))
        .join(curves, ["turbine_id", "speed_bin"])
        .groupBy(*TURBINE_DAY_KEY)
        .agg(
            F.sum("n").alias("n_matched"),
            F.sum("power").alias("actual_power"),
            F.sum(col("n") * col("promised")).alias("expected_power"),
        )
        .withColumn(
            "is_shortfall",
            is_below(col("actual_power"), col("expected_power") * min_ratio),
        )
    )


def predict_power(
    readings: DataFrame, training: DataFrame, turbines: DataFrame
) -> DataFrame:
    """Add ``expected_power``: the fleet curve interpolated at the reading's wind speed, times the turbine's gain.

    Turbines have similar curve shapes and differ mostly in scale, so the model uses one fleet-wide curve and
    a per-turbine gain fitted by least squares. For a turbine without training data, the gain is estimated
    from its rated power, falling back to 1 (the fleet average).
    """
    grid_point = F.round(_curve_position()).cast("int").alias("point")
    binned_power = ScratchSpace(training.sparkSession).stage(
        training.where(is_finite("power_output") & is_finite("wind_speed"))
        .groupBy("turbine_id", grid_point)
        .agg(count("*").alias("n"), avg("power_output").alias("power"))
    )
    curve = _fit_fleet_curve(binned_power)
    gains = _fit_turbine_gains(binned_power, curve, turbines)

    position = _curve_position()
    lower = get(curve, floor(position).cast("int"))
    upper = get(curve, ceil(position).cast("int"))
    baseline = lower + (upper - lower) * (position - floor(position))
    expected = greatest(baseline * coalesce("gain", lit(1.0)), lit(0.0))
    with_gain = look_up(readings, TURBINE_KEY, gains)
    return with_gain.select(*readings.columns, expected.alias("expected_power"))


def _curve_position() -> Column:
    return least(
        greatest(nan_to_null("wind_speed") / _CURVE_STEP, lit(0)),
        lit(_CURVE_POINTS - 1),
    )


def _fit_fleet_curve(binned_power: DataFrame) -> Column:
    """Return an array of mean power per grid point, weighting turbines equally regardless of reading count."""
    observed_points = sorted(
        binned_power.groupBy("point").agg(avg("power")).collect()
    ) or [(0, 0.0)]
    powers = np.interp(np.arange(_CURVE_POINTS), *zip(*observed_points))
    return lit(powers.round(9))


def _fit_turbine_gains(
    binned_power: DataFrame, curve: Column, turbines: DataFrame
) -> DataFrame:
    baseline, n = get(curve, "point"), col("n")
    fitted_gain = try_divide(
        F.sum(n * baseline * col("power")), F.sum(n * baseline * baseline)
    )
    rated_turbines = turbines.where(is_finite("rated_power") & (col("rated_power") > 0))
    gains = (
        binned_power.groupBy("turbine_id")
        .agg(fitted_gain.alias("gain"))
        .join(rated_turbines, "turbine_id", "full")
    )
    gain_per_megawatt = gains.agg(avg(col("gain") / col("rated_power"))).scalar()
    gain = coalesce("gain", col("rated_power") * gain_per_megawatt)
    return gains.select("turbine_id", F.round(gain, 9).alias("gain"))
