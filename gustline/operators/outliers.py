"""Outlier detection for readings that are physically valid but statistically unusual for their turbine."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    stddev_samp,
)

from gustline.functions.numeric import (
    finite_or_null,
    is_finite,
    is_outside,
    nan_to_null,
    quartile_fences,
    sigma_bounds,
    snap_to_zero,
)
from gustline.operators.series import Quantiles, SeriesOps, Statistics, apply_per_series
from gustline.schema import IQR_MULTIPLIER, OUTLIER_SIGMAS, TURBINE_KEY, require_columns

ACTIONS = ("flag", "drop")

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class DeviationTest:
    """Bounds at the mean +/- ``sigmas`` sample standard deviations. Undefined for a single or infinite value."""

    sigmas: float = OUTLIER_SIGMAS

    def statistics(self, value: Column) -> Statistics:
        return {
            "_mean": avg(value),
            "_std": stddev_samp(value),
            "_min": F.min(value),
            "_max": F.max(value),
        }

    def bounds(self) -> tuple[Column, Column]:
        # Clamp the mean to [min, max]; otherwise floating-point error could flag every value in a constant series.
        mean = greatest("_min", least("_mean", "_max"))
        return sigma_bounds(mean, nan_to_null("_std"), self.sigmas)


@dataclass(frozen=True)
class QuartileTest:
    """Bounds at ``factor`` interquartile ranges beyond the exact quartiles. Robust to extreme values."""

    factor: float = IQR_MULTIPLIER

    def statistics(self, value: Column) -> Statistics:
        return {"_quartiles": Quantiles(finite_or_null(value), (0.25, 0.75))}

    def bounds(self) -> tuple[Column, Column]:
        return quartile_fences(get("_quartiles", 0), get("_quartiles", 1), self.factor)


OutlierTest = DeviationTest | QuartileTest


def mark_outliers(
    df: DataFrame, series: SeriesOps, value: Column, tests: Mapping[str, OutlierTest]
) -> DataFrame:
    """Add one flag column per test. Rows for which a test evaluates to null are flagged as outliers."""
    statistics = {
        name: stat
        for test in tests.values()
        for name, stat in test.statistics(value).items()
    }
    flags = {
        name: coalesce(is_outside(value, *test.bounds()), lit(True))
        for name, test in tests.items()
    }
    return series.annotate(df, statistics).withColumns(flags).drop(*statistics)


def handle_outliers(
    readings: DataFrame,
    test: OutlierTest = DeviationTest(),
    sensor: str = "power_output",
    action: str = "drop",
    scope: Sequence[str] = TURBINE_KEY,
) -> DataFrame:
    """Test ``sensor`` for outliers once per ``scope`` group; ``flag`` adds ``is_outlier``, ``drop`` removes them."""
    if action not in ACTIONS:
        raise ValueError(f"unknown outlier action {action!r}; choose from {ACTIONS}")
    require_columns(readings, [*scope, sensor])
    flagged = apply_per_series(
        readings,
        scope,
        lambda df, series: mark_outliers(
            df, series, nan_to_null(sensor), {"is_outlier": test}
        ),
    )
    return (
        flagged
        if action == "flag"
        else flagged.where(~col("is_outlier")).drop("is_outlier")
    )


def count_outliers(readings: DataFrame, sensor: str = "power_output") -> DataFrame:
    """Count outliers flagged by each test and by both, per turbine, plus a total row with a null ``turbine_id``."""
    tests = {"by_std": DeviationTest(), "by_iqr": QuartileTest()}
    counts = {
        "n_rows": count("*"),
        "n_std_outliers": count_if("by_std"),
        "n_iqr_outliers": count_if("by_iqr"),
        "n_both": count_if(col("by_std") & col("by_iqr")),
    }

    def count_per_turbine(df: DataFrame, series: SeriesOps) -> DataFrame:
        flagged = mark_outliers(df, series, nan_to_null(sensor), tests)
        return flagged.groupBy("turbine_id").agg(
            *[column.alias(name) for name, column in counts.items()]
        )

    per_turbine = apply_per_series(
        readings.where(col("turbine_id").isNotNull()), TURBINE_KEY, count_per_turbine
    )
    # A rollup of empty input has no total row, so add a row of zeros that contributes only to the total.
    zero_row = readings.sparkSession.range(1).select(
        *[lit(0).alias(name) for name in counts]
    )
    return (
        per_turbine.unionByName(zero_row, allowMissingColumns=True)
        .rollup("turbine_id")
        .agg(
            grouping("turbine_id").alias("is_total"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .where((col("is_total") == 1) | col("turbine_id").isNotNull())
        .drop("is_total")
    )


def compute_outlier_bounds(
    readings: DataFrame, sensors: Sequence[str] = ("wind_speed", "power_output")
) -> DataFrame:
    """Compute standard deviation and IQR bounds per turbine and sensor, using only finite values."""
    std_test = DeviationTest()
    iqr_test = QuartileTest()
    value = col("value")
    statistics = {
        "n_values": count(value),
        **std_test.statistics(value),
        **iqr_test.statistics(value),
    }
    values = readings.unpivot("turbine_id", list(sensors), "sensor", "value").where(
        is_finite(value)
    )
    sensor_stats = apply_per_series(
        values,
        ["turbine_id", "sensor"],
        lambda df, series: series.aggregate(df, statistics),
    )
    bounds = zip(
        ("std_lower", "std_upper", "iqr_lower", "iqr_upper"),
        std_test.bounds() + iqr_test.bounds(),
    )
    return sensor_stats.select(
        "turbine_id",
        "sensor",
        "n_values",
        *[snap_to_zero(bound).alias(name) for name, bound in bounds],
    )


def estimate_quartile_fences(
    readings: DataFrame, sensor: str = "power_output"
) -> DataFrame:
    """Estimate quartiles and IQR fences per turbine, using mergeable sketches to avoid shuffling raw readings."""
    approx_quartiles = (
        readings.where(is_finite(sensor))
        .groupBy("turbine_id")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(sensor, [0.25, 0.75], SKETCH_ACCURACY).alias("quartiles"),
        )
    )
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    lower, upper = quartile_fences(q1, q3, IQR_MULTIPLIER)
    return approx_quartiles.withColumns(
        {"q1": q1, "q3": q3, "lower_fence": lower, "upper_fence": upper}
    ).drop("quartiles")
