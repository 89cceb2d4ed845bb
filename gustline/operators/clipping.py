"""Iterative sigma clipping, run to convergence because large outliers mask smaller ones in a single pass."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt, try_divide
from pyspark.sql.types import StructType

from gustline.functions.numeric import (
    TOLERANCE,
    is_above,
    is_below,
    is_finite,
    is_outside,
    sigma_bounds,
)
from gustline.operators.series import SeriesOps, apply_per_series
from gustline.schema import OUTLIER_SIGMAS, TURBINE_KEY
from gustline.sources.folders import ScratchSpace

# Maximum number of values per turbine (80 MB) to clip in memory in a single task.
_VALUES_IN_MEMORY = 10_000_000

_RESULT_SCHEMA = (
    "turbine_id bigint, n_values bigint, n_kept bigint, n_rounds int,"
    " min_kept double, max_kept double, mean_kept double"
)


def clip_until_stable(
    readings: DataFrame, sensor: str = "power_output", sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Sigma-clip each turbine's finite values until no outliers remain.

    Return one row per turbine with the number of finite values, the number of passes that removed any, and the
    count, min, max and mean of the remaining values.
    """
    if sigmas < 1:
        raise ValueError("below one deviation, clipping can remove every value")

    def clip_in_memory(table: pa.Table) -> pa.Table:
        inliers, n_passes = _clip(table["value"].to_numpy(), sigmas)
        return pa.table(
            {
                "turbine_id": table["turbine_id"][:1],
                "n_values": [table.num_rows],
                "n_kept": [inliers.size],
                "n_rounds": pa.array([n_passes], pa.int32()),
                "min_kept": [inliers.min()],
                "max_kept": [inliers.max()],
                "mean_kept": [inliers.mean()],
            }
        )

    def clip_series(df: DataFrame, series: SeriesOps) -> DataFrame:
        if series.most_rows <= _VALUES_IN_MEMORY:
            return df.groupBy("turbine_id").applyInArrow(clip_in_memory, _RESULT_SCHEMA)
        return _clip_across_tasks(df, series, sigmas)

    values = readings.where(is_finite(sensor)).select(
        "turbine_id", col(sensor).alias("value")
    )
    return apply_per_series(values, TURBINE_KEY, clip_series)


def _clip(values: np.ndarray, sigmas: float) -> tuple[np.ndarray, int]:
    n_passes = 0
    while values.min() < values.max():
        is_inlier = (
            np.abs(values - values.mean()) <= sigmas * values.std(ddof=1) + TOLERANCE
        )
        if is_inlier.all():
            break
        values, n_passes = values[is_inlier], n_passes + 1
    return values, n_passes


def _clip_across_tasks(
    values: DataFrame, series: SeriesOps, sigmas: float
) -> DataFrame:
    """Sigma-clip turbines too large for one task's memory by aggregating a histogram of their values in each pass.

    Each pass keeps a contiguous range of values, so the only state between passes is one row per turbine.
    """
    scratch = ScratchSpace(values.sparkSession)
    histogram = scratch.stage(
        values.groupBy("turbine_id", "value").agg(count("*").alias("n"))
    )
    pending_df = histogram.groupBy("turbine_id").agg(
        F.sum("n").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    minimum = col("min_kept")
    maximum = col("max_kept")
    lower, upper = sigma_bounds(col("mean_kept"), col("std_kept"), sigmas)
    has_outliers = (
        (minimum < maximum)
        & is_finite("std_kept")
        & (is_below(minimum, lower) | is_above(maximum, upper))
    )
    next_bounds = greatest("low", lower).alias("low"), least("high", upper).alias(
        "high"
    )
    converged_dfs = []
    while not converged_dfs or not pending_df.isEmpty():
        inliers = series.look_up(histogram, pending_df).where(
            ~is_outside(col("value"), col("low"), col("high"))
        )
        stats_df = scratch.stage(
            _compute_histogram_stats(inliers, series).withColumn(
                "n_rounds", lit(len(converged_dfs))
            )
        )
        converged_dfs.append(stats_df.where(~has_outliers))
        pending_df = stats_df.where(has_outliers).select(
            "turbine_id", "n_values", *next_bounds
        )
    return reduce(DataFrame.unionByName, converged_dfs).select(
        StructType.fromDDL(_RESULT_SCHEMA).names
    )


def _compute_histogram_stats(histogram: DataFrame, series: SeriesOps) -> DataFrame:
    """Compute per-turbine statistics, using two-pass variance for numerical stability with extreme outliers."""
    value, n = col("value"), col("n")
    variance = try_divide(F.sum(n * (value - col("mean_kept")) ** 2), col("n_kept") - 1)
    return (
        series.annotate(histogram, {"n_kept": F.sum(n), "total": F.sum(value * n)})
        .withColumn("mean_kept", col("total") / col("n_kept"))
        .groupBy("turbine_id", "n_values", "low", "high", "n_kept", "mean_kept")
        .agg(
            F.min(value).alias("min_kept"),
            F.max(value).alias("max_kept"),
            sqrt(variance).alias("std_kept"),
        )
    )
