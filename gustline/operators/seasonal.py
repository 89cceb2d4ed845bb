"""Classical additive decomposition into a moving-average trend, a fixed seasonal component and a residual.

The input has one row per turbine and hour (or day), so window partition sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    hour,
    lit,
    stddev_samp,
    unix_date,
    weekday,
)

from gustline.functions.numeric import is_above, snap_to_zero
from gustline.functions.times import hours_since_epoch
from gustline.schema import ANOMALY_SIGMAS, OUTLIER_SIGMAS


def decompose_by_hour_of_day(
    hourly: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Decompose hourly ``mean_power`` into a 25-hour trend, hour-of-day seasonality and residual; flag anomalies."""
    hour_start = col("hour_start")
    return _decompose(
        hourly,
        "mean_power",
        hours_since_epoch(hour_start),
        hour(hour_start),
        12,
        sigmas,
    )


def decompose_by_weekday(
    totals: DataFrame, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Decompose daily totals into a seven-day trend, day-of-week seasonality and residual; flag anomalies."""
    return _decompose(
        totals, "total_power_output", unix_date("date"), weekday("date"), 3, sigmas
    )


def _decompose(
    df: DataFrame,
    value_col: str,
    time_index: Column,
    season: Column,
    half_width: int,
    sigmas: float,
) -> DataFrame:
    trend_window = (
        Window.partitionBy("turbine_id")
        .orderBy(time_index)
        .rangeBetween(-half_width, half_width)
    )
    detrended = col(value_col) - col("trend")
    residual_std = stddev_samp("residual").over(Window.partitionBy("turbine_id"))
    return (
        df.withColumn("trend", avg(value_col).over(trend_window))
        .withColumn(
            "seasonal", avg(detrended).over(Window.partitionBy("turbine_id", season))
        )
        .withColumn("residual", detrended - col("seasonal"))
        .withColumns(
            {
                component: snap_to_zero(col(component))
                for component in ("trend", "seasonal", "residual")
            }
        )
        .withColumn(
            "is_anomaly",
            coalesce(is_above(F.abs("residual"), residual_std * sigmas), lit(False)),
        )
    )
