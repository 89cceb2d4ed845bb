"""Hourly and daily summaries of readings. All use partial aggregation, so they tolerate skew between turbines."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, stddev_samp, to_date

from gustline.functions.numeric import circular_mean, nan_to_null, snap_stddev_to_zero
from gustline.functions.times import at_hour, date_literal
from gustline.schema import TURBINE_DAY_KEY

SUMMARY_COLUMNS = ("min_power_output", "max_power_output", "mean_power_output")


def with_date(readings: DataFrame) -> DataFrame:
    """Derive ``date`` from ``ts``. An existing ``date`` column is kept, which preserves any partitioning by it."""
    return (
        readings
        if "date" in readings.columns
        else readings.withColumn("date", to_date("ts"))
    )


def filter_date_range(
    df: DataFrame, start: datetime.date | None = None, end: datetime.date | None = None
) -> DataFrame:
    """Filter from ``start`` (inclusive) to ``end`` (exclusive), using predicates that can be pushed down."""
    column, dtype = (
        (col("ts"), "timestamp_ntz")
        if "date" not in df.columns
        else (col("date"), "date")
    )
    if start is not None:
        df = df.where(column >= date_literal(start).cast(dtype))
    if end is not None:
        df = df.where(column < date_literal(end).cast(dtype))
    return df


def filter_by_date(df: DataFrame, date: datetime.date) -> DataFrame:
    return filter_date_range(df, date, date + datetime.timedelta(days=1))


def filter_by_dates(readings: DataFrame, dates: Collection[datetime.date]) -> DataFrame:
    return with_date(readings).where(col("date").isin(*map(date_literal, dates)))


def min_max_mean_aggs(sensor: str) -> list[Column]:
    """Return the ``min_``, ``max_`` and ``mean_`` aggregate expressions for one sensor."""
    value = nan_to_null(sensor)
    return [
        F.min(value).alias(f"min_{sensor}"),
        F.max(value).alias(f"max_{sensor}"),
        avg(value).alias(f"mean_{sensor}"),
    ]


def total_power() -> Column:
    """Return an aggregate expression for the sum of power, not weighted by time."""
    return F.sum(nan_to_null("power_output")).alias("total_power_output")


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean power per turbine-day."""
    return (
        with_date(readings)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*min_max_mean_aggs("power_output"))
    )


def extended_daily_summary(readings: DataFrame) -> DataFrame:
    """Compute the daily summary plus reading count, power standard deviation, wind speed and mean wind direction."""
    power = nan_to_null("power_output")
    return (
        with_date(readings)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(
            count("*").alias("n_readings"),
            *min_max_mean_aggs("power_output"),
            snap_stddev_to_zero(stddev_samp(power), avg(power)).alias(
                "std_power_output"
            ),
            *min_max_mean_aggs("wind_speed"),
            circular_mean(nan_to_null("wind_direction")).alias("mean_wind_direction"),
        )
    )


def daily_totals(readings: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute the total power and reading count per turbine-day."""
    by_day = with_date(readings).groupBy(*TURBINE_DAY_KEY, *also_by)
    return by_day.agg(total_power(), count("*").alias("n_readings"))


def hourly_power(readings: DataFrame) -> DataFrame:
    """Compute ``mean_power`` per turbine for each clock hour that has a reading."""
    hour_start = at_hour(to_date("ts"), hour("ts")).alias("hour_start")
    by_hour = readings.groupBy("turbine_id", hour_start)
    return by_hour.agg(avg(nan_to_null("power_output")).alias("mean_power"))


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute MWh per turbine-day as the sum of hourly means, which is independent of the reporting rate."""
    by_day = hourly_power(readings).groupBy(
        to_date("hour_start").alias("date"), "turbine_id"
    )
    return by_day.agg(
        F.sum("mean_power").alias("energy_mwh"), count("*").alias("n_hours")
    )
