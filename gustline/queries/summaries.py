"""Daily aggregates and baselines computed from the stored readings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import fleet, summaries
from gustline.operators.anomalies import (
    MEAN_POWER_METRIC,
    compute_baseline,
    compute_totals_baseline,
)
from gustline.queries import TARGET_DATE
from gustline.schema import WINDOW_DAYS
from gustline.sources.dataset import read_table
from gustline.sources.store import Store, read_history


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean power per turbine and day."""
    return summaries.daily_summary(_read_stored_readings(spark, data_dir))


def daily_summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary plus power standard deviation, wind speed statistics and mean wind direction."""
    return summaries.extended_daily_summary(_read_stored_readings(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total output per turbine and day, the metric used for anomaly detection."""
    return summaries.daily_totals(_read_stored_readings(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily energy as the sum of hourly means, so it is comparable across reporting intervals."""
    return summaries.daily_energy(_read_stored_readings(spark, data_dir))


def group_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily energy for each turbine group and for the whole fleet."""
    return fleet.aggregate_group_output(
        daily_energy(spark, data_dir), read_table(spark, data_dir, "turbine_groups")
    )


def capacity_factor_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily capacity factor (output as a fraction of rated power) per turbine model."""
    metadata_df = read_table(spark, data_dir, "turbine_metadata")
    return fleet.compute_capacity_factors(daily_energy(spark, data_dir), metadata_df)


def baseline_daily_totals(
    spark: SparkSession,
    data_dir: str,
    before_date: datetime.date = TARGET_DATE,
    window_days: int | None = WINDOW_DAYS,
) -> DataFrame:
    """Return the mean and standard deviation of each turbine's daily totals in the window before ``before_date``."""
    return compute_totals_baseline(
        _read_stored_readings(spark, data_dir), before_date, window_days
    )


def baseline_daily_means(
    spark: SparkSession,
    data_dir: str,
    before_date: datetime.date = TARGET_DATE,
    window_days: int | None = None,
) -> DataFrame:
    """Populate the summary table, then return the mean and standard deviation of each turbine's daily mean power."""
    table = Store.temporary(spark).summaries
    table.insert(daily_summary(spark, data_dir), unique=True)
    return compute_baseline(
        read_history(table, before_date, window_days),
        before_date,
        window_days,
        MEAN_POWER_METRIC,
    )


def _read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings")
