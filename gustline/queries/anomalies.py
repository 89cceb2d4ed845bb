"""Anomaly detection queries over daily power output."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import anomalies, fleet
from gustline.operators.cleaning import clean
from gustline.operators.summaries import daily_summary, daily_totals, filter_by_date
from gustline.queries import TARGET_DATE
from gustline.schema import ANOMALY_SIGMAS, TURBINE_DAY_KEY, WINDOW_DAYS
from gustline.sources.dataset import read_table


def attach_baseline(
    spark: SparkSession,
    data_dir: str,
    target_date: datetime.date = TARGET_DATE,
    window_days: int | None = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Return each turbine's cleaned total for ``target_date`` with its historical baseline, anomalous or not."""
    cleaned = clean(
        filter_by_date(read_table(spark, data_dir, "raw_readings"), target_date),
        TURBINE_DAY_KEY,
    )
    history = read_table(spark, data_dir, "stored_readings")
    return anomalies.compare_day(cleaned, history, target_date, window_days, sigmas)


def daily_anomalies(
    spark: SparkSession,
    data_dir: str,
    target_date: datetime.date = TARGET_DATE,
    window_days: int | None = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Return the turbines whose cleaned total for ``target_date`` deviates from their historical baseline."""
    return anomalies.select_anomalies(
        attach_baseline(spark, data_dir, target_date, window_days, sigmas)
    )


def daily_anomalies_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and return the turbine-days with anomalous output."""
    cleaned = clean(read_table(spark, data_dir, "raw_readings"), TURBINE_DAY_KEY)
    return anomalies.select_anomalies(anomalies.compare_days(daily_totals(cleaned)))


def totals_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored turbine-day with its trailing 7-day baseline and anomaly flag."""
    return anomalies.compare_days(_totals(spark, data_dir))


def daily_anomalies_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in stored daily totals, using all of each turbine's earlier days as the baseline."""
    return anomalies.select_anomalies(
        anomalies.compare_days(_totals(spark, data_dir), window_days=None)
    )


def daily_mean_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily mean power, so that missing readings are not mistaken for lost output."""
    means = daily_summary(read_table(spark, data_dir, "stored_readings"))
    compared = anomalies.compare_days(means, measure=anomalies.MEAN_POWER_METRIC)
    return anomalies.select_anomalies(compared, anomalies.MEAN_POWER_METRIC).drop(
        "is_anomaly"
    )


def rolling_quantile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored daily totals with the IQR fences of the previous 7 days."""
    return anomalies.compare_by_quartiles(_totals(spark, data_dir))


def anomalies_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored daily totals with earlier normal days only, so that a fault cannot mask later anomalies."""
    return anomalies.compare_with_normal_days(_totals(spark, data_dir))


def anomaly_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts raised by each combination of history window and threshold."""
    return anomalies.sweep_parameters(
        _totals(spark, data_dir), windows=(3, 7, 14), thresholds=(1.5, 2, 3)
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous days into episodes, each with its total deviation from the baseline."""
    return anomalies.merge_anomaly_episodes(totals_with_baseline(spark, data_dir))


def group_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per group and day to distinguish weather and grid events from single-turbine faults."""
    groups = read_table(spark, data_dir, "turbine_groups")
    return fleet.aggregate_group_anomalies(
        totals_with_baseline(spark, data_dir), groups
    )


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(read_table(spark, data_dir, "stored_readings"))
