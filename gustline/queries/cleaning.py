"""Cleaning queries over the raw feed: the individual steps and the full pipeline."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import cleaning, limits
from gustline.operators.summaries import filter_by_date
from gustline.plans.quarantine import split_feed
from gustline.queries import TARGET_DATE
from gustline.schema import FEED_COLUMNS, TURBINE_KEY, TURBINE_DAY_KEY
from gustline.sources.dataset import read_table
from gustline.sources.folders import ScratchSpace


def filter_date(
    spark: SparkSession, data_dir: str, target_date: datetime.date = TARGET_DATE
) -> DataFrame:
    """Return the raw rows for ``target_date``, the input to a single-day load."""
    return filter_by_date(_read_raw_feed(spark, data_dir), target_date)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by turbine and timestamp, keeping the first one received."""
    return cleaning.drop_repeats(_read_raw_feed(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with a null timestamp or turbine ID."""
    return cleaning.drop_null_keys(_read_raw_feed(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each turbine's missing sensor values for at most two rows."""
    return cleaning.forward_fill(_read_raw_feed(spark, data_dir))


def forward_fill_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each turbine's missing sensor values for at most ten minutes."""
    return cleaning.forward_fill_timed(_read_raw_feed(spark, data_dir))


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short gaps and drop readings that are still incomplete."""
    return cleaning.handle_missing(_read_raw_feed(spark, data_dir))


def physical_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are within physical limits."""
    return limits.enforce_limits(_read_raw_feed(spark, data_dir))


def physical_limits_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are within the limits for their turbine's model."""
    turbines = read_table(spark, data_dir, "turbine_metadata")
    model_limits = read_table(spark, data_dir, "sensor_limits")
    return limits.enforce_model_limits(
        _read_raw_feed(spark, data_dir), turbines, model_limits
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all cleaning steps, computing forward fills and outlier bounds over each turbine's whole time series."""
    return cleaning.clean(_read_raw_feed(spark, data_dir), TURBINE_KEY)


def clean_readings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all cleaning steps on each turbine-day independently, as single-day loads do."""
    return cleaning.clean(_read_raw_feed(spark, data_dir), TURBINE_DAY_KEY).select(
        *FEED_COLUMNS
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables, and return the quarantined rows with their rejection reasons."""
    _, quarantined = split_feed(
        _read_raw_feed(spark, data_dir), ScratchSpace(spark).path("screened")
    )
    return quarantined


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with a global row number, ordered by turbine and timestamp."""
    return cleaning.add_sort_position(_read_raw_feed(spark, data_dir)).select(
        "sort_position", *FEED_COLUMNS
    )


def _read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.replace_nans_with_nulls(
        read_table(spark, data_dir, "raw_readings").select(*FEED_COLUMNS)
    )
