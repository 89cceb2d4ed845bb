"""Statistical outlier detection on the raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from gustline.operators import outliers
from gustline.operators.cleaning import CleaningRules, clean, replace_nans_with_nulls
from gustline.operators.clipping import clip_until_stable
from gustline.operators.limits import enforce_limits, has_usable_power
from gustline.operators.outliers import DeviationTest, QuartileTest
from gustline.schema import FEED_COLUMNS, TURBINE_DAY_KEY
from gustline.sources.dataset import read_table


def outliers_std_flag(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "power_output",
    action: str = "flag",
) -> DataFrame:
    """Flag readings more than three standard deviations from their turbine's mean."""
    return outliers.handle_outliers(
        _read_rows_within_limits(spark, data_dir), DeviationTest(), sensor, action
    )


def outliers_std_drop(
    spark: SparkSession, data_dir: str, sensor: str = "power_output"
) -> DataFrame:
    """Drop readings more than three standard deviations from their turbine's mean."""
    return outliers_std_flag(spark, data_dir, sensor, action="drop")


def outliers_iqr_flag(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "power_output",
    action: str = "flag",
) -> DataFrame:
    """Flag readings outside their turbine's interquartile range (IQR) fences."""
    return outliers.handle_outliers(
        _read_rows_within_limits(spark, data_dir), QuartileTest(), sensor, action
    )


def outliers_iqr_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed per turbine-day, using IQR fences instead of the standard deviation test."""
    feed = read_table(spark, data_dir, "raw_readings")
    return clean(
        feed, TURBINE_DAY_KEY, CleaningRules(outlier_test=QuartileTest())
    ).select(*FEED_COLUMNS)


def sensor_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's standard deviation and IQR outlier bounds for wind speed and power."""
    return outliers.compute_outlier_bounds(_read_rows_within_limits(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the power outliers flagged by each test and by both, per turbine and in total."""
    return outliers.count_outliers(_read_rows_within_limits(spark, data_dir))


def sigma_clip_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip each turbine's power until convergence and summarise the remaining values."""
    return clip_until_stable(
        _read_rows_with_turbine_id(spark, data_dir).where(has_usable_power())
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's power quartiles and IQR fences without shuffling the readings."""
    return outliers.estimate_quartile_fences(
        _read_rows_with_turbine_id(spark, data_dir).where(has_usable_power())
    )


def _read_rows_with_turbine_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "raw_readings")
        .where(isnotnull("turbine_id"))
        .select(*FEED_COLUMNS)
    )


def _read_rows_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_nans_with_nulls(
        enforce_limits(_read_rows_with_turbine_id(spark, data_dir))
    )
