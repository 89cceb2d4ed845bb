"""Data-quality reports on the raw feed and on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import quality
from gustline.schema import TURBINE_KEY, TURBINE_DAY_KEY
from gustline.sources.dataset import read_table


def missing_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbines with missing sensor values and the missing count per sensor."""
    return quality.summarise_missing_values(read_table(spark, data_dir, "raw_readings"))


def limit_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physical limit violations and affected turbines per sensor."""
    return quality.count_limit_violations(read_table(spark, data_dir, "raw_readings"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and retained by each cleaning stage, for per-turbine and per-turbine-day cleaning."""
    scopes = {"turbine": TURBINE_KEY, "turbine_day": TURBINE_DAY_KEY}
    return quality.count_rows_by_stage(
        read_table(spark, data_dir, "raw_readings"), scopes
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings, whether they conflict, and whether keeping the first drops a more complete row."""
    return quality.find_duplicate_readings(read_table(spark, data_dir, "raw_readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods without readings. Imputation does not fill these gaps, so they lower the daily totals."""
    turbines = read_table(spark, data_dir, "turbine_metadata")
    return quality.find_reporting_gaps(
        read_table(spark, data_dir, "raw_readings"), turbines
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily completeness of each registered turbine's stored readings.

    Includes turbine-days with no readings, which anomaly detection never evaluates.
    """
    turbines = read_table(spark, data_dir, "turbine_metadata")
    return quality.compute_completeness(
        read_table(spark, data_dir, "stored_readings"), turbines
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors, whose constant values pass both the limit checks and the outlier tests."""
    return quality.find_stuck_sensor_runs(
        read_table(spark, data_dir, "stored_readings")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrival statistics per turbine."""
    return quality.count_late_arrivals(read_table(spark, data_dir, "raw_readings"))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's turbine ids against the metadata and group ranges, and find turbines that never reported."""
    return quality.find_integrity_violations(
        read_table(spark, data_dir, "raw_readings"),
        read_table(spark, data_dir, "turbine_metadata"),
        read_table(spark, data_dir, "turbine_groups"),
    )


def approx_fleet_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's reporting turbines, distinct readings and typical power as a quick health check."""
    return quality.approx_daily_profile(read_table(spark, data_dir, "raw_readings"))
