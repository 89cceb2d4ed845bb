"""Validation queries for delivered CSV files. Each restores the landing folder from its archive table and reads it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gustline.operators import snapshots, validation
from gustline.operators.validation import ValidatedFiles
from gustline.plans.notices import report_notices
from gustline.schema import READING_COLUMNS
from gustline.sources.dataset import SNAPSHOTS_PATTERN, read_table, restore_landing
from gustline.sources.delivery import Delivery
from gustline.sources.folders import ScratchSpace
from gustline.sources.store import Store


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five reading columns of every well-formed file as strings, with the file path and row number."""
    scratch = ScratchSpace(spark)
    return validation.read_text_rows(restore_landing(data_dir, scratch), scratch)


def csv_read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable files with the failure reason: missing, empty or malformed."""
    results = validation.validate_content(
        *_parse_landing_files(spark, data_dir, keep=lit(False))
    )
    failures = results.where(col("verdict").isin(*validation.READ_FAILURES))
    return failures.select("file_path", col("verdict").alias("reason"))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each file."""
    return validation.find_missing_columns(
        *_parse_landing_files(spark, data_dir, keep=col("row_no") == 0)
    )


def bad_value_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that cannot be cast to its column's type, so that the file can be repaired."""
    return validation.bad_cells(
        *_parse_landing_files(spark, data_dir, keep=isnotnull("faults"))
    )


def source_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group parsed from each file path and its allowed turbine id range."""
    file_paths = read_table(spark, data_dir, "feed_files").select("file_path")
    file_groups = validation.with_group(
        file_paths, read_table(spark, data_dir, "turbine_groups")
    )
    return file_groups.select("file_path", "group_id", "min_id", "max_id")


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation result: accepted, or the reason the whole file was rejected."""
    return _validate_landing_files(spark, data_dir, keep=lit(False)).verdicts.select(
        "file_path", "group_id", "verdict", "n_rows"
    )


def validated_ingest(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return all typed readings from valid files. Invalid files are skipped entirely and reported to ``store``."""
    validated = _validate_landing_files(spark, data_dir)
    report_notices(
        store or Store.temporary(spark), validated.notices(), ScratchSpace(spark)
    )
    return validated.readings().select("file_path", "row_no", *READING_COLUMNS)


def missing_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected turbines that are missing from each group's files."""
    return (
        _validate_landing_files(spark, data_dir, keep=lit(False))
        .missing_turbines()
        .drop("arrived_at")
    )


def out_of_range_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range turbine ids that caused files to be rejected."""
    return _validate_landing_files(spark, data_dir, keep=lit(False)).foreign_ids()


def snapshot_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cumulative snapshot's readings for its snapshot date, with the group and date from its path."""
    day_readings = snapshots.own_day_rows(_validate_landing_snapshots(spark, data_dir))
    return day_readings.select(
        "file_path", "row_no", "group_id", "snapshot_date", *READING_COLUMNS
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per folder and day whether the snapshot was delivered, passed validation and arrived in order."""
    return snapshots.build_snapshot_catalog(
        _validate_landing_snapshots(spark, data_dir)
    )


def snapshot_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late, updated and deleted snapshot readings that the daily load never picks up."""
    return snapshots.find_ignored_changes(
        _validate_landing_snapshots(spark, data_dir, all_days=True)
    )


def _parse_landing_files(
    spark: SparkSession, data_dir: str, keep: Column
) -> tuple[Delivery, DataFrame]:
    scratch = ScratchSpace(spark)
    delivery = restore_landing(data_dir, scratch)
    return delivery, validation.read_typed_lines(delivery, scratch, keep=keep)


def _validate_landing_files(
    spark: SparkSession, data_dir: str, keep: Column | None = None
) -> ValidatedFiles:
    scratch = ScratchSpace(spark)
    groups = read_table(spark, data_dir, "turbine_groups")
    return validation.validate(
        restore_landing(data_dir, scratch), groups, scratch, keep=keep
    )


def _validate_landing_snapshots(
    spark: SparkSession, data_dir: str, all_days: bool = False
) -> ValidatedFiles:
    scratch = ScratchSpace(spark)
    groups = read_table(spark, data_dir, "turbine_groups")
    delivery = restore_landing(data_dir, scratch, SNAPSHOTS_PATTERN)
    return snapshots.validate_snapshots(delivery, groups, scratch, all_days=all_days)
