"""Extract the source group and snapshot date from an input file's path."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from gustline.functions.coercion import DATE_PATTERN

# Upstream sources name their files or snapshot folders data_group_<number>.
GROUP_PATTERN = r"^data_group_(\d+)"


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def folder_path(path: Column) -> Column:
    return regexp_replace(path, r"/?[^/]*\z", "")


def folder_name(path: Column) -> Column:
    return file_name(folder_path(path))


def landing_group_name(path: Column) -> Column:
    """Return a landing file's group name: its folder name if under ``snapshots/``, otherwise its file name."""
    return when(path.startswith("snapshots/"), folder_name(path)).otherwise(
        file_name(path)
    )


def group_number(group_name: Column) -> Column:
    """Extract the number from a group name, ignoring any suffix; null if the name does not match the pattern."""
    return nullif(regexp_extract(group_name, GROUP_PATTERN, 1), lit("")).try_cast(
        "bigint"
    )


def snapshot_date(path: Column) -> Column:
    """Parse the date from a file named ``YYYY-MM-DD.csv``; null for any other name or an invalid date."""
    return nullif(
        regexp_extract(path, rf"(?:^|/)({DATE_PATTERN})\.csv\z", 1), lit("")
    ).try_cast("date")
