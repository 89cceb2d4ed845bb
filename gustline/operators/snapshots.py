"""Cumulative snapshots: ``FOLDER/YYYY-MM-DD.csv`` contains all of a group's readings up to that date.

Only the rows for the snapshot date are loaded from each file. The reports here show what that rule excludes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from gustline.functions.file_names import (
    file_name,
    folder_name,
    folder_path,
    snapshot_date,
)
from gustline.operators.series import SeriesOps, apply_per_series
from gustline.operators.validation import (
    ACCEPTED,
    ValidatedFiles,
    join_file_lines,
    validate,
)
from gustline.schema import READING_KEY, SENSORS
from gustline.sources.delivery import Delivery
from gustline.sources.folders import ScratchSpace


def validate_snapshots(
    delivery: Delivery,
    groups: DataFrame,
    scratch: ScratchSpace,
    time_format: str | None = None,
    all_days: bool = True,
) -> ValidatedFiles:
    """Validate each date-named file in full, deriving its group from the folder name.

    If ``all_days`` is false, only the rows for each file's snapshot date are kept.
    """
    path = concat(lit(f"{delivery.root}/"), "file_path")
    dated_files = delivery.where(snapshot_date(path).isNotNull())
    return validate(
        dated_files,
        groups,
        scratch,
        folder_name(path),
        time_format,
        None if all_days else _is_own_day(),
    )


def own_day_rows(snapshots: ValidatedFiles) -> DataFrame:
    """Return the readings of each accepted snapshot that fall on its ``snapshot_date``."""
    return (
        snapshots.readings()
        .where(_is_own_day())
        .withColumn("snapshot_date", to_date("ts"))
    )


def build_snapshot_catalog(snapshots: ValidatedFiles) -> DataFrame:
    """Report the delivery status and out-of-order flag for every date from a folder's first snapshot to its last."""
    desc_window = Window.partitionBy("folder").orderBy(desc("snapshot_date"))
    row_counts = (
        own_day_rows(snapshots).groupBy("file_path").agg(count("*").alias("n_day_rows"))
    )
    sent_files = _with_folder_and_date(
        snapshots.verdicts.join(row_counts, "file_path", "left")
    ).select(
        "folder",
        "verdict",
        col("snapshot_date").alias("sent_date"),
        coalesce(lag("snapshot_date").over(desc_window) - 1, "snapshot_date").alias(
            "quiet_until"
        ),
        when(col("verdict") == ACCEPTED, coalesce("n_day_rows", lit(0))).alias(
            "n_day_rows"
        ),
        (F.min("arrived_at").over(desc_window) < col("arrived_at")).alias(
            "out_of_order"
        ),
    )
    days_after = explode(sequence(lit(0), datediff("quiet_until", "sent_date")))
    was_sent = col("days_after") == 0
    return sent_files.withColumn("days_after", days_after).select(
        file_name(col("folder")).alias("folder"),
        date_add("sent_date", "days_after").alias("snapshot_date"),
        when(was_sent, col("verdict")).otherwise("not_sent").alias("status"),
        when(was_sent, col("n_day_rows")).alias("n_day_rows"),
        when(was_sent, col("out_of_order")).alias("out_of_order"),
    )


def find_ignored_changes(snapshots: ValidatedFiles) -> DataFrame:
    """Find readings for earlier dates that were added, removed or changed since the previous accepted snapshot.

    Each row is used in two comparisons, as the new side for its own file and as the old side for the next
    file, and a single aggregation pairs the sides. Requires snapshots validated with ``all_days``.
    """
    date_window = Window.partitionBy("folder").orderBy("snapshot_date")
    current_file = struct(
        col("file_path").alias("newer_path"), col("snapshot_date").alias("newer_date")
    )
    file_comparisons = _with_folder_and_date(snapshots.with_verdict(ACCEPTED)).select(
        "file_path",
        array(
            lead(current_file).over(date_window),
            when(row_number().over(date_window) > 1, current_file),
        ).alias("comparisons"),
    )
    comparison_rows = (
        join_file_lines(
            file_comparisons,
            snapshots.lines.where(isnotnull("ts")),
            snapshots.kept.most,
        )
        .select(
            "row_no",
            *READING_KEY,
            *SENSORS,
            posexplode("comparisons").alias("side", "comparison"),
        )
        .where(to_date("ts") < col("comparison.newer_date"))
        .select(
            col("comparison.newer_path").alias("file_path"),
            "side",
            "row_no",
            *READING_KEY,
            *SENSORS,
        )
    )

    def get_first_values(side: int) -> Column:
        side_row_no = when(col("side") == side, col("row_no"))
        values = struct(
            *[min_by(sensor, side_row_no).alias(sensor) for sensor in SENSORS]
        )
        return when(count(side_row_no) > 0, values)

    def pair_sides(df: DataFrame, ops: SeriesOps) -> DataFrame:
        by_reading = ops.gather(df).groupBy("file_path", *READING_KEY)
        return by_reading.agg(
            get_first_values(0).alias("old"), get_first_values(1).alias("new")
        )

    old, new = col("old"), col("new")
    return (
        apply_per_series(
            comparison_rows,
            ["file_path"],
            pair_sides,
            2 * snapshots.kept.most,
            2 * snapshots.kept.total,
        )
        .where(~old.eqNullSafe(new))
        .select(
            "file_path",
            *READING_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            old["power_output"].alias("old_power"),
            new["power_output"].alias("new_power"),
        )
    )


def _is_own_day() -> Column:
    """Return whether the row's date matches its file name, using a suffix check to avoid a regex on every line."""
    return col("file_path").endswith(concat(to_date("ts").cast("string"), lit(".csv")))


def _with_folder_and_date(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return files.withColumns(
        {"folder": folder_path(path), "snapshot_date": snapshot_date(path)}
    )
