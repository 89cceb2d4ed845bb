"""Accept or reject each delivered file as a whole, and report the reason.

The files are read and parsed once. Only the lines that the caller requests are staged in full; the rest are
aggregated to one row per file and turbine. Verdicts, reports and readings all come from that table, so the loaded
data matches the validated data even if a file changes in the meantime.
"""

import math
import operator
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    trim,
    try_add,
    when,
)

from gustline.functions.coercion import is_missing, to_id, to_number, to_time
from gustline.functions.file_names import group_number, landing_group_name
from gustline.operators.series import look_up
from gustline.schema import CSV_HEADERS, READING_COLUMNS, SENSORS
from gustline.sources.csv_files import read_lines
from gustline.sources.delivery import Delivery
from gustline.sources.folders import ScratchSpace

ACCEPTED = "accepted"
ID_OUT_OF_RANGE = "id_out_of_range"
NO_DATA = "no_data"

# Verdicts for files from which no rows can be read.
READ_FAILURES = ("missing", "unreadable", "empty", "malformed")

# Line-level errors, most severe first. The ``flaw`` column is an index into this list.
_CONTENT_ERRORS = ["unreadable", "malformed", "missing_column", "bad_value"]

_IDS_PER_ARRAY = 10_000


def read_text_rows(delivery: Delivery, scratch: ScratchSpace) -> DataFrame:
    """Return the data rows, as strings, of every file that is fully readable and well-formed."""
    lines = scratch.stage(read_lines(delivery))
    corrupt_files = (
        lines.where(col("is_malformed") | isnull("row_no"))
        .select("file_path")
        .distinct()
    )
    well_formed_files = delivery.files.select("file_path").join(
        corrupt_files, "file_path", "left_anti"
    )
    return join_file_lines(well_formed_files, lines.where(col("row_no") > 0)).drop(
        "is_malformed"
    )


def read_typed_lines(
    delivery: Delivery,
    scratch: ScratchSpace,
    time_format: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return the output of :func:`read_lines` with typed columns and a ``faults`` array, null if there are no errors.

    Each error has a ``column_name`` and a ``raw_value``. On a header it indicates a missing column, and on any
    other line a value that cannot be cast. Only the turbine id is required to have a value.

    All lines are validated, but if ``keep`` is given, only the matching lines are retained in full. The rest are
    aggregated by file and turbine into rows with ``n_lines``, ``first_row_no`` and the most severe ``flaw``.
    """
    *steps, columns = _build_cast_steps(time_format)
    lines = reduce(DataFrame.withColumns, steps, read_lines(delivery)).select(columns)
    if keep is not None:
        detail_cols = [
            when(col("is_kept"), col(n)).alias(n)
            for n in ("row_no", "ts", *SENSORS, "faults")
        ]
        aggregates = count("*").alias("n_lines"), *(
            F.min(name).alias(name) for name in ("first_row_no", "flaw")
        )
        lines = (
            lines.withColumn("is_kept", keep)
            .groupBy("file_path", "turbine_id", *detail_cols)
            .agg(*aggregates)
        )
    return scratch.stage(lines)


@cache
def _build_cast_steps(time_format: str | None) -> tuple:
    """Build and cache the ``withColumns`` steps for :func:`read_typed_lines`, followed by its final projection."""
    converters = {"ts": partial(to_time, time_format=time_format), "turbine_id": to_id}
    converters |= dict.fromkeys(SENSORS, to_number)
    is_header = col("row_no") == 0

    def is_invalid(name: str) -> Column:
        cast_is_null = isnull(f"typed_{name}")
        is_bad_value = (
            cast_is_null
            if name == "turbine_id"
            else cast_is_null & ~is_missing(col(f"trimmed_{name}"))
        )
        return when(is_header, isnull(name)).otherwise(is_bad_value)

    def build_error_array(name: str) -> Column:
        error = struct(
            lit(CSV_HEADERS[name]).alias("column_name"), col(name).alias("raw_value")
        )
        return array_repeat(error, col(f"faulty_{name}").cast("int"))

    has_error = isnotnull("row_no") & reduce(
        operator.or_, [col(f"faulty_{n}") for n in READING_COLUMNS]
    )
    cell_error_code = when(has_error, when(is_header, 2).otherwise(3))
    error_code = (
        when(isnull("row_no"), 0)
        .when(col("is_malformed"), 1)
        .otherwise(cell_error_code)
    )
    return (
        {f"trimmed_{name}": trim(name) for name in READING_COLUMNS},
        {
            f"typed_{name}": convert(col(f"trimmed_{name}"))
            for name, convert in converters.items()
        },
        {f"faulty_{name}": is_invalid(name) for name in READING_COLUMNS},
        [
            "file_path",
            "row_no",
            *[col(f"typed_{name}").alias(name) for name in READING_COLUMNS],
            when(has_error, concat(*map(build_error_array, READING_COLUMNS))).alias(
                "faults"
            ),
            lit(1).cast("bigint").alias("n_lines"),
            col("row_no").alias("first_row_no"),
            error_code.alias("flaw"),
        ],
    )


def validate_content(delivery: Delivery, lines: DataFrame) -> DataFrame:
    """Return each file with its most severe content error as ``verdict`` (null if valid), and its id range.

    ``n_rows`` counts its data lines, and ``n_kept`` counts those retained in full in ``lines``.
    """
    file_stats = lines.groupBy("file_path").agg(
        (F.sum("n_lines") - 1).alias("n_rows"),
        count_if(col("row_no") > 0).alias("n_kept"),
        get(lit(_CONTENT_ERRORS), F.min("flaw")).alias("flaw"),
        F.min("turbine_id").alias("lowest_id"),
        F.max("turbine_id").alias("highest_id"),
    )
    verdict = (
        when(isnull("n_bytes"), "missing")
        .when(isnull("n_rows"), "empty")
        .otherwise(col("flaw"))
    )
    n_rows = (
        when(col("flaw").isin(*READ_FAILURES), None)
        .otherwise(col("n_rows"))
        .alias("n_rows")
    )
    return delivery.files.join(file_stats, "file_path", "left").select(
        "file_path",
        "arrived_at",
        verdict.alias("verdict"),
        n_rows,
        "n_kept",
        "lowest_id",
        "highest_id",
    )


def find_missing_columns(delivery: Delivery, lines: DataFrame) -> DataFrame:
    """Return the required columns missing from each well-formed file."""
    files = validate_content(delivery, lines).where(col("verdict") == "missing_column")
    headers = lines.where(col("row_no") == 0).join(files, "file_path", "left_semi")
    return headers.select(
        "file_path", explode("faults.column_name").alias("column_name")
    )


def bad_cells(delivery: Delivery, lines: DataFrame) -> DataFrame:
    """Return every cell that cannot be cast to its column's type, in files that have all required columns."""
    files = validate_content(delivery, lines).where(col("verdict") == "bad_value")
    return join_file_lines(files, lines.where(isnotnull("faults"))).select(
        "file_path", "row_no", inline("faults")
    )


def join_file_lines(
    files: DataFrame, lines: DataFrame, most_rows: float = math.inf
) -> DataFrame:
    """Inner-join ``lines`` to ``files`` on the file path, handling skew when one file contains most of the lines."""
    selected_files = files.withColumn("_is_chosen", lit(True))
    return (
        look_up(lines, ["file_path"], selected_files, most_rows)
        .where("_is_chosen")
        .drop("_is_chosen")
    )


@dataclass(frozen=True)
class ValidatedFiles:
    """The typed ``lines`` of a delivery, and its ``verdicts``, one per file."""

    lines: DataFrame
    verdicts: DataFrame

    def with_verdict(self, *verdicts: str) -> DataFrame:
        return self.verdicts.where(col("verdict").isin(*verdicts))

    @cached_property
    def kept(self) -> Row:
        """Retained row counts for accepted files: the overall ``total`` and the per-file maximum, ``most``."""
        n_kept = when(col("verdict") == ACCEPTED, col("n_kept"))
        return (
            self.verdicts.agg(F.sum(n_kept).alias("total"), F.max(n_kept).alias("most"))
            .fillna(0)
            .first()
        )

    def readings(self) -> DataFrame:
        """Return the retained rows of accepted files, before cleaning."""
        df = join_file_lines(
            self.with_verdict(ACCEPTED),
            self.lines.where(col("row_no") > 0),
            self.kept.most,
        )
        return df.select(
            "file_path", "row_no", *READING_COLUMNS, "group_id", "arrived_at"
        )

    def missing_turbines(self) -> DataFrame:
        """Return the ids in each readable file's group that have no row in that file. These do not cause rejection."""
        first_id = col("first_id")
        max_id = col("max_id")
        # Expand in two steps, so that a very wide range is spread across tasks and never becomes one huge array.
        ids = sequence(
            first_id, least(max_id, try_add(first_id, lit(_IDS_PER_ARRAY - 1)))
        )
        expected = (
            self.with_verdict(ACCEPTED, ID_OUT_OF_RANGE)
            .where(col("min_id") <= max_id)
            .withColumn(
                "first_id", explode(sequence("min_id", max_id, lit(_IDS_PER_ARRAY)))
            )
            .repartition(
                self.lines.sparkSession.sparkContext.defaultParallelism,
                "file_path",
                first_id,
            )
            .select(
                "file_path", "arrived_at", "group_id", explode(ids).alias("turbine_id")
            )
        )
        actual = self.lines.select("file_path", "turbine_id").distinct()
        return expected.join(actual, actual.columns, "left_anti").select(
            expected.columns
        )

    def foreign_ids(self) -> DataFrame:
        """Return the out-of-range ids that caused files to be rejected, with their row count and first row number."""
        id_stats = self.lines.groupBy("file_path", "turbine_id").agg(
            F.sum("n_lines").alias("n_rows"),
            F.min("first_row_no").alias("first_row_no"),
        )
        return (
            join_file_lines(self.with_verdict(ID_OUT_OF_RANGE).drop("n_rows"), id_stats)
            .where(~col("turbine_id").between(col("min_id"), col("max_id")))
            .select("file_path", "group_id", "turbine_id", "n_rows", "first_row_no")
        )

    def notices(self) -> DataFrame:
        """Build notices for senders about rejected files, files that yielded no rows, and missing turbines."""
        is_rejected = col("verdict") != ACCEPTED
        reason = when(is_rejected, col("verdict")).otherwise(NO_DATA)
        file_notices = _build_notices(
            self.verdicts.where(is_rejected | (col("n_kept") == 0)), reason, is_rejected
        )
        missing_turbine_notice = format_string("missing_turbine %d", "turbine_id")
        return file_notices.unionByName(
            _build_notices(self.missing_turbines(), missing_turbine_notice, lit(False))
        )


def with_group(
    files: DataFrame, groups: DataFrame, group_name: Column | None = None
) -> DataFrame:
    """Add each file's ``group_id``, and that group's ``min_id`` and ``max_id``; null where unknown."""
    name = landing_group_name(col("file_path")) if group_name is None else group_name
    return files.withColumn("group_id", group_number(name)).join(
        groups, "group_id", "left"
    )


def validate(
    delivery: Delivery,
    groups: DataFrame,
    scratch: ScratchSpace,
    group_name: Column | None = None,
    time_format: str | None = None,
    keep: Column | None = None,
) -> ValidatedFiles:
    """Validate every file's structure, values and turbine ids.

    ``groups`` has ``group_id, min_id, max_id``. ``group_name`` is an expression over ``file_path``; by
    default it is derived from the file's path in the landing folder. See :func:`read_typed_lines` for ``keep``.
    """
    lines = read_typed_lines(delivery, scratch, time_format, keep)
    is_out_of_range = (col("lowest_id") < col("min_id")) | (
        col("highest_id") > col("max_id")
    )
    group_verdict = (
        when(isnull("group_id"), "bad_group_name")
        .when(isnull("min_id"), "unknown_group")
        .when(is_out_of_range, ID_OUT_OF_RANGE)
        .otherwise(ACCEPTED)
    )
    verdicts = (
        with_group(validate_content(delivery, lines), groups, group_name)
        .withColumn("verdict", coalesce("verdict", group_verdict))
        .select(
            "file_path",
            "arrived_at",
            "group_id",
            "min_id",
            "max_id",
            "verdict",
            "n_rows",
            "n_kept",
        )
    )
    return ValidatedFiles(lines, scratch.stage(verdicts))


def _build_notices(files: DataFrame, notice: Column, is_rejected: Column) -> DataFrame:
    notice_cols = {
        "date": to_date("arrived_at"),
        "notice": notice,
        "is_rejected": is_rejected,
    }
    return files.withColumns(notice_cols).select(
        "file_path", "arrived_at", *notice_cols
    )
