"""Clean raw readings for storage: deduplicate, fill gaps, and drop out-of-range values and outliers.

``scope`` lists the grouping columns for gap filling and outlier detection. ``received`` lists the columns that
define arrival order; together they must be unique and never null. If it is omitted and there is no ``ingest_seq``
column, rows are ordered by fewest missing sensors, then by lowest sensor values.
"""

import inspect
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, struct, to_date, when

from gustline.functions.numeric import nan_to_null
from gustline.functions.times import minutes
from gustline.operators.limits import within_limits
from gustline.operators.outliers import DeviationTest, OutlierTest, mark_outliers
from gustline.operators.series import (
    SeriesOps,
    SeriesTransform,
    first_per_key,
    apply_per_series,
    matches_previous_row,
)
from gustline.operators.slices import with_global_row_number
from gustline.schema import (
    DEFAULT_LIMITS,
    MAX_FILL_MINUTES,
    MAX_FILL_ROWS,
    READING_COLUMNS,
    READING_KEY,
    SENSORS,
    TURBINE_KEY,
    Limits,
    require_columns,
)

FEED_ORDER = ("ingest_seq",)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings: valid sensor ranges, the forward-fill row limit, and the outlier test and its sensor."""

    limits: Limits = field(default_factory=lambda: DEFAULT_LIMITS)
    fill_rows: int = MAX_FILL_ROWS
    outlier_test: OutlierTest = DeviationTest()
    outlier_sensor: str = "power_output"


def has_valid_key() -> Column:
    return col("ts").isNotNull() & col("turbine_id").isNotNull()


def count_missing() -> Column:
    """Count the null sensor values in each row."""
    return sum(col(sensor).isNull().cast("int") for sensor in SENSORS)


def replace_nans_with_nulls(readings: DataFrame) -> DataFrame:
    return readings.withColumns({sensor: nan_to_null(sensor) for sensor in SENSORS})


def _with_fallback_ordering(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a step accept readings without ``ingest_seq`` by deriving a temporary one from their sensor values."""

    @wraps(step)
    def wrapper(readings: DataFrame, *args, **kwargs) -> DataFrame:
        bound_args = inspect.signature(step).bind(readings, *args, **kwargs).arguments
        if (
            "ingest_seq" in readings.columns
            or bound_args.get("received", FEED_ORDER) != FEED_ORDER
        ):
            return step(readings, *args, **kwargs)
        require_columns(readings, READING_COLUMNS)
        sequenced_df = replace_nans_with_nulls(readings).withColumn(
            "ingest_seq", struct(count_missing(), *SENSORS)
        )
        return step(sequenced_df, *args, **kwargs).drop("ingest_seq")

    return wrapper


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp or turbine id, since they cannot be identified or repaired."""
    return readings.where(has_valid_key())


@_with_fallback_ordering
def drop_repeats(
    readings: DataFrame, received: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Keep the first row received for each turbine and timestamp, even if a later duplicate is more complete."""

    def deduplicate(df: DataFrame, series: SeriesOps) -> DataFrame:
        # Most keys are unique, so map-side aggregation would only widen the rows and cause spills.
        return first_per_key(series.gather(df), READING_KEY, received)

    return apply_per_series(replace_nans_with_nulls(readings), READING_KEY, deduplicate)


def forward_fill_exprs(
    window: WindowSpec, max_rows: int = MAX_FILL_ROWS
) -> dict[str, Column]:
    """Build expressions that fill each null sensor with its latest original value in the previous ``max_rows`` rows."""
    return {
        sensor: coalesce(
            sensor,
            *[lag(sensor, offset).over(window) for offset in range(1, max_rows + 1)],
        )
        for sensor in SENSORS
    }


@_with_fallback_ordering
def forward_fill(
    readings: DataFrame,
    max_rows: int = MAX_FILL_ROWS,
    received: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Forward-fill each turbine's values for at most ``max_rows`` rows; ``n_filled`` counts the filled values."""

    def fill(df: DataFrame, series: SeriesOps) -> DataFrame:
        return series.look_back(
            df, ["ts", *received], max_rows, lambda w: forward_fill_exprs(w, max_rows)
        )

    return _fill_and_count(readings, fill)


@_with_fallback_ordering
def forward_fill_timed(
    readings: DataFrame,
    max_minutes: int = MAX_FILL_MINUTES,
    received: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Forward-fill each turbine's values for at most ``max_minutes``, over any number of rows."""
    order_cols = ["ts", *received]
    observations = {
        f"_last_{sensor}": when(col(sensor).isNotNull(), struct(*order_cols, sensor))
        for sensor in SENSORS
    }

    def fill_if_recent(sensor: str) -> Column:
        last = col(f"_last_{sensor}")
        return coalesce(
            sensor, when(col("ts") - last["ts"] <= minutes(max_minutes), last[sensor])
        )

    def fill(df: DataFrame, series: SeriesOps) -> DataFrame:
        last_observed_df = series.running(df, order_cols, F.max, observations)
        return last_observed_df.withColumns(
            {sensor: fill_if_recent(sensor) for sensor in SENSORS}
        ).drop(*observations)

    return _fill_and_count(readings, fill)


def handle_missing(
    readings: DataFrame,
    max_rows: int = MAX_FILL_ROWS,
    received: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Drop readings with null keys, forward-fill short gaps, then drop readings that are still incomplete."""
    return (
        forward_fill(readings, max_rows, received)
        .drop("n_filled")
        .where(count_missing() == 0)
    )


@_with_fallback_ordering
def clean(
    readings: DataFrame,
    scope: Sequence[str] = TURBINE_KEY,
    rules: CleaningRules = CleaningRules(),
    received: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Deduplicate, fill short gaps, enforce the limits and drop outliers, in that order and with a single shuffle.

    If ``scope`` includes ``date``, it is derived from ``ts`` and kept in the result, so that grouping the result
    by day needs no further shuffle.
    """
    keyed_df = drop_null_keys(_prepare_readings(readings, scope, received))
    is_valid = (count_missing() == 0) & within_limits(keyed_df, rules.limits)

    def clean_series(df: DataFrame, series: SeriesOps) -> DataFrame:
        valid_df = series.hold(
            _deduplicate_and_fill(series.gather(df), series, rules, received).where(
                is_valid
            )
        )
        flagged_df = mark_outliers(
            valid_df,
            series,
            col(rules.outlier_sensor),
            {"_outlier": rules.outlier_test},
        )
        return flagged_df.where(~col("_outlier")).drop("_outlier")

    return apply_per_series(keyed_df, scope, clean_series)


@_with_fallback_ordering
def screen(
    readings: DataFrame,
    scope: Sequence[str] = TURBINE_KEY,
    rules: CleaningRules = CleaningRules(),
    received: Sequence[str] = FEED_ORDER,
    list_duplicates: bool = True,
    most_rows: float = math.inf,
) -> DataFrame:
    """Label each row with the ``reason`` :func:`clean` would reject it, or null if it is accepted.

    The reason is the first match among duplicate, null_key, missing_sensor, out_of_limits and outlier.
    Accepted rows have their filled values. Rejected rows keep their original values for audit and repair.
    Listing duplicates takes a second sort, which callers that only need a count can skip with
    ``list_duplicates=False``. Passing ``most_rows``, an upper bound on the rows per group, may skip hot key detection.
    """
    prepared_df = _prepare_readings(readings, scope, received)
    columns = [*prepared_df.columns, "reason"]
    is_accepted = isnull("reason")
    originals = {f"_sent_{sensor}": col(sensor) for sensor in SENSORS}
    outputs = {
        sensor: when(is_accepted, col(sensor)).otherwise(col(f"_sent_{sensor}"))
        for sensor in SENSORS
    }
    reason = (
        when(~has_valid_key(), "null_key")
        .when(count_missing() > 0, "missing_sensor")
        .when(~within_limits(prepared_df, rules.limits), "out_of_limits")
    )

    def screen_series(df: DataFrame, series: SeriesOps) -> DataFrame:
        df = series.gather(df)
        checked_df = series.hold(
            _deduplicate_and_fill(df, series, rules, received, originals).withColumn(
                "reason", reason
            )
        )
        valid_value = when(is_accepted, col(rules.outlier_sensor))
        deduped_df = (
            mark_outliers(
                checked_df, series, valid_value, {"_outlier": rules.outlier_test}
            )
            .withColumn("reason", coalesce("reason", when(col("_outlier"), "outlier")))
            .withColumns(outputs)
            .select(columns)
        )
        if not list_duplicates:
            return deduped_df
        flagged_df = series.look_back(
            df,
            ["ts", *received],
            1,
            lambda window: {"_repeat": matches_previous_row(["ts"], window)},
        )
        return deduped_df.unionByName(
            flagged_df.where("_repeat")
            .withColumn("reason", lit("duplicate"))
            .select(columns)
        )

    # Put rows with null keys in separate series so their values are never forward-filled into valid readings.
    return apply_per_series(
        prepared_df.withColumn("_has_key", has_valid_key()),
        [*scope, "_has_key"],
        screen_series,
        most_rows,
    )


def add_sort_position(
    readings: DataFrame, received: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Add a 1-based ``sort_position``, ordered by turbine, timestamp and arrival order, with nulls last."""
    nulls_last = [
        expr for name in READING_KEY for expr in (col(name).isNull(), col(name))
    ]
    return with_global_row_number(
        replace_nans_with_nulls(readings),
        [*nulls_last, *map(col, received)],
        "sort_position",
    )


def _prepare_readings(
    readings: DataFrame, scope: Sequence[str], received: Sequence[str]
) -> DataFrame:
    require_columns(readings, [*READING_COLUMNS, *received])
    df = replace_nans_with_nulls(readings)
    return df.withColumn("date", to_date("ts")) if "date" in scope else df


def _deduplicate_and_fill(
    df: DataFrame,
    series: SeriesOps,
    rules: CleaningRules,
    received: Sequence[str],
    extra_cols: dict[str, Column] | None = None,
) -> DataFrame:
    deduped_df = series.first_rows(df, ["ts"], received)
    return series.look_back(
        deduped_df,
        ["ts"],
        rules.fill_rows,
        lambda w: forward_fill_exprs(w, rules.fill_rows) | (extra_cols or {}),
    )


def _fill_and_count(readings: DataFrame, fill: SeriesTransform) -> DataFrame:
    df = drop_null_keys(replace_nans_with_nulls(readings)).withColumn(
        "n_filled", count_missing()
    )
    return apply_per_series(df, TURBINE_KEY, fill).withColumn(
        "n_filled", col("n_filled") - count_missing()
    )
