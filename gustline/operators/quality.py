"""Data quality reports for a feed, including the effect of each cleaning stage."""

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lag,
    lit,
    min_by,
    percentile_approx,
    struct,
    to_date,
    when,
    xxhash64,
)

from gustline.functions.numeric import finite_or_null
from gustline.functions.times import (
    MICROS_PER_MINUTE,
    cutoff_time,
    date_array,
    micros_between,
    minutes,
)
from gustline.operators.cleaning import (
    FEED_ORDER,
    CleaningRules,
    count_missing,
    drop_null_keys,
    replace_nans_with_nulls,
    screen,
)
from gustline.operators.fleet import join_groups, add_fleet_group
from gustline.operators.limits import limit_violation_flags, within_limits
from gustline.operators.outliers import SKETCH_ACCURACY
from gustline.operators.series import SeriesOps, apply_per_series
from gustline.operators.summaries import daily_totals, with_date
from gustline.schema import (
    DEFAULT_LIMITS,
    DEFAULT_REPORT_MINUTES,
    READING_KEY,
    SENSORS,
    TURBINE_KEY,
    TURBINE_DAY_KEY,
    Limits,
)
from gustline.sources.folders import checkpointed
from gustline.sources.keyed_table import get_distinct_dates

# Maps each cleaning stage after deduplication to the drop reason it assigns.
_STAGE_DROP_REASONS = {
    "null_keys": "null_key",
    "missing": "missing_sensor",
    "limits": "out_of_limits",
    "outliers": "outlier",
}

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def summarise_missing_values(readings: DataFrame) -> DataFrame:
    """Count missing values per turbine and sensor before imputation, omitting turbines with none."""
    short_names = {
        "wind_speed": "speed",
        "wind_direction": "direction",
        "power_output": "power",
    }
    return (
        drop_null_keys(replace_nans_with_nulls(readings))
        .groupBy("turbine_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(count_missing() > 0).alias("n_incomplete"),
            *[
                count_if(isnull(name)).alias(f"n_missing_{suffix}")
                for name, suffix in short_names.items()
            ],
        )
        .where(col("n_incomplete") > 0)
    )


def count_limit_violations(
    readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """For each sensor with limits, count the values below and above its range and the turbines affected."""
    sensors = [sensor for sensor in limits if sensor in readings.columns]
    counts = [
        count_if(flag).alias(f"{sensor}_{side}")
        for sensor in sensors
        for side, flag in zip(
            ("below", "above"), limit_violation_flags(sensor, *limits[sensor])
        )
    ]
    per_turbine = (
        readings.where(~within_limits(readings, limits))
        .groupBy("turbine_id")
        .agg(*counts)
    )

    def summarise_sensor(sensor: str) -> Column:
        n_below = col(f"{sensor}_below")
        n_above = col(f"{sensor}_above")
        return struct(
            lit(sensor).alias("sensor"),
            coalesce(F.sum(n_below), lit(0)).alias("n_below"),
            coalesce(F.sum(n_above), lit(0)).alias("n_above"),
            count(when(n_below + n_above > 0, col("turbine_id"))).alias("n_turbines"),
        )

    return per_turbine.agg(
        array(*map(summarise_sensor, sensors)).alias("lines")
    ).select(inline("lines"))


def count_rows_by_stage(
    readings: DataFrame,
    scopes: Mapping[str, Sequence[str]],
    rules: CleaningRules = CleaningRules(),
    arrival_order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Count the rows removed and remaining at each cleaning stage, in one pass per named scope."""
    n_input = readings.agg(count("*")).scalar()
    drop_counts = [
        count_if(col("reason") == reason).alias(stage)
        for stage, reason in _STAGE_DROP_REASONS.items()
    ]
    removed = {
        "input": lit(0).cast("bigint"),
        "duplicates": col("n_input") - col("n_distinct"),
    }
    removed |= {stage: col(stage) for stage in _STAGE_DROP_REASONS}
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            (col("n_input") - cumulative_removed).alias("n_rows"),
            n_removed.alias("n_removed"),
        )
        for (stage, n_removed), cumulative_removed in zip(
            removed.items(), itertools.accumulate(removed.values())
        )
    ]
    per_scope = [
        screen(readings, scope, rules, arrival_order, list_duplicates=False)
        .agg(count("*").alias("n_distinct"), *drop_counts)
        .withColumn("n_input", n_input)
        .select(lit(name).alias("scope"), inline(array(*stage_structs)))
        for name, scope in scopes.items()
    ]
    return reduce(DataFrame.unionByName, per_scope)


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Count rows and versions per duplicate key, and flag keys where keeping the first drops a more complete row."""

    def summarise_duplicates(df: DataFrame, series: SeriesOps) -> DataFrame:
        versions = (
            series.gather(df)
            .groupBy(*READING_KEY, *SENSORS)
            .agg(count("*").alias("n_copies"), F.min("ingest_seq").alias("first_seq"))
        )
        return versions.groupBy(*READING_KEY).agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_seq").alias("kept_seq"),
            (F.min(count_missing()) < min_by(count_missing(), "first_seq")).alias(
                "better_row_dropped"
            ),
        )

    return apply_per_series(
        drop_null_keys(replace_nans_with_nulls(readings)),
        READING_KEY,
        summarise_duplicates,
    ).where(col("n_rows") > 1)


def find_reporting_gaps(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Find gaps between consecutive readings that exceed the turbine's reporting interval."""
    start, end = col("gap_start"), col("ts")

    def find_gaps(df: DataFrame, series: SeriesOps) -> DataFrame:
        timestamps = series.gather(df).distinct()
        lagged = series.look_back(
            timestamps, ["ts"], 1, lambda window: {"gap_start": lag("ts").over(window)}
        )
        intervals = turbines.select("turbine_id", "report_minutes")
        return series.look_up(lagged, intervals).where(
            end - start > minutes(_report_interval_minutes())
        )

    interval_micros = _report_interval_minutes().cast("bigint") * MICROS_PER_MINUTE
    n_missed = call_function("div", micros_between(start, end) - 1, interval_micros)
    gaps = apply_per_series(
        drop_null_keys(readings).select(*READING_KEY), TURBINE_KEY, find_gaps
    )
    return gaps.select(
        "turbine_id", start, end.alias("gap_end"), n_missed.alias("n_missed")
    )


def compute_completeness(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute completeness for every registered turbine, even those with no readings, on each date with data."""
    counts = checkpointed(daily_totals(readings).select(*TURBINE_DAY_KEY, "n_readings"))
    date_col = explode(date_array(get_distinct_dates(counts))).alias("date")
    expected = turbines.select(
        date_col,
        "turbine_id",
        floor(1440 / _report_interval_minutes()).alias("n_expected"),
    )
    n_readings = coalesce("n_readings", lit(0))
    status = (
        when(n_readings == 0, "silent")
        .when(n_readings < col("n_expected"), "partial")
        .otherwise("complete")
    )
    return expected.join(counts, list(TURBINE_DAY_KEY), "left").select(
        *TURBINE_DAY_KEY,
        n_readings.alias("n_readings"),
        "n_expected",
        status.alias("status"),
    )


def find_stuck_sensor_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical consecutive sensor values, ignoring zero power. Expects deduplicated readings."""

    def build_repeat_columns(window: WindowSpec) -> dict[str, Column]:
        """Flag sensor values equal to the previous row's, and record the run's start time on the first repeat."""
        columns = {}
        for sensor in SENSORS:
            value = col(sensor)
            lag_1 = lag(sensor).over(window)
            lag_2 = lag(sensor, 2).over(window)
            is_first_repeat = (value == lag_1) & ~lag_1.eqNullSafe(lag_2)
            columns[f"repeats_{sensor}"] = value == lag_1
            columns[f"began_{sensor}"] = when(is_first_repeat, lag("ts").over(window))
        return columns

    def build_sensor_struct(sensor: str) -> Column:
        return struct(
            lit(sensor).alias("sensor"),
            col(f"repeats_{sensor}").alias("is_repeat"),
            greatest(f"began_{sensor}", f"last_began_{sensor}").alias("run_start"),
            col(sensor).alias("value"),
        )

    def find_runs(df: DataFrame, series: SeriesOps) -> DataFrame:
        flagged = series.look_back(df, ["ts"], 2, build_repeat_columns)
        repeats = series.hold(
            flagged.where(greatest(*[f"repeats_{sensor}" for sensor in SENSORS]))
        )
        run_starts = {
            f"last_began_{sensor}": col(f"began_{sensor}") for sensor in SENSORS
        }
        is_idle = (col("sensor") == "power_output") & (col("value") == 0)
        return (
            series.running(repeats, ["ts"], F.max, run_starts)
            .select(
                "turbine_id", "ts", inline(array(*map(build_sensor_struct, SENSORS)))
            )
            .where(col("is_repeat") & ~is_idle)
            .groupBy("turbine_id", "sensor", "run_start")
            .agg(
                F.max("ts").alias("run_end"),
                (count("*") + 1).alias("n_readings"),
                F.min("value").alias("stuck_value"),
            )
        )

    runs = apply_per_series(
        drop_null_keys(replace_nans_with_nulls(readings)), TURBINE_KEY, find_runs
    )
    return runs.where(col("n_readings") >= min_readings)


def count_late_arrivals(readings: DataFrame) -> DataFrame:
    """Count late (past the daily cutoff), future-dated and out-of-order readings per turbine."""
    ts = col("ts")
    received_at = col("received_at")

    def compute_arrival_stats(df: DataFrame, series: SeriesOps) -> DataFrame:
        return (
            series.running(df, ["ingest_seq"], F.max, {"latest_before": ts})
            .groupBy("turbine_id")
            .agg(
                count("*").alias("n_rows"),
                count_if(received_at >= cutoff_time(to_date(ts))).alias("n_late"),
                count_if(ts > received_at).alias("n_ahead"),
                count_if(col("latest_before") > ts).alias("n_out_of_order"),
                (F.max(micros_between(ts, received_at)) / 1e6).alias(
                    "max_delay_seconds"
                ),
            )
        )

    return apply_per_series(
        drop_null_keys(readings), TURBINE_KEY, compute_arrival_stats
    )


def find_integrity_violations(
    readings: DataFrame, turbines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Report integrity violations between the feed, turbine registry and group ranges, with affected row counts."""
    daily_counts = (
        with_date(readings)
        .where(col("turbine_id").isNotNull())
        .groupBy(*TURBINE_DAY_KEY)
        .count()
    )
    registry = turbines.select(
        "turbine_id", "commissioned_on", lit(True).alias("is_registered")
    )
    per_turbine = (
        daily_counts.join(registry, "turbine_id", "full")
        .groupBy("turbine_id")
        .agg(
            F.max("is_registered").alias("is_registered"),
            F.sum("count").alias("n_sent"),
            F.sum(when(col("date") < col("commissioned_on"), col("count"))).alias(
                "n_early"
            ),
        )
    )
    memberships = join_groups(per_turbine, add_fleet_group(groups))
    with_group_counts = memberships.groupBy(per_turbine.columns).agg(
        count("group_id").alias("n_groups")
    )
    checks = {
        "unregistered": when(isnull("is_registered"), col("n_sent")),
        "no_group": when(col("n_groups") == 0, col("n_sent")),
        "before_commissioning": col("n_early"),
        "never_reported": when(isnull("n_sent"), lit(0).cast("bigint")),
    }
    violations = with_group_counts.withColumns(checks).unpivot(
        "turbine_id", list(checks), "problem", "n_rows"
    )
    return violations.where(col("n_rows").isNotNull())


def approx_daily_profile(readings: DataFrame) -> DataFrame:
    """Profile daily feed volume and power percentiles, using mergeable sketches to avoid shuffling raw rows."""

    def estimate_distinct_count(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS))

    power_percentiles = percentile_approx(
        finite_or_null(col("power_output")), [0.5, 0.95], SKETCH_ACCURACY
    )
    return (
        with_date(drop_null_keys(readings))
        .groupBy("date")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct_count(col("turbine_id")).alias("n_turbines"),
            estimate_distinct_count(xxhash64(*READING_KEY)).alias("n_readings"),
            get(power_percentiles, 0).alias("median_power"),
            get(power_percentiles, 1).alias("p95_power"),
        )
    )


def _report_interval_minutes() -> Column:
    configured_interval = col("report_minutes")
    return when(configured_interval > 0, configured_interval).otherwise(
        DEFAULT_REPORT_MINUTES
    )
