"""Detect days on which a turbine's output deviates from its own recent history.

History windows are measured in calendar days, and a day without readings is treated as missing rather than
zero. A day with too little history to test counts as normal. Window functions run over one row per turbine
and day, so their size is bounded by the number of days regardless of how often a turbine reports.
"""

import datetime
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from gustline.functions.numeric import (
    is_above,
    is_below,
    is_outside,
    nan_to_null,
    quartile_fences,
    sigma_bounds,
    snap_stddev_to_zero,
)
from gustline.operators.summaries import filter_date_range, daily_totals
from gustline.schema import ANOMALY_SIGMAS, IQR_MULTIPLIER, TURBINE_DAY_KEY, WINDOW_DAYS


@dataclass(frozen=True)
class MetricColumns:
    """Column names for a daily metric and its historical mean and standard deviation."""

    value: str
    mean: str
    std: str

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.value, self.mean, self.std

    def baseline(
        self, value: Column | None = None, over: WindowSpec | None = None
    ) -> list[Column]:
        """Return the mean and sample standard deviation as aggregates, or as window columns if ``over`` is set."""
        value = col(self.value) if value is None else value
        stats = F.min(value), avg(value), F.max(value), stddev_samp(value)
        minimum, average, maximum, std = (
            stats if over is None else (stat.over(over) for stat in stats)
        )
        # Clamp the mean to [min, max]. Rounding error could otherwise flag constant output as an anomaly.
        mean = greatest(minimum, least(average, maximum))
        return [
            mean.alias(self.mean),
            snap_stddev_to_zero(nan_to_null(std), mean).alias(self.std),
        ]

    def is_anomaly(self, sigmas: float = ANOMALY_SIGMAS) -> Column:
        bounds = sigma_bounds(col(self.mean), col(self.std), sigmas)
        return coalesce(is_outside(col(self.value), *bounds), lit(False))

    def deviation(self) -> Column:
        return col(self.value) - col(self.mean)


TOTAL_POWER_METRIC = MetricColumns(
    "total_power_output", "hist_mean_daily_output", "hist_std_daily_output"
)
MEAN_POWER_METRIC = MetricColumns(
    "mean_power_output", "hist_mean_power_output", "hist_std_power_output"
)


def history_start(
    before_date: datetime.date, window_days: int | None
) -> datetime.date | None:
    """Return the first date of the history window, or ``None`` if it is unbounded (``window_days=None``)."""
    validate_window_days(window_days)
    if window_days is None:
        return None
    return datetime.date.fromordinal(max(1, before_date.toordinal() - window_days))


def compute_baseline(
    daily_df: DataFrame,
    before_date: datetime.date,
    window_days: int | None = None,
    measure: MetricColumns = TOTAL_POWER_METRIC,
) -> DataFrame:
    """Compute each turbine's mean and standard deviation of a daily metric over the days before ``before_date``."""
    history = filter_date_range(
        daily_df, history_start(before_date, window_days), before_date
    )
    return history.groupBy("turbine_id").agg(
        count("*").alias("n_days"), *measure.baseline()
    )


def compute_totals_baseline(
    readings: DataFrame, before_date: datetime.date, window_days: int | None = None
) -> DataFrame:
    """Run :func:`compute_baseline` on the daily totals of ``readings``, scanning only the history window."""
    history = filter_date_range(
        readings, history_start(before_date, window_days), before_date
    )
    return compute_baseline(daily_totals(history), before_date, window_days)


def compare_day(
    readings: DataFrame,
    history: DataFrame,
    target_date: datetime.date,
    window_days: int | None = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Compare the daily totals of ``readings`` with the baseline computed from ``history`` for ``target_date``."""
    compared = daily_totals(readings).join(
        compute_totals_baseline(history, target_date, window_days), "turbine_id", "left"
    )
    return compared.select(
        *TURBINE_DAY_KEY,
        *TOTAL_POWER_METRIC.columns,
        TOTAL_POWER_METRIC.is_anomaly(sigmas).alias("is_anomaly"),
    )


def compare_days(
    daily_df: DataFrame,
    window_days: int | None = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
    measure: MetricColumns = TOTAL_POWER_METRIC,
) -> DataFrame:
    """Compare every turbine-day with a rolling baseline of the preceding days, in a single pass."""
    history_window = history_window_spec(window_days)
    compared = daily_df.select(
        *TURBINE_DAY_KEY,
        measure.value,
        count(measure.value).over(history_window).alias("n_history_days"),
        *measure.baseline(over=history_window),
    )
    return compared.withColumn("is_anomaly", measure.is_anomaly(sigmas))


def select_anomalies(
    compared: DataFrame, measure: MetricColumns = TOTAL_POWER_METRIC
) -> DataFrame:
    """Filter to anomalous days and select the columns of the anomaly table."""
    return compared.where("is_anomaly").select(
        *TURBINE_DAY_KEY, *measure.columns, "is_anomaly"
    )


def compare_by_quartiles(
    totals: DataFrame,
    window_days: int | None = WINDOW_DAYS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Test days with at least two days of history against IQR fences, which are robust to a single extreme day."""
    history_window = history_window_spec(window_days)
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    quartiles = percentile(TOTAL_POWER_METRIC.value, [0.25, 0.75]).over(history_window)
    return (
        totals.withColumns(
            {"n_days": count("*").over(history_window), "quartiles": quartiles}
        )
        .where(col("n_days") >= 2)
        .select(
            *TURBINE_DAY_KEY,
            TOTAL_POWER_METRIC.value,
            q1.alias("hist_q1"),
            q3.alias("hist_q3"),
            is_outside(
                col(TOTAL_POWER_METRIC.value), *quartile_fences(q1, q3, iqr_multiplier)
            ).alias("is_anomaly"),
        )
    )


def compare_with_normal_days(
    totals: DataFrame,
    min_history_days: int = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Test each day against all earlier non-anomalous days, so a persistent fault never shifts the baseline.

    Each result depends on the previous ones, so a turbine's days are folded in date order while updating the
    running mean and sum of squared deviations of the normal days (Welford, 1962).
    """

    def make_state(
        n: Column, mean: Column, m2: Column, anomaly_dates: Column
    ) -> Column:
        return struct(
            n.alias("n"),
            mean.alias("mean"),
            m2.alias("squares"),
            anomaly_dates.alias("faulty"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        n = acc["n"]
        mean = acc["mean"]
        m2 = acc["squares"]
        total = day[TOTAL_POWER_METRIC.value]
        bounds = sigma_bounds(mean, sqrt(try_divide(m2, n - 1)), sigmas)
        new_mean = mean + (total - mean) / (n + 1)
        return when(
            (n >= max(min_history_days, 2)) & is_outside(total, *bounds),
            make_state(n, mean, m2, array_append(acc["faulty"], day["date"])),
        ).otherwise(
            make_state(
                n + 1, new_mean, m2 + (total - mean) * (total - new_mean), acc["faulty"]
            )
        )

    initial_state = make_state(lit(0), lit(0.0), lit(0.0), array().cast("array<date>"))
    flagged_df = (
        totals.groupBy("turbine_id")
        .agg(
            sort_array(collect_list(struct("date", TOTAL_POWER_METRIC.value))).alias(
                "days"
            )
        )
        .withColumn("faulty", aggregate("days", initial_state, update_state)["faulty"])
        .select("turbine_id", "faulty", inline("days"))
        .withColumn("is_anomaly", array_contains("faulty", col("date")))
    )
    normal_total = when(~col("is_anomaly"), col(TOTAL_POWER_METRIC.value))
    history_window = history_window_spec(None)
    return flagged_df.select(
        *TURBINE_DAY_KEY,
        TOTAL_POWER_METRIC.value,
        count(normal_total).over(history_window).alias("n_history_days"),
        *TOTAL_POWER_METRIC.baseline(normal_total, history_window),
        "is_anomaly",
    )


def merge_anomaly_episodes(compared: DataFrame) -> DataFrame:
    """Merge a turbine's consecutive anomalous days with the same direction (low or high) into episodes."""
    anomalies = compared.where("is_anomaly").withColumn(
        "side", when(TOTAL_POWER_METRIC.deviation() < 0, "low").otherwise("high")
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the episode.
    row_number = F.row_number().over(
        Window.partitionBy("turbine_id", "side").orderBy("date")
    )
    return (
        anomalies.withColumn("stretch", unix_date("date") - row_number)
        .groupBy("turbine_id", "side", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            F.sum(TOTAL_POWER_METRIC.deviation()).alias("total_deviation"),
        )
        .select(
            "turbine_id", "start_date", "end_date", "side", "n_days", "total_deviation"
        )
    )


def sweep_parameters(
    totals: DataFrame, windows: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count the alerts for every combination of history window and threshold, sorting the data only once."""
    param_cols = ("window_days", "sigma_threshold")
    total = col(TOTAL_POWER_METRIC.value)

    def make_params(window_days: int, sigmas: float) -> list[Column]:
        return [
            lit(window_days).alias("window_days"),
            lit(float(sigmas)).alias("sigma_threshold"),
        ]

    def make_trial(window_days: int, sigmas: float) -> Column:
        return struct(
            *make_params(window_days, sigmas),
            col(f"history_{window_days}").alias("history"),
        )

    grid = list(itertools.product(windows, thresholds))
    baselines = {
        f"history_{days}": struct(
            *TOTAL_POWER_METRIC.baseline(over=history_window_spec(days))
        )
        for days in windows
    }
    trials_df = totals.withColumns(baselines).select(
        "turbine_id", total, inline(array(*itertools.starmap(make_trial, grid)))
    )
    # Add a placeholder row per combination so that it appears in the output even if no days were tested.
    placeholder_df = totals.sparkSession.range(1).select(
        inline(array(*[struct(*make_params(*p)) for p in grid]))
    )
    mean = col("history")[TOTAL_POWER_METRIC.mean]
    std = col("history")[TOTAL_POWER_METRIC.std]
    lower, upper = sigma_bounds(mean, std, col("sigma_threshold"))
    return (
        trials_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            count(std).alias("n_judged"),
            count_if(is_below(total, lower)).alias("n_low"),
            count_if(is_above(total, upper)).alias("n_high"),
            count_distinct(
                when(is_outside(total, lower, upper), col("turbine_id"))
            ).alias("n_turbines"),
        )
    )


def history_window_spec(window_days: int | None) -> WindowSpec:
    """Return a window over each turbine's preceding days. Expects one row per turbine-day."""
    validate_window_days(window_days)
    start = Window.unboundedPreceding if window_days is None else -window_days
    return (
        Window.partitionBy("turbine_id")
        .orderBy(unix_date("date"))
        .rangeBetween(start, -1)
    )


def validate_window_days(window_days: int | None) -> None:
    if window_days is not None and window_days < 1:
        raise ValueError(
            f"a history window is at least one day, or None for all days; got {window_days}"
        )
