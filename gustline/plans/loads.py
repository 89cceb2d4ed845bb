"""Load pipelines: validate and clean the input, then write readings, summaries and anomalies, in that order.

A load processes any number of files and days in one pass, with the same result as loading the files
sequentially. Summaries and anomalies are insert-only: the first record for a turbine-day is kept, even when
``update_existing`` corrects its readings. Writes are idempotent, so it is safe to rerun a load whether it
failed or succeeded.
"""

import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from gustline.functions.file_names import file_name
from gustline.functions.times import date_array, date_literal
from gustline.operators.anomalies import (
    TOTAL_POWER_METRIC,
    validate_window_days,
    compare_days,
)
from gustline.operators.cleaning import CleaningRules, screen
from gustline.operators.snapshots import validate_snapshots
from gustline.operators.summaries import (
    daily_totals,
    min_max_mean_aggs,
    total_power,
    with_date,
)
from gustline.operators.validation import ValidatedFiles, validate
from gustline.plans.audit import (
    CleaningCounts,
    audit_files,
    outcome_count_aggs,
    count_new_rows_by_file,
    outcome_sum_aggs,
)
from gustline.plans.notices import report_notices
from gustline.schema import (
    ANOMALY_SIGMAS,
    READING_COLUMNS,
    TURBINE_KEY,
    TURBINE_DAY_KEY,
    WINDOW_DAYS,
)
from gustline.session import alongside
from gustline.sources.delivery import Delivery, find_files
from gustline.sources.folders import ScratchSpace
from gustline.sources.keyed_table import KeyScope, WriteCounts
from gustline.sources.store import Store, get_history_dates

logger = logging.getLogger(__name__)

Files = Delivery | Sequence[str]

ARRIVAL_ORDER = ("arrived_at", "source")
_PATH_ORDER = ("source",)


@dataclass(frozen=True)
class LoadOptions:
    """Options for anomaly detection, cleaning, upserting readings and parsing timestamps.

    With ``audit``, a file load also produces a per-file audit, which requires an extra scan of the stored keys.
    """

    window_days: int | None = WINDOW_DAYS
    sigmas: float = ANOMALY_SIGMAS
    rules: CleaningRules = CleaningRules()
    update_existing: bool = False
    time_format: str | None = None
    audit: bool = False

    def __post_init__(self) -> None:
        validate_window_days(self.window_days)


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: write counts per table, cleaning counts and the per-file ``audit``, if requested."""

    readings: WriteCounts
    summaries: WriteCounts
    anomalies: WriteCounts
    cleaning: CleaningCounts
    audit: DataFrame | None = None


# Takes the store, the loaded turbine-days, their key scope and the window size; returns those days with baselines.
_BaselineFn = Callable[[Store, DataFrame, KeyScope, int | None], DataFrame]


def load_files(
    store: Store,
    files: Files,
    groups: DataFrame,
    target_date: datetime.date | None = None,
    group_name: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load CSV exports in arrival order. Each file's group is ``group_name`` if given, or derived from its name.

    With a ``target_date``, only that day is cleaned, stored and checked for anomalies. Otherwise, all days
    in a file are cleaned together and anomaly detection is skipped.
    """
    group_name_expr = lit(group_name) if group_name else file_name(col("file_path"))
    date_filter = (
        None if target_date is None else to_date("ts") == date_literal(target_date)
    )
    cleaning_keys, baseline_fn = (
        (TURBINE_KEY, None)
        if target_date is None
        else (TURBINE_DAY_KEY, stored_baselines)
    )
    with ScratchSpace(store.spark) as scratch:
        validated = validate(
            as_delivery(files, scratch),
            groups,
            scratch,
            group_name_expr,
            options.time_format,
            date_filter,
        )
        return _LoadWriter(
            store, ARRIVAL_ORDER, baseline_fn, options, scratch
        ).of_files(validated, cleaning_keys)


def load_snapshots(
    store: Store,
    folders: Files,
    groups: DataFrame,
    options: LoadOptions = LoadOptions(),
    in_arrival_order: bool = False,
) -> LoadReport:
    """Load the readings for each cumulative snapshot's own date, as if processing the snapshots in date order.

    With ``in_arrival_order``, a day's anomaly baseline uses only readings from files that arrived before its file.
    """
    if in_arrival_order and options.update_existing:
        raise ValueError(
            "snapshots loaded in arrival order cannot replace readings that days were tested on"
        )
    with ScratchSpace(store.spark) as scratch:
        delivery = as_delivery(folders, scratch, with_folder=True)
        validated = validate_snapshots(
            delivery, groups, scratch, options.time_format, all_days=False
        )
        file_order, baseline_fn = _PATH_ORDER, stored_baselines
        if in_arrival_order:
            arrivals = validated.verdicts.select(
                col("file_path").alias("source"), "arrived_at"
            )
            file_order, baseline_fn = ARRIVAL_ORDER, partial(
                _compute_baselines_as_of_arrival, arrivals
            )
        return _LoadWriter(store, file_order, baseline_fn, options, scratch).of_files(
            validated, TURBINE_DAY_KEY
        )


def load_feed(
    store: Store, feed: DataFrame, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load typed readings for any number of days, using ``ingest_seq`` as the ingestion order."""
    screened = screen(feed, TURBINE_DAY_KEY, options.rules, list_duplicates=False)
    with ScratchSpace(store.spark) as scratch:
        return _LoadWriter(store, (), stored_baselines, options, scratch).of_rows(
            screened, feed.count()
        )


def build_daily_overview(store: Store) -> DataFrame:
    """Join each stored summary with its day's reading count, total power and anomaly, if any."""
    stored_totals = daily_totals(store.readings.read(store.summaries.dates())).select(
        *TURBINE_DAY_KEY,
        col("n_readings").alias("n_stored"),
        col(TOTAL_POWER_METRIC.value).alias("stored_power")
    )
    summaries = store.summaries.read().join(
        stored_totals, list(TURBINE_DAY_KEY), "left"
    )
    return summaries.join(store.anomalies.read(), list(TURBINE_DAY_KEY), "left").select(
        *summaries.columns,
        isnotnull("is_anomaly").alias("is_anomaly"),
        *TOTAL_POWER_METRIC.columns
    )


def as_delivery(
    files: Files, scratch: ScratchSpace, with_folder: bool = False
) -> Delivery:
    return (
        files
        if isinstance(files, Delivery)
        else find_files(scratch.spark, files, scratch, with_folder)
    )


class _LoadWriter:
    """Writer for a single load. ``file_order`` lists the columns that order its files; it is empty for one source."""

    def __init__(
        self,
        store: Store,
        file_order: Sequence[str],
        baseline_fn: _BaselineFn | None,
        options: LoadOptions,
        scratch: ScratchSpace,
    ) -> None:
        self.store = store
        self.file_order = file_order
        self.baselines = baseline_fn
        self.options = options
        self.scratch = scratch
        self._added: dict[str, DataFrame] = {}

    def of_files(
        self, validated: ValidatedFiles, cleaning_keys: Sequence[str]
    ) -> LoadReport:
        """Clean each accepted file independently and store its rows, writing the notices concurrently."""
        with alongside(
            self.store.spark,
            report_notices,
            self.store,
            validated.notices(),
            self.scratch,
        ):
            readings = validated.readings().withColumnRenamed("file_path", "source")
            row_counts = validated.kept
            screened = screen(
                readings,
                [*cleaning_keys, "source"],
                self.options.rules,
                ["row_no"],
                list_duplicates=False,
                most_rows=row_counts.most,
            )
            return self.of_rows(
                screened,
                row_counts.total,
                validated.verdicts if self.options.audit else None,
            )

    def of_rows(
        self, screened: DataFrame, n_rows: int, files_to_audit: DataFrame | None = None
    ) -> LoadReport:
        """Store the clean rows of ``screened``, which is already deduplicated. ``n_rows`` is the original row count."""
        file_order = self.file_order
        is_clean = isnull("reason")
        staged_rows = self.scratch.stage(
            with_date(screened).select("date", *READING_COLUMNS, *file_order, "reason")
        )
        outcomes = self.scratch.stage(
            staged_rows.withColumn("power_output", when(is_clean, col("power_output")))
            .groupBy(*TURBINE_DAY_KEY, *file_order)
            .agg(
                *min_max_mean_aggs("power_output"), total_power(), *outcome_count_aggs()
            )
        )
        days = outcomes.where(col("n_clean") > 0)
        footprint, has_unique_keys, counts = _collect_load_stats(outcomes, days)
        if not footprint.dates:
            logger.warning("No readings to load")

        def write_table(
            table: str,
            df: DataFrame,
            write_fn: Callable[..., WriteCounts],
            row_count: int = 0,
        ) -> WriteCounts:
            if files_to_audit is not None:
                new_row_counts = count_new_rows_by_file(
                    getattr(self.store, table), df, file_order, footprint
                )
                self._added[table] = self.scratch.stage(new_row_counts)
            write_scope = replace(footprint, n_rows=row_count)
            return (
                write_fn(df, file_order, unique=has_unique_keys, dates=write_scope)
                if footprint.dates
                else WriteCounts()
            )

        save_readings = partial(
            self.store.save_readings, update_existing=self.options.update_existing
        )
        reading_counts = write_table(
            "readings", staged_rows.where(is_clean), save_readings, n_rows
        )
        with alongside(
            self.store.spark, self._anomalous, days, footprint
        ) as anomalies_future:
            summary_counts = write_table("summaries", days, self.store.summaries.insert)
        anomalies = anomalies_future.result()
        anomaly_counts = (
            WriteCounts()
            if anomalies is None
            else write_table("anomalies", anomalies, self.store.anomalies.insert)
        )
        audit = None
        if files_to_audit is not None:
            audit = ScratchSpace(self.store.spark).stage(
                audit_files(files_to_audit, outcomes, self._added)
            )
        cleaning_counts = CleaningCounts(n_rows - sum(counts), *counts)
        logger.info("Cleaned %d rows: %s", n_rows, cleaning_counts)
        return LoadReport(
            reading_counts, summary_counts, anomaly_counts, cleaning_counts, audit
        )

    def _anomalous(self, days: DataFrame, footprint: KeyScope) -> DataFrame | None:
        """Return the anomalous ``days``, or None if detection is disabled. Needs stored readings but not summaries."""
        if self.baselines is None:
            return None
        with_baselines = self.baselines(
            self.store, days, footprint, self.options.window_days
        )
        anomalies = with_baselines.withColumn(
            "is_anomaly", TOTAL_POWER_METRIC.is_anomaly(self.options.sigmas)
        ).where("is_anomaly")
        return self.scratch.stage(anomalies)


def _collect_load_stats(
    outcomes: DataFrame, days: DataFrame
) -> tuple[KeyScope, bool, Sequence[int]]:
    """Collect, in one job, the key scope of the clean ``days``, whether each has one source, and the outcome totals.

    Unless two files share a turbine-day, the keys are already unique, which avoids a shuffle of all readings.
    """
    daily_counts = outcomes.groupBy(*TURBINE_DAY_KEY).agg(
        count_if(col("n_clean") > 0).alias("n_sources"), *outcome_sum_aggs()
    )
    date, turbine = (when(col("n_sources") > 0, col(name)) for name in TURBINE_DAY_KEY)
    scope_agg = struct(
        collect_set(date),
        coalesce(F.sum("n_sources"), lit(0)),
        F.min(turbine),
        F.max(turbine),
    )
    scope_stats, max_sources, counts = daily_counts.agg(
        scope_agg, F.max("n_sources"), struct(*outcome_sum_aggs())
    ).first()
    return (
        KeyScope(days.select(*TURBINE_DAY_KEY), *scope_stats),
        max_sources == 1,
        counts,
    )


def stored_baselines(
    store: Store, days: DataFrame, footprint: KeyScope, window_days: int | None
) -> DataFrame:
    """Add baselines from these turbines' currently stored readings. Each day keeps the total from its source file."""
    dates = get_history_dates(store.readings, footprint.dates, window_days).union(
        footprint.dates
    )
    totals = daily_totals(store.readings.read(footprint.turbines_on(dates)))
    return days.join(
        compare_days(totals, window_days).select(
            *TURBINE_DAY_KEY, TOTAL_POWER_METRIC.mean, TOTAL_POWER_METRIC.std
        ),
        list(TURBINE_DAY_KEY),
    )


def _compute_baselines_as_of_arrival(
    arrivals: DataFrame,
    store: Store,
    days: DataFrame,
    footprint: KeyScope,
    window_days: int | None,
) -> DataFrame:
    """Compute point-in-time baselines from the readings table as of the arrival of each day's file.

    Every stored reading records its source file. For each history date, the per-file subtotals are unioned with
    the days that depend on it and ordered by arrival, so a running sum gives each day the total as of its arrival.
    Files from earlier loads are not in ``arrivals``, so they have a null arrival time and sort first.
    """
    history_dates = get_history_dates(store.readings, footprint.dates, window_days)
    file_subtotals = (
        daily_totals(
            store.readings.read(footprint.turbines_on(history_dates)),
            also_by=["source"],
        )
        .join(arrivals, "source", "left")
        .select(
            "turbine_id",
            col("date").alias("past"),
            *ARRIVAL_ORDER,
            col(TOTAL_POWER_METRIC.value).alias("share")
        )
    )

    def is_in_lookback(history_date: Column) -> Column:
        age_days = datediff("date", history_date)
        return age_days > 0 if window_days is None else age_days.between(1, window_days)

    lookback_date = explode(F.filter(date_array(history_dates), is_in_lookback)).alias(
        "past"
    )
    as_of_lookups = days.select(
        *TURBINE_DAY_KEY, *ARRIVAL_ORDER, TOTAL_POWER_METRIC.value, lookback_date
    )
    arrival_window = Window.partitionBy("turbine_id", "past").orderBy(*ARRIVAL_ORDER)
    return (
        as_of_lookups.unionByName(file_subtotals, allowMissingColumns=True)
        .withColumn("past_total", F.sum("share").over(arrival_window))
        .where(isnotnull("date"))
        .groupBy(*TURBINE_DAY_KEY, *ARRIVAL_ORDER, TOTAL_POWER_METRIC.value)
        .agg(*TOTAL_POWER_METRIC.baseline(col("past_total")))
    )
