"""Streaming jobs that output one row per turbine-day."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.types import StructType

from gustline.functions.times import cutoff_time, date_literal, last_closed_date
from gustline.operators.anomalies import (
    TOTAL_POWER_METRIC,
    compare_days,
    select_anomalies,
)
from gustline.operators.cleaning import FEED_ORDER, clean
from gustline.operators.limits import has_usable_power
from gustline.operators.summaries import (
    SUMMARY_COLUMNS,
    filter_date_range,
    daily_totals,
    min_max_mean_aggs,
    total_power,
)
from gustline.plans.loads import LoadOptions
from gustline.schema import TURBINE_DAY_KEY
from gustline.sources.editions import VersionedTable
from gustline.sources.folders import ScratchSpace
from gustline.sources.keyed_table import KeyScope, KeyedTable
from gustline.sources.store import get_history_dates
from gustline.streaming.job import StreamJob
from gustline.streaming.readings import prepare_keyed_rows, create_sequenced_table


class RunningSummaryJob(StreamJob):
    """Maintain the summary and total for each turbine-day, including arbitrarily late readings.

    Readings are deduplicated, keeping the first occurrence. Affected turbine-days are recomputed from the
    deduplicated readings rather than incremented, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._first_copies = create_sequenced_table(spark, f"{folder}/first_copies")
        metrics_ddl = _build_double_columns_ddl(
            *SUMMARY_COLUMNS, TOTAL_POWER_METRIC.value
        )
        self.table = _create_daily_table(
            spark, f"{folder}/summaries", f"n_readings bigint, {metrics_ddl}"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = prepare_keyed_rows(batch_df)
        with ScratchSpace(self.spark) as scratch:
            batch_scope = KeyScope.of(
                scratch.stage(readings_df.select(*TURBINE_DAY_KEY).distinct())
            )
            self._first_copies.insert(readings_df, FEED_ORDER, dates=batch_scope)
            self.table.upsert(
                self.summaries_of(batch_scope), unique=True, dates=batch_scope
            )

    def summaries_of(self, scope: KeyScope) -> DataFrame:
        """Compute summaries for the turbine-days in ``scope`` from the readings ingested so far."""
        return (
            self._first_copies.read(scope)
            .where(has_usable_power())
            .groupBy(*TURBINE_DAY_KEY)
            .agg(
                count("*").alias("n_readings"),
                *min_max_mean_aggs("power_output"),
                total_power(),
            )
            .join(scope.keys, list(TURBINE_DAY_KEY), "left_semi")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DayFinalizationJob(StreamJob):
    """Finalize each day one hour after it ends, cleaning its readings and emitting its anomalies once.

    Batches must arrive in ``received_at`` order, as that column drives the job's watermark.
    Rows are buffered in a table until their day is finalized; rows received after the cutoff are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: LoadOptions = LoadOptions()
    ) -> None:
        super().__init__(spark, folder)
        self.options = options
        self.table = _create_daily_table(
            spark,
            f"{folder}/anomalies",
            f"{_build_double_columns_ddl(*TOTAL_POWER_METRIC.columns)}, is_anomaly boolean",
        )
        self._on_time = create_sequenced_table(
            spark, f"{folder}/on_time", key=("date", "ingest_seq")
        )
        self._totals = _create_daily_table(
            spark,
            f"{folder}/totals",
            _build_double_columns_ddl(TOTAL_POWER_METRIC.value),
        )
        self._progress = VersionedTable(
            spark, f"{folder}/progress", "closed_through date"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = col("received_at") < cutoff_time(to_date("ts"))
        self._on_time.insert(
            prepare_keyed_rows(batch_df.where(is_on_time)), unique=True
        )
        if last_date := batch_df.agg(last_closed_date(F.max("received_at"))).first()[0]:
            self.close_through(last_date)

    def close_open_days(self) -> None:
        """Finalize all days that have readings. Call this after the feed has ended."""
        if dates := self._on_time.dates():
            self.close_through(max(dates))

    def close_through(self, last_date: datetime.date) -> None:
        """Clean the open days through ``last_date`` and detect anomalies.

        Progress is committed last, so an interrupted run is reprocessed.
        """
        progress = self._progress.read().first()
        pending_dates = {
            date
            for date in self._on_time.dates()
            if date <= last_date
            and (progress is None or date > progress.closed_through)
        }
        if not pending_dates:
            return
        cleaned_df = clean(
            self._on_time.read(pending_dates), TURBINE_DAY_KEY, self.options.rules
        )
        self._totals.insert(daily_totals(cleaned_df), unique=True, dates=pending_dates)
        totals_df = self._totals.read(
            get_history_dates(self._totals, pending_dates, self.options.window_days)
            | pending_dates
        )
        anomalies_df = select_anomalies(
            compare_days(totals_df, self.options.window_days, self.options.sigmas)
        )
        self.table.insert(
            filter_date_range(anomalies_df, start=min(pending_dates)),
            unique=True,
            dates=pending_dates,
        )
        progress_df = self.spark.range(1, numPartitions=1).select(
            date_literal(last_date).alias("closed_through")
        )
        self._progress.publish(progress_df, last_date.toordinal())

    def read(self) -> DataFrame:
        return self.table.read()


def _create_daily_table(spark: SparkSession, path: str, columns_ddl: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        StructType.fromDDL(f"date date, turbine_id bigint, {columns_ddl}"),
        TURBINE_DAY_KEY,
    )


def _build_double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)
