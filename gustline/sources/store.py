"""Target tables for data loads."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from gustline.schema import SENSOR_SCHEMA, TURBINE_DAY_KEY
from gustline.sources.folders import ScratchSpace
from gustline.sources.keyed_table import Dates, TableScope, KeyedTable, WriteCounts

# Default ``source`` for readings that were not loaded from a file.
FEED_SOURCE = "feed"

_TURBINE_DAY_SCHEMA = "date date, turbine_id bigint"

# Schema DDL and key columns for each table. All columns are non-nullable.
_TABLE_DEFINITIONS = {
    "turbine_readings": (
        f"{_TURBINE_DAY_SCHEMA}, ts timestamp_ntz, {SENSOR_SCHEMA}, source string",
        (*TURBINE_DAY_KEY, "ts"),
    ),
    "daily_summary": (
        f"{_TURBINE_DAY_SCHEMA}, min_power_output double, max_power_output double, mean_power_output double",
        TURBINE_DAY_KEY,
    ),
    "daily_anomalies": (
        f"{_TURBINE_DAY_SCHEMA}, total_power_output double, hist_mean_daily_output double, hist_std_daily_output double,"
        " is_anomaly boolean",
        TURBINE_DAY_KEY,
    ),
    "file_notices": (
        "date date, arrived_at timestamp_ntz, file_path string, notice string, is_rejected boolean",
        ("date", "arrived_at", "file_path", "notice"),
    ),
}


@dataclass(frozen=True)
class Store:
    """Tables for cleaned readings, daily summaries, anomalies and file validation notices."""

    readings: KeyedTable
    summaries: KeyedTable
    anomalies: KeyedTable
    notices: KeyedTable

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open the store at ``root``, creating any missing tables."""
        tables = []
        for name, (columns_ddl, key) in _TABLE_DEFINITIONS.items():
            schema = StructType.fromDDL(
                ",".join(f"{column} not null" for column in columns_ddl.split(","))
            )
            tables.append(KeyedTable(spark, f"{root}/{name}", schema, key))
            tables[-1].create()
        return cls(*tables)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in the cluster's shared directory. It is removed when the program exits."""
        return cls.open(spark, ScratchSpace(spark).root)

    @property
    def spark(self) -> SparkSession:
        return self.readings.spark

    def save_readings(
        self,
        readings_df: DataFrame,
        order: Sequence[str] = (),
        *,
        update_existing: bool = False,
        unique: bool = False,
        dates: TableScope = None,
        rebalance: bool = True,
    ) -> WriteCounts:
        """Insert or upsert readings via :class:`KeyedTable`, deriving ``date`` and defaulting ``source`` if absent."""
        source = col("source") if "source" in readings_df.columns else lit(FEED_SOURCE)
        output_df = readings_df.withColumns({"date": to_date("ts"), "source": source})
        write = self.readings.upsert if update_existing else self.readings.insert
        return write(output_df, order, unique=unique, dates=dates, rebalance=rebalance)

    def compact_into(self, root: str, dates: Dates | None = None) -> Self:
        """Compact all tables into a new store, merging corrections and small files. Limit to ``dates`` if given."""
        compacted = self.open(self.spark, root)
        for name, table in vars(self).items():
            table.compact_into(getattr(compacted, name).path, dates)
        return compacted


def get_history_dates(
    table: KeyedTable, target_dates: Dates, window_days: int | None
) -> set[datetime.date]:
    """Return the table's dates within ``window_days`` before any target date, or all earlier dates if ``None``."""
    lookback_days = float("inf") if window_days is None else window_days
    return {
        date
        for date in table.dates()
        if any(0 < (target - date).days <= lookback_days for target in target_dates)
    }


def read_history(
    table: KeyedTable, before_date: datetime.date, window_days: int | None = None
) -> DataFrame:
    """Read the ``window_days`` days before ``before_date``, or all earlier days if ``None``."""
    return table.read(get_history_dates(table, [before_date], window_days))
