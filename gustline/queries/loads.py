"""End-to-end loads. Each writes to an isolated store and reads back every stored day."""

import datetime
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gustline.functions.file_names import snapshot_date
from gustline.operators.anomalies import TOTAL_POWER_METRIC
from gustline.plans.loads import (
    LoadOptions,
    build_daily_overview,
    load_feed,
    load_files,
    load_snapshots,
)
from gustline.plans.recovery import simulate_restart
from gustline.plans.restatement import restate
from gustline.queries import TARGET_DATE
from gustline.schema import TURBINE_DAY_KEY
from gustline.session import alongside
from gustline.sources.dataset import (
    CORRECTIONS_PATTERN,
    EXPORTS_PATTERN,
    SNAPSHOTS_PATTERN,
    read_table,
    restore_landing,
    restore_store,
)
from gustline.sources.delivery import Delivery
from gustline.sources.folders import ScratchSpace
from gustline.sources.store import Store


def ingest_day(
    spark: SparkSession, data_dir: str, target_date: datetime.date = TARGET_DATE
) -> DataFrame:
    """Run the daily load: validate the exports, clean one day, and store its readings, summaries and anomalies."""
    with _restore_load_inputs(spark, data_dir, EXPORTS_PATTERN) as (
        store,
        exports,
        groups,
    ):
        load_files(store, exports, groups, target_date)
    return build_daily_overview(store)


def ingest_day_corrections(
    spark: SparkSession, data_dir: str, target_date: datetime.date = TARGET_DATE
) -> DataFrame:
    """Run the daily load, then upsert corrected readings without overwriting existing summaries or anomalies."""
    with _restore_load_inputs(spark, data_dir, EXPORTS_PATTERN) as (
        store,
        exports,
        groups,
    ):
        load_files(store, exports, groups, target_date)
    with ScratchSpace(spark) as scratch:
        corrections = restore_landing(data_dir, scratch, CORRECTIONS_PATTERN)
        load_files(
            store,
            corrections,
            groups,
            target_date,
            options=LoadOptions(update_existing=True),
        )
    return build_daily_overview(store)


def ingest_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load without a target date: clean all days of each export together, then store and summarise them."""
    with _restore_load_inputs(spark, data_dir, EXPORTS_PATTERN) as (
        store,
        exports,
        groups,
    ):
        load_files(store, exports, groups, target_date=None)
    return build_daily_overview(store).drop("is_anomaly", *TOTAL_POWER_METRIC.columns)


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each cumulative snapshot's readings for its snapshot date in one pass, as if loaded in date order."""
    with _restore_load_inputs(spark, data_dir, SNAPSHOTS_PATTERN) as (
        store,
        snapshots,
        groups,
    ):
        load_snapshots(store, snapshots, groups)
    return build_daily_overview(store)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and report each snapshot's load status, rows removed by cleaning and rows inserted."""
    with _restore_load_inputs(spark, data_dir, SNAPSHOTS_PATTERN) as (
        store,
        snapshots,
        groups,
    ):
        report = load_snapshots(store, snapshots, groups, LoadOptions(audit=True))
    # Keys are never null here: rows on the snapshot date have a timestamp, and files with a null turbine id are rejected.
    audit = report.audit.drop("n_without_key").withColumnRenamed("n_rows", "n_day_rows")
    return audit.select(
        "file_path",
        snapshot_date(col("file_path")).alias("target_date"),
        *audit.columns[1:]
    )


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots into empty tables, simulate a failure after the readings are written, and restart the load."""
    store = Store.temporary(spark)
    groups = read_table(spark, data_dir, "turbine_groups")
    with ScratchSpace(spark) as scratch:
        snapshots = restore_landing(data_dir, scratch, SNAPSHOTS_PATTERN)
        simulate_restart(
            store, lambda target_store: load_snapshots(target_store, snapshots, groups)
        )
    return build_daily_overview(store)


def load_raw_feed(
    spark: SparkSession,
    data_dir: str,
    options: LoadOptions = LoadOptions(update_existing=True),
) -> DataFrame:
    """Clean and load all days of the typed feed in one run, upserting into the stored readings by default."""
    store = restore_store(spark, data_dir)
    load_feed(store, read_table(spark, data_dir, "raw_readings"), options)
    return build_daily_overview(store)


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, apply corrections and return the restated daily summaries with anomaly flags before and after."""
    store = Store.temporary(spark)
    load_feed(store, read_table(spark, data_dir, "raw_readings"))
    groups = read_table(spark, data_dir, "turbine_groups")
    with ScratchSpace(spark) as scratch:
        restated = restate(
            store,
            restore_landing(data_dir, scratch, CORRECTIONS_PATTERN),
            groups,
            ScratchSpace(spark).root,
        )
    old_flags = store.anomalies.read().select(
        *TURBINE_DAY_KEY, col("is_anomaly").alias("was_anomaly")
    )
    summaries = restated.summaries.read()
    flag_columns = [
        isnotnull(name).alias(name) for name in ("was_anomaly", "is_anomaly")
    ]
    joined = summaries.join(old_flags, list(TURBINE_DAY_KEY), "left").join(
        restated.anomalies.read(), list(TURBINE_DAY_KEY), "left"
    )
    return joined.select(
        *TURBINE_DAY_KEY,
        *restated.summaries.value_columns,
        *flag_columns,
        *TOTAL_POWER_METRIC.columns
    )


@contextmanager
def _restore_load_inputs(
    spark: SparkSession, data_dir: str, paths: str
) -> Iterator[tuple[Store, Delivery, DataFrame]]:
    """Yield the restored store, the landing files that match ``paths``, and the turbine groups."""
    with ScratchSpace(spark) as scratch, alongside(
        spark, restore_store, spark, data_dir
    ) as store_future:
        delivery = restore_landing(data_dir, scratch, paths)
        groups = read_table(spark, data_dir, "turbine_groups")
        yield store_future.result(), delivery, groups
