"""Insert and upsert queries. Each writes to its own store and reads the resulting table back."""

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gustline.operators.cleaning import FEED_ORDER, clean
from gustline.operators.corrections import find_stale_summaries, find_anomaly_changes
from gustline.operators.summaries import daily_summary, filter_by_dates, with_date
from gustline.queries import TARGET_DATE
from gustline.queries.anomalies import daily_anomalies_from_raw, totals_with_baseline
from gustline.schema import READING_KEY, SENSORS, TURBINE_DAY_KEY, WINDOW_DAYS
from gustline.sources.dataset import read_table, restore_store
from gustline.sources.keyed_table import KeyedTable, WriteCounts, get_distinct_dates
from gustline.sources.store import Store, read_history

_WriteResult = tuple[KeyedTable, WriteCounts]


def insert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw feed and return the readings table. Existing keys are skipped."""
    table, _ = _write_readings(spark, data_dir, update_existing=False)
    return table.read().select(*READING_KEY, *SENSORS)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw feed and return the readings table. The latest record for each key is kept."""
    table, _ = _write_readings(spark, data_dir, update_existing=True)
    return table.read().select(*READING_KEY, *SENSORS)


def insert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert summaries of the stored readings, then of the feed, and return the table. Existing keys are skipped."""
    table, _ = _write_summaries(spark, data_dir)
    return table.read()


def insert_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert anomalies from the stored readings, then the feed, and return the table. Existing keys are skipped."""
    table, _ = _write_anomalies(spark, data_dir)
    return table.read()


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, inserted, updated, skipped and final row counts for each of the four keyed writes."""
    writers = {
        "insert_readings": partial(_write_readings, update_existing=False),
        "upsert_readings": partial(_write_readings, update_existing=True),
        "insert_daily_summary": _write_summaries,
        "insert_daily_anomalies": _write_anomalies,
    }
    # The writes target separate tables, so they can run concurrently.
    with ThreadPoolExecutor(len(writers)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(inherit_properties(writer), spark, data_dir)
            for writer in writers.values()
        ]
    results = [future.result() for future in futures]
    metrics = ("n_offered", "n_inserted", "n_updated", "n_skipped")
    count_dfs = [
        table.read().agg(
            lit(name).alias("write_name"),
            *[
                lit(getattr(counts, metric)).cast("bigint").alias(metric)
                for metric in metrics
            ],
            count("*").alias("n_after"),
        )
        for name, (table, counts) in zip(writers, results)
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def history_scan(
    spark: SparkSession,
    data_dir: str,
    before_date: datetime.date = TARGET_DATE,
    window_days: int | None = WINDOW_DAYS,
) -> DataFrame:
    """Return the readings in the lookback window before ``before_date``, using the same scan as the baselines."""
    history_df = read_history(
        restore_store(spark, data_dir).readings, before_date, window_days
    )
    return history_df.select(*READING_KEY, *SENSORS, "date")


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored turbine-days whose summary becomes stale after upserting the cleaned feed."""
    stored_df = read_table(spark, data_dir, "stored_readings")
    # Each date is cleaned independently, and only dates present in both inputs can become stale.
    common_dates = get_distinct_dates(with_date(stored_df)) & _collect_feed_dates(
        spark, data_dir
    )
    updates_df = clean(
        filter_by_dates(read_table(spark, data_dir, "raw_readings"), common_dates),
        TURBINE_DAY_KEY,
    )
    return find_stale_summaries(filter_by_dates(stored_df, common_dates), updates_df)


def stale_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored turbine-days whose anomaly flag changes after upserting the cleaned feed."""
    stored_df = read_table(spark, data_dir, "stored_readings")
    # Dates after the latest stored date cannot affect any stored day's baseline.
    max_stored_date = max(
        get_distinct_dates(with_date(stored_df)), default=datetime.date.min
    )
    relevant_dates = [
        date for date in _collect_feed_dates(spark, data_dir) if date <= max_stored_date
    ]
    updates_df = clean(
        filter_by_dates(read_table(spark, data_dir, "raw_readings"), relevant_dates),
        TURBINE_DAY_KEY,
    )
    return find_anomaly_changes(stored_df, updates_df)


def _write_readings(
    spark: SparkSession, data_dir: str, update_existing: bool
) -> _WriteResult:
    store = restore_store(spark, data_dir)
    feed_df = read_table(spark, data_dir, "raw_readings")
    return store.readings, store.save_readings(
        feed_df, FEED_ORDER, update_existing=update_existing
    )


def _write_summaries(spark: SparkSession, data_dir: str) -> _WriteResult:
    table = Store.temporary(spark).summaries
    table.insert(
        daily_summary(read_table(spark, data_dir, "stored_readings")), unique=True
    )
    cleaned_df = clean(read_table(spark, data_dir, "raw_readings"), TURBINE_DAY_KEY)
    return table, table.insert(
        daily_summary(cleaned_df),
        unique=True,
        dates=_collect_feed_dates(spark, data_dir),
    )


def _write_anomalies(spark: SparkSession, data_dir: str) -> _WriteResult:
    table = Store.temporary(spark).anomalies
    table.insert(totals_with_baseline(spark, data_dir).where("is_anomaly"), unique=True)
    feed_anomalies_df = daily_anomalies_from_raw(spark, data_dir)
    return table, table.insert(
        feed_anomalies_df, unique=True, dates=_collect_feed_dates(spark, data_dir)
    )


def _collect_feed_dates(spark: SparkSession, data_dir: str) -> set[datetime.date]:
    """Collect the raw feed's dates, a superset of the cleaned feed's dates that is much cheaper to compute."""
    return get_distinct_dates(with_date(read_table(spark, data_dir, "raw_readings")))
