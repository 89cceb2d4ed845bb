"""Queries that replay recorded input through the streaming jobs in several batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from gustline.plans.loads import LoadOptions
from gustline.schema import READING_KEY, SENSORS, WINDOW_DAYS
from gustline.sources.dataset import read_table, restore_store
from gustline.sources.folders import ScratchSpace
from gustline.sources.store import Store
from gustline.streaming.days import DayFinalizationJob, RunningSummaryJob
from gustline.streaming.job import StreamJob
from gustline.streaming.readings import DeduplicationJob, CleaningJob, UpsertJob
from gustline.streaming.replay import replay_feed, replay_snapshots
from gustline.streaming.snapshots import SnapshotIngestJob
from gustline.streaming.status import TurbineStatusJob


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming readings, regardless of how late the duplicates arrive."""
    return _replay_stream(DeduplicationJob(spark, ScratchSpace(spark).root), data_dir)


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short dropouts in streaming readings and enforce the physical limits."""
    return _replay_stream(CleaningJob(spark, ScratchSpace(spark).root), data_dir)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each turbine-day's summary and total from the stream."""
    return _replay_stream(RunningSummaryJob(spark, ScratchSpace(spark).root), data_dir)


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every valid streaming reading and correction, and return the stored readings."""
    job = UpsertJob(restore_store(spark, data_dir), ScratchSpace(spark).root)
    return _replay_stream(job, data_dir).select(*READING_KEY, *SENSORS)


def stream_turbine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest reading and whether it has stopped reporting."""
    turbines = read_table(spark, data_dir, "turbine_metadata")
    return _replay_stream(
        TurbineStatusJob(spark, ScratchSpace(spark).root, turbines), data_dir
    )


def stream_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies as each daily window closes, and in any windows still open when the stream ends."""
    job = DayFinalizationJob(spark, ScratchSpace(spark).root)
    replay_feed(job, read_table(spark, data_dir, "raw_readings"), order="received_at")
    job.close_open_days()
    return job.read()


def stream_snapshots(
    spark: SparkSession, data_dir: str, window_days: int | None = WINDOW_DAYS
) -> DataFrame:
    """Ingest the snapshots in arrival order and return every stored day."""
    archive = (
        read_table(spark, data_dir, "feed_files")
        .where(col("file_path").startswith("snapshots/"))
        .withColumn("file_path", regexp_replace("file_path", "^snapshots/", ""))
    )
    scratch = ScratchSpace(spark)
    groups = read_table(spark, data_dir, "turbine_groups")
    options = LoadOptions(window_days)
    job = SnapshotIngestJob(
        Store.temporary(spark), scratch.root, scratch.path("snapshots"), groups, options
    )
    replay_snapshots(job, archive)
    return job.read()


def _replay_stream(job: StreamJob, data_dir: str) -> DataFrame:
    replay_feed(job, read_table(job.spark, data_dir, "raw_readings"))
    return job.read()
