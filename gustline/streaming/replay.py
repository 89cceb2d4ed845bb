"""Replay recorded data into a job's input directory in batches, preserving the original order.

Used to backfill a streaming job's tables from history. The job processes each batch and then stops,
so every batch after the first also restarts from the checkpoint.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, percentile_approx

from gustline.operators.slices import with_global_row_number
from gustline.sources.delivery import unpack_archive
from gustline.sources.folders import ScratchSpace, make_folder
from gustline.streaming.job import StreamJob, read_feed
from gustline.streaming.snapshots import SnapshotIngestJob

DEFAULT_NUM_BATCHES = 3


def replay_feed(
    job: StreamJob,
    feed_df: DataFrame,
    order: str = "ingest_seq",
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``feed_df`` through a new ``job`` in ``n_batches`` roughly equal batches, by ascending ``order``."""
    input_path = f"{job.folder}/inbox"
    for batch_df in _split_by_range(feed_df, order, n_batches):
        batch_df.write.parquet(input_path, mode="append")
        job.catch_up(read_feed(job.spark, input_path))


def replay_snapshots(
    job: SnapshotIngestJob, archive_df: DataFrame, n_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay archived files into the job's landing directory in arrival order, with an arrival log for each batch."""
    make_folder(job.spark, job.landing)
    batch_size = max(math.ceil(archive_df.count() / n_batches), 1)
    numbered_df = with_global_row_number(
        archive_df, [col("arrived_at"), col("file_path")], "place"
    )
    original_log = job.arrival_log
    with ScratchSpace(job.spark) as scratch:
        staged_df = scratch.stage(
            numbered_df.withColumn("part", floor((col("place") - 1) / batch_size)),
            ["part"],
        )
        try:
            for batch_index in range(n_batches):
                job.arrival_log = unpack_archive(
                    staged_df.where(col("part") == batch_index), job.landing, scratch
                ).files
                job.catch_up(job.watch())
        finally:
            job.arrival_log = original_log


def _split_by_range(df: DataFrame, order: str, n_batches: int) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive ranges of ``order``. Boundaries are approximate, which only affects batch sizes."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(order, quantiles, 100).cast("array<string>")).first()[
            0
        ]
        or []
    )[:-1]
    for upper_bound in boundaries:
        in_range = col(order) <= lit(upper_bound).cast(df.schema[order].dataType)
        yield df.where(in_range)
        df = df.where(~in_range)
    yield df
