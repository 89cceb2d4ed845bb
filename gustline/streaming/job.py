"""Base class and feed reader for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gustline.schema import FEED_SCHEMA
from gustline.sources.folders import escape_glob


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the live feed from the Parquet files that the collector writes to ``folder``."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(escape_glob(folder))


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and any internal tables in ``folder``.

    Spark replays a micro-batch if the job stopped before it was committed, so every
    :meth:`apply_batch` implementation must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for ``stream_df``. The caller sets a trigger and calls ``start()``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self.apply_batch)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
