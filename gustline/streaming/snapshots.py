"""Ingest daily snapshot files as they arrive.

Spark's file source batches by modification time, skips zero-byte files and some directory names, and keeps
every seen path in memory. The stream is therefore used only for triggers, batch IDs and checkpointing. On each
trigger, tasks list the landing directory, and files not yet in the job's ingestion ledger form the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, sign, to_date
from pyspark.sql.types import StructType

from gustline.functions.file_names import snapshot_date
from gustline.plans.loads import LoadOptions, build_daily_overview, load_snapshots
from gustline.sources.delivery import FILES_SCHEMA, Delivery, list_folder
from gustline.sources.folders import ScratchSpace, qualify_path
from gustline.sources.keyed_table import KeyedTable
from gustline.sources.store import Store
from gustline.streaming.job import StreamJob

# A file that was missing (state -1) or empty (0) is reprocessed once it has content (1).
_LEDGER_KEY = ["file_path", "state"]
_LEDGER_SCHEMA = f"date date, {FILES_SCHEMA}, state int, batch_id bigint"


class SnapshotIngestJob(StreamJob):
    """Monitor ``landing_path`` for ``FOLDER/YYYY-MM-DD.csv`` and load each daily snapshot in arrival order.

    Each day is checked for anomalies against the history loaded so far, and is not rechecked when older days arrive.
    Arrival time is the file's modification time unless overridden by ``arrival_log`` (relative ``file_path``,
    ``arrived_at``); logged files that are missing are reported. Each batch processes all pending files, or the
    earliest ``files_per_batch`` if set. Batch size does not affect the result.
    """

    def __init__(
        self,
        store: Store,
        folder: str,
        landing_path: str,
        groups: DataFrame,
        options: LoadOptions = LoadOptions(),
        arrival_log: DataFrame | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.landing = qualify_path(store.spark, landing_path)
        self.groups = groups
        self.options = options
        self.arrival_log = arrival_log
        self.files_per_batch = files_per_batch
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        self._ledger = KeyedTable(
            self.spark, f"{folder}/ledger", schema, ("date", *_LEDGER_KEY)
        )
        self._is_behind = False

    def watch(self) -> DataFrame:
        """Return a rate stream that triggers polling of the landing directory."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        while self._is_behind:
            super().catch_up(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load pending files. They are recorded in the ledger first, so a retried batch reprocesses all of them."""
        ledger_df = self._ledger.read()
        pending_df = self._snapshots().join(
            ledger_df.where(col("batch_id") < batch_id), _LEDGER_KEY, "left_anti"
        )
        if self.files_per_batch:
            in_progress_df = ledger_df.where(col("batch_id") == batch_id).select(
                pending_df.columns
            )
            earliest_df = pending_df.orderBy("arrived_at", "file_path").limit(
                self.files_per_batch
            )
            pending_df = earliest_df.unionByName(
                in_progress_df.join(earliest_df, "file_path", "left_anti")
            )
        with ScratchSpace(self.spark) as scratch:
            files_df = scratch.stage(
                pending_df.withColumns(
                    {"date": to_date("arrived_at"), "batch_id": lit(batch_id)}
                )
            )
            n_files, dates = files_df.agg(count("*"), collect_set("date")).first()
            self._is_behind = (
                bool(self.files_per_batch) and n_files >= self.files_per_batch
            )
            if n_files:
                self._ledger.insert(files_df, unique=True, dates=dates)
                delivery = Delivery(
                    self.landing, files_df.select("file_path", "arrived_at", "n_bytes")
                )
                load_snapshots(
                    self.store,
                    delivery,
                    self.groups,
                    self.options,
                    in_arrival_order=True,
                )

    def read(self) -> DataFrame:
        return build_daily_overview(self.store)

    def _snapshots(self) -> DataFrame:
        files_df = list_folder(self.spark, self.landing)
        path = col("file_path")
        if self.arrival_log is not None:
            log_df = self.arrival_log.select(path, col("arrived_at").alias("logged_at"))
            arrival_time = coalesce("logged_at", "arrived_at")
            files_df = files_df.join(log_df, "file_path", "full").withColumn(
                "arrived_at", arrival_time
            )
        state = coalesce(sign("n_bytes").cast("int"), lit(-1)).alias("state")
        is_snapshot = snapshot_date(path).isNotNull() & path.rlike(r"\A[^/]+/[^/]+\z")
        return files_df.where(is_snapshot).select(path, state, "arrived_at", "n_bytes")
