"""Streaming jobs that output readings. Batches must arrive in ``ingest_seq`` order.

Duplicates and corrections can arrive arbitrarily late, so no watermark could safely evict a key. To avoid
unbounded state, these jobs look up keys in their own tables, reading only the date partitions a batch affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from gustline.operators.cleaning import (
    FEED_ORDER,
    CleaningRules,
    count_missing,
    drop_null_keys,
    forward_fill_exprs,
    replace_nans_with_nulls,
)
from gustline.operators.limits import enforce_limits
from gustline.operators.series import SeriesOps, apply_per_series
from gustline.operators.summaries import with_date
from gustline.schema import (
    DEFAULT_LIMITS,
    FEED_COLUMNS,
    SENSORS,
    SEQUENCED_SCHEMA,
    TURBINE_KEY,
    TURBINE_DAY_KEY,
    Limits,
)
from gustline.sources.editions import VersionedTable
from gustline.sources.folders import ScratchSpace
from gustline.sources.keyed_table import KeyedTable
from gustline.sources.store import Store
from gustline.streaming.job import StreamJob


def create_sequenced_table(
    spark: SparkSession, path: str, key: tuple[str, ...] = (*TURBINE_DAY_KEY, "ts")
) -> KeyedTable:
    """Return a table for feed rows that retains ``ingest_seq`` and allows null sensor values."""
    return KeyedTable(
        spark, path, StructType.fromDDL(f"date date, {SEQUENCED_SCHEMA}"), key
    )


def prepare_keyed_rows(batch_df: DataFrame) -> DataFrame:
    """Replace NaNs with nulls, drop rows with null keys, and add the ``date`` column."""
    return with_date(drop_null_keys(replace_nans_with_nulls(batch_df)))


class DeduplicationJob(StreamJob):
    """Deduplicate readings, keeping the first occurrence regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = create_sequenced_table(spark, f"{folder}/first_copies")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.insert(prepare_keyed_rows(batch_df), FEED_ORDER)

    def read(self) -> DataFrame:
        return self.table.read().select(*FEED_COLUMNS)


class UpsertJob(StreamJob):
    """Upsert valid readings and corrections into the store. Invalid rows are ignored."""

    def __init__(
        self, store: Store, folder: str, limits: Limits = DEFAULT_LIMITS
    ) -> None:
        super().__init__(store.spark, folder)
        self.store = store
        self.limits = limits

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.save_readings(
            enforce_limits(batch_df, self.limits), FEED_ORDER, update_existing=True
        )

    def read(self) -> DataFrame:
        return self.store.readings.read()


class CleaningJob(StreamJob):
    """Forward-fill short gaps per turbine, and emit the rows that are then complete and within limits.

    A row is accepted only if it is newer than all previous rows from its turbine and is not future-dated.
    The last few accepted rows per turbine are saved as state and prepended to the next batch. This lets the
    job reuse the batch operators, including their handling of skewed turbines too large for one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = CleaningRules()
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.table = create_sequenced_table(spark, f"{folder}/cleaned")
        self._tails = VersionedTable(spark, f"{folder}/tails", SEQUENCED_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            prepare_keyed_rows(batch_df)
            .where(col("ts") <= col("received_at"))
            .select(*FEED_COLUMNS)
        )
        state_df = self._tails.read(before=batch_id)
        combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
            state_df.withColumn("is_new", lit(False))
        )
        with ScratchSpace(self.spark) as scratch:
            accepted_df = scratch.stage(
                apply_per_series(combined_df, TURBINE_KEY, self._admit_and_fill)
            )

            filled_df = accepted_df.where("is_new").withColumns(
                {s: col(f"filled_{s}") for s in SENSORS}
            )
            valid_df = enforce_limits(
                filled_df.where(count_missing() == 0), self.rules.limits
            )
            self.table.insert(with_date(valid_df), unique=True)

            # Spark applies the per-turbine row limit within each task before shuffling for this window.
            recency_rank = row_number().over(
                Window.partitionBy("turbine_id").orderBy(desc("ts"))
            )
            ranked_df = accepted_df.withColumn("from_end", recency_rank)
            self._tails.publish(
                ranked_df.where(col("from_end") <= max(self.rules.fill_rows, 1)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*FEED_COLUMNS)

    def _admit_and_fill(self, df: DataFrame, series: SeriesOps) -> DataFrame:
        order = ["is_new", *FEED_ORDER]
        fill_rows = self.rules.fill_rows
        running_max_df = series.running(df, order, F.max, {"latest_before": col("ts")})
        accepted_df = running_max_df.where(
            isnull("latest_before") | (col("ts") > col("latest_before"))
        )
        return series.look_back(
            series.hold(accepted_df.drop("latest_before")),
            order,
            fill_rows,
            lambda window: {
                f"filled_{name}": expr
                for name, expr in forward_fill_exprs(window, fill_rows).items()
            },
        )
