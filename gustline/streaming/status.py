"""A live status table with each turbine's latest reading and whether it has stopped reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from gustline.functions.numeric import nan_to_null
from gustline.functions.times import minutes
from gustline.operators.cleaning import drop_null_keys
from gustline.sources.editions import VersionedTable
from gustline.sources.folders import ScratchSpace
from gustline.streaming.job import StreamJob

SILENCE_THRESHOLD_MINUTES = 180

_STATUS_SCHEMA = (
    "turbine_id bigint, n_rows bigint, last_ts timestamp_ntz, last_power double,"
    " last_received_at timestamp_ntz, is_silent boolean"
)


class TurbineStatusJob(StreamJob):
    """Maintain one status row per turbine that has reported or is listed in ``turbines``.

    Spark's state store holds one small row per turbine. Inactivity is measured against the latest ``received_at``
    across all turbines, so any batch can change any row and the status table is republished in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        turbines: DataFrame,
        silent_minutes: int = SILENCE_THRESHOLD_MINUTES,
    ) -> None:
        super().__init__(spark, folder)
        self.turbines = turbines
        self.silent_minutes = silent_minutes
        self.board = VersionedTable(spark, f"{folder}/board", _STATUS_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sort_key = struct("ts", bitwise_not("ingest_seq").alias("earliness"))
        latest_df = (
            drop_null_keys(stream_df)
            .where(col("ts") <= col("received_at"))
            .groupBy("turbine_id")
            .agg(
                count("*").alias("n_rows"),
                F.max("ts").alias("last_ts"),
                max_by(nan_to_null("power_output"), sort_key).alias("last_power"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return super().writer(latest_df).outputMode("complete")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark) as scratch:
            latest_df = scratch.stage(batch_df)
            silence_duration = latest_df.agg(F.max("last_received_at")).scalar() - col(
                "last_received_at"
            )
            status_df = latest_df.join(
                self.turbines.select("turbine_id"), "turbine_id", "full"
            ).withColumns(
                {
                    "n_rows": coalesce("n_rows", lit(0)),
                    "is_silent": coalesce(
                        silence_duration > minutes(self.silent_minutes), lit(True)
                    ),
                }
            )
            self.board.publish(status_df, batch_id)

    def read(self) -> DataFrame:
        return self.board.read()
