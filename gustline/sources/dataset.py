"""Input tables for a fleet, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gustline.schema import FEED_SCHEMA, SENSOR_SCHEMA, require_columns
from gustline.sources.delivery import Delivery, unpack_archive
from gustline.sources.folders import ScratchSpace, escape_glob
from gustline.sources.store import Store

TABLE_SCHEMAS = {
    "raw_readings": FEED_SCHEMA,
    "stored_readings": f"turbine_id bigint, ts timestamp_ntz, {SENSOR_SCHEMA}",
    "archived_power": "turbine_id bigint, ts timestamp_ntz, power_output double",
    "feed_files": "file_path string, arrived_at timestamp_ntz, csv_text string",
    "turbine_groups": "group_id bigint, min_id bigint, max_id bigint",
    "turbine_metadata": (
        "turbine_id bigint, model_name string, rated_power double, report_minutes int, commissioned_on date"
    ),
    "sensor_limits": "model_name string, sensor string, min_value double, max_value double",
}

# Path regexes for each file type in a landing directory.
EXPORTS_PATTERN = "^exports/"
CORRECTIONS_PATTERN = "^corrections/"
SNAPSHOTS_PATTERN = r"^snapshots/[^/]+/[^/]+\z"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise ``ValueError`` instead of being read as nulls."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    require_columns(df, schema.names)
    return df.to(schema)


def restore_landing(
    data_dir: str, scratch: ScratchSpace, path_pattern: str = ""
) -> Delivery:
    """Extract the ``feed_files`` entries matching ``path_pattern`` into a landing directory in ``scratch``."""
    archive_df = read_table(scratch.spark, data_dir, "feed_files").where(
        col("file_path").rlike(path_pattern)
    )
    return unpack_archive(archive_df, scratch.path("landing"), scratch)


def restore_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a temporary store with its readings table seeded from ``stored_readings`` and its other tables empty."""
    store = Store.temporary(spark)
    store.save_readings(
        read_table(spark, data_dir, "stored_readings"), unique=True, rebalance=False
    )
    return store
