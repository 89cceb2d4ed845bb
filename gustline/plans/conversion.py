"""Convert a landing folder of plain and gzip-compressed CSV files into one typed Parquet table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gustline.functions.numeric import finite_or_null
from gustline.operators.validation import validate
from gustline.plans.notices import report_notices
from gustline.schema import READING_COLUMNS
from gustline.sources.delivery import Delivery
from gustline.sources.folders import ScratchSpace, escape_glob
from gustline.sources.store import Store


def convert_files(
    delivery: Delivery, groups: DataFrame, output_path: str, store: Store
) -> DataFrame:
    """Write all rows of the valid files, uncleaned, to a new ``output_path``, and record notices in ``store``.

    Returns each file's validation result with its row count, time range and sum of finite power values,
    computed from the written table.
    """
    spark = store.spark
    with ScratchSpace(spark) as scratch:
        validated = validate(delivery, groups, scratch)
        report_notices(store, validated.notices(), scratch)
        readings = validated.readings().select("file_path", "row_no", *READING_COLUMNS)
        readings.write.parquet(output_path)
        verdicts = ScratchSpace(spark).stage(
            validated.verdicts.select("file_path", "verdict")
        )
    written = spark.read.schema(readings.schema).parquet(escape_glob(output_path))
    file_stats = written.groupBy("file_path").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(finite_or_null(col("power_output"))).alias("total_power"),
    )
    return verdicts.join(file_stats, "file_path", "left").fillna(0, "n_rows")
