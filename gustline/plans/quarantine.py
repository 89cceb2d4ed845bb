"""Clean a feed and write the rejected rows to a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from gustline.operators.cleaning import CleaningRules, screen
from gustline.schema import FEED_COLUMNS, TURBINE_DAY_KEY
from gustline.sources.folders import escape_glob, make_folder


def split_feed(
    feed: DataFrame, folder: str, rules: CleaningRules = CleaningRules()
) -> tuple[DataFrame, DataFrame]:
    """Clean each turbine-day, and write every row to one of two tables in ``folder``, which must not exist yet.

    Returns the clean table and the quarantine table (with each row's ``reason``), both read back from storage.
    """
    spark = feed.sparkSession
    screened = screen(feed, TURBINE_DAY_KEY, rules).select(*FEED_COLUMNS, "reason")
    target_table = when(isnull("reason"), "clean").otherwise("quarantine")
    screened.withColumn("table", target_table).write.partitionBy("table").parquet(
        folder
    )

    def read_partition(name: str) -> DataFrame:
        make_folder(spark, f"{folder}/table={name}")
        return spark.read.schema(screened.schema).parquet(
            escape_glob(f"{folder}/table={name}")
        )

    return read_partition("clean").drop("reason"), read_partition("quarantine")
