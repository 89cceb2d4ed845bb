"""Versioned storage for small tables, such as a status table, that are fully replaced during concurrent reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.sources.folders import UniqueFolder, list_child_names, escape_glob, exists
from gustline.sources.keyed_table import create_empty_df

# Retain the latest version, the previous one for batch retries, and one more for slow readers.
_MAX_RETAINED_VERSIONS = 3


class VersionedTable:
    """A table with one directory per version under ``path``. A version is visible once Spark writes ``_SUCCESS``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._published: list[tuple[int, UniqueFolder]] = []

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a new version and delete expired versions written by this instance."""
        version_dir = UniqueFolder(self.spark, self.path, f"{version:012d}")
        df.select(self.schema.names).write.parquet(version_dir.root, mode="append")
        self._published.append((version, version_dir))
        while self._published[0][0] <= version - _MAX_RETAINED_VERSIONS:
            self._published.pop(0)[1].remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest committed version (below ``before``, if given), or an empty DataFrame if none exists."""
        for name in reversed(list_child_names(self.spark, self.path)):
            is_eligible = before is None or name < f"{before:012d}"
            if is_eligible and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                return self.spark.read.schema(self.schema).parquet(
                    escape_glob(f"{self.path}/{name}")
                )
        return create_empty_df(self.spark, self.schema)
