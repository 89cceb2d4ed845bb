"""Directory utilities for Hadoop-compatible file systems, and scratch storage that survives executor loss."""

import atexit
import logging
import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may have none."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory. Spark's ContextCleaner may delete the files later."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


class UniqueFolder:
    """A new, uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        make_folder(spark, self.root)

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.root)
        file_system.delete(hadoop_path, True)


class ScratchSpace(UniqueFolder):
    """A temporary directory under the cluster's shared checkpoint directory.

    As a context manager, it is deleted when the block exits. Otherwise it is deleted at process exit, so that
    lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_checkpoint_root(spark), "gustline")
        atexit.register(self._remove_at_exit)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        atexit.unregister(self._remove_at_exit)

    def _remove_at_exit(self) -> None:
        try:
            self.remove()
        except (Py4JError, OSError):
            logger.warning("Spark ended before %s could be removed", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so the result survives executor loss."""
        path = self.path(f"stage-{uuid.uuid4().hex}")
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))
