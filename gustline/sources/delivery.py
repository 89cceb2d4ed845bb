"""List and extract delivered files, tracking those that were expected but never arrived."""

import datetime
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gustline.sources.folders import ScratchSpace, make_folder, qualify_path

FILES_SCHEMA = "file_path string, arrived_at timestamp_ntz, n_bytes bigint"
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "n_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_NEVER_ARRIVED = datetime.datetime(1970, 1, 1)

# Each archive row holds an entire file, so Spark's default Arrow batch size would use too much worker memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Delivery:
    """A manifest of files under ``root``.

    ``files`` has one row per file: ``file_path`` relative to the root, ``arrived_at``, and ``n_bytes``, which
    is null if the file is missing. Spark's built-in listing would omit missing and zero-byte files, which
    also need to be validated.
    """

    root: str
    files: DataFrame

    def where(self, condition: Column) -> Self:
        return replace(self, files=self.files.where(condition))


def find_files(
    spark: SparkSession,
    paths: Sequence[str],
    scratch: ScratchSpace,
    with_folder: bool = False,
) -> Delivery:
    """List ``paths`` recursively, skipping marker files and partial uploads (``_*`` and ``.*``) inside directories.

    ``arrived_at`` is the file's modification time. With ``with_folder``, the relative path of an explicitly listed
    CSV file includes its parent directory, as if that directory had been passed instead.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("expected a list of one or more files or folders")
    full_paths = sorted({qualify_path(spark, path) for path in paths})
    top_paths = [
        posixpath.dirname(path) if with_folder and path.endswith(".csv") else path
        for path in full_paths
    ]
    root = posixpath.commonprefix(
        [f"{posixpath.dirname(path)}/" for path in top_paths]
    ).rpartition("/")[0]
    paths_df = spark.createDataFrame(
        [(path[len(root) + 1 :],) for path in full_paths], "file_path string"
    )
    return Delivery(
        root,
        scratch.stage(
            _list_files(paths_df, root, skipped=("/_", "/.")).dropDuplicates(
                ["file_path"]
            )
        ),
    )


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List all files under the qualified path ``root``, including hidden ones, with the ``Delivery.files`` schema."""
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    return _list_files(root_df, root, skipped=()).where(isnotnull("n_bytes"))


def unpack_archive(
    archive_df: DataFrame,
    folder: str,
    scratch: ScratchSpace,
    content_col: str = "csv_text",
) -> Delivery:
    """Restore a landing directory from a table of ``file_path``, ``arrived_at`` and a text or binary ``content_col``.

    Executors write the contents unchanged and never overwrite an existing file. Null content indicates a
    file that was expected but never arrived.
    """
    spark = archive_df.sparkSession
    root = qualify_path(spark, folder)
    make_folder(spark, root)
    contents_df = archive_df.select(
        "file_path", "arrived_at", col(content_col).cast("binary").alias("content")
    )
    with _limit_arrow_batch_size(spark):
        return Delivery(
            root,
            scratch.stage(
                contents_df.mapInArrow(partial(_write_files, root=root), FILES_SCHEMA)
            ),
        )


def resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified directory to a PyArrow file system and path, for use on executors."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the size of Arrow batches sent to Python workers. A row over the limit is still sent intact."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING, None)
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _list_files(paths_df: DataFrame, root: str, skipped: Sequence[str]) -> DataFrame:
    schema = f"{FILES_SCHEMA}, is_folder boolean"
    expand = partial(_expand_folders, root=root, skipped=skipped)
    # Expand one level first so that the subdirectories of a single large directory are listed in parallel.
    entries_df = (
        paths_df.mapInArrow(partial(expand, recursive=False), schema)
        .repartition(paths_df.sparkSession.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(partial(expand, recursive=True), schema)
    )
    return entries_df.where(~col("is_folder")).drop("is_folder")


def _expand_folders(
    batches: Iterator[pa.RecordBatch],
    root: str,
    skipped: Sequence[str],
    recursive: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its contents, excluding subpaths that contain any substring in ``skipped``."""
    file_system, base_path = resolve_file_system(root)

    def to_entry(info: fs.FileInfo) -> dict:
        return {
            "file_path": info.path[len(base_path) + 1 :],
            "arrived_at": (
                info.mtime.replace(tzinfo=None) if info.mtime else _NEVER_ARRIVED
            ),
            "n_bytes": info.size,
            "is_folder": info.type == fs.FileType.Directory,
        }

    def expand(row: dict) -> list[dict]:
        path = f"{base_path}/{row['file_path']}".rstrip("/")
        row = row if "is_folder" in row else to_entry(file_system.get_file_info(path))
        if not row["is_folder"]:
            return [row]
        children = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
        return [
            to_entry(info)
            for info in children
            if not any(substr in info.path[len(path) :] for substr in skipped)
        ]

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [entry for row in batch.to_pylist() for entry in expand(row)],
            _LISTING_SCHEMA,
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(root)

    def write_file(file_path: str, content: pa.BinaryScalar) -> int | None:
        if ".." in file_path.split("/"):
            raise ValueError(
                f"archived path leads out of the landing folder: {file_path}"
            )
        target_path = f"{base_path}/{file_path}"
        if (
            content.is_valid
            and file_system.get_file_info(target_path).type == fs.FileType.NotFound
        ):
            # Write to a temp file and rename it, so the write is atomic even if a task fails or runs twice.
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, target_path)
        return file_system.get_file_info(target_path).size

    for batch in batches:
        sizes = pa.array(
            map(write_file, batch["file_path"].to_pylist(), batch["content"]),
            pa.int64(),
        )
        yield batch.drop_columns("content").append_column("n_bytes", sizes)
