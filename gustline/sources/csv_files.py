"""Read CSV files in parallel using each file's own header, tracking every row's source file and row number.

Tasks open files by path and read them in byte ranges, so the result does not depend on file size or name, and
files are listed only once. Most files fit in a single range. For larger files, a first pass counts the lines in
each range to determine its starting row number. Line data is never shuffled.
"""

import gzip
import io
import math
import zlib
from collections.abc import Iterator
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from gustline.functions.csv_cells import has_open_quote, split_cells
from gustline.schema import CSV_HEADERS
from gustline.sources.delivery import Delivery, resolve_file_system

WHOLE_FILE_BYTES_SETTING = "spark.gustline.maxWholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_TASK_BYTES = 128 * 1024 * 1024
_CHUNK_BYTES = 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b"
_BYTE_ORDER_MARK = "\ufeff".encode()
_READ_ERRORS = (OSError, EOFError, zlib.error)
_CHUNK_SPARK_SCHEMA = (
    "file_path string, header binary, first_row_no bigint, lines array<binary>"
)
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": pa.binary(),
        "first_row_no": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }
)


def read_lines(delivery: Delivery) -> DataFrame:
    """Return one row per line: ``file_path``, ``row_no``, the five reading columns as strings, and ``is_malformed``.

    Row 0 is the header, where a column is null only if it is missing from the file. Empty lines are not counted.
    Gzip is detected by magic bytes, regardless of file extension. If any part of a file cannot be read or
    decompressed, an extra row with a null ``row_no`` is emitted for that file.
    """
    layout, cells, columns = _build_line_columns()
    return (
        _plan_byte_ranges(delivery)
        .mapInArrow(partial(_read_ranges, root=delivery.root), _CHUNK_SPARK_SCHEMA)
        .withColumn("layout", layout)
        .selectExpr(
            "file_path",
            "layout",
            "first_row_no",
            "posexplode_outer(lines) AS (place, line)",
        )
        .withColumn("cells", cells)
        .select("file_path", *columns)
    )


@cache
def _build_line_columns() -> tuple[Column, Column, list[Column]]:
    """Build the column expressions for :func:`read_lines`. Cached because this takes many JVM calls."""
    line = col("line").cast("string")
    cells = col("cells")
    columns = [
        (col("first_row_no") + col("place")).alias("row_no"),
        *[
            nullif(get(cells, f"layout.{name}"), lit("")).alias(name)
            for name in CSV_HEADERS
        ],
        (has_open_quote(line) | (array_size(cells) > col("layout.width"))).alias(
            "is_malformed"
        ),
    ]
    return (
        _parse_header_layout(col("header").cast("string")),
        split_cells(line),
        columns,
    )


def _parse_header_layout(header: Column) -> Column:
    """Return a struct of the header's cell count and each reading column's first index (-1 if missing)."""
    names = split_cells(header)
    indices = [
        (array_position(names, name) - 1).cast("int").alias(column)
        for column, name in CSV_HEADERS.items()
    ]
    return struct(array_size(names).alias("width"), *indices)


def _plan_byte_ranges(delivery: Delivery) -> DataFrame:
    """Partition byte ranges across tasks: ``file_path``, ``start``, ``end`` (null means EOF) and ``first_row_no``."""
    spark = delivery.files.sparkSession
    step = int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))
    size, start = col("n_bytes"), col("start")
    files_df = delivery.files.where(size > 0)
    max_size, total_size = (
        value or 0 for value in files_df.agg(F.max(size), F.sum(size)).first()
    )
    n_tasks = max(
        min(spark.sparkContext.defaultParallelism, total_size // _CHUNK_BYTES + 1),
        math.ceil(total_size / _TASK_BYTES),
    )

    ranges_df = files_df.withColumn(
        "start", explode(sequence(lit(0), size - 1, lit(step)))
    )
    ranges_df = ranges_df.select(
        "file_path", start, when(start + step < size, start + step).alias("end")
    )
    numbered_df = ranges_df.withColumn("first_row_no", lit(0).cast("bigint"))
    if max_size > step:
        count_lines = partial(_count_range_lines, root=delivery.root)
        line_counts_df = ranges_df.repartition(n_tasks, "file_path", start).mapInArrow(
            count_lines, "file_path string, start bigint, end bigint, n_lines bigint"
        )
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy(start)
        )
        numbered_df = line_counts_df.withColumn(
            "first_row_no", cumulative_lines - col("n_lines")
        )
    return numbered_df.repartition(n_tasks, "file_path", start)


def _iter_line_chunks(
    file: BinaryIO, start: int, end: int | None, chunk_bytes: int
) -> Iterator[list[bytes]]:
    """Yield chunks of the non-empty lines that start in a byte range, stripping the BOM and LF or CRLF endings."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    stop = math.inf if end is None else end
    while (offset := file.tell()) < stop and (
        data := file.read(min(chunk_bytes, stop - offset))
    ):
        data += b"" if data.endswith(b"\n") else file.readline()
        data_without_bom = data if offset else data.removeprefix(_BYTE_ORDER_MARK)
        if lines := list(
            filter(None, data_without_bom.replace(b"\r\n", b"\n").split(b"\n"))
        ):
            yield lines


def _iter_range_chunks(
    file_system: fs.FileSystem, base_path: str, split: dict
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield ``(header, lines)`` for a byte range. Gzip is not splittable, so its first range reads the whole file."""
    with io.BufferedReader(
        file_system.open_input_file(f"{base_path}/{split['file_path']}")
    ) as raw_file:
        file, start, end = raw_file, split["start"], split["end"]
        if raw_file.peek().startswith(_GZIP_MAGIC):
            if start:
                return
            file, end = gzip.GzipFile(fileobj=raw_file, mode="rb"), None
        header = next(_iter_line_chunks(file, 0, None, 1), [None])[0]
        for lines in _iter_line_chunks(file, start, end, _CHUNK_BYTES):
            yield header, lines


def _count_range_lines(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(root)

    def count_lines(split: dict) -> int | None:
        try:
            return (
                0
                if split["end"] is None
                else sum(
                    len(lines)
                    for _, lines in _iter_range_chunks(file_system, base_path, split)
                )
            )
        except _READ_ERRORS:
            return None

    for batch in batches:
        yield batch.append_column(
            "n_lines", pa.array(map(count_lines, batch.to_pylist()), pa.int64())
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(root)

    def read_split(split: dict) -> Iterator[dict]:
        error_row = {"file_path": split["file_path"]}
        row_no = split["first_row_no"]
        if row_no is None:
            yield error_row
            return
        try:
            for header, lines in _iter_range_chunks(file_system, base_path, split):
                yield {
                    "file_path": split["file_path"],
                    "header": header,
                    "first_row_no": row_no,
                    "lines": lines,
                }
                row_no += len(lines)
        except _READ_ERRORS:
            yield error_row

    for batch in batches:
        for split in batch.to_pylist():
            yield from (
                pa.RecordBatch.from_pylist([chunk], _CHUNK_ARROW_SCHEMA)
                for chunk in read_split(split)
            )
