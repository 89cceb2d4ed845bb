"""Helpers for building small test inputs and comparing results."""

import datetime
import importlib
import io
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gustline.queries.catalog import QUERIES
from gustline.schema import CSV_HEADERS
from gustline.sources.dataset import TABLE_SCHEMAS

START = datetime.datetime(2022, 3, 30)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, days: int = 0) -> datetime.datetime:
    return START + datetime.timedelta(days=days, minutes=minutes)


def day(offset: int = 0) -> datetime.date:
    return at(days=offset).date()


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def feed(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a raw readings DataFrame. Omitted columns default to one healthy turbine reporting every five minutes."""
    n_rows = len(next(iter(columns.values())))
    defaults = {
        "ingest_seq": list(range(n_rows)),
        "ts": [at(5 * index) for index in range(n_rows)],
        "turbine_id": [1] * n_rows,
        "wind_speed": [10.0] * n_rows,
        "wind_direction": [90.0] * n_rows,
        "power_output": [1.0] * n_rows,
        "received_at": [at(5 * index + 1) for index in range(n_rows)],
    }
    return make_df(
        spark, zip(*(defaults | columns).values(), strict=True), "raw_readings"
    )


def collect_column(rows: DataFrame, column: str, order_by: str = "ingest_seq") -> list:
    return [
        row[column] for row in sorted(rows.collect(), key=lambda row: row[order_by])
    ]


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    tuples = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def plan_text(rows: DataFrame) -> str:
    """Return the physical plan, raising the metadata length limit so that scan filters are not truncated."""
    plan = io.StringIO()
    with settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": 999}
    ), redirect_stdout(plan):
        rows.explain()
    return plan.getvalue()


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if it is not defined there."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            # Parquet statistics exclude NaN, so DuckDB may assume there are no NaNs if it scans the file directly.
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-10,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def assert_near_quantile(
    estimate: float, values: Iterable[float], quantile: float
) -> None:
    """Assert that the quantile estimate has a rank error of at most one percent plus one position."""
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.01) * values.size + 1
    assert (values <= estimate).sum() >= (quantile - 0.01) * values.size - 1


def csv_text(rows: Iterable[tuple]) -> str:
    """Return CSV text with the standard header and the given (ts, turbine, speed, direction, power) rows."""
    lines = [CSV_HEADERS.values(), *rows]
    return "".join(
        ",".join("" if cell is None else str(cell) for cell in line) + "\n"
        for line in lines
    )


def write_files(
    directory: Path, contents: Mapping[str, str | bytes], first_minute: int = 0
) -> list[str]:
    """Write the files in order, with modification times a minute apart to simulate arrival, and return their paths."""
    for minute, (name, content) in enumerate(contents.items(), first_minute):
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        os.utime(
            directory / name, (at(minute).replace(tzinfo=datetime.UTC).timestamp(),) * 2
        )
    return [str(directory / name) for name in contents]
