"""Compare both execution paths of ``apply_per_series`` with plain Python, and check that slicing mitigates skew."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, lit, when

from gustline.operators.series import (
    MIN_HOT_ROWS_SETTING,
    Quantiles,
    SlicedSeriesOps,
    SingleTaskSeriesOps,
    apply_per_series,
)
from gustline.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    with_global_row_number,
)
from tests.support import make_df, settings, collect_sorted_tuples

SCHEMA = "key bigint, step bigint, value double"


def _generate_rows() -> list[tuple]:
    rng = random.Random(0)
    sizes = {1: 300, 2: 40, 3: 1, None: 25}
    return [
        (key, step, rng.choice([None, float(rng.randint(0, 30))]))
        for key, size in sizes.items()
        for step in range(size)
    ]


ROWS = _generate_rows()
VALUES_BY_KEY = {
    key: [value for _, _, value in rows]
    for key, rows in itertools.groupby(ROWS, lambda row: row[0])
}


@pytest.fixture(params=[None, 40, 1], ids=["whole", "large slices", "tiny slices"])
def series(request):
    return (
        SingleTaskSeriesOps(["key"])
        if request.param is None
        else SlicedSeriesOps(["key"], lit(True), request.param)
    )


@pytest.fixture
def rows(spark):
    return make_df(spark, random.Random(1).sample(ROWS, len(ROWS)), SCHEMA)


@pytest.mark.parametrize("depth", [1, 2, 50])
def test_look_back_crosses_slice_boundaries(rows, series, depth):
    result = series.look_back(
        rows, ["step"], depth, lambda w: {"seen": lag("value", depth).over(w)}
    ).collect()
    assert len(result) == len(ROWS)
    assert all(
        row.seen
        == (VALUES_BY_KEY[row.key][row.step - depth] if row.step >= depth else None)
        for row in result
    )


@pytest.mark.parametrize(("combine", "in_python"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate_includes_all_preceding_rows(
    rows, series, combine, in_python
):
    result = series.running(rows, ["step"], combine, {"so_far": col("value")}).collect()
    assert len(result) == len(ROWS)
    for row in result:
        preceding_values = [
            value for value in VALUES_BY_KEY[row.key][: row.step] if value is not None
        ]
        assert row.so_far == (in_python(preceding_values) if preceding_values else None)


def test_quantiles_are_exact(rows, series):
    probabilities = (0.0, 0.25, 0.5, 0.93, 1.0)
    result = series.aggregate(
        rows, {"n": count("*"), "q": Quantiles(col("value"), probabilities)}
    ).collect()
    assert {row.key: row.n for row in result} == {
        key: len(values) for key, values in VALUES_BY_KEY.items()
    }
    for row in result:
        non_null_values = [
            value for value in VALUES_BY_KEY[row.key] if value is not None
        ]
        assert row.q == (
            pytest.approx(np.quantile(non_null_values, probabilities))
            if non_null_values
            else None
        )


def test_first_rows_preserves_all_columns_of_first_row(rows, series):
    result_df = series.first_rows(
        rows.withColumn("place", floor(col("step") / 7)), ["place"], ["step"]
    )
    assert set(collect_sorted_tuples(result_df, "key", "step", "value")) == {
        row for row in ROWS if row[1] % 7 == 0
    }


def test_only_hot_keys_use_sliced_path(spark):
    df = spark.range(90_000).withColumn(
        "key", when(col("id") < 30_000, -1).otherwise(col("id") % 500)
    )

    def add_sliced_flag(subset_df, ops):
        return subset_df.withColumn("is_sliced", lit(isinstance(ops, SlicedSeriesOps)))

    assert apply_per_series(df, ["key"], add_sliced_flag).where("is_sliced").isEmpty()
    with settings(spark, {MIN_HOT_ROWS_SETTING: 1000}):
        flagged_df = apply_per_series(df, ["key"], add_sliced_flag)
    assert flagged_df.count() == 90_000
    assert collect_sorted_tuples(
        flagged_df.where("is_sliced").groupBy("key").count()
    ) == [(-1, 30_000)]


def test_look_up_matches_int_and_bigint_join_keys(spark, rows, either_path):
    lookup_df = make_df(spark, [(1, "one")], "key int, name string")
    joined_df = apply_per_series(
        rows, ["key"], lambda subset_df, ops: ops.look_up(subset_df, lookup_df)
    )
    assert collect_sorted_tuples(joined_df.groupBy("name").count()) == [
        ("one", 300),
        (None, 66),
    ]


def test_slices_stay_balanced_with_skewed_timestamps(spark):
    df = spark.range(100_000).withColumn(
        "time", when(col("id") < 80_000, 0).otherwise(col("id"))
    )
    sliced_df = SliceBoundaries.every(5000, df, ["time", "id"]).slice(df)
    slice_stats = collect_sorted_tuples(
        sliced_df.groupBy(SLICE_COLUMN).agg(F.min("id"), F.max("id"), count("*"))
    )
    assert max(size for *_, size in slice_stats) < 3 * 5000
    assert all(
        left[2] + 1 == right[1] for left, right in itertools.pairwise(slice_stats)
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = with_global_row_number(spark.range(5000), [-col("id")], "position")
    assert collect_sorted_tuples(numbered_df) == [
        (value, 5000 - value) for value in range(5000)
    ]
