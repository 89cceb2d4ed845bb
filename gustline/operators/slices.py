"""Range-partition rows into slices of roughly equal size, so that ordered operations can run in parallel."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    from_json,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from gustline.functions.numeric import deterministic_uniform

SLICE_COLUMN = "_slice"

# Upper bound on the target slice size, regardless of parallelism.
MAX_SLICE_ROWS = 5_000_000

_SAMPLES_PER_SLICE = 16
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """An array of ``count`` boundary ``points``, in ascending order of the sort columns in ``place``.

    The boundaries are literals. Unlike its partition under ``repartitionByRange``, a row's slice is therefore
    the same in every branch of a plan and after every retry, without materializing the rows.
    """

    place: Sequence[str]
    points: Column
    count: int

    @classmethod
    def every(cls, slice_rows: float, df: DataFrame, sort_cols: Sequence[str]) -> Self:
        """Choose boundaries about ``slice_rows`` rows apart, from a fixed number of sampled rows per slice."""
        sampled_df = df.where(
            deterministic_uniform(*sort_cols) <= _SAMPLES_PER_SLICE / slice_rows
        )
        sorted_keys = sort_array(collect_set(struct(*sort_cols)))
        bounds_df = sampled_df.agg(
            F.filter(sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0).alias(
                "cuts"
            )
        )
        bounds_json, count = bounds_df.select(
            to_json("cuts", _JSON_OPTIONS), size("cuts")
        ).first()
        return cls(
            sort_cols,
            from_json(
                lit(bounds_json), bounds_df.schema["cuts"].dataType, _JSON_OPTIONS
            ),
            count,
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the number of boundaries at or before each row, by binary search in generated code."""
        slice_index = col(SLICE_COLUMN)
        df = df.withColumns({"_place": struct(*self.place), SLICE_COLUMN: lit(0)})
        for bit in reversed(range(max(self.count, 1).bit_length())):
            is_at_or_after = get(self.points, slice_index + (2**bit - 1)) <= col(
                "_place"
            )
            df = df.withColumn(
                SLICE_COLUMN, slice_index + when(is_at_or_after, 2**bit).otherwise(0)
            )
        # The explode blocks pushdown of slice filters, whose expression would double in size at each search step.
        return df.drop("_place").withColumn(SLICE_COLUMN, explode(array(slice_index)))


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based global row number by ascending ``order``, sorting in parallel. ``order`` must have no ties."""
    sort_cols = {f"_order_{index}": column for index, column in enumerate(order)}
    keyed = df.withColumns(sort_cols)
    slice_rows = get_target_slice_rows(df, df.count())
    sliced = SliceBoundaries.every(slice_rows, keyed, list(sort_cols)).slice(keyed)
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    prefix_sums = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(str(list(prefix_sums))), "array<bigint>")
    local_row_number = row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*sort_cols)
    )
    return sliced.withColumn(name, get(offsets, SLICE_COLUMN) + local_row_number).drop(
        SLICE_COLUMN, *sort_cols
    )


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def get_target_slice_rows(df: DataFrame, n_rows: float) -> float:
    """Return the target slice size: a quarter of one task's share of ``n_rows``, capped at ``MAX_SLICE_ROWS``."""
    return min(max(n_rows / (4 * get_shuffle_parallelism(df)), 1), MAX_SLICE_ROWS)
