"""Skew-aware operations on series, such as one turbine's readings.

A window processes a whole series in one task. That is the cheapest plan for regular series, but it does not scale
to a turbine that sends a third of the feed. :func:`apply_per_series` therefore chooses between two strategies:

* regular series use :class:`SingleTaskSeriesOps`: one shuffle, then plain windows;
* hot series use :class:`SlicedSeriesOps`: they are split into evenly sized slices, and each slice receives the
  minimal context it needs from the preceding slices.

An operator is written once against :class:`SeriesOps` and returns the same rows with either strategy. Sampling is
used only to choose the strategy and the slice boundaries, never to compute a result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gustline.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    get_shuffle_parallelism,
    get_target_slice_rows,
)
from gustline.sources.folders import checkpointed

# Below this row count a series is never worth slicing, regardless of its share of the input.
MIN_HOT_ROWS_SETTING = "spark.gustline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 150_000

# Target rows per task for grouping. Spark sizes tasks by compressed bytes, which may be many millions of rows.
GATHERED_ROWS = 250_000

_SAMPLES_PER_HOT_SERIES = 500
_IS_OWN = "_is_own"
_PUSHABLE_TYPES = ("int", "bigint", "string")

WindowColumnsFn = Callable[[WindowSpec], Mapping[str, Column]]
CombineFn = Callable[[Column], Column]


@dataclass(frozen=True)
class Quantiles:
    """Exact, linearly interpolated quantiles of the non-null values, as an array.

    They are computed from ranks because sorting can spill to disk; ``percentile`` holds a whole group in memory.
    """

    value: Column
    fractions: tuple[float, ...]

    def from_ranks(self, name: str, max_fn: CombineFn) -> Column:
        """Compute quantiles of column ``name`` from its zero-based rank ``{name}_below`` and count ``{name}_size``."""
        size = col(f"{name}_size")

        def value_at(rank: Column) -> Column:
            return max_fn(when(col(f"{name}_below") <= rank, col(name)))

        def quantile(fraction: float) -> Column:
            position = (size - 1) * fraction
            lower = value_at(floor(position))
            upper = value_at(ceil(position))
            return lower + (upper - lower) * max_fn(position - floor(position))

        return when(max_fn(size) > 0, array(*map(quantile, self.fractions)))


Statistics = Mapping[str, Column | Quantiles]


class SeriesOps(ABC):
    """Interface for per-series operations, where a series is the set of rows that share ``keys``.

    The ``order`` columns must uniquely identify a row within its series. ``most_rows`` is an approximate
    upper bound on the row count of a single series.
    """

    def __init__(self, keys: Sequence[str], most_rows: float = math.inf) -> None:
        self.keys = list(keys)
        self.most_rows = most_rows

    @abstractmethod
    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows, where it is safe, to reduce the cost of later grouping within a series."""

    @abstractmethod
    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if downstream steps would otherwise recompute them."""

    @abstractmethod
    def first_rows(
        self, rows: DataFrame, dedup_cols: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Deduplicate each series on ``dedup_cols``, keeping the first row by ``order``."""

    @abstractmethod
    def look_back(
        self,
        rows: DataFrame,
        order: Sequence[str],
        max_lag: int,
        columns_fn: WindowColumnsFn,
    ) -> DataFrame:
        """Add the window columns from ``columns_fn``, which may look back at most ``max_lag`` rows."""

    @abstractmethod
    def running(
        self,
        rows: DataFrame,
        order: Sequence[str],
        agg_fn: CombineFn,
        values: Mapping[str, Column],
    ) -> DataFrame:
        """Add a running ``agg_fn`` (sum, min or max) of each value over all preceding rows of the series."""

    @abstractmethod
    def aggregate(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        """Return one row of statistics per series."""

    @abstractmethod
    def annotate(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        """Add per-series statistics to every row. Each must be a single aggregate function or :class:`Quantiles`."""

    @abstractmethod
    def look_up(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table that has at most one row per series."""


class SingleTaskSeriesOps(SeriesOps):
    """Operations on series that each fit in one task. ``n_rows`` is their estimated total row count, if known."""

    def __init__(
        self, keys: Sequence[str], most_rows: float = math.inf, n_rows: float = 0
    ) -> None:
        super().__init__(keys, most_rows)
        self._n_tasks = math.ceil(n_rows / GATHERED_ROWS)

    def gather(self, rows):
        if self._n_tasks <= 1:
            return rows.repartition(*self.keys)
        return rows.repartition(
            max(self._n_tasks, rows.sparkSession.sparkContext.defaultParallelism),
            *self.keys,
        )

    def hold(self, rows):
        return rows

    def first_rows(self, rows, dedup_cols, order):
        flagged = self.look_back(
            rows,
            [*dedup_cols, *order],
            1,
            lambda w: {"_repeat": matches_previous_row(dedup_cols, w)},
        )
        return flagged.where(~col("_repeat")).drop("_repeat")

    def look_back(self, rows, order, max_lag, columns_fn):
        return rows.withColumns(
            dict(columns_fn(Window.partitionBy(*self.keys).orderBy(*order)))
        )

    def running(self, rows, order, agg_fn, values):
        window = _preceding_rows_frame(Window.partitionBy(*self.keys).orderBy(*order))
        return rows.withColumns(
            {name: agg_fn(value).over(window) for name, value in values.items()}
        )

    def aggregate(self, rows, statistics):
        aggregates = {
            n: s.from_ranks(n, F.max) if isinstance(s, Quantiles) else s
            for n, s in statistics.items()
        }
        return (
            self._ranked(rows, statistics)
            .groupBy(*self.keys)
            .agg(*_alias_columns(aggregates))
        )

    def annotate(self, rows, statistics):
        window = Window.partitionBy(*self.keys)
        columns = {
            name: (
                s.from_ranks(name, lambda v: F.max(v).over(window))
                if isinstance(s, Quantiles)
                else s.over(window)
            )
            for name, s in statistics.items()
        }
        return self._ranked(rows, statistics).select(
            *rows.columns, *_alias_columns(columns)
        )

    def look_up(self, rows, lookup_df):
        return rows.join(lookup_df, self.keys, "left")

    def _ranked(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        for name, statistic in statistics.items():
            if isinstance(statistic, Quantiles):
                window = Window.partitionBy(*self.keys).orderBy(asc_nulls_last(name))
                full_frame = window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
                rows = rows.withColumn(name, statistic.value).withColumns(
                    {
                        f"{name}_below": row_number().over(window) - 1,
                        f"{name}_size": F.count(name).over(full_frame),
                    }
                )
        return rows


class SlicedSeriesOps(SeriesOps):
    """Operations on series that are too large for one task.

    There are at most two such series, and about four slices, per shuffle task (see :func:`get_shuffle_parallelism`)
    or per twenty million rows. Only a few rows for each are broadcast or shuffled to a single task.
    """

    def __init__(
        self, keys: Sequence[str], is_member: Column, slice_rows: float
    ) -> None:
        super().__init__(keys)
        self._is_member = is_member
        self._slice_rows = slice_rows
        self._cuts: dict[tuple[str, ...], SliceBoundaries] = {}

    def gather(self, rows):
        return rows

    def hold(self, rows):
        return checkpointed(rows)

    def first_rows(self, rows, dedup_cols, order):
        return first_per_key(rows, [*self.keys, *dedup_cols], order)

    def look_back(self, rows, order, max_lag, columns_fn):
        sliced = self._sliced(rows, order)
        desc_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(desc, order)
        )
        tail_rows = sliced.withColumn("_from_end", row_number().over(desc_window))
        tail_rows = tail_rows.where(col("_from_end") <= max_lag).drop("_from_end")
        # Replicate each row to every later slice that contains one of the next `max_lag` rows.
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*order).rowsBetween(0, max_lag)
        )
        overlap_rows = (
            tail_rows.withColumn("_reach", F.max(SLICE_COLUMN).over(lookahead_window))
            .where(col("_reach") > col(SLICE_COLUMN))
            .withColumn(
                SLICE_COLUMN, explode(sequence(col(SLICE_COLUMN) + 1, "_reach"))
            )
            .drop("_reach")
        )
        return self._after_context(sliced, overlap_rows, order, columns_fn)

    def running(self, rows, order, agg_fn, values):
        def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(col(name)).over(_preceding_rows_frame(window))
                for name in values
            }

        sliced = self._sliced(rows, order).withColumns(dict(values))
        slice_aggs = sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[agg_fn(col(n)).alias(n) for n in values]
        )
        prefix_aggs = slice_aggs.withColumns(
            build_running_aggs(Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN))
        )
        return self._after_context(sliced, prefix_aggs, order, build_running_aggs)

    def aggregate(self, rows, statistics):
        simple_aggs = {
            name: s for name, s in statistics.items() if not isinstance(s, Quantiles)
        }
        result = (
            rows.groupBy(*self.keys).agg(*_alias_columns(simple_aggs))
            if simple_aggs
            else None
        )
        for name in statistics.keys() - simple_aggs.keys():
            quantiles = self._quantiles(rows, name, statistics[name])
            result = quantiles if result is None else self.look_up(result, quantiles)
        return result.select(*self.keys, *statistics)

    def annotate(self, rows, statistics):
        return self.look_up(rows, self.aggregate(rows, statistics))

    def look_up(self, rows, lookup_df):
        aliases = {name: f"_their_{name}" for name in self.keys}
        cast_df = lookup_df.withColumns(
            {name: col(name).try_cast(rows.schema[name].dataType) for name in self.keys}
        )
        # Safe to broadcast regardless of table size: the filter leaves at most one row per hot series.
        broadcast_df = broadcast(
            cast_df.where(self._is_member).withColumnsRenamed(aliases)
        )
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        return rows.join(broadcast_df, join_conditions, "left").drop(*aliases.values())

    def _quantiles(self, rows: DataFrame, name: str, spec: Quantiles) -> DataFrame:
        """Compute quantiles from the cumulative counts of the sorted distinct values."""
        histogram = rows.groupBy(*self.keys, spec.value.alias(name)).agg(
            F.count(spec.value).alias("_n")
        )
        sizes = histogram.groupBy(*self.keys).agg(F.sum("_n").alias(f"{name}_size"))
        ranked = self.running(
            histogram, [name], F.sum, {f"{name}_below": col("_n")}
        ).fillna(0, f"{name}_below")
        return (
            self.look_up(ranked, sizes)
            .groupBy(*self.keys)
            .agg(spec.from_ranks(name, F.max).alias(name))
        )

    def _sliced(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        sort_cols = (*self.keys, *order)
        if sort_cols not in self._cuts:
            self._cuts[sort_cols] = SliceBoundaries.every(
                self._slice_rows, rows, sort_cols
            )
        return self._cuts[sort_cols].slice(rows)

    def _after_context(
        self,
        sliced: DataFrame,
        context_rows: DataFrame,
        order: Sequence[str],
        columns_fn: WindowColumnsFn,
    ) -> DataFrame:
        """Prepend ``context_rows`` to their slices, compute the window columns, then drop the context rows."""
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(_IS_OWN, *order)
        combined = sliced.withColumn(_IS_OWN, lit(True)).unionByName(
            context_rows.withColumn(_IS_OWN, lit(False)), allowMissingColumns=True
        )
        return (
            combined.withColumns(dict(columns_fn(window)))
            .where(_IS_OWN)
            .drop(_IS_OWN, SLICE_COLUMN)
        )


SeriesTransform = Callable[[DataFrame, SeriesOps], DataFrame]


def apply_per_series(
    rows: DataFrame,
    keys: Sequence[str],
    transform: SeriesTransform,
    most_rows: float = math.inf,
    n_rows: float = 0,
) -> DataFrame:
    """Apply ``transform`` to regular and hot series, each with the appropriate strategy, and union the results.

    A short job over the key columns detects hot series, unless ``most_rows`` rules them out. If there are none, the
    plan has no skew handling. Otherwise one extra scan selects their rows, which are checkpointed for reuse.
    The detection job also estimates the total row count; ``n_rows`` is used instead when the job is skipped.
    """
    (regular_df, regular_ops), *hot_splits = _split_by_skew(
        rows, keys, most_rows, n_rows
    )
    results = [
        transform(regular_df, regular_ops),
        *(transform(ops.hold(df), ops) for df, ops in hot_splits),
    ]
    return reduce(DataFrame.unionByName, results)


def look_up(
    rows: DataFrame,
    keys: Sequence[str],
    lookup_df: DataFrame,
    most_rows: float = math.inf,
) -> DataFrame:
    """Left-join a lookup table that is unique on ``keys``. Rows with hot keys are not shuffled."""
    results = [
        ops.look_up(df, lookup_df) for df, ops in _split_by_skew(rows, keys, most_rows)
    ]
    return reduce(DataFrame.unionByName, results)


def pre_aggregate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    most_rows: float = math.inf,
) -> DataFrame:
    """Apply ``pre_aggregate`` only to rows with hot ``keys``, so that a later shuffle by those keys is balanced."""
    (regular_df, _), *hot_splits = _split_by_skew(rows, keys, most_rows)
    return reduce(
        DataFrame.unionByName, [pre_aggregate(df) for df, _ in hot_splits], regular_df
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each ``key``. Partial aggregation deduplicates before the shuffle."""
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    first_values = {
        name: min_by(name, sort_key) for name in rows.columns if name not in key
    }
    return rows.groupBy(*key).agg(*_alias_columns(first_values)).select(*rows.columns)


def matches_previous_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether the previous row has the same values in ``columns``, using null-safe equality."""
    is_match = lag(lit(True), 1, False).over(window)
    for name in columns:
        is_match &= lag(name).over(window).eqNullSafe(col(name))
    return is_match


def _split_by_skew(
    rows: DataFrame, keys: Sequence[str], most_rows: float, n_rows: float = 0
) -> list[tuple[DataFrame, SeriesOps]]:
    """Return a ``(rows, ops)`` pair for the regular series, followed by one for the hot series if there are any."""
    min_rows = int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    if most_rows <= min_rows:
        return [(rows, SingleTaskSeriesOps(keys, most_rows, n_rows))]
    pushdown_keys = [
        name for name, dtype in rows.dtypes if name in keys and dtype in _PUSHABLE_TYPES
    ]
    total, largest = _estimate_largest_series(
        rows, keys, pushdown_keys, min_rows, 2 * get_shuffle_parallelism(rows)
    )
    hot_threshold = max(min_rows, 2 * get_target_slice_rows(rows, total))
    hot = [series for series in largest if series["_size"] > hot_threshold]
    regular_ops = SingleTaskSeriesOps(
        keys, largest[len(hot)]["_size"] if len(hot) < len(largest) else min_rows, total
    )
    if not hot:
        return [(rows, regular_ops)]
    is_hot = xxhash64(*keys).isin([series["_series"] for series in hot])
    hot_df = rows.where(is_hot)
    # These filters are implied by the key hash filter, but unlike it they can be pushed down to the Parquet scan.
    for name in pushdown_keys:
        hot_df = hot_df.where(
            col(name).isin(list({series[name] for series in hot} - {None}))
            | isnull(name)
        )
    return [
        (rows.where(~is_hot), regular_ops),
        (hot_df, SlicedSeriesOps(keys, is_hot, slice_rows=hot_threshold / 2)),
    ]


def _estimate_largest_series(
    rows: DataFrame,
    keys: Sequence[str],
    output_keys: Sequence[str],
    min_rows: int,
    count: int,
) -> tuple[float, list[Row]]:
    """Return the estimated total row count and the candidate hot series above ``min_rows``, largest first.

    Each candidate has its key hash ``_series``, its estimated ``_size`` and its ``output_keys`` values.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_SERIES / min_rows)
    sizes = (
        rows.sample(fraction, seed=0)
        .select(struct(xxhash64(*keys).alias("_series"), *output_keys).alias("series"))
        .rollup("series")
        .agg((F.count("*") / fraction).alias("_size"))
        .where(col("_size") > min_rows)
        .select("series.*", "_size")
        .orderBy(desc("_size"), "_series")
    )
    top_rows = sizes.take(count + 1)
    total = top_rows[0]["_size"] if top_rows else 0
    if (
        len(top_rows) > count
        and (max_hot := math.ceil(total / (2 * get_target_slice_rows(rows, total))))
        > count
    ):
        top_rows = sizes.take(max_hot + 1)
    return total, top_rows[1:]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
