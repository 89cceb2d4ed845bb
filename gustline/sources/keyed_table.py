"""A Parquet table with one row per key and idempotent, crash-safe writes.

Writes are append-only. New keys go under ``layer=first``; an upsert that changes an existing row appends the
new values under ``layer=corrected``, and reads resolve to the latest revision (merge-on-read). Write cost
therefore scales with the changed rows, not the affected partitions, and an interrupted write loses no stored
rows: retrying it adds the missing ones. Files are sorted by key to enable data skipping when filtering by
turbine. Concurrent writers are not supported.
"""

import datetime
import logging
import math
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from gustline.operators.series import pre_aggregate_hot_keys
from gustline.schema import require_columns
from gustline.sources.folders import list_child_names, escape_glob, make_folder

logger = logging.getLogger(__name__)

Dates = Collection[datetime.date]

_FIRST, _CORRECTED = "first", "corrected"

# A write commits all completed task output found under its attempt ID. With the default ID, which is always 0,
# it would also commit orphaned output from a killed write and produce duplicate rows.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"

# Maximum number of keys in a KeyScope for a broadcast join (a few megabytes).
SMALL_FOOTPRINT_ROWS = 200_000

# Target rows per task for large writes, small enough to sort in memory.
WRITER_ROWS = 500_000


@dataclass(frozen=True)
class WriteCounts:
    """Distinct key counts for a write, by outcome. An upsert counts every matched key as updated."""

    n_inserted: int = 0
    n_updated: int = 0
    n_skipped: int = 0

    @property
    def n_offered(self) -> int:
        return self.n_inserted + self.n_updated + self.n_skipped


def get_distinct_dates(rows: DataFrame) -> set[datetime.date]:
    """Return the distinct ``date`` values. Safe to collect, as there is at most one per calendar day."""
    return set(rows.agg(collect_set("date")).first()[0])


@dataclass(frozen=True)
class KeyScope:
    """A subset of a table, defined by ``dates``, a turbine ID range and a ``keys`` DataFrame of ``n_keys`` rows.

    Accepted wherever a table takes dates, so that scans can also skip other turbines' rows.
    ``n_rows`` is the approximate number of data rows, if known.
    """

    keys: DataFrame
    dates: Dates
    n_keys: int
    lowest_id: int | None = None
    highest_id: int | None = None
    n_rows: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a scope from ``keys``, which must contain ``date`` and may contain other key columns."""
        id_aggs = (
            [F.min("turbine_id"), F.max("turbine_id")]
            if "turbine_id" in keys.columns
            else []
        )
        dates, count, *id_range = keys.agg(
            collect_set("date"), F.count("*"), *id_aggs
        ).first()
        return cls(keys, dates, count, *id_range, n_rows=count)

    def turbines_on(self, dates: Dates) -> Self:
        """Return a scope for the same turbines on the given dates."""
        return replace(self, keys=self.keys.select("turbine_id"), dates=dates)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this scope's keys. Extra rows may remain if there are too many keys to broadcast."""
        if self.lowest_id is not None:
            df = df.where(col("turbine_id").between(self.lowest_id, self.highest_id))
        if self.n_keys > SMALL_FOOTPRINT_ROWS:
            return df
        return df.join(broadcast(self.keys), self.keys.columns, "left_semi").select(
            df.columns
        )


TableScope = Dates | KeyScope | None


def _unpack_scope(scope: TableScope) -> tuple[Dates | None, KeyScope | None]:
    return (scope.dates, scope) if isinstance(scope, KeyScope) else (scope, None)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).limit(0).selectExpr(*null_exprs)


@dataclass(frozen=True)
class KeyedTable:
    """A table with ``schema`` stored at ``path`` and partitioned by ``date``, which must be part of ``key``.

    Rows with a null or NaN in a key column or a ``not null`` column are dropped on write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]

    def create(self) -> None:
        make_folder(self.spark, self.path)

    def dates(self) -> set[datetime.date]:
        return self._dates_in(_FIRST)

    def corrected_dates(self) -> set[datetime.date]:
        """Return the dates with corrections. Reading them requires a join until they are compacted."""
        return self._dates_in(_CORRECTED)

    def compact_into(self, path: str, dates: Dates | None = None) -> Self:
        """Copy the latest row for each key to a compacted table at ``path``, optionally limited to ``dates``."""
        compacted = replace(self, path=path)
        compacted.insert(
            self.read(dates), unique=True, dates=self._dates_in(_FIRST, dates)
        )
        return compacted

    def read(self, dates: TableScope = None) -> DataFrame:
        """Read the latest row for each key. If ``dates`` is given, other partitions are pruned before file listing."""
        return self._current(dates).drop("revision")

    def insert(
        self,
        rows: DataFrame,
        order: Sequence[str] = (),
        *,
        unique: bool = False,
        dates: TableScope = None,
        rebalance: bool = True,
    ) -> WriteCounts:
        """Insert rows with new keys and skip existing keys. Among duplicates, keep the first by ``order``.

        Set ``unique`` if the input is already deduplicated, and pass ``dates`` covering all input rows if known;
        each saves a pass over the data. With ``rebalance=False``, unique rows for new dates are written without
        a shuffle: each task writes one file per date.
        """
        return self._write(rows, order, unique, dates, rebalance, overwrite=False)

    def upsert(
        self,
        rows: DataFrame,
        order: Sequence[str] = (),
        *,
        unique: bool = False,
        dates: TableScope = None,
        rebalance: bool = True,
    ) -> WriteCounts:
        """Like :meth:`insert`, but update existing keys. Among duplicates, keep the last by ``order``."""
        return self._write(rows, order, unique, dates, rebalance, overwrite=True)

    def _write(
        self,
        rows: DataFrame,
        order: Sequence[str],
        unique: bool,
        dates: TableScope,
        rebalance: bool,
        overwrite: bool,
    ) -> WriteCounts:
        self.create()
        # Use the value columns as tie-breakers to make deduplication deterministic.
        sort_columns = self.value_columns if unique else [*order, *self.value_columns]
        ranking = [name for name in dict.fromkeys(sort_columns) if name not in self.key]
        incoming_df = self._storable(rows).select(*self.key, *ranking)
        max_rows = math.inf
        if dates is None and self.dates():
            dates = KeyScope.of(incoming_df.select(*self.key))
            max_rows = dates.n_keys
        if not unique:
            deduplicate = partial(
                self._one_per_key, ranking=ranking, pick=F.max if overwrite else F.min
            )
            incoming_df = pre_aggregate_hot_keys(
                incoming_df, self.key, deduplicate, max_rows
            )

        existing_dfs = self._versions(dates, overwrite)
        if unique and not existing_dfs:
            # Rebalancing spreads a skewed date across multiple write tasks.
            partitioned_df = (
                incoming_df.hint("rebalance", "date") if rebalance else incoming_df
            )
            output_df = partitioned_df.withColumns(
                {"layer": lit(_FIRST), "revision": lit(0)}
            )
        else:
            n_incoming = dates.n_rows if isinstance(dates, KeyScope) else 0
            output_df = self._matched(
                incoming_df, n_incoming, existing_dfs, ranking, overwrite
            )
        n_keys, n_new = self._append(
            output_df.select(*self.schema.names, "layer", "revision")
        )
        n_matched = n_keys - n_new
        counts = (
            WriteCounts(n_new, n_updated=n_matched)
            if overwrite
            else WriteCounts(n_new, n_skipped=n_matched)
        )
        logger.info("Wrote to %s: %s", self.path, counts)
        return counts

    def _storable(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.schema.names)
        fields_to_cast = [
            field
            for field in self.schema
            if rows.schema[field.name].dataType != field.dataType
        ]
        typed_df = rows.withColumns(
            {
                field.name: col(field.name).cast(field.dataType)
                for field in fields_to_cast
            }
        )
        required_columns = [
            field.name
            for field in self.schema
            if field.name in self.key or not field.nullable
        ]
        return typed_df.dropna(subset=required_columns)

    def _versions(self, scope: TableScope, with_values: bool) -> list[DataFrame]:
        """Return one DataFrame per layer with partitions in ``scope``. Key lookups only need the first layer."""
        dates, key_scope = _unpack_scope(scope)
        layers = {
            layer: self._dates_in(layer, dates)
            for layer in ((_FIRST, _CORRECTED) if with_values else (_FIRST,))
        }
        columns = [*self.key, "revision", *(self.value_columns if with_values else ())]
        return [
            self._layer(layer, layer_dates, key_scope).select(columns)
            for layer, layer_dates in layers.items()
            if layer_dates
        ]

    def _matched(
        self,
        incoming_df: DataFrame,
        n_incoming: int,
        existing_dfs: Sequence[DataFrame],
        ranking: Sequence[str],
        overwrite: bool,
    ) -> DataFrame:
        """Return one row per incoming key with its ``revision`` and target ``layer`` (null if nothing changes).

        Within each key, existing revisions are sorted oldest first, followed by incoming rows in priority order, so
        a single shuffle both deduplicates the input and matches it to existing rows. Range partitioning by key also
        spreads a skewed date or turbine across tasks and limits the number of dates each task writes.
        """
        combined_df = incoming_df.withColumn("revision", lit(None).cast("int"))
        for layer_df in existing_dfs:
            combined_df = combined_df.unionByName(layer_df, allowMissingColumns=True)
        if n_incoming > WRITER_ROWS:
            n_partitions = math.ceil(
                (n_incoming + sum(layer_df.count() for layer_df in existing_dfs))
                / WRITER_ROWS
            )
            combined_df = combined_df.repartitionByRange(
                max(n_partitions, self.spark.sparkContext.defaultParallelism), *self.key
            )
        else:
            combined_df = combined_df.repartitionByRange(*self.key)
        sort_exprs = map(desc if overwrite else asc, ranking)
        window = Window.partitionBy(*self.key).orderBy(
            asc_nulls_last("revision"), *sort_exprs
        )
        is_new = isnull(lag("date").over(window))
        previous_revision = lag("revision").over(window)
        existing_values = struct(
            *[lag(name).over(window).alias(name) for name in self.value_columns]
        )
        is_changed = (
            struct(*self.value_columns) != existing_values if overwrite else lit(False)
        )
        merge_columns = {
            "is_chosen": isnull("revision") & (is_new | isnotnull(previous_revision)),
            "layer": when(is_new, _FIRST).when(is_changed, _CORRECTED),
            "revision": when(is_new, 0).otherwise(previous_revision + 1),
        }
        return combined_df.withColumns(merge_columns).where("is_chosen")

    def _append(self, rows: DataFrame) -> tuple[int, int]:
        """Append rows with a non-null ``layer`` and return the total and new row counts.

        Metrics are observed after the last shuffle, so they stay accurate when tasks are retried.
        """
        observation = Observation()
        (
            rows.observe(
                observation,
                F.count("*").alias("n_keys"),
                count_if(col("revision") == 0).alias("n_new"),
            )
            .where(isnotnull("layer"))
            .sortWithinPartitions("layer", *self.key)
            .write.partitionBy("layer", "date")
            .option(_ATTEMPT_SETTING, secrets.randbits(31))
            .parquet(self.path, mode="append")
        )
        return observation.get["n_keys"], observation.get["n_new"]

    def _one_per_key(
        self, rows: DataFrame, ranking: Sequence[str], pick: Callable[[Column], Column]
    ) -> DataFrame:
        return (
            rows.groupBy(*self.key)
            .agg(pick(struct(*ranking)).alias("chosen"))
            .select(*self.key, "chosen.*")
        )

    def _current(self, scope: TableScope) -> DataFrame:
        """Resolve the latest revision of each key. Only dates with corrections need a join; the rest are just scanned."""
        dates, key_scope = _unpack_scope(scope)
        corrected_dates = self._dates_in(_CORRECTED, dates)
        unchanged_df = self._layer(
            _FIRST, self._dates_in(_FIRST, dates) - corrected_dates, key_scope
        )
        if not corrected_dates:
            return unchanged_df
        version = struct("revision", *self.value_columns)
        corrections_df = self._layer(_CORRECTED, corrected_dates, key_scope)
        latest_df = corrections_df.groupBy(*self.key).agg(
            F.max(version).alias("newest")
        )
        merged_df = (
            self._layer(_FIRST, corrected_dates, key_scope)
            .join(latest_df, [*self.key], "left")
            .withColumn("newest", coalesce("newest", version))
        )
        return unchanged_df.unionByName(merged_df.select(*self.key, "newest.*"))

    def _dates_in(self, layer: str, dates: Dates | None = None) -> set[datetime.date]:
        names = list_child_names(self.spark, f"{self.path}/layer={layer}")
        layer_dates = {
            datetime.date.fromisoformat(n.removeprefix("date="))
            for n in names
            if n.startswith("date=")
        }
        return layer_dates if dates is None else layer_dates.intersection(dates)

    def _layer(self, layer: str, dates: Dates, key_scope: KeyScope | None) -> DataFrame:
        """Read the given date partitions, all of which must exist in ``layer``."""
        schema = StructType([*self.schema, StructField("revision", IntegerType())])
        base_path = f"{self.path}/layer={layer}"
        partition_paths = [
            escape_glob(f"{base_path}/date={date}") for date in sorted(dates)
        ]
        if not partition_paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            .select(schema.names)
        )
        return key_scope.narrow(df) if key_scope else df
