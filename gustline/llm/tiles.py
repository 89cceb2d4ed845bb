"""Partition groups into bounded-size tiles for pairwise comparison, using a pivot to prune redundant pairs.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile, so the tile count is quadratic in
group size. Oversized groups are therefore first compared against a pivot in a single pass. Members near the pivot
form the core. Core members are compared only with non-core members, so a group of near-duplicates needs no tiles.

Every block computes the pivot from the same small sample of candidates, which keeps it central even when the group
has outliers. The sample affects only how much work is saved, never which links exist.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gustline.llm.columns import shuffled
from gustline.llm.links import iter_complete_tiles
from gustline.sources.folders import ScratchSpace

TILE_KEYS = ("group", "low", "high")
_BLOCK_KEYS = ("group", "block")
_CORE_COLUMNS = ("group", "node", "load")
_MAX_PIVOT_CANDIDATES = 16

# Takes a group's pivot candidates and a batch of its members, and returns a mask of the members near the pivot.
ProximityPredicate = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


class Tiling(NamedTuple):
    """Members partitioned by ``TILE_KEYS``, each with its ``block``, plus the cores if any group is oversized.

    ``cores`` maps each core member's ``node`` to its ``root``, the smallest node in that core.
    """

    tiles: DataFrame
    cores: DataFrame | None


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _find_dense_cores(
    oversized_df: DataFrame, capacity: int, is_near: ProximityPredicate
) -> DataFrame:
    """Return members near their pivot. Pivot candidates (at most about one block's load) are copied to every block."""

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, boundaries in iter_complete_tiles(batches, _BLOCK_KEYS):
            for block in (rows[start:end] for start, end in pairwise(boundaries)):
                if members := block.filter(block["at_home"]):
                    yield members.select(_CORE_COLUMNS).filter(
                        is_near(block.filter(block["on_panel"]), members)
                    )

    num_blocks = ceil(col("total") / capacity)
    is_sampled = pmod(xxhash64("group", "node"), "size") < least(
        col("size") / num_blocks, lit(_MAX_PIVOT_CANDIDATES)
    )
    target_blocks = when(col("on_panel"), sequence(lit(0), num_blocks - 1)).otherwise(
        array(_block(num_blocks))
    )
    return (
        oversized_df.withColumn("on_panel", is_sampled | (col("node") == col("first")))
        .withColumn("block", explode(target_blocks))
        .withColumn("at_home", col("block") == _block(num_blocks))
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "node")
        .mapInArrow(
            filter_near_pivot, ", ".join(f"{name} long" for name in _CORE_COLUMNS)
        )
    )


def tile_groups(
    members: DataFrame,
    payloads: DataFrame,
    capacity: int,
    is_near: ProximityPredicate,
    scratch: ScratchSpace,
) -> Tiling:
    """Assign ``members`` to tiles so that every pair in a ``group`` shares either a tile or the group's core.

    Each member is a ``node`` with an integer ``load`` of at most ``capacity``, the approximate load per block.
    Columns from ``payloads`` are joined on ``node``. Single-member groups are dropped.
    """
    aggregations = (
        F.sum("load").alias("total"),
        F.min("node").alias("first"),
        count("*").alias("size"),
    )
    group_stats_df = members.groupBy("group").agg(*aggregations).where("size > 1")
    members = scratch.stage(members.join(shuffled(group_stats_df), "group"))
    oversized_df = members.where(col("total") > 2 * capacity)
    cores_df = None
    in_core, core_load = lit(False), lit(0)
    if not oversized_df.isEmpty():
        core_members_df = scratch.stage(
            _find_dense_cores(
                oversized_df.join(shuffled(payloads), "node"), capacity, is_near
            )
        )
        core_stats_df = scratch.stage(
            core_members_df.groupBy("group").agg(
                F.sum("load").alias("core_load"), F.min("node").alias("root")
            )
        )
        cores_df = core_members_df.join(shuffled(core_stats_df), "group").select(
            "node", "root"
        )
        core_flags_df = core_members_df.select(
            "group", "node", lit(True).alias("in_core")
        )
        in_core = isnotnull("in_core")
        core_load = coalesce("core_load", lit(0))
        unresolved_df = members.join(shuffled(core_stats_df), "group", "left").where(
            core_load < col("total")
        )
        members = unresolved_df.join(shuffled(core_flags_df), ["group", "node"], "left")

    # Non-core blocks are numbered first.
    num_noncore_blocks = ceil((col("total") - core_load) / capacity)
    num_core_blocks = ceil(core_load / capacity)
    tiles_df = (
        members.select(
            "group",
            "node",
            when(in_core, num_noncore_blocks + _block(num_core_blocks))
            .otherwise(_block(num_noncore_blocks))
            .alias("block"),
            when(in_core, num_noncore_blocks)
            .otherwise(num_noncore_blocks + num_core_blocks)
            .alias("partners"),
        )
        .join(shuffled(payloads), "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return Tiling(
        tiles_df.drop("partner", "partners").repartition(*TILE_KEYS), cores_df
    )
