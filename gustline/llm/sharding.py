"""Range-partition a table into shards of nearly equal byte size using sampled split points.

Every record has a 63-bit key: a hash of its group in the high bits and a hash of its id in the low bits. The key
space starts as a single range. Oversized ranges are split at the quantiles of a size-weighted sample of their keys,
and exact sizes are recomputed, until no range needs splitting. Each shard consists of consecutive whole ranges.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_add,
    when,
    xxhash64,
)

from gustline.llm.columns import temp_column_names
from gustline.sources.folders import ScratchSpace

ID_BITS = 23
SAMPLES_PER_SPLIT = 16
MAX_SPLITS = 2048


def _shard_sort_key(group: Column, seed: int) -> Column:
    group_prefix = shiftleft(
        shiftrightunsigned(xxhash64(lit(seed), group), ID_BITS + 1), ID_BITS
    )
    return group_prefix + shiftrightunsigned(
        xxhash64(lit(seed), "doc_id"), 64 - ID_BITS
    )


def _range_index(key_col: str, ranges: pd.DataFrame) -> Column:
    """Look up the range containing each key, as a struct. ``ranges`` must hold integers and be sorted by ``start``."""
    fields = {name: ranges[name].to_numpy(np.int64) for name in ranges}

    @arrow_udf(", ".join(f"{name} long" for name in fields))
    def lookup_range(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(fields["start"], keys.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [values[indices] for values in fields.values()], list(fields)
        )

    return lookup_range(key_col)


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Return the exact byte size, row count and min/max keys of each non-empty range."""
    start = _range_index("key", pd.DataFrame({"start": splitters}))["start"]
    aggregations = {
        "bytes": F.sum("size"),
        "rows": count("*"),
        "low": F.min("key"),
        "high": F.max("key"),
    }
    stats_df = keys_df.groupBy(start.alias("start")).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return stats_df.toArrow().to_pandas().sort_values("start", ignore_index=True)


def _compute_split_counts(
    ranges: pd.DataFrame, shards: int, tolerance: float, max_range_bytes: int
) -> pd.Series:
    """Return each range's split count: 0 unless it is too large for a task or for the shard boundary it straddles."""
    shard_bytes = ranges["bytes"].sum() / shards
    end_offsets = ranges["bytes"].cumsum()
    crosses_boundary = (end_offsets - ranges["bytes"]) // shard_bytes != (
        end_offsets - 1
    ) // shard_bytes
    limit = np.minimum(
        np.where(crosses_boundary, tolerance, 1 / 8) * shard_bytes, max_range_bytes
    )
    needs_split = (ranges["bytes"] > limit) & (ranges["low"] < ranges["high"])
    return (
        np.ceil(3 * ranges["bytes"] / limit)
        .clip(upper=MAX_SPLITS)
        .where(needs_split, 0)
    )


def _sample_splitters(
    keys_df: DataFrame, ranges: pd.DataFrame, iteration: int
) -> np.ndarray:
    """Return split points at the quantiles of a size-weighted key sample from each range to be split."""
    key_range = col("range")
    uniform = shiftrightunsigned(xxhash64(lit(iteration), "record"), 11) / float(
        1 << 53
    )
    num_draws = floor(
        col("size") / key_range["bytes"] * key_range["cuts"] * SAMPLES_PER_SPLIT
        + uniform
    )
    with_range_df = keys_df.withColumn(
        "range", _range_index("key", ranges[["start", "bytes", "cuts", "low", "high"]])
    )
    cumulative_window = (
        Window.partitionBy("range.start")
        .orderBy("key", "record")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quantiles_df = (
        with_range_df.withColumn("draws", num_draws)
        .where("draws > 0")
        .withColumn("drawn", F.sum("draws").over(cumulative_window))
        .where(col("drawn") % SAMPLES_PER_SPLIT < col("draws"))
    )
    # Split multi-group ranges at both boundaries of the sampled group; only single-group ranges split within a group.
    step = when(
        shiftright(key_range["low"], ID_BITS) < shiftright(key_range["high"], ID_BITS),
        1 << ID_BITS,
    ).otherwise(1)
    lower_bound = col("key") - col("key") % step
    splitters_df = quantiles_df.select(
        explode(array(lower_bound, try_add(lower_bound, step))).alias("splitter")
    ).dropna()
    return splitters_df.toArrow()["splitter"].to_numpy()


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    tolerance: float = 0.005,
    max_range_bytes: int = 4 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard``, from 0 to ``shards - 1``, and ``slot``, a consecutive zero-based row index within the shard.

    A shard's byte size differs from the mean by at most ``tolerance`` times the mean, or by the largest record if
    that is greater. Rows in the same ``group`` are contiguous, and share a shard unless the group exceeds that
    tolerance and straddles a shard boundary. Only range metadata is collected to the driver: on the order of a
    hundred ranges per shard, or a few per ``max_range_bytes``.

    Null groups and ids are treated as regular values, and a null or zero size counts as 1. Rows with the same group
    and id always share a shard but get distinct slots. With fewer rows than shards, some shards are empty. Empty
    input produces empty output.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key_col, range_col = temp_column_names(docs, "key", "place")
    keyed_docs = docs.withColumn(key_col, _shard_sort_key(group, seed))
    with ScratchSpace(docs.sparkSession) as scratch:
        sizes_df = keyed_docs.select(
            col(key_col).alias("key"), greatest(size.cast("long"), lit(1)).alias("size")
        )
        keys_df = scratch.stage(sizes_df).withColumn("record", xxhash64("key", "size"))
        ranges, iteration = _compute_range_stats(keys_df, np.zeros(1, np.int64)), 0
        while (
            split_counts := _compute_split_counts(
                ranges, shards, tolerance, max_range_bytes
            )
        ).any():
            iteration += 1
            splitters = _sample_splitters(
                keys_df, ranges.assign(cuts=split_counts), iteration
            )
            ranges = _compute_range_stats(
                keys_df,
                np.unique(
                    np.concatenate(
                        [
                            ranges["start"],
                            splitters,
                            _bisect_ranges(ranges[split_counts > 0]),
                        ]
                    )
                ),
            )

    midpoints = ranges["bytes"].cumsum() - ranges["bytes"] / 2
    ranges["shard"] = np.floor(midpoints / ranges["bytes"].sum() * shards).clip(
        upper=shards - 1
    )
    ranges["slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]
    key_range = col(range_col)
    rank = row_number().over(
        Window.partitionBy(key_range["start"]).orderBy(key_col, "doc_id")
    )
    return (
        keyed_docs.withColumn(
            range_col, _range_index(key_col, ranges[["start", "shard", "slot"]])
        )
        .withColumns(
            {
                "shard": key_range["shard"].cast("int"),
                "slot": key_range["slot"] + rank - 1,
            }
        )
        .drop(key_col, range_col)
    )


def _bisect_ranges(ranges: pd.DataFrame) -> np.ndarray:
    """Return a midpoint split for each range, so that it shrinks even if the sample missed its large records."""
    low = ranges["low"].to_numpy()
    high = ranges["high"].to_numpy()
    shift = np.where(low >> ID_BITS < high >> ID_BITS, ID_BITS, 0)
    return ((high >> shift) - ((high >> shift) - (low >> shift)) // 2) << shift


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order preserves slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
