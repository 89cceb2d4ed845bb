"""Aggregate turbine metrics by group, by model and across the fleet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from gustline.functions.numeric import is_finite
from gustline.operators.anomalies import TOTAL_POWER_METRIC

# Blocks with more than _IDS_PER_KEY ids are salted across up to _MAX_KEYS_PER_BLOCK join keys.
_IDS_PER_KEY = 256
_MAX_KEYS_PER_BLOCK = 4096


def join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to every group whose ``min_id`` to ``max_id`` range contains its turbine, adding ``group_id``.

    A plain range join would compare every row with every group. Instead, each range is bucketed into the one
    or two id blocks it overlaps, using the smallest power-of-two block size at least as wide as the range.
    Rows are then matched to ranges by an equi-join, once per block size in use (at most 64). Large blocks
    are salted to avoid skew when a group covers much of the fleet.
    """

    def get_block_id(id_col: str) -> Column:
        return call_function("shiftright", col(id_col), col("_level"))

    width = col("max_id").cast("decimal(20)") - col("min_id") + 1
    n_salts = ceil(least(F.pow(2, "_level") / _IDS_PER_KEY, lit(_MAX_KEYS_PER_BLOCK)))
    ranges = groups.where(width > 0).withColumn(
        "_level", least(ceil(log2(width)), lit(63)).cast("int")
    )
    bucketed_df = (
        ranges.withColumn(
            "_block", explode(sequence(get_block_id("min_id"), get_block_id("max_id")))
        )
        .withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        .select("_level", "_block", "_salt", "group_id", "min_id", "max_id")
    )
    levels = lit(ranges.agg(collect_set("_level")).first()[0]).cast("array<int>")
    probe_df = df.withColumn("_level", explode(levels)).withColumns(
        {
            "_block": get_block_id("turbine_id"),
            "_salt": pmod(xxhash64("turbine_id"), n_salts),
        }
    )
    in_range = col("turbine_id").between(col("min_id"), col("max_id"))
    return (
        probe_df.join(bucketed_df, ["_level", "_block", "_salt"])
        .where(in_range)
        .select(*df.columns, "group_id")
    )


def add_fleet_group(groups: DataFrame) -> DataFrame:
    """Append a fleet-wide group that covers every turbine id and has a null ``group_id``."""
    full_id_range = lit(-(2**63)).alias("min_id"), lit(2**63 - 1).alias("max_id")
    fleet = groups.sparkSession.range(1, numPartitions=1).select(*full_id_range)
    return groups.unionByName(fleet, allowMissingColumns=True)


def aggregate_group_output(energy: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum daily energy per group, plus a fleet total (null ``group_id``) that counts each turbine once."""
    return (
        join_groups(energy, add_fleet_group(groups))
        .groupBy("date", "group_id")
        .agg(count("*").alias("n_turbines"), F.sum("energy_mwh").alias("energy_mwh"))
    )


def aggregate_group_anomalies(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Count anomalies per group and day.

    If most of a group's tested turbines are anomalous in the same direction, the likely cause is weather or the grid.
    """
    is_anomaly = col("is_anomaly")
    return (
        join_groups(compared.where(col(TOTAL_POWER_METRIC.std).isNotNull()), groups)
        .groupBy("date", "group_id")
        .agg(
            count("*").alias("n_judged"),
            count_if(is_anomaly & (TOTAL_POWER_METRIC.deviation() < 0)).alias("n_low"),
            count_if(is_anomaly & (TOTAL_POWER_METRIC.deviation() > 0)).alias("n_high"),
        )
        .where(greatest("n_low", "n_high") > 0)
        .withColumn("is_group_wide", greatest("n_low", "n_high") * 2 > col("n_judged"))
    )


def compute_capacity_factors(energy: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute the capacity factor per day and model: actual energy over rated output for the hours reported."""
    rated_turbines = turbines.where(is_finite("rated_power") & (col("rated_power") > 0))
    max_energy = F.sum(col("n_hours") * col("rated_power"))
    return (
        energy.join(rated_turbines, "turbine_id")
        .groupBy("date", "model_name")
        .agg(
            count("*").alias("n_turbines"),
            F.sum("n_hours").alias("n_hours"),
            (F.sum("energy_mwh") / max_energy).alias("capacity_factor"),
        )
    )
