"""Isolation forest (Liu, Ting and Zhou, 2008): rows that few random splits set apart are unusual.

The trees are grown side by side in tasks, each on a small sample as the method prescribes. The forest has a
fixed size, whatever the data, and every row is scored against it where it lies.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log,
    pandas_udf,
    sequence,
    struct,
)

from gustline.functions.numeric import deterministic_uniform
from gustline.operators.slices import with_global_row_number
from gustline.operators.summaries import SUMMARY_COLUMNS, extended_daily_summary
from gustline.schema import TURBINE_DAY_KEY
from gustline.sources.folders import ScratchSpace

DAY_FEATURES = (*SUMMARY_COLUMNS, "mean_wind_speed")

N_TREES = 100
SAMPLE_SIZE = 256

# A tree is laid out as a heap: node 1 is the root, and node i has the children 2i and 2i + 1.
_TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, path array<double>"
)


def flag_anomalous_days(
    readings: DataFrame,
    percent: int = 1,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Score every turbine-day by its power and wind, and flag the highest ``percent``, rounded up."""
    scratch = ScratchSpace(readings.sparkSession)
    days = scratch.stage(
        extended_daily_summary(readings).select(*TURBINE_DAY_KEY, *DAY_FEATURES)
    )
    n_days = days.count()
    scored = scratch.stage(
        score_rows(days, DAY_FEATURES, TURBINE_DAY_KEY, n_days, n_trees, sample_size)
    )
    ranked = with_global_row_number(
        scored, [-col("score"), *map(col, TURBINE_DAY_KEY)], "rank"
    )
    return ranked.withColumn(
        "is_anomaly", (col("rank") - 1) * 100 < n_days * percent
    ).drop("rank")


def score_rows(
    rows: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    n_rows: int,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``score`` in (0, 1], higher if more unusual.

    Each of ``n_trees`` grows on its own ``sample_size`` rows, drawn from all rows by ``key``, so reruns agree.
    """
    depth = math.ceil(math.log2(sample_size))
    # Means differ in their last digits from run to run; the trees must not see that.
    points = [F.round(feature, 9).alias(feature) for feature in features]
    trees = draw_samples(
        rows.select(*key, *points), key, n_trees, 2 * sample_size / max(n_rows, 1)
    ).groupBy("tree")
    grown = trees.applyInPandas(
        lambda own: _build_isolation_tree(
            own.nsmallest(sample_size, "draw"), features, depth
        ),
        _TREE_SCHEMA,
    )
    forest = sorted(grown.collect())
    feature, threshold, path = (
        np.array([t[part] for t in forest]) for part in ("feature", "threshold", "path")
    )

    @pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy()
        every_row = np.arange(len(batch))
        total = np.zeros(len(batch))
        for tree_feature, tree_threshold, tree_path in zip(feature, threshold, path):
            node = np.ones(len(batch), dtype=np.intp)
            for _ in range(depth):
                node = 2 * node + (
                    values[every_row, tree_feature[node]] > tree_threshold[node]
                )
            total += tree_path[node]
        return pd.Series(2 ** (-total / len(path)))

    return rows.withColumn("score", score(struct(*points)))


def draw_samples(
    rows: DataFrame, key: Sequence[str], n_trees: int, chance: float
) -> DataFrame:
    """Each row for each ``tree`` with that ``chance``, independently, in a random order given by ``draw``.

    A row first draws the earliest tree that picks it. For most rows there is none, so they are never multiplied.
    """
    first = (
        floor(log(deterministic_uniform(*key)) / math.log1p(-chance))
        if chance < 1
        else lit(0)
    )
    return (
        rows.withColumn("first", first)
        .where(col("first") < n_trees)
        .withColumn(
            "tree", explode(sequence(col("first").cast("int"), lit(n_trees - 1)))
        )
        .where(
            (col("tree") == col("first"))
            | (deterministic_uniform("tree", *key) <= chance)
        )
        .withColumn("draw", deterministic_uniform(*key, "tree"))
    )


def _build_isolation_tree(
    sample: pd.DataFrame, features: Sequence[str], deepest: int
) -> pd.DataFrame:
    """Grow one tree. Below a leaf every row goes left, so all paths are stored at the deepest level."""
    tree = int(sample["tree"].iloc[0])
    random = np.random.default_rng(tree)
    points = sample[list(features)].to_numpy()
    n_nodes = 2 ** (deepest + 1)
    feature = np.zeros(n_nodes, np.int32)
    threshold = np.full(n_nodes, np.inf)
    path = np.zeros(n_nodes)
    pending = [(1, 0, points)]
    while pending:
        node, depth, members = pending.pop()
        low = members.min(axis=0, initial=np.inf)
        high = members.max(axis=0, initial=-np.inf)
        varying = np.flatnonzero(low < high)
        if depth == deepest or varying.size == 0:
            path[node << (deepest - depth)] = (
                depth + _average_path_length(len(members))
            ) / max(_average_path_length(len(points)), 1)
            continue
        feature[node] = varying[random.integers(varying.size)]
        threshold[node] = random.uniform(low[feature[node]], high[feature[node]])
        goes_right = members[:, feature[node]] > threshold[node]
        pending += [
            (2 * node, depth + 1, members[~goes_right]),
            (2 * node + 1, depth + 1, members[goes_right]),
        ]
    return pd.DataFrame(
        [{"tree": tree, "feature": feature, "threshold": threshold, "path": path}]
    )


def _average_path_length(n_points: int) -> float:
    """The mean number of random splits that isolate one of ``n_points``."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
