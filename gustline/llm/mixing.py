"""Mix sources according to a training curriculum, using only DataFrame functions.

Training runs from time 0 to time 1. A source's ``schedule`` lists its weight at evenly spaced times, with linear
interpolation in between. The integral of the schedule determines the source's target size, and the integral up to
a given time determines its cumulative demand. Each source's documents are put in a seeded random order that repeats
on every pass. A document's position is the time at which the source's cumulative demand reaches its midpoint.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gustline.llm.columns import null_safe_key, temp_column_names, materialize


def _cumulative_areas(knots: Column) -> Column:
    """Return the cumulative area under a schedule at each knot, assuming unit spacing between knots."""
    trapezoids = transform(
        F.slice(knots, 2, F.size(knots) - 1), lambda weight, i: (knots[i] + weight) / 2
    )
    return aggregate(
        trapezoids,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )


def _inverse_cdf(fraction: Column, knots: Column, areas: Column) -> Column:
    """Return the time at which the area under a schedule reaches ``fraction`` of its total, for a value in (0, 1]."""
    target_area = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    weight = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    # Solve weight * x + slope * x ** 2 / 2 = remaining_area, in a form that also holds when the slope is zero.
    segment_offset = (
        2
        * remaining_area
        / (
            weight
            + sqrt(greatest(weight * weight + 2 * slope * remaining_area, lit(0.0)))
        )
    )
    return (segment + segment_offset) / (F.size(knots) - 1)


def _build_schedule_curves(schedules: DataFrame) -> DataFrame:
    weights = col("schedule").cast("array<double>")
    is_valid = (F.size(weights) > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    knots = when(F.size(weights) == 1, concat(weights, weights)).otherwise(weights)
    validation_error = raise_error(
        lit("each source takes one schedule of finite weights, none of them negative")
    )
    return (
        schedules.groupBy(null_safe_key("source").alias("key"))
        .agg(
            F.max("schedule").alias("schedule"),
            (F.min("schedule") == F.max("schedule")).alias("single"),
        )
        .select(
            "key",
            when(is_valid & col("single"), knots)
            .otherwise(validation_error)
            .alias("knots"),
        )
        .withColumn("areas", _cumulative_areas(col("knots")))
        .withColumn("weight", element_at("areas", -1) / (F.size("knots") - 1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Allocate the budget by weight, redistributing what a source cannot supply to the others (water-filling).

    Expects one row per source. With sources sorted in the order they are exhausted, each row computes a candidate
    level: the words per unit of weight if only the preceding sources were exhausted. The true level is the maximum.
    """
    capacity = col("source_size") * float(max_passes)
    weight = coalesce("weight", lit(0.0))
    exhaustion_order = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "key"
    )
    preceding_window = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * budget - coalesce(
        F.sum(capacity).over(preceding_window), lit(0)
    )
    remaining_weight = F.sum(weight).over(full_window) - coalesce(
        F.sum(weight).over(preceding_window), lit(0)
    )
    candidate_levels = sources.withColumn(
        "level",
        when(weight > 0, try_divide(remaining_words, remaining_weight)).otherwise(0.0),
    )
    return candidate_levels.withColumn(
        "target", least(capacity, weight * F.max("level").over(full_window))
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
    output: str = "plan",
) -> DataFrame:
    """Add a struct of ``source_size``, the source's ``target``, and ``positions``: the times the row is sampled at.

    ``schedules`` has the columns ``source`` and ``schedule``. The sources share ``budget`` times the corpus size,
    and each contributes at most ``max_passes`` times its own size. Documents are never split or truncated, so a
    source misses its target by at most half a document.

    A null source is treated like any other. A source without a schedule has a target of 0, and a row whose size is
    null or 0 is never sampled. Duplicate rows each count; rows with the same source, id and size are adjacent in
    their source's order, with ties broken arbitrarily. Empty input produces an empty result. Each source is split
    into hash-range buckets that exchange only their totals, so a large source is distributed across all tasks, and
    the result does not depend on the number of partitions.
    """
    size_col, hash_col, bucket_col, plan_col, offset_col = temp_column_names(
        docs, "words", "draw", "stretch", "of_stretch", "before"
    )
    bucket_bits = (
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    bucket_id = shiftright(hash_col, 64 - bucket_bits)
    bucketed = (
        docs.withColumn(size_col, greatest(size.cast("long"), lit(0)))
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", size_col))
        .withColumn(
            bucket_col,
            struct(null_safe_key("source").alias("key"), bucket_id.alias("number")),
        )
    )
    bucket_totals = materialize(
        bucketed.groupBy(f"{bucket_col}.key", f"{bucket_col}.number").agg(
            F.sum(size_col).alias("words")
        )
    )
    sources = (
        bucket_totals.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(_build_schedule_curves(schedules), "key", "left")
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    source_window = (
        Window.partitionBy("key").orderBy("number").rowsBetween(*cumulative_frame)
    )
    bucket_plans = materialize(
        bucket_totals.withColumn(
            "start", F.sum("words").over(source_window) - col("words")
        )
        .join(_allocate_budget(sources, budget, max_passes), "key")
        .select(
            struct("key", "number").alias(bucket_col),
            struct("start", "source_size", "target", "knots", "areas").alias(plan_col),
        )
    )

    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col, "doc_id", size_col)
        .rowsBetween(*cumulative_frame)
    )
    plan, doc_size = col(plan_col), col(size_col)
    passes = sequence(lit(0), lit(max(math.ceil(max_passes) - 1, 0)))
    midpoints = transform(
        passes,
        lambda pass_index: pass_index * plan["source_size"]
        + col(offset_col)
        + doc_size / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (doc_size > 0) & (midpoint <= plan["target"])
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _inverse_cdf(
            midpoint / plan["target"], plan["knots"], plan["areas"]
        ),
    )
    return (
        bucketed.join(bucket_plans, bucket_col, "left")
        .withColumn(
            offset_col, plan["start"] + F.sum(size_col).over(bucket_window) - doc_size
        )
        .withColumn(
            output,
            struct(
                f"{plan_col}.source_size",
                f"{plan_col}.target",
                positions.alias("positions"),
            ),
        )
        .drop(size_col, hash_col, bucket_col, plan_col, offset_col)
    )


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, once per ``plan_mix`` position, globally sorted by position, source and id."""
    plan_col, position_col = temp_column_names(docs, "plan", "position")
    planned = plan_mix(docs, schedules, size, budget, max_passes, seed, output=plan_col)
    sampled = planned.withColumn(position_col, explode(f"{plan_col}.positions")).drop(
        plan_col
    )
    return sampled.orderBy(position_col, "source", "doc_id").drop(position_col)
