"""Find stored summaries and anomalies that an upsert of readings makes stale, since they are never recomputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, isnotnull, when

from gustline.functions.numeric import TOLERANCE
from gustline.operators.anomalies import MetricColumns, history_window_spec
from gustline.operators.summaries import with_date
from gustline.schema import ANOMALY_SIGMAS, TURBINE_DAY_KEY, WINDOW_DAYS

_SIDES = ("old", "new")


def find_stale_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the turbine-days in ``stored`` whose summary is changed by ``updates``, with old and new statistics."""
    aggs = {"min": F.min, "max": F.max, "mean": avg}
    grouped = _merge_old_and_new_power(stored, updates).groupBy(*TURBINE_DAY_KEY)
    summaries = grouped.agg(
        *[
            agg_fn(side).alias(f"{side}_{name}")
            for side in _SIDES
            for name, agg_fn in aggs.items()
        ]
    )
    deltas = [F.abs(col(f"new_{name}") - col(f"old_{name}")) for name in aggs]
    return summaries.where(greatest(*deltas) > TOLERANCE)


def find_anomaly_changes(
    stored: DataFrame,
    updates: DataFrame,
    window_days: int | None = WINDOW_DAYS,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Return the stored turbine-days whose anomaly flag is set (``raised``) or cleared (``withdrawn``) by ``updates``.

    A correction within a day's history window can change its flag even if its own total is unchanged.
    """
    old, new = (
        MetricColumns(f"{side}_total", f"{side}_hist_mean", f"{side}_hist_std")
        for side in _SIDES
    )
    history_window = history_window_spec(window_days)
    return (
        _merge_old_and_new_power(stored, updates)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(F.sum("old").alias(old.value), F.sum("new").alias(new.value))
        .select(
            *TURBINE_DAY_KEY,
            old.value,
            *old.baseline(over=history_window),
            new.value,
            *new.baseline(over=history_window),
        )
        .where(
            isnotnull(old.value) & (old.is_anomaly(sigmas) != new.is_anomaly(sigmas))
        )
        .withColumn(
            "change", when(new.is_anomaly(sigmas), "raised").otherwise("withdrawn")
        )
    )


def _merge_old_and_new_power(stored: DataFrame, updates: DataFrame) -> DataFrame:
    def select_power(readings: DataFrame, alias: str) -> DataFrame:
        return with_date(readings).select(
            *TURBINE_DAY_KEY, "ts", col("power_output").alias(alias)
        )

    merged = select_power(stored, "old").join(
        select_power(updates, "update"), [*TURBINE_DAY_KEY, "ts"], "full"
    )
    return merged.withColumn("new", coalesce("update", "old"))
