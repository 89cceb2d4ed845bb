"""Recompute summaries and anomalies after readings have been corrected.

Loads never update them, and the library never deletes a stored file. A restatement therefore writes a new store, in
which each table has a single row per key, and leaves the old store unchanged for existing readers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from gustline.functions.file_names import file_name
from gustline.operators.anomalies import (
    compare_days,
    history_window_spec,
    select_anomalies,
)
from gustline.operators.cleaning import clean
from gustline.operators.summaries import daily_summary, daily_totals
from gustline.operators.validation import validate
from gustline.plans.loads import ARRIVAL_ORDER, Files, LoadOptions, as_delivery
from gustline.plans.notices import report_notices
from gustline.schema import TURBINE_DAY_KEY
from gustline.sources.folders import ScratchSpace
from gustline.sources.keyed_table import KeyScope, KeyedTable
from gustline.sources.store import Store


def restate(
    store: Store,
    corrections: Files,
    groups: DataFrame,
    output_path: str,
    options: LoadOptions = LoadOptions(),
) -> Store:
    """Return a copy of ``store`` at ``output_path`` with all days of ``corrections`` applied; the latest file wins.

    Summaries are recomputed only for corrected turbine-days. Anomalies are recomputed only for those days and the days
    whose baseline includes them, so anomalies can be added, changed or removed. The operation is idempotent.
    """
    restated = Store.open(store.spark, output_path)
    with ScratchSpace(store.spark) as scratch:
        name_col = file_name(col("file_path"))
        validated = validate(
            as_delivery(corrections, scratch),
            groups,
            scratch,
            name_col,
            options.time_format,
        )
        restated.notices.insert(store.notices.read(), unique=True)
        report_notices(restated, validated.notices(), scratch)
        raw = validated.readings().withColumnRenamed("file_path", "source")
        cleaned = scratch.stage(
            clean(raw, [*TURBINE_DAY_KEY, "source"], options.rules, ["row_no"])
        )
        key_scope = KeyScope.of(
            scratch.stage(cleaned.select(*TURBINE_DAY_KEY).distinct())
        )

        # Inserts skip existing keys, so write the corrected rows first, then copy the remaining original rows.
        restated.readings.upsert(cleaned, ARRIVAL_ORDER, dates=key_scope)
        restated.readings.insert(
            store.readings.read(), unique=True, dates=store.readings.dates()
        )

        summaries = daily_summary(restated.readings.read(key_scope)).join(
            key_scope.keys, list(TURBINE_DAY_KEY)
        )
        restated.summaries.insert(summaries, unique=True, dates=key_scope)
        restated.summaries.insert(
            store.summaries.read(), unique=True, dates=store.summaries.dates()
        )

        recomputed = scratch.stage(
            _recompute_anomalies(restated.readings, key_scope, options)
        )
        unaffected = store.anomalies.read().join(
            recomputed, list(TURBINE_DAY_KEY), "left_anti"
        )
        restated.anomalies.insert(
            unaffected.unionByName(select_anomalies(recomputed)),
            unique=True,
            dates=restated.readings.dates(),
        )
    return restated


def _recompute_anomalies(
    readings: KeyedTable, key_scope: KeyScope, options: LoadOptions
) -> DataFrame:
    """Recompute anomaly flags for the corrected turbine-days and the days whose history window includes one."""
    max_days = float("inf") if options.window_days is None else options.window_days
    dates_to_read = {
        date
        for date in readings.dates()
        if any(abs(date - d).days <= max_days for d in key_scope.dates)
    }
    totals = daily_totals(readings.read(key_scope.turbines_on(dates_to_read)))
    is_corrected = isnotnull("corrected")
    return (
        compare_days(totals, options.window_days, options.sigmas)
        .join(
            key_scope.keys.withColumn("corrected", lit(True)),
            list(TURBINE_DAY_KEY),
            "left",
        )
        .withColumn(
            "is_affected",
            is_corrected
            | F.max(is_corrected).over(history_window_spec(options.window_days)),
        )
        .where("is_affected")
    )
