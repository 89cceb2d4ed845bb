"""DuckDB SQL for the table contents after each insert or upsert."""

from gustline.queries.anomalies_sql import DAILY_ANOMALIES_FROM_RAW
from gustline.queries.common_sql import (
    DAILY_CLEANED_FEED,
    IS_COMPLETE,
    KEYED_FEED,
    STORED_READINGS,
    STORED_DAILY_STATS,
    SENSOR_COLUMNS,
    join_baseline,
    select_anomalies,
    aggregate_daily,
    first_per_key,
)
from gustline.queries.summaries_sql import DAILY_SUMMARY

READING_KEY = "turbine_id, ts"
_DAY_KEY = "date, turbine_id"
_BATCH = f"SELECT * FROM ({KEYED_FEED}) WHERE {IS_COMPLETE}"
_FEED_SUMMARIES = f"SELECT * EXCLUDE (total_power_output, n_readings) FROM ({aggregate_daily(DAILY_CLEANED_FEED)})"


def merge_by_key(
    preferred: str,
    fallback: str,
    key: str = READING_KEY,
    columns: str = f"{READING_KEY}, {SENSOR_COLUMNS}",
) -> str:
    """Build SQL that unions all ``preferred`` rows with the ``fallback`` rows whose key is not in ``preferred``."""
    return f"""
    SELECT {columns} FROM ({preferred})
    UNION ALL SELECT {columns} FROM ({fallback}) ANTI JOIN ({preferred}) USING ({key})"""


def _select_write_counts(
    name: str, existing: str, incoming: str, key: str, overwrites: bool = False
) -> str:
    return f"""
    SELECT '{name}' AS write_name, count(is_offered) AS n_offered, count(*) - count(is_stored) AS n_inserted,
        count(*) FILTER (is_stored AND is_offered AND {overwrites}) AS n_updated,
        count(*) FILTER (is_stored AND is_offered AND NOT {overwrites}) AS n_skipped, count(*) AS n_after
    FROM (SELECT {key}, true AS is_stored FROM ({existing}))
    FULL JOIN (SELECT DISTINCT {key}, true AS is_offered FROM ({incoming})) USING ({key})"""


INSERT_READINGS = merge_by_key(
    STORED_READINGS, first_per_key(_BATCH, READING_KEY, "ingest_seq")
)

UPSERT_READINGS = merge_by_key(
    first_per_key(_BATCH, READING_KEY, "ingest_seq DESC"), STORED_READINGS
)

INSERT_DAILY_SUMMARY = merge_by_key(DAILY_SUMMARY, _FEED_SUMMARIES, _DAY_KEY, "*")

INSERT_DAILY_ANOMALIES = merge_by_key(
    select_anomalies(STORED_DAILY_STATS), DAILY_ANOMALIES_FROM_RAW, _DAY_KEY, "*"
)

WRITE_COUNTS = f"""
{_select_write_counts("insert_readings", STORED_READINGS, _BATCH, READING_KEY)}
UNION ALL {_select_write_counts("upsert_readings", STORED_READINGS, _BATCH, READING_KEY, overwrites=True)}
UNION ALL {_select_write_counts("insert_daily_summary", DAILY_SUMMARY, _FEED_SUMMARIES, _DAY_KEY)}
UNION ALL {_select_write_counts("insert_daily_anomalies", select_anomalies(STORED_DAILY_STATS), DAILY_ANOMALIES_FROM_RAW, _DAY_KEY)}"""

HISTORY_SCAN = "SELECT *, ts::DATE AS date FROM stored_readings WHERE ts >= '2022-03-23' AND ts < '2022-03-30'"

STALE_SUMMARIES = f"""
SELECT date, turbine_id,
    was.min_power_output AS old_min, was.max_power_output AS old_max, was.mean_power_output AS old_mean,
    now.min_power_output AS new_min, now.max_power_output AS new_max, now.mean_power_output AS new_mean
FROM ({STORED_DAILY_STATS}) was JOIN ({aggregate_daily(merge_by_key(DAILY_CLEANED_FEED, STORED_READINGS))}) now USING ({_DAY_KEY})
WHERE abs(new_min - old_min) > 1e-9 OR abs(new_max - old_max) > 1e-9 OR abs(new_mean - old_mean) > 1e-9"""

STALE_ANOMALIES = f"""
SELECT date, turbine_id, was.value AS old_total, was.mean AS old_hist_mean, was.std AS old_hist_std,
    now.value AS new_total, now.mean AS new_hist_mean, now.std AS new_hist_std,
    CASE WHEN now.is_anomaly THEN 'raised' ELSE 'withdrawn' END AS change
FROM ({join_baseline(STORED_DAILY_STATS)}) was
JOIN ({join_baseline(aggregate_daily(merge_by_key(DAILY_CLEANED_FEED, STORED_READINGS)))}) now USING ({_DAY_KEY})
WHERE was.is_anomaly <> now.is_anomaly"""
