"""DuckDB SQL for the daily results stored by the end-to-end loads."""

from gustline.queries.anomalies_sql import IS_ANOMALY
from gustline.queries.common_sql import (
    ANOMALY_COLUMNS,
    DAILY_CLEANED_FEED,
    DAY_SCOPE,
    SENSOR_COLUMNS,
    select_anomalies,
    select_clean_rows,
    select_complete_rows,
    aggregate_daily,
    first_per_key,
    select_rows_within_limits,
)
from gustline.queries.files_sql import PARSED_FILES

_READING_COLUMNS = f"turbine_id, ts, {SENSOR_COLUMNS}"
_ARRIVAL_ORDER = "arrived_at, file_path"


def build_load_runs(
    source_sql: str, order_by: str, scope: str = DAY_SCOPE, overwrites: str = "false"
) -> str:
    """Build a query for each file's cleaned rows, tagged with its ``run`` number and ``overwrites`` flag."""
    return f"""
    SELECT {_READING_COLUMNS}, dense_rank() OVER (ORDER BY {order_by}) AS run, {overwrites} AS overwrites, file_path
    FROM ({select_clean_rows(source_sql, f"file_path, {scope}", "row_no")})"""


def build_post_load_ctes(runs_sql: str, starts_empty: bool = False) -> str:
    """Build CTEs for the input rows and stored results of the load runs in ``runs_sql``.

    Assumes that no run overwrites a day in an earlier run's lookback window.
    """
    candidates_sql = f"FROM runs UNION ALL SELECT {_READING_COLUMNS}, 0, false, NULL FROM stored_readings WHERE NOT {starts_empty}"
    return f"""
        WITH runs AS MATERIALIZED ({runs_sql}
        ), readings AS MATERIALIZED (
            {first_per_key(candidates_sql, "turbine_id, ts", "CASE WHEN overwrites THEN -run ELSE run END")}
        ), run_days AS MATERIALIZED ({aggregate_daily("FROM runs", "run,")}
        ), histories AS (
            SELECT day.run, day.date, day.turbine_id, day.total_power_output, ts::DATE, sum(power_output) AS past
            FROM run_days day JOIN readings ON readings.turbine_id = day.turbine_id AND readings.run <= day.run
                AND ts::DATE BETWEEN day.date - 7 AND day.date - 1
            GROUP BY ALL
        ), tested AS (
            SELECT run, date, turbine_id, total_power_output, avg(past) AS hist_mean_daily_output,
                stddev_samp(past) AS hist_std_daily_output
            FROM histories GROUP BY ALL
        ), summary AS ({first_per_key("FROM run_days", "date, turbine_id", "run")}
        ), anomaly AS ({first_per_key(f"FROM tested WHERE {IS_ANOMALY}", "date, turbine_id", "run")})"""


def select_post_load_days(runs_sql: str, starts_empty: bool = False) -> str:
    """Build a query for the stored daily results after the load runs in ``runs_sql`` complete."""
    return f"""
    SELECT * FROM ({build_post_load_ctes(runs_sql, starts_empty)}
        SELECT date, turbine_id, summary.min_power_output, summary.max_power_output, summary.mean_power_output,
            kept.n_readings AS n_stored, kept.total_power_output AS stored_power,
            anomaly.run IS NOT NULL AS is_anomaly, anomaly.{ANOMALY_COLUMNS}
        FROM summary
        JOIN ({aggregate_daily("FROM readings")}) kept USING (date, turbine_id)
        LEFT JOIN anomaly USING (date, turbine_id))"""


_EXPORTS = "FROM accepted_rows WHERE file_path LIKE 'exports/%'"
_IS_CORRECTION = "file_path LIKE 'corrections/%'"
_ON_TARGET_DATE = "ts::DATE = '2022-03-30'"
_EXPORTS_THEN_CORRECTIONS = build_load_runs(
    f"FROM ({_EXPORTS} OR {_IS_CORRECTION}) WHERE {_ON_TARGET_DATE}",
    f"{_IS_CORRECTION}, {_ARRIVAL_ORDER}",
    overwrites=_IS_CORRECTION,
)
_SNAPSHOTS_BY_DATE = build_load_runs("FROM own_day_rows", "snapshot_date, file_path")

INGEST_DAY = PARSED_FILES + select_post_load_days(
    build_load_runs(f"{_EXPORTS} AND {_ON_TARGET_DATE}", _ARRIVAL_ORDER)
)

INGEST_DAY_CORRECTIONS = PARSED_FILES + select_post_load_days(_EXPORTS_THEN_CORRECTIONS)

INGEST_WHOLE_FILES = f"""{PARSED_FILES}
SELECT * EXCLUDE (is_anomaly, {ANOMALY_COLUMNS})
FROM ({select_post_load_days(build_load_runs(_EXPORTS, _ARRIVAL_ORDER, scope="turbine_id"))})"""

BACKFILL_SNAPSHOTS = PARSED_FILES + select_post_load_days(_SNAPSHOTS_BY_DATE)

RESUME_STOPPED_BACKFILL = PARSED_FILES + select_post_load_days(
    _SNAPSHOTS_BY_DATE, starts_empty=True
)

LOAD_RAW_FEED = select_post_load_days(
    f"SELECT {_READING_COLUMNS}, 1 AS run, true AS overwrites, NULL FROM ({DAILY_CLEANED_FEED})"
)

_SNAPSHOT_CLEANING_ARGS = ("FROM own_day_rows", f"file_path, {DAY_SCOPE}", "row_no")
_AUDIT_STAGES = {
    "sent": "FROM own_day_rows",
    "firsts": "SELECT DISTINCT file_path, turbine_id, ts FROM own_day_rows",
    "complete": select_complete_rows(*_SNAPSHOT_CLEANING_ARGS),
    "possible": select_rows_within_limits(*_SNAPSHOT_CLEANING_ARGS),
    "n_clean": "FROM runs",
    "n_new_readings": "FROM readings",
    "n_new_summaries": "FROM summary JOIN (SELECT DISTINCT run, file_path FROM runs) USING (run)",
    "n_new_anomalies": "FROM anomaly JOIN (SELECT DISTINCT run, file_path FROM runs) USING (run)",
}
_AUDIT_COUNT_COLUMNS = ", ".join(
    f"CASE WHEN verdict = 'accepted' THEN count(*) FILTER (kind = '{stage}') END AS {stage}"
    for stage in _AUDIT_STAGES
)
_AUDIT_STAGES_UNION = " UNION ALL ".join(
    f"SELECT file_path, '{stage}' AS kind FROM ({query})"
    for stage, query in _AUDIT_STAGES.items()
)

LOAD_AUDIT = f"""{PARSED_FILES}
SELECT file_path, snapshot_date AS target_date,
    CASE WHEN verdict <> 'accepted' THEN verdict WHEN sent = 0 THEN 'no_data' ELSE 'loaded' END AS status,
    sent AS n_day_rows, sent - firsts AS n_duplicates, firsts - complete AS n_incomplete,
    complete - possible AS n_out_of_limits, possible - n_clean AS n_outliers,
    n_clean, n_new_readings, n_new_summaries, n_new_anomalies
FROM ({build_post_load_ctes(_SNAPSHOTS_BY_DATE)}
    SELECT file_path, snapshot_date, verdict, {_AUDIT_COUNT_COLUMNS}
    FROM snapshots LEFT JOIN ({_AUDIT_STAGES_UNION}) USING (file_path) GROUP BY file_path, snapshot_date, verdict)"""

_CORRECTED = first_per_key(
    f"""SELECT {_READING_COLUMNS}, run FROM ({build_load_runs(f"FROM accepted_rows WHERE {_IS_CORRECTION}", _ARRIVAL_ORDER)})
    UNION ALL SELECT {_READING_COLUMNS}, 0 FROM ({DAILY_CLEANED_FEED})""",
    "turbine_id, ts",
    "run DESC",
)

RESTATE_HISTORY = f"""{PARSED_FILES}, final_days AS MATERIALIZED ({aggregate_daily(_CORRECTED)})
SELECT date, turbine_id, min_power_output, max_power_output, mean_power_output,
    earlier.is_anomaly IS NOT NULL AS was_anomaly, later.is_anomaly IS NOT NULL AS is_anomaly,
    later.total_power_output, later.hist_mean_daily_output, later.hist_std_daily_output
FROM final_days
LEFT JOIN ({select_anomalies(aggregate_daily(DAILY_CLEANED_FEED))}) earlier USING (date, turbine_id)
LEFT JOIN ({select_anomalies("FROM final_days")}) later USING (date, turbine_id)"""
