"""DuckDB SQL for the data-quality reports."""

from gustline.queries.common_sql import (
    DAY_SCOPE,
    FEED,
    IS_COMPLETE,
    KEYED_FEED,
    STORED_DAILY_STATS,
    SENSOR_COLUMNS,
    select_clean_rows,
    select_complete_rows,
    select_rows_within_limits,
)
from gustline.schema import SENSORS

_N_MISSING = " + ".join(f"({sensor} IS NULL)::INT" for sensor in SENSORS)
_REPORT_INTERVAL_MINUTES = (
    "CASE WHEN report_minutes > 0 THEN report_minutes ELSE 60 END::BIGINT"
)


def _count_violations(sensor: str, is_above_limit: str) -> str:
    return f"""
    SELECT '{sensor}' AS sensor, count(*) FILTER ({sensor} < 0) AS n_below, count(*) FILTER ({is_above_limit}) AS n_above,
        count(DISTINCT turbine_id) FILTER ({sensor} < 0 OR {is_above_limit}) AS n_turbines
    FROM ({FEED})"""


def _count_stage_rows(scope_name: str, scope: str) -> str:
    stage_queries = {
        "input": FEED,
        "duplicates": f"SELECT DISTINCT ts, turbine_id FROM ({FEED})",
        "null_keys": f"SELECT DISTINCT ts, turbine_id FROM ({KEYED_FEED})",
        "missing": select_complete_rows(FEED, scope),
        "limits": select_rows_within_limits(FEED, scope),
        "outliers": select_clean_rows(FEED, scope),
    }
    return " UNION ALL ".join(
        f"SELECT '{scope_name}' AS scope, {step} AS step, '{stage}' AS stage, count(*) AS n_rows FROM ({query})"
        for step, (stage, query) in enumerate(stage_queries.items())
    )


MISSING_DATA_REPORT = f"""
SELECT turbine_id, count(*) AS n_rows, count(*) FILTER (NOT ({IS_COMPLETE})) AS n_incomplete,
    count(*) - count(wind_speed) AS n_missing_speed, count(*) - count(wind_direction) AS n_missing_direction,
    count(*) - count(power_output) AS n_missing_power
FROM ({KEYED_FEED}) GROUP BY turbine_id HAVING n_incomplete > 0"""

LIMIT_VIOLATION_COUNTS = f"""
{_count_violations("wind_speed", "wind_speed > 100")}
UNION ALL {_count_violations("wind_direction", "wind_direction > 360")}
UNION ALL {_count_violations("power_output", "false")}"""

STAGE_ROW_COUNTS = f"""
SELECT scope, stage, n_rows, coalesce(lag(n_rows) OVER (PARTITION BY scope ORDER BY step) - n_rows, 0) AS n_removed
FROM ({_count_stage_rows("turbine", "turbine_id")} UNION ALL {_count_stage_rows("turbine_day", DAY_SCOPE)})"""

DUPLICATE_CONFLICTS = f"""
SELECT turbine_id, ts, count(*) AS n_rows, count(DISTINCT [{SENSOR_COLUMNS}]) AS n_versions, min(ingest_seq) AS kept_seq,
    min({_N_MISSING}) < first({_N_MISSING} ORDER BY ingest_seq) AS better_row_dropped
FROM ({KEYED_FEED}) GROUP BY turbine_id, ts HAVING n_rows > 1"""

REPORTING_GAPS = f"""
WITH steps AS (
    SELECT turbine_id, lag(ts) OVER (PARTITION BY turbine_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM (SELECT DISTINCT turbine_id, ts FROM ({KEYED_FEED}))
)
SELECT steps.*,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / ({_REPORT_INTERVAL_MINUTES} * 60000000))::BIGINT - 1 AS n_missed
FROM steps LEFT JOIN turbine_metadata USING (turbine_id) WHERE n_missed > 0"""

DAILY_COMPLETENESS = f"""
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT ts::DATE) FROM stored_readings)) AS date, turbine_id,
        1440 // {_REPORT_INTERVAL_MINUTES} AS n_expected
    FROM turbine_metadata
)
SELECT date, turbine_id, coalesce(day.n_readings, 0) AS n_readings, n_expected,
    CASE WHEN day.n_readings IS NULL THEN 'silent' WHEN day.n_readings < n_expected THEN 'partial'
        ELSE 'complete' END AS status
FROM expected LEFT JOIN ({STORED_DAILY_STATS}) day USING (date, turbine_id)"""

STUCK_SENSOR_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, sensor ORDER BY ts)
        - row_number() OVER (PARTITION BY turbine_id, sensor, value ORDER BY ts) AS run
    FROM (UNPIVOT stored_readings ON {SENSOR_COLUMNS} INTO NAME sensor VALUE value)
)
SELECT turbine_id, sensor, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, value AS stuck_value
FROM numbered WHERE NOT (sensor = 'power_output' AND value = 0)
GROUP BY turbine_id, sensor, value, run HAVING n_readings >= 6"""

LATE_ARRIVAL_REPORT = f"""
SELECT turbine_id, count(*) AS n_rows,
    count(*) FILTER (received_at >= ts::DATE + INTERVAL 25 HOUR) AS n_late,
    count(*) FILTER (ts > received_at) AS n_ahead,
    count(*) FILTER (latest > ts) AS n_out_of_order,
    max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM (SELECT *, max(ts) OVER (PARTITION BY turbine_id ORDER BY ingest_seq) AS latest FROM ({KEYED_FEED}))
GROUP BY turbine_id"""

REFERENTIAL_INTEGRITY = """
WITH sent AS (SELECT turbine_id, count(*) AS n_rows FROM raw_readings WHERE turbine_id IS NOT NULL GROUP BY ALL)
SELECT turbine_id, 'unregistered' AS problem, n_rows FROM sent ANTI JOIN turbine_metadata USING (turbine_id)
UNION ALL
SELECT turbine_id, 'no_group', n_rows FROM sent ANTI JOIN turbine_groups ON turbine_id BETWEEN min_id AND max_id
UNION ALL
SELECT turbine_id, 'before_commissioning', count(*) FROM raw_readings JOIN turbine_metadata USING (turbine_id)
WHERE ts::DATE < commissioned_on GROUP BY turbine_id
UNION ALL
SELECT turbine_id, 'never_reported', 0 FROM turbine_metadata ANTI JOIN sent USING (turbine_id)"""
