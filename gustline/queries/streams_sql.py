"""DuckDB SQL for the final state of each streaming job, computed over the full recorded input."""

from gustline.queries.common_sql import (
    DAY_SCOPE,
    FEED,
    FEED_COLUMNS,
    IS_COMPLETE,
    IS_WITHIN_LIMITS,
    KEYED_FEED,
    STORED_READINGS,
    SUMMARY_AGGREGATES,
    select_anomalies,
    select_clean_rows,
    aggregate_daily,
    filled,
    first_per_key,
)
from gustline.queries.files_sql import PARSED_FILES
from gustline.queries.loads_sql import select_post_load_days, build_load_runs
from gustline.queries.writes_sql import READING_KEY, merge_by_key

_NON_FUTURE_READINGS = f"SELECT * FROM ({KEYED_FEED}) WHERE ts <= received_at"
_IN_ORDER_READINGS = f"""
    SELECT * FROM ({_NON_FUTURE_READINGS})
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY turbine_id ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""
_IS_VALID = f"{IS_COMPLETE} AND {IS_WITHIN_LIMITS}"
_ON_TIME_READINGS = (
    f"SELECT * FROM ({FEED}) WHERE received_at < ts::DATE + INTERVAL 25 HOUR"
)

STREAM_DEDUP_READINGS = f"SELECT {FEED_COLUMNS} FROM ({first_per_key(KEYED_FEED, READING_KEY, 'ingest_seq')})"

STREAM_FORWARD_FILL = f"SELECT {FEED_COLUMNS} FROM ({filled(_IN_ORDER_READINGS, 'turbine_id', 'ts')}) WHERE {_IS_VALID}"

STREAM_DAILY_SUMMARY = f"""
SELECT ts::DATE AS date, turbine_id, count(*) AS n_readings, {SUMMARY_AGGREGATES},
    sum(power_output) AS total_power_output
FROM ({STREAM_DEDUP_READINGS}) WHERE isfinite(power_output) AND power_output >= 0 GROUP BY ALL"""

STREAM_UPSERT_READINGS = merge_by_key(
    first_per_key(
        f"FROM ({KEYED_FEED}) WHERE {_IS_VALID}", READING_KEY, "ingest_seq DESC"
    ),
    STORED_READINGS,
)

STREAM_TURBINE_STATUS = f"""
WITH reporting AS (
    SELECT turbine_id, count(*) AS n_taken, max(ts) AS last_ts,
        first(power_output ORDER BY ts DESC, ingest_seq) AS last_power, max(received_at) AS last_received_at
    FROM ({_NON_FUTURE_READINGS}) GROUP BY turbine_id
)
SELECT turbine_id, coalesce(n_taken, 0) AS n_rows, last_ts, last_power, last_received_at,
    coalesce(last_received_at < max(last_received_at) OVER () - INTERVAL 3 HOUR, true) AS is_silent
FROM reporting FULL JOIN turbine_metadata USING (turbine_id)"""

STREAM_DAILY_ANOMALIES = select_anomalies(
    aggregate_daily(select_clean_rows(_ON_TIME_READINGS, DAY_SCOPE))
)

STREAM_SNAPSHOTS = PARSED_FILES + select_post_load_days(
    build_load_runs("FROM own_day_rows", "arrived_at, file_path"), starts_empty=True
)
