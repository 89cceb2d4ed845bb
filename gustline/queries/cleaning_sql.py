"""DuckDB SQL equivalents of the cleaning queries."""

from gustline.queries.common_sql import (
    DAILY_CLEANED_FEED,
    DAY_SCOPE,
    FEED,
    FEED_COLUMNS,
    HAS_KEY,
    IS_COMPLETE,
    IS_WITHIN_LIMITS,
    KEYED_FEED,
    select_clean_rows,
    select_complete_rows,
    filled,
    first_per_key,
    select_rows_within_limits,
)
from gustline.schema import SENSORS

_FILLED = filled(KEYED_FEED, "turbine_id", "ts, ingest_seq")

_TIMED_FILLS = ", ".join(
    f"""CASE WHEN ts - max(ts) FILTER ({sensor} IS NOT NULL) OVER so_far <= INTERVAL 10 MINUTE
        THEN last_value({sensor} IGNORE NULLS) OVER so_far END AS {sensor}"""
    for sensor in SENSORS
)


def _with_fill_count(query: str) -> str:
    fill_count = " + ".join(
        f"(sent.{sensor} IS NULL AND own.{sensor} IS NOT NULL)::INT"
        for sensor in SENSORS
    )
    return f"""
    SELECT own.* EXCLUDE (received_at), {fill_count} AS n_filled
    FROM ({query}) own JOIN ({FEED}) sent USING (ingest_seq)"""


FILTER_DATE = f"SELECT {FEED_COLUMNS} FROM ({FEED}) WHERE ts::DATE = DATE '2022-03-30'"

DEDUP_READINGS = f"SELECT {FEED_COLUMNS} FROM ({first_per_key(FEED, 'ts, turbine_id', 'ingest_seq')})"

DROP_NULL_KEYS = f"SELECT {FEED_COLUMNS} FROM ({KEYED_FEED})"

FORWARD_FILL = _with_fill_count(_FILLED)

FORWARD_FILL_TIMED = _with_fill_count(
    f"""
    SELECT * REPLACE ({_TIMED_FILLS}) FROM ({KEYED_FEED})
    WINDOW so_far AS (PARTITION BY turbine_id ORDER BY ts, ingest_seq ROWS UNBOUNDED PRECEDING)"""
)

HANDLE_MISSING = f"SELECT {FEED_COLUMNS} FROM ({_FILLED}) WHERE {IS_COMPLETE}"

PHYSICAL_LIMITS = f"SELECT {FEED_COLUMNS} FROM ({FEED}) WHERE {IS_WITHIN_LIMITS}"

PHYSICAL_LIMITS_BY_MODEL = f"""
WITH own_limits AS (
    SELECT ingest_seq, nullif(min_value, 'NaN') AS min_value, max_value,
        CASE sensor {" ".join(f"WHEN '{sensor}' THEN {sensor}" for sensor in SENSORS)} END AS value
    FROM ({FEED}) JOIN turbine_metadata USING (turbine_id) JOIN sensor_limits USING (model_name)
), own_verdicts AS (
    SELECT ingest_seq, count(*) FILTER (value < min_value OR value > max_value) = 0 AS passes
    FROM own_limits GROUP BY ALL
)
SELECT {FEED_COLUMNS} FROM ({FEED}) LEFT JOIN own_verdicts USING (ingest_seq)
WHERE coalesce(passes, {IS_WITHIN_LIMITS})"""

CLEAN_READINGS = f"SELECT {FEED_COLUMNS} FROM ({select_clean_rows(FEED, 'turbine_id')})"

CLEAN_READINGS_DAILY = f"SELECT {FEED_COLUMNS} FROM ({DAILY_CLEANED_FEED})"

QUARANTINE_READINGS = f"""
SELECT {FEED_COLUMNS},
    CASE
        WHEN ingest_seq NOT IN (SELECT ingest_seq FROM ({DEDUP_READINGS})) THEN 'duplicate'
        WHEN NOT ({HAS_KEY}) THEN 'null_key'
        WHEN ingest_seq NOT IN (SELECT ingest_seq FROM ({select_complete_rows(FEED, DAY_SCOPE)})) THEN 'missing_sensor'
        WHEN ingest_seq NOT IN (SELECT ingest_seq FROM ({select_rows_within_limits(FEED, DAY_SCOPE)})) THEN 'out_of_limits'
        ELSE 'outlier'
    END AS reason
FROM ({FEED}) ANTI JOIN ({DAILY_CLEANED_FEED}) USING (ingest_seq)"""

SORT_READINGS = f"""
SELECT row_number() OVER (ORDER BY turbine_id NULLS LAST, ts NULLS LAST, ingest_seq) AS sort_position,
    {FEED_COLUMNS}
FROM ({FEED})"""
