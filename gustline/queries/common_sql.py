"""Shared SQL fragments for the DuckDB reference queries. Each function builds one expression or SELECT."""

from gustline.schema import SENSORS

SENSOR_COLUMNS = ", ".join(SENSORS)
FEED_COLUMNS = f"ingest_seq, ts, turbine_id, {SENSOR_COLUMNS}"
ANOMALY_COLUMNS = "total_power_output, hist_mean_daily_output, hist_std_daily_output"
SUMMARY_AGGREGATES = """
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS mean_power_output"""

HAS_KEY = "ts IS NOT NULL AND turbine_id IS NOT NULL"
IS_COMPLETE = " AND ".join(f"{sensor} IS NOT NULL" for sensor in SENSORS)
IS_WITHIN_LIMITS = """
    coalesce(wind_speed BETWEEN 0 AND 100, true)
    AND coalesce(wind_direction BETWEEN 0 AND 360, true)
    AND coalesce(power_output >= 0, true)"""

_NULL_FOR_NAN = ", ".join(
    f"CASE WHEN NOT isnan({sensor}) THEN {sensor} END AS {sensor}" for sensor in SENSORS
)
FEED = f"SELECT * REPLACE ({_NULL_FOR_NAN}) FROM raw_readings"
KEYED_FEED = f"SELECT * FROM ({FEED}) WHERE {HAS_KEY}"
STORED_READINGS = "SELECT * FROM stored_readings"


def is_outside_bounds(value: str, lower: str, upper: str) -> str:
    return f"({value} < ({lower}) - 1e-9 OR {value} > ({upper}) + 1e-9)"


def is_outside_iqr_fences(value: str, q1: str = "q1", q3: str = "q3") -> str:
    return is_outside_bounds(
        value, f"{q1} - 1.5 * ({q3} - {q1})", f"{q3} + 1.5 * ({q3} - {q1})"
    )


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def first_per_key(query: str, key: str, order_by: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def filled(query: str, partition_by: str, order_by: str) -> str:
    fill_exprs = ", ".join(
        f"last_value({sensor} IGNORE NULLS) OVER recent AS {sensor}"
        for sensor in SENSORS
    )
    return f"""
    SELECT * REPLACE ({fill_exprs}) FROM ({query})
    WINDOW recent AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 2 PRECEDING)"""


def with_std_flag(query: str, partition_by: str) -> str:
    return f"""
    SELECT * EXCLUDE (mean, std, any_infinite),
        coalesce(any_infinite OR {is_outside_bounds("power_output", "mean - 3 * std", "mean + 3 * std")}, true) AS by_std
    FROM (
        SELECT *,
            avg(power_output) OVER whole AS mean,
            stddev_samp(power_output) FILTER (isfinite(power_output)) OVER whole AS std,
            bool_or(isinf(power_output)) OVER whole AS any_infinite
        FROM ({query}) WINDOW whole AS (PARTITION BY {partition_by}))"""


def with_iqr_flag(query: str, partition_by: str) -> str:
    return f"""
    SELECT * EXCLUDE (q1, q3), coalesce({is_outside_iqr_fences("power_output")}, true) AS by_iqr
    FROM (
        SELECT *,
            quantile_cont(power_output, 0.25) FILTER (isfinite(power_output)) OVER whole AS q1,
            quantile_cont(power_output, 0.75) FILTER (isfinite(power_output)) OVER whole AS q3
        FROM ({query}) WINDOW whole AS (PARTITION BY {partition_by}))"""


def select_complete_rows(
    query: str, partition_by: str, ingest_order: str = "ingest_seq"
) -> str:
    deduplicated = first_per_key(
        f"SELECT * FROM ({query}) WHERE {HAS_KEY}", f"{partition_by}, ts", ingest_order
    )
    return f"SELECT * FROM ({filled(deduplicated, partition_by, 'ts')}) WHERE {IS_COMPLETE}"


def select_rows_within_limits(
    query: str, partition_by: str, ingest_order: str = "ingest_seq"
) -> str:
    return f"SELECT * FROM ({select_complete_rows(query, partition_by, ingest_order)}) WHERE {IS_WITHIN_LIMITS}"


def select_clean_rows(
    query: str, partition_by: str, ingest_order: str = "ingest_seq"
) -> str:
    flagged = with_std_flag(
        select_rows_within_limits(query, partition_by, ingest_order), partition_by
    )
    return f"SELECT * EXCLUDE (by_std) FROM ({flagged}) WHERE NOT by_std"


def aggregate_daily(query: str, extra_group_cols: str = "") -> str:
    return f"""
    SELECT ts::DATE AS date, turbine_id, {extra_group_cols} {SUMMARY_AGGREGATES},
        sum(power_output) AS total_power_output, count(*) AS n_readings
    FROM ({query}) GROUP BY ALL"""


def join_baseline(
    daily_query: str, window_days: int | None = 7, value: str = "total_power_output"
) -> str:
    """Build a self-join that adds each turbine-day's baseline (count, mean, stddev, quartiles) and anomaly flag."""
    in_window = (
        "true" if window_days is None else f"past.date >= day.date - {window_days}"
    )
    return f"""
    WITH days AS MATERIALIZED ({daily_query})
    SELECT *, coalesce({is_outside_bounds("value", "mean - 2 * std", "mean + 2 * std")}, false) AS is_anomaly
    FROM (
        SELECT day.date, day.turbine_id, day.{value} AS value, count(past.date) AS n,
            avg(past.{value}) AS mean, stddev_samp(past.{value}) AS std,
            quantile_cont(past.{value}, 0.25) AS q1, quantile_cont(past.{value}, 0.75) AS q3
        FROM days day
        LEFT JOIN days past ON past.turbine_id = day.turbine_id AND past.date < day.date AND {in_window}
        GROUP BY ALL)"""


def select_anomalies(daily_query: str, window_days: int | None = 7) -> str:
    return f"""
    SELECT date, turbine_id, value AS total_power_output, mean AS hist_mean_daily_output,
        std AS hist_std_daily_output, is_anomaly
    FROM ({join_baseline(daily_query, window_days)}) WHERE is_anomaly"""


DAY_SCOPE = "turbine_id, ts::DATE"
DAILY_CLEANED_FEED = select_clean_rows(FEED, DAY_SCOPE)
STORED_DAILY_STATS = aggregate_daily(STORED_READINGS)
STORED_HOURLY_POWER = """
    SELECT turbine_id, date_trunc('hour', ts) AS hour_start, avg(power_output) AS mean_power
    FROM stored_readings GROUP BY ALL"""
