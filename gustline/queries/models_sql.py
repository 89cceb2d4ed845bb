"""DuckDB SQL for the seasonal and power-curve queries. Fitted models are covered by accuracy tests instead."""

from gustline.queries.common_sql import (
    DAILY_CLEANED_FEED,
    STORED_DAILY_STATS,
    STORED_HOURLY_POWER,
    snap_to_zero,
)


def _decompose(
    source_sql: str,
    value_column: str,
    time_column: str,
    half_window: str,
    date_part: str,
    n_sigmas: int,
) -> str:
    return f"""
    WITH trended AS (
        SELECT *, avg({value_column}) OVER (
            PARTITION BY turbine_id ORDER BY {time_column}
            RANGE BETWEEN INTERVAL {half_window} PRECEDING AND INTERVAL {half_window} FOLLOWING) AS level
        FROM ({source_sql})
    ), patterned AS (
        SELECT *, avg({value_column} - level) OVER (PARTITION BY turbine_id, {date_part}({time_column})) AS pattern FROM trended
    ), split AS (
        SELECT * EXCLUDE (level, pattern), {snap_to_zero("level")} AS trend, {snap_to_zero("pattern")} AS seasonal,
            {snap_to_zero(f"{value_column} - level - pattern")} AS residual
        FROM patterned
    )
    SELECT *, coalesce(
        abs(residual) > {n_sigmas} * stddev_samp(residual) OVER (PARTITION BY turbine_id) + 1e-9, false) AS is_anomaly
    FROM split"""


_TOTALS = f"SELECT date, turbine_id, total_power_output FROM ({STORED_DAILY_STATS})"

HOURLY_SEASONAL_ANOMALIES = _decompose(
    STORED_HOURLY_POWER, "mean_power", "hour_start", "12 HOUR", "hour", 3
)

WEEKLY_SEASONAL_ANOMALIES = _decompose(
    _TOTALS, "total_power_output", "date", "3 DAY", "dayofweek", 2
)

POWER_CURVE_BINS = """
SELECT turbine_id, floor(2 * wind_speed)::BIGINT AS speed_bin, count(*) AS n_readings,
    avg(power_output) AS mean_power, median(power_output) AS median_power
FROM stored_readings GROUP BY ALL"""

WIND_ADJUSTED_SHORTFALL = f"""
WITH curves AS (
    SELECT turbine_id, floor(2 * wind_speed) AS speed_bin, avg(power_output) AS promised
    FROM stored_readings WHERE ts < '2022-03-30' GROUP BY ALL
)
SELECT ts::DATE AS date, turbine_id, count(*) AS n_matched, sum(power_output) AS actual_power,
    sum(promised) AS expected_power, actual_power < 0.8 * expected_power - 1e-9 AS is_shortfall
FROM (SELECT *, floor(2 * wind_speed) AS speed_bin FROM ({DAILY_CLEANED_FEED}) WHERE ts >= '2022-03-30')
JOIN curves USING (turbine_id, speed_bin) GROUP BY date, turbine_id"""
