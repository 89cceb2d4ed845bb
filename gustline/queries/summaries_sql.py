"""DuckDB SQL for the daily aggregates and baselines."""

from gustline.queries.common_sql import (
    STORED_DAILY_STATS,
    STORED_HOURLY_POWER,
    SUMMARY_AGGREGATES,
)

DAILY_SUMMARY = (
    f"SELECT * EXCLUDE (total_power_output, n_readings) FROM ({STORED_DAILY_STATS})"
)

DAILY_SUMMARY_EXTENDED = f"""
WITH days AS (
    SELECT ts::DATE AS date, turbine_id, count(*) AS n_readings, {SUMMARY_AGGREGATES},
        stddev_samp(power_output) AS std_power_output, min(wind_speed) AS min_wind_speed,
        max(wind_speed) AS max_wind_speed, avg(wind_speed) AS mean_wind_speed,
        avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north
    FROM stored_readings GROUP BY ALL
)
SELECT * EXCLUDE (east, north, bearing),
    CASE WHEN sqrt(east * east + north * north) < 1e-9 THEN NULL
        WHEN least(bearing, 360 - bearing) <= 1e-6 THEN 0 ELSE bearing END AS mean_wind_direction
FROM (SELECT *, fmod(degrees(atan2(east, north)) + 360, 360) AS bearing FROM days)"""

DAILY_TOTALS = f"SELECT date, turbine_id, total_power_output, n_readings FROM ({STORED_DAILY_STATS})"

DAILY_ENERGY = f"""
SELECT hour_start::DATE AS date, turbine_id, sum(mean_power) AS energy_mwh, count(*) AS n_hours
FROM ({STORED_HOURLY_POWER}) GROUP BY ALL"""

GROUP_DAILY_OUTPUT = f"""
SELECT date, group_id, count(*) AS n_turbines, sum(energy_mwh) AS energy_mwh
FROM ({DAILY_ENERGY}) JOIN turbine_groups ON turbine_id BETWEEN min_id AND max_id GROUP BY ALL
UNION ALL
SELECT date, NULL, count(*), sum(energy_mwh) FROM ({DAILY_ENERGY}) GROUP BY date"""

CAPACITY_FACTOR_BY_MODEL = f"""
SELECT hour_start::DATE AS date, model_name, count(DISTINCT turbine_id) AS n_turbines, count(*) AS n_hours,
    sum(mean_power) / sum(rated_power) AS capacity_factor
FROM ({STORED_HOURLY_POWER}) JOIN turbine_metadata USING (turbine_id)
WHERE isfinite(rated_power) AND rated_power > 0 GROUP BY ALL"""

BASELINE_DAILY_TOTALS = f"""
SELECT turbine_id, count(*) AS n_days, avg(total_power_output) AS hist_mean_daily_output,
    stddev_samp(total_power_output) AS hist_std_daily_output
FROM ({STORED_DAILY_STATS}) WHERE date BETWEEN '2022-03-23' AND '2022-03-29' GROUP BY turbine_id"""

BASELINE_DAILY_MEANS = f"""
SELECT turbine_id, count(*) AS n_days, avg(mean_power_output) AS hist_mean_power_output,
    stddev_samp(mean_power_output) AS hist_std_power_output
FROM ({STORED_DAILY_STATS}) WHERE date < '2022-03-30' GROUP BY turbine_id"""
