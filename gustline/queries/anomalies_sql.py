"""DuckDB SQL equivalents of the anomaly queries."""

from gustline.queries.common_sql import (
    ANOMALY_COLUMNS,
    DAILY_CLEANED_FEED,
    STORED_DAILY_STATS,
    join_baseline,
    select_anomalies,
    aggregate_daily,
    is_outside_bounds,
    is_outside_iqr_fences,
)
from gustline.queries.summaries_sql import BASELINE_DAILY_TOTALS

IS_ANOMALY = is_outside_bounds(
    "total_power_output",
    "hist_mean_daily_output - 2 * hist_std_daily_output",
    "hist_mean_daily_output + 2 * hist_std_daily_output",
)

_DAYS_WITH_BASELINE = join_baseline(STORED_DAILY_STATS)


def _count_alerts(window_days: int, sigmas: float) -> str:
    is_low = f"value < mean - {sigmas} * std - 1e-9"
    is_high = f"value > mean + {sigmas} * std + 1e-9"
    return f"""
    SELECT {window_days} AS window_days, {sigmas}::DOUBLE AS sigma_threshold, count(*) AS n_judged,
        count(*) FILTER ({is_low}) AS n_low, count(*) FILTER ({is_high}) AS n_high,
        count(DISTINCT turbine_id) FILTER ({is_low} OR {is_high}) AS n_turbines
    FROM ({join_baseline(STORED_DAILY_STATS, window_days)}) WHERE n >= 2"""


ATTACH_BASELINE = f"""
SELECT date, turbine_id, {ANOMALY_COLUMNS}, coalesce({IS_ANOMALY}, false) AS is_anomaly
FROM ({aggregate_daily(DAILY_CLEANED_FEED)}) LEFT JOIN ({BASELINE_DAILY_TOTALS}) USING (turbine_id)
WHERE date = '2022-03-30'"""

DAILY_ANOMALIES = f"SELECT * FROM ({ATTACH_BASELINE}) WHERE is_anomaly"

DAILY_ANOMALIES_FROM_RAW = select_anomalies(aggregate_daily(DAILY_CLEANED_FEED))

DAILY_ANOMALIES_ALL_HISTORY = select_anomalies(STORED_DAILY_STATS, window_days=None)

TOTALS_WITH_BASELINE = f"""
SELECT date, turbine_id, value AS total_power_output, n AS n_history_days, mean AS hist_mean_daily_output,
    std AS hist_std_daily_output, is_anomaly
FROM ({_DAYS_WITH_BASELINE})"""

DAILY_MEAN_ANOMALIES = f"""
SELECT date, turbine_id, value AS mean_power_output, mean AS hist_mean_power_output, std AS hist_std_power_output
FROM ({join_baseline(STORED_DAILY_STATS, value="mean_power_output")}) WHERE is_anomaly"""

ROLLING_QUANTILE_ANOMALIES = f"""
SELECT date, turbine_id, value AS total_power_output, q1 AS hist_q1, q3 AS hist_q3,
    {is_outside_iqr_fences("value")} AS is_anomaly
FROM ({_DAYS_WITH_BASELINE}) WHERE n >= 2"""

ANOMALIES_CLEAN_BASELINE = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY date) AS step FROM ({STORED_DAILY_STATS})
), histories AS (
    SELECT turbine_id, step, []::DOUBLE[] AS history FROM days WHERE step = 1
    UNION ALL
    SELECT turbine_id, step + 1,
        CASE WHEN len(history) >= 7 AND {IS_ANOMALY} THEN history ELSE history || [total_power_output] END
    FROM (
        SELECT *, list_avg(history) AS hist_mean_daily_output, list_stddev_samp(history) AS hist_std_daily_output
        FROM histories JOIN days USING (turbine_id, step))
)
SELECT date, turbine_id, total_power_output, len(history) AS n_history_days,
    list_avg(history) AS hist_mean_daily_output, list_stddev_samp(history) AS hist_std_daily_output,
    n_history_days >= 7 AND {IS_ANOMALY} AS is_anomaly
FROM histories JOIN days USING (turbine_id, step)"""

ANOMALY_PARAMETER_SWEEP = " UNION ALL ".join(
    _count_alerts(days, k) for days in (3, 7, 14) for k in (1.5, 2, 3)
)

ANOMALY_EPISODES = f"""
WITH flagged AS (
    SELECT *, CASE WHEN value < mean THEN 'low' ELSE 'high' END AS side FROM ({_DAYS_WITH_BASELINE}) WHERE is_anomaly
), opened AS (
    SELECT *, coalesce(lag(date) OVER days < date - 1 OR lag(side) OVER days <> side, true) AS opens
    FROM flagged WINDOW days AS (PARTITION BY turbine_id ORDER BY date)
)
SELECT turbine_id, start_date, max(date) AS end_date, side, count(*) AS n_days, sum(value - mean) AS total_deviation
FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY turbine_id ORDER BY date) AS start_date FROM opened)
GROUP BY ALL"""

GROUP_WIDE_ANOMALIES = f"""
SELECT date, group_id, count(*) AS n_judged, count(*) FILTER (is_anomaly AND value < mean) AS n_low,
    count(*) FILTER (is_anomaly AND value > mean) AS n_high,
    n_low > n_judged / 2 OR n_high > n_judged / 2 AS is_group_wide
FROM ({_DAYS_WITH_BASELINE}) JOIN turbine_groups ON turbine_id BETWEEN min_id AND max_id
WHERE n >= 2 GROUP BY date, group_id HAVING bool_or(is_anomaly)"""
