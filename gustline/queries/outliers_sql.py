"""DuckDB SQL for the outlier queries."""

from gustline.queries.common_sql import (
    DAY_SCOPE,
    FEED,
    FEED_COLUMNS,
    IS_WITHIN_LIMITS,
    is_outside_bounds,
    select_rows_within_limits,
    snap_to_zero,
    with_iqr_flag,
    with_std_flag,
)

_ROWS_WITHIN_LIMITS = (
    f"SELECT * FROM ({FEED}) WHERE turbine_id IS NOT NULL AND {IS_WITHIN_LIMITS}"
)
_FLAGGED = with_iqr_flag(with_std_flag(_ROWS_WITHIN_LIMITS, "turbine_id"), "turbine_id")

OUTLIERS_STD_FLAG = f"SELECT {FEED_COLUMNS}, by_std AS is_outlier FROM ({_FLAGGED})"

OUTLIERS_STD_DROP = f"SELECT {FEED_COLUMNS} FROM ({_FLAGGED}) WHERE NOT by_std"

OUTLIERS_IQR_FLAG = f"SELECT {FEED_COLUMNS}, by_iqr AS is_outlier FROM ({_FLAGGED})"

OUTLIERS_IQR_DROP = f"""
SELECT {FEED_COLUMNS} FROM ({with_iqr_flag(select_rows_within_limits(FEED, DAY_SCOPE), DAY_SCOPE)}) WHERE NOT by_iqr"""

SENSOR_OUTLIER_BOUNDS = f"""
WITH measured AS (
    SELECT turbine_id, sensor, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM (UNPIVOT ({_ROWS_WITHIN_LIMITS}) ON wind_speed, power_output INTO NAME sensor VALUE value)
    WHERE isfinite(value) GROUP BY ALL
)
SELECT turbine_id, sensor, n_values,
    {snap_to_zero("mean - 3 * std")} AS std_lower, {snap_to_zero("mean + 3 * std")} AS std_upper,
    {snap_to_zero("q1 - 1.5 * (q3 - q1)")} AS iqr_lower, {snap_to_zero("q3 + 1.5 * (q3 - q1)")} AS iqr_upper
FROM measured"""

OUTLIER_COUNTS = f"""
SELECT turbine_id, count(*) AS n_rows, count(*) FILTER (by_std) AS n_std_outliers,
    count(*) FILTER (by_iqr) AS n_iqr_outliers, count(*) FILTER (by_std AND by_iqr) AS n_both
FROM ({_FLAGGED}) GROUP BY ROLLUP (turbine_id)"""

SIGMA_CLIP_CONVERGED = f"""
WITH RECURSIVE passes AS (
    SELECT turbine_id, count(*) AS n_values, 0 AS n_rounds, list(power_output) AS kept
    FROM raw_readings WHERE turbine_id IS NOT NULL AND isfinite(power_output) AND power_output >= 0
    GROUP BY turbine_id
    UNION ALL
    SELECT turbine_id, n_values, n_rounds + 1, still_kept
    FROM (
        SELECT *, list_filter(kept, lambda x: NOT {is_outside_bounds("x", "mean - 3 * std", "mean + 3 * std")}) AS still_kept
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes WHERE len(kept) > 1))
    WHERE len(still_kept) < len(kept)
)
SELECT turbine_id, n_values, len(kept) AS n_kept, n_rounds,
    list_min(kept) AS min_kept, list_max(kept) AS max_kept, list_avg(kept) AS mean_kept
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY turbine_id)"""
