import numpy as np
import pytest

from gustline.operators import quality
from gustline.schema import TURBINE_KEY
from tests.support import (
    INF,
    NAN,
    assert_near_quantile,
    at,
    day,
    feed,
    make_df,
    collect_sorted_tuples,
)


def test_missing_values_are_counted_per_sensor(spark):
    df = feed(
        spark,
        turbine_id=[1, 1, 2, None],
        wind_speed=[None, NAN, -9.0, None],
        power_output=[NAN, 1, 1, 1],
    )
    assert collect_sorted_tuples(quality.summarise_missing_values(df)) == [
        (1, 2, 2, 2, 0, 1)
    ]


def test_limit_violations_are_counted_independently_per_sensor(spark):
    df = feed(
        spark,
        turbine_id=[1, None, 2],
        wind_speed=[-1.0, 101.0, NAN],
        power_output=[-1.0, INF, 0.0],
    )
    assert collect_sorted_tuples(quality.count_limit_violations(df)) == [
        ("power_output", 1, 0, 1),
        ("wind_direction", 0, 0, 0),
        ("wind_speed", 1, 1, 1),
    ]


def test_stage_row_counts_are_based_on_previous_stage_output(spark):
    df = feed(
        spark,
        ts=[at(0), at(0), None, at(5), at(10), at(15), at(0)],
        turbine_id=[1, 1, 1, 1, 1, 1, 2],
        wind_speed=[None, 1.0, 1.0, 150.0, 1.0, 1.0, 1.0],
    )
    counts = {
        row.stage: (row.n_rows, row.n_removed)
        for row in quality.count_rows_by_stage(df, {"": TURBINE_KEY}).collect()
    }
    stages = ("duplicates", "null_keys", "missing", "limits", "outliers")
    assert counts == {"input": (7, 0)} | {
        stage: (6 - step, 1) for step, stage in enumerate(stages)
    }


def test_distinguishes_exact_duplicates_from_conflicts(spark, either_path):
    df = feed(
        spark,
        ts=[at(0), at(0), at(5), at(5), at(5), at(10)],
        power_output=[None, NAN, NAN, 2, 2, 1],
    )
    assert collect_sorted_tuples(quality.find_duplicate_readings(df)) == [
        (1, at(0), 2, 1, 0, False),
        (1, at(5), 3, 2, 2, True),
    ]


def test_gap_must_exceed_reporting_interval(spark, either_path):
    df = feed(
        spark,
        turbine_id=[1] * 5 + [2] * 3,
        ts=[at(m) for m in (0, 5, 5, 15, 20.001, 0, 60, 181)],
    )
    turbines_df = make_df(spark, [(1, 5)], "turbine_id bigint, report_minutes int")
    assert collect_sorted_tuples(quality.find_reporting_gaps(df, turbines_df)) == [
        (1, at(5), at(15), 1),
        (1, at(15), at(20.001), 1),
        (2, at(60), at(181), 2),
    ]


def test_completeness_includes_turbine_days_without_readings(spark):
    df = feed(spark, turbine_id=[1, 1, 2, 9], ts=[at(0), at(720), at(0), at(days=2)])
    turbines_df = make_df(
        spark, [(1, 720), (2, 0)], "turbine_id bigint, report_minutes int"
    )
    assert collect_sorted_tuples(quality.compute_completeness(df, turbines_df)) == [
        (day(0), 1, 2, 2, "complete"),
        (day(0), 2, 1, 24, "partial"),
        (day(2), 1, 0, 2, "silent"),
        (day(2), 2, 0, 24, "silent"),
    ]


def test_long_stuck_sensor_run_is_not_split(spark, either_path):
    speeds = [1.0] * 5 + [2.0] * 100 + [1.0] * 6
    df = feed(
        spark,
        wind_speed=speeds,
        wind_direction=list(range(111)),
        power_output=[0.0] * 111,
    )
    assert collect_sorted_tuples(quality.find_stuck_sensor_runs(df)) == [
        (1, "wind_speed", at(25), at(520), 100, 2.0),
        (1, "wind_speed", at(525), at(550), 6, 1.0),
    ]


def test_late_arrival_cutoff_is_1am_next_day(spark, either_path):
    df = feed(
        spark,
        ts=[at(30), at(10), at(20), at(30)],
        received_at=[at(0), at(1499), at(1500), at(30)],
    )
    assert collect_sorted_tuples(quality.count_late_arrivals(df)) == [
        (1, 4, 1, 1, 2, 1489 * 60.0)
    ]


def test_referential_integrity_is_checked_in_both_directions(spark, groups):
    df = feed(
        spark, turbine_id=[1, 1, 1, 99, None], ts=[at(-1), at(0), None, at(0), at(0)]
    )
    turbines_df = make_df(
        spark, [(1, day()), (77, None)], "turbine_id bigint, commissioned_on date"
    )
    assert collect_sorted_tuples(
        quality.find_integrity_violations(df, turbines_df, groups)
    ) == [
        (1, "before_commissioning", 1),
        (77, "never_reported", 0),
        (99, "no_group", 1),
        (99, "unregistered", 1),
    ]


def test_approx_daily_profile_is_close_to_exact_values(spark):
    rng = np.random.default_rng(0)
    turbine_ids = rng.integers(0, 40_000, 80_000).tolist()
    timestamps = [at(int(m)) for m in rng.integers(0, 3, 80_000)]
    powers = rng.lognormal(size=80_000).tolist()
    df = feed(
        spark,
        turbine_id=[*turbine_ids, 1, 1, None],
        ts=[*timestamps, at(days=1), at(days=1), at()],
        power_output=[*powers, NAN, INF, 1.0],
    )
    dense_day, sparse_day = sorted(
        quality.approx_daily_profile(df.repartition(16)).collect()
    )
    assert dense_day.n_rows == 80_000
    assert dense_day.n_turbines == pytest.approx(len(set(turbine_ids)), rel=0.03)
    assert dense_day.n_readings == pytest.approx(
        len(set(zip(turbine_ids, timestamps))), rel=0.03
    )
    assert_near_quantile(dense_day.median_power, powers, 0.5)
    assert_near_quantile(dense_day.p95_power, powers, 0.95)
    assert tuple(sparse_day) == (day(1), 2, 1, 1, None, None)
