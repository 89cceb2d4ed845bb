import random

import pytest

from gustline.operators import fleet, summaries
from tests.support import (
    NAN,
    at,
    collect_column,
    day,
    feed,
    make_df,
    collect_sorted_tuples,
)


def test_daily_summary_weights_readings_equally(spark):
    readings = feed(
        spark,
        ts=[at(-1), at(0), at(1), at(2), at(600)],
        power_output=[9.0, 0.0, NAN, 1.0, 5.0],
    )
    assert collect_sorted_tuples(summaries.daily_summary(readings)) == [
        (day(-1), 1, 9.0, 9.0, 9.0),
        (day(), 1, 0.0, 5.0, 2.0),
    ]


def test_daily_energy_is_independent_of_reporting_rate(spark):
    readings = feed(
        spark, turbine_id=[1, 1, 1, 2, 2], ts=[at(0), at(59), at(60), at(0), at(60)]
    )
    assert collect_sorted_tuples(
        summaries.daily_totals(readings), "total_power_output"
    ) == [(2.0,), (3.0,)]
    assert collect_sorted_tuples(
        summaries.daily_energy(readings), "energy_mwh", "n_hours"
    ) == [(2.0, 2), (2.0, 2)]


def test_hourly_power_is_unaffected_by_dst_gap(spark):
    readings = feed(spark, ts=[at(150, days=-3), at(210, days=-3)])
    assert collect_sorted_tuples(summaries.hourly_power(readings), "hour_start") == [
        (at(120, days=-3),),
        (at(180, days=-3),),
    ]


def test_wind_direction_uses_circular_mean(spark):
    readings = feed(
        spark,
        turbine_id=[1, 1, 2, 2, 3, 3, 4, 4],
        wind_direction=[350, 30, 350, 10, 0, 180, 330, 10],
    )
    mean_directions = collect_column(
        summaries.extended_daily_summary(readings), "mean_wind_direction", "turbine_id"
    )
    assert mean_directions == [pytest.approx(10), 0.0, None, pytest.approx(350)]


def test_group_range_join_matches_brute_force(spark):
    rng = random.Random(0)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-40, 40),
        *[rng.randrange(-(2**40), 2**40) for _ in range(40)],
    ]
    ranges = [
        (0, min(ids), max(ids)),
        (1, 7, 7),
        *[(n, rng.choice(ids), rng.choice(ids)) for n in range(2, 90)],
    ]
    joined = fleet.join_groups(
        make_df(spark, zip(ids), "turbine_id bigint"),
        make_df(spark, ranges, "turbine_groups"),
    )
    assert collect_sorted_tuples(joined) == sorted(
        (id_, n) for id_ in ids for n, low, high in ranges if low <= id_ <= high
    )


def test_fleet_total_counts_each_turbine_once_when_groups_overlap(spark):
    energy = summaries.daily_energy(
        feed(spark, turbine_id=[1, 2, 99], power_output=[1.0, 2.0, 4.0])
    )
    overlapping_groups = make_df(spark, [(1, 1, 2), (2, 2, 5)], "turbine_groups")
    assert collect_sorted_tuples(
        fleet.aggregate_group_output(energy, overlapping_groups),
        "group_id",
        "n_turbines",
        "energy_mwh",
    ) == [
        (1, 2, 3.0),
        (2, 1, 2.0),
        (None, 3, 7.0),
    ]
