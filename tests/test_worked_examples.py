"""Tests with hand-calculated expected values, so queries are not validated only against their SQL."""

import math

import pytest

from gustline.operators import anomalies, fleet, power_curves, seasonal, summaries
from gustline.operators.validation import with_group
from gustline.streaming.job import read_feed
from gustline.streaming.readings import CleaningJob
from gustline.streaming.status import TurbineStatusJob
from tests.support import at, collect_column, day, feed, make_df, collect_sorted_tuples


@pytest.fixture
def four_days(spark):
    """Return four days of readings with daily means of 2, 4, 6 and 9 and daily totals of 4, 4, 18 and 9."""
    powers_by_day = {-3: [1.0, 3.0], -2: [4.0], -1: [4.0, 6.0, 8.0], 0: [9.0]}
    timestamps = [
        at(minute, offset)
        for offset, values in powers_by_day.items()
        for minute in range(len(values))
    ]
    return feed(spark, ts=timestamps, power_output=sum(powers_by_day.values(), []))


def test_baseline_weights_daily_means_equally(four_days):
    means = summaries.daily_summary(four_days)
    assert collect_sorted_tuples(
        anomalies.compute_baseline(means, day(), None, anomalies.MEAN_POWER_METRIC)
    ) == [(1, 3, 4.0, 2.0)]
    comparisons = anomalies.compare_days(means, measure=anomalies.MEAN_POWER_METRIC)
    assert collect_sorted_tuples(
        anomalies.select_anomalies(comparisons, anomalies.MEAN_POWER_METRIC),
        *anomalies.MEAN_POWER_METRIC.columns
    ) == [
        pytest.approx((6.0, 3.0, math.sqrt(2))),
        (9.0, 4.0, 2.0),
    ]


def test_extended_daily_summary_uses_sample_stddev(four_days):
    stddevs = collect_column(
        summaries.extended_daily_summary(four_days), "std_power_output", "date"
    )
    assert stddevs == [pytest.approx(math.sqrt(2)), None, 2.0, None]


def test_historical_quartiles_are_interpolated(four_days):
    comparisons = anomalies.compare_by_quartiles(summaries.daily_totals(four_days))
    assert collect_sorted_tuples(comparisons, "hist_q1", "hist_q3", "is_anomaly") == [
        (4.0, 4.0, True),
        (4.0, 11.0, False),
    ]


def test_anomaly_episode_sums_deviations_from_per_day_baselines(spark):
    readings = feed(
        spark,
        ts=[at(days=offset) for offset in range(4)],
        power_output=[1.0, 1.0, 4.0, 20.0],
    )
    episodes = anomalies.merge_anomaly_episodes(
        anomalies.compare_days(summaries.daily_totals(readings))
    )
    assert collect_sorted_tuples(episodes) == [
        (1, day(2), day(3), "high", 2, (4 - 1) + (20 - 2))
    ]


def test_hourly_power_decomposes_into_trend_seasonal_and_residual(spark):
    readings = feed(
        spark,
        ts=[at(0), at(60), at(0, 1), at(60, 1)],
        power_output=[1.0, 3.0, 2.0, 8.0],
    )
    components = seasonal.decompose_by_hour_of_day(summaries.hourly_power(readings))
    assert collect_sorted_tuples(components, "trend", "seasonal", "residual") == [
        (2, -2, 1),
        (2, 2, -1),
        (5, -2, -1),
        (5, 2, 1),
    ]


def test_capacity_factor_counts_hours_rather_than_readings(spark):
    timestamps = [at(0), at(5), at(60), at(), at()]
    readings = feed(
        spark, turbine_id=[1, 1, 1, 2, 3], ts=timestamps, power_output=[1, 2, 1, 3.5, 9]
    )
    ratings = {1: 2.0, 2: 4.0, 3: 0.0}
    turbines = make_df(
        spark,
        [
            (turbine_id, "A", rated_power, 5, None)
            for turbine_id, rated_power in ratings.items()
        ],
        "turbine_metadata",
    )
    factors = fleet.compute_capacity_factors(summaries.daily_energy(readings), turbines)
    assert collect_sorted_tuples(factors) == [
        (day(), "A", 2, 3, (1.5 + 1 + 3.5) / (2 + 2 + 4))
    ]


def test_power_curve_uses_half_metre_per_second_bins_and_exact_medians(spark):
    readings = feed(
        spark,
        wind_speed=[7.5, 7.6, 7.9, 7.99, 8.0],
        power_output=[0.0, 9.0, 1.0, 2.0, 5.0],
    )
    assert collect_sorted_tuples(power_curves.compute_power_curves(readings)) == [
        (1, 15, 4, 3.0, 1.5),
        (1, 16, 1, 5.0, 5.0),
    ]


def test_streaming_forward_fill_covers_up_to_two_rows_across_batches(spark, tmp_path):
    readings = feed(spark, power_output=[7.0, None, None, None, 2.0, None])
    job = CleaningJob(spark, str(tmp_path))
    job.apply_batch(readings.where("ingest_seq < 2"), 0)
    job.apply_batch(readings.where("ingest_seq >= 2"), 1)
    assert collect_sorted_tuples(job.read(), "ingest_seq", "power_output") == [
        (0, 7.0),
        (1, 7.0),
        (2, 7.0),
        (4, 2.0),
        (5, 2.0),
    ]


def test_turbine_is_silent_after_more_than_three_hours_or_if_it_never_reported(
    spark, tmp_path
):
    readings = feed(
        spark, turbine_id=[1, 2, 3], ts=[at()] * 3, received_at=[at(0), at(1), at(181)]
    )
    readings.write.parquet(str(tmp_path / "in"))
    job = TurbineStatusJob(
        spark, str(tmp_path / "job"), make_df(spark, [(4,)], "turbine_id bigint")
    )
    job.catch_up(read_feed(spark, str(tmp_path / "in")))
    assert collect_column(job.read(), "is_silent", "turbine_id") == [
        True,
        False,
        False,
        True,
    ]


def test_group_id_comes_from_directory_only_for_snapshot_files(spark, groups):
    expected_group_by_path = {
        "snapshots/data_group_2/data_group_1.csv": 2,
        "exports/data_group_2/data_group_1.csv": 1,
        "snapshots/data_group_3.csv": None,
    }
    files_with_group = with_group(
        make_df(spark, zip(expected_group_by_path), "file_path string"), groups
    )
    assert (
        dict(collect_sorted_tuples(files_with_group, "file_path", "group_id"))
        == expected_group_by_path
    )
