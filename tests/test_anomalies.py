import pytest

from gustline.operators import anomalies
from gustline.operators.anomalies import TOTAL_POWER_METRIC
from gustline.operators.fleet import aggregate_group_anomalies
from gustline.operators.summaries import daily_totals, filter_by_date
from tests.support import INF, at, collect_column, day, feed, collect_sorted_tuples


def _make_daily_readings(spark, *power_series: list):
    """Create one reading per turbine at each midnight. Each series ends on day 0, and None skips that day."""
    rows = [
        (turbine_id, at(days=offset), power)
        for turbine_id, powers in enumerate(power_series, 1)
        for offset, power in enumerate(powers, 1 - len(powers))
        if power is not None
    ]
    return feed(
        spark, **dict(zip(("turbine_id", "ts", "power_output"), map(list, zip(*rows))))
    )


def _totals(spark, *power_series: list):
    return daily_totals(_make_daily_readings(spark, *power_series))


def test_single_day_and_multi_day_comparisons_flag_same_anomalies(spark):
    cases = [
        ([90, 100, 110, 120], False),
        ([90, 100, 110, 80], False),
        ([90, 100, 110, 120.5], True),
        ([90, 100, 110, 79.5], True),
        ([0.1, 0.1, 0.1, 0.1], False),
        ([0.1, 0.1, 0.1, 0.2], True),
        ([100, 5], False),
        ([100, INF, 5], False),
        ([5], False),
        ([100, 100, None, None, None, None, None, None, 5], False),
    ]
    readings = _make_daily_readings(
        spark, *[powers for powers, _ in cases], [90, 100, 110, None]
    )
    single_day_df = anomalies.compare_day(
        filter_by_date(readings, day()), readings, day()
    )
    multi_day_df = filter_by_date(anomalies.compare_days(daily_totals(readings)), day())
    for comparison_df in (single_day_df, multi_day_df):
        assert collect_column(comparison_df, "is_anomaly", "turbine_id") == [
            is_anomaly for _, is_anomaly in cases
        ]


@pytest.mark.parametrize(
    ("window_days", "expected"), [(7, (2, 3.0)), (None, (3, 32.0)), (10**7, (3, 32.0))]
)
def test_baseline_window_uses_calendar_days_and_excludes_target_day(
    spark, window_days, expected
):
    readings = _make_daily_readings(
        spark, [90, 2, None, None, None, None, None, 4, 1000]
    )
    assert collect_sorted_tuples(
        anomalies.compute_totals_baseline(readings, day(), window_days),
        "n_days",
        TOTAL_POWER_METRIC.mean,
    ) == [expected]


def test_stddev_is_zero_when_totals_differ_only_by_floating_point_error(spark):
    baseline = anomalies.compute_baseline(
        _totals(spark, [0.1 + 0.2, 0.3, 0.3, None]), day()
    )
    assert collect_sorted_tuples(baseline, TOTAL_POWER_METRIC.std) == [(0.0,)]


def test_rejects_zero_day_window(spark):
    with pytest.raises(ValueError, match="at least one day"):
        anomalies.compare_days(_totals(spark, [1]), window_days=0)


def test_quartiles_detect_anomaly_masked_by_outlier_inflated_stddev(spark):
    totals = _totals(spark, [10, 11, 500, 9, 10, 11, 9, 30])
    assert not collect_column(anomalies.compare_days(totals), "is_anomaly", "date")[-1]
    assert collect_column(anomalies.compare_by_quartiles(totals), "is_anomaly", "date")[
        -1
    ]


def test_normal_day_baseline_excludes_persistent_fault(spark):
    comparison_df = anomalies.compare_with_normal_days(
        _totals(spark, [10, 11, 9, 10, 11, 9, 10, 0, 0, 0, 0, 10])
    )
    assert collect_column(comparison_df, "is_anomaly", "date") == [False] * 7 + [
        True
    ] * 4 + [False]
    assert collect_column(comparison_df, "n_history_days", "date") == [
        *range(8),
        7,
        7,
        7,
        7,
    ]


def test_direction_change_or_missing_day_ends_episode(spark):
    comparison_df = anomalies.compare_days(
        _totals(spark, [10, 10, 9, 5, 100, None, 1000])
    )
    assert collect_sorted_tuples(
        anomalies.merge_anomaly_episodes(comparison_df),
        "start_date",
        "end_date",
        "side",
        "n_days",
    ) == [
        (day(-4), day(-3), "low", 2),
        (day(-2), day(-2), "high", 1),
        (day(0), day(0), "high", 1),
    ]


def test_parameter_sweep_includes_combinations_without_alerts(spark):
    sweep = anomalies.sweep_parameters(
        _totals(spark, [90, 100, 110, 125]), windows=[1, 3], thresholds=[2.2, 3]
    )
    assert collect_sorted_tuples(sweep) == [
        (1, 2.2, 0, 0, 0, 0),
        (1, 3.0, 0, 0, 0, 0),
        (3, 2.2, 2, 0, 1, 1),
        (3, 3.0, 2, 0, 0, 0),
    ]


def test_group_wide_event_requires_strict_majority(spark, groups):
    low = [5, 5, 0]
    normal = [5, 5, 5]
    no_history = [5]
    comparison_df = anomalies.compare_days(
        _totals(spark, low, low, normal, no_history, no_history, low, normal)
    )
    assert collect_sorted_tuples(aggregate_group_anomalies(comparison_df, groups)) == [
        (day(), 1, 3, 2, 0, True),
        (day(), 2, 2, 1, 0, False),
    ]


@pytest.mark.parametrize("total", [98_765_432.1, 33_333_333.3])
def test_no_detector_flags_constant_output(spark, total):
    readings = _make_daily_readings(spark, [total] * 9)
    totals = _totals(spark, [total] * 9)
    for comparison_df in (
        anomalies.compare_days(totals),
        anomalies.compare_days(totals, window_days=None),
        anomalies.compare_day(filter_by_date(readings, day()), readings, day()),
        anomalies.compare_by_quartiles(totals),
        anomalies.compare_with_normal_days(totals, min_history_days=2),
    ):
        assert comparison_df.where("is_anomaly").isEmpty()
    assert set(
        collect_sorted_tuples(
            anomalies.sweep_parameters(totals, [3, 7], [1, 2]), "n_low", "n_high"
        )
    ) == {(0, 0)}
