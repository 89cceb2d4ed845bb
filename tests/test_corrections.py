from gustline.operators.corrections import find_stale_summaries, find_anomaly_changes
from tests.support import at, day, feed, collect_sorted_tuples


def test_summaries_are_stale_only_when_aggregates_change(spark):
    stored_df = feed(spark, turbine_id=[1, 1, 2], power_output=[1.0, 3.0, 5.0])
    updates_df = feed(spark, turbine_id=[1, 3, 2], power_output=[2.0, 7.0, 5.0])
    assert collect_sorted_tuples(find_stale_summaries(stored_df, updates_df)) == [
        (day(), 1, 1.0, 3.0, 2.0, 2.0, 3.0, 2.5)
    ]


def test_anomaly_flag_changes_when_daily_total_or_baseline_is_corrected(spark):
    days = [at(days=offset) for offset in range(3)]
    stored_df = feed(
        spark,
        turbine_id=[1, 1, 1, 2, 2, 2],
        ts=days * 2,
        power_output=[10, 11, 0, 10, 50, 40],
    )
    updates_df = feed(
        spark,
        turbine_id=[1, 2, 2],
        ts=[days[2], days[1], at(days=3)],
        power_output=[10, 11, 999],
    )
    assert collect_sorted_tuples(
        find_anomaly_changes(stored_df, updates_df),
        "date",
        "turbine_id",
        "old_total",
        "new_total",
        "change",
    ) == [
        (day(2), 1, 0.0, 10.0, "withdrawn"),
        (day(2), 2, 40.0, 40.0, "raised"),
    ]
