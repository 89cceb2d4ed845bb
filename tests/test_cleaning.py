import logging

import hypothesis
import pytest
from hypothesis import strategies

from gustline.operators import cleaning
from gustline.operators.cleaning import CleaningRules, clean, screen
from gustline.operators.limits import enforce_limits, enforce_model_limits
from gustline.operators.summaries import filter_by_date
from gustline.schema import (
    FEED_COLUMNS,
    READING_COLUMNS,
    SENSORS,
    TURBINE_KEY,
    TURBINE_DAY_KEY,
    Bounds,
)
from tests.by_hand import reference_clean
from tests.support import (
    INF,
    NAN,
    at,
    collect_column,
    day,
    feed,
    make_df,
    collect_sorted_tuples,
)

NARROW_WIND_BOUNDS = {"wind_speed": Bounds(5, 20)}


def test_deduplication_keeps_first_ingested_row_even_if_less_complete(spark):
    df = feed(
        spark,
        ingest_seq=[7, 3, 9],
        ts=[at(), at(), at(1e-6)],
        power_output=[7.0, NAN, 1.0],
    )
    assert collect_sorted_tuples(
        cleaning.drop_repeats(df), "ingest_seq", "power_output"
    ) == [(3, None), (9, 1.0)]


def test_deduplication_treats_null_keys_as_equal(spark):
    df = feed(
        spark,
        ts=[None, None, at(), at(), None, None],
        turbine_id=[1, 1, None, None, None, None],
    )
    assert collect_column(cleaning.drop_repeats(df), "ingest_seq") == [0, 2, 4]
    assert cleaning.drop_null_keys(df).isEmpty()


def test_forward_fill_is_limited_to_two_rows(spark, either_path):
    filled_df = cleaning.forward_fill(
        feed(spark, power_output=[None, 1.0, NAN, None, None, 5.0])
    )
    assert collect_column(filled_df, "power_output") == [None, 1.0, 1.0, 1.0, None, 5.0]
    assert collect_column(filled_df, "n_filled") == [0, 0, 1, 1, 0, 0]


def test_timed_forward_fill_is_limited_by_elapsed_time_not_row_count(
    spark, either_path
):
    df = feed(
        spark,
        ts=[at(0), at(1), at(2), at(3), at(10), at(10.001)],
        wind_speed=[4.0] + [None] * 5,
    )
    assert collect_column(cleaning.forward_fill_timed(df), "wind_speed") == [
        4.0
    ] * 5 + [None]


def test_forward_fill_does_not_cross_turbines(spark):
    df = feed(
        spark,
        turbine_id=[1, 1, 2, 2, 2],
        wind_speed=[15.0, None, None, 6.0, 7.0],
        power_output=[2.0, 3.0, 50.0, None, 4.0],
    )
    complete_df = cleaning.handle_missing(df)
    assert collect_sorted_tuples(
        complete_df, "ingest_seq", "wind_speed", "power_output"
    ) == [
        (0, 15.0, 2.0),
        (1, 15.0, 3.0),
        (3, 6.0, 50.0),
        (4, 7.0, 4.0),
    ]


def test_limits_are_inclusive_and_missing_values_pass(spark):
    df = feed(spark, wind_direction=[0.0, 360.0, 360.1, -0.1, None, NAN, INF])
    assert collect_column(enforce_limits(df), "ingest_seq") == [0, 1, 4, 5]


def test_custom_limits_replace_the_defaults(spark, caplog):
    df = feed(spark, wind_speed=[5.0, 25.0, 3.0, 20.0], power_output=[-1.0] * 4)
    with caplog.at_level(logging.WARNING):
        valid_df = enforce_limits(
            df, NARROW_WIND_BOUNDS | {"rotor_speed": Bounds(max=1)}
        )
    assert collect_column(valid_df, "ingest_seq") == [0, 3]
    assert "rotor_speed" in caplog.text


def test_any_model_specific_limit_disables_defaults_for_that_model(
    spark, caplog, either_path
):
    df = feed(
        spark,
        turbine_id=[1, 1, 2, 3, None, None],
        wind_speed=[-1.0, 30.0, 500.0, 500.0, 500.0, 30.0],
    )
    turbines = make_df(
        spark, [(1, "A"), (2, "B"), (3, "a")], "turbine_id bigint, model_name string"
    )
    limits = make_df(
        spark,
        [("A", "wind_speed", None, 20.0), ("B", "Wind_Speed", 0.0, 1.0)],
        "sensor_limits",
    )
    assert collect_column(enforce_model_limits(df, turbines, limits), "ingest_seq") == [
        0,
        2,
        5,
    ]
    assert "Wind_Speed" in caplog.text


def test_cleaning_applies_custom_limits(spark):
    df = feed(
        spark,
        turbine_id=[1, 1, 1, 2, 2, 2],
        wind_speed=[9.0, 14.0, 25.0, 5.0, 3.0, 7.0],
    )
    assert collect_column(
        clean(df, rules=CleaningRules(NARROW_WIND_BOUNDS)), "ingest_seq"
    ) == [0, 1, 3, 5]


def test_drops_out_of_range_row_and_rows_forward_filled_from_it(spark):
    assert collect_column(
        clean(feed(spark, wind_speed=[150.0, None, 10.0, 11.0])), "ingest_seq"
    ) == [2, 3]


@pytest.mark.parametrize(
    ("scope", "kept"), [(TURBINE_KEY, [0, 1, 2, 3, 4]), (TURBINE_DAY_KEY, [0, 1, 3, 4])]
)
def test_forward_fill_crosses_midnight_unless_partitioned_by_day(spark, scope, kept):
    df = feed(
        spark,
        ts=[at(m) for m in (-10, -5, 0, 5, 10)],
        wind_speed=[1.0, 2.0, None, 3.0, 4.0],
    )
    assert collect_column(clean(df, scope), "ingest_seq") == kept


def test_screening_reports_first_rejection_reason_with_raw_values(spark, either_path):
    df = feed(
        spark,
        ts=[None, None, at(0), at(5), at(5), at(10), at(15), at(20), at(days=1)],
        wind_speed=[1.0, 1.0, None, 4.0, 5.0, NAN, 150.0, None, 1.0],
    )
    screened_df = screen(df, TURBINE_DAY_KEY)
    assert list(
        zip(
            collect_column(screened_df, "reason"),
            collect_column(screened_df, "wind_speed"),
        )
    ) == [
        ("null_key", 1.0),
        ("duplicate", 1.0),
        ("missing_sensor", None),
        (None, 4.0),
        ("duplicate", 5.0),
        (None, 4.0),
        ("out_of_limits", 150.0),
        ("out_of_limits", None),
        ("outlier", 1.0),
    ]
    valid_df = screened_df.where("reason IS NULL")
    assert collect_sorted_tuples(valid_df, *FEED_COLUMNS) == collect_sorted_tuples(
        clean(df, TURBINE_DAY_KEY), *FEED_COLUMNS
    )


def test_rejects_input_missing_required_column(spark):
    with pytest.raises(ValueError, match="wind_speed"):
        clean(
            feed(spark, wind_speed=[1.0]).withColumnRenamed("wind_speed", "Wind_Speed")
        )


def test_sorting_puts_nulls_last(spark):
    df = feed(spark, turbine_id=[None, 2, 1, 1, 1], ts=[at(), at(), None, at(5), at(5)])
    assert collect_column(cleaning.add_sort_position(df), "sort_position") == [
        5,
        4,
        3,
        1,
        2,
    ]


def test_date_filter_is_start_inclusive_and_end_exclusive(spark):
    df = feed(spark, ts=[at(-1e-6), at(0), at(1440 - 1e-6), at(1440), None])
    assert collect_column(filter_by_date(df, day()), "ingest_seq") == [1, 2]


SENSOR_VALUES = strategies.sampled_from(
    [None, NAN, INF, -1.0, 0.0, 0.1, 0.1, 0.1, 1.0, 100.0, 360.0]
)
EDGE_CASE_ROWS = strategies.tuples(
    strategies.sampled_from([None, *[at(minute) for minute in range(-10, 20)]]),
    strategies.sampled_from([None, 1, 1, 1, 2**63 - 1]),
    *[SENSOR_VALUES] * 3,
)


@hypothesis.settings(max_examples=12, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    rows=strategies.lists(EDGE_CASE_ROWS, min_size=20, max_size=80),
    per_day=strategies.booleans(),
)
def test_cleaning_matches_reference_implementation(spark, rows, per_day):
    readings = feed(spark, **dict(zip(READING_COLUMNS, map(list, zip(*rows)))))
    cleaned_df = clean(readings, TURBINE_DAY_KEY if per_day else TURBINE_KEY)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(cleaned_df, "turbine_id", "ts", *SENSORS)
    }
    assert actual == reference_clean(rows, per_day)


def test_cleaning_without_ingest_metadata_keeps_most_complete_duplicate(
    spark, either_path
):
    df = feed(
        spark, ts=[at(), at(), at(), at(5)], power_output=[NAN, 3.0, 2.0, None]
    ).select(*READING_COLUMNS)
    assert collect_column(cleaning.drop_repeats(df), "power_output", "ts") == [
        2.0,
        None,
    ]
    cleaned_df = clean(df)
    assert cleaned_df.columns == df.columns and collect_column(
        cleaned_df, "power_output", "ts"
    ) == [2.0, 2.0]


def test_logs_every_unknown_sensor(spark, caplog):
    sensor_names = [f"sensor_{number:02d}" for number in range(30)]
    limits = make_df(
        spark, [("model", name, 0.0, 1.0) for name in sensor_names], "sensor_limits"
    )
    enforce_model_limits(
        feed(spark, wind_speed=[1.0]), make_df(spark, [], "turbine_metadata"), limits
    )
    assert all(name in caplog.text for name in sensor_names)
