import numpy as np
import pytest

from gustline.operators.clipping import clip_until_stable
from gustline.operators.outliers import (
    DeviationTest,
    QuartileTest,
    count_outliers,
    estimate_quartile_fences,
    handle_outliers,
    compute_outlier_bounds,
)
from tests.support import (
    INF,
    NAN,
    assert_near_quantile,
    collect_column,
    feed,
    collect_sorted_tuples,
)

# Each case: (one turbine's power values, indices flagged by DeviationTest, indices flagged by QuartileTest).
CASES = {
    "a spike among eleven": ([10.0] * 10 + [1000.0], [10], [10]),
    "a spike among ten hides from the deviation": ([10.0] * 9 + [1000.0], [], [9]),
    "a lone value": ([3.0], [0], []),
    "missing values": ([1.0, 2.0, None, NAN], [2, 3], [2, 3]),
    "nothing but missing values": ([None, NAN], [0, 1], [0, 1]),
    "equal values": ([0.1] * 3, [], []),
    "large equal values": ([1e15 / 7] * 11, [], []),
    "an infinite value": ([1.0, 2.0, 3.0, INF], [0, 1, 2, 3], [3]),
}


def _make_power_readings(spark, series: list[list]):
    turbine_ids = [
        turbine_id for turbine_id, powers in enumerate(series) for _ in powers
    ]
    return feed(
        spark,
        turbine_id=turbine_ids,
        power_output=[power for powers in series for power in powers],
    )


@pytest.mark.parametrize(
    ("test", "marks_at"),
    [(DeviationTest(), 1), (QuartileTest(), 2)],
    ids=["std", "iqr"],
)
def test_each_outlier_method_flags_expected_rows(spark, either_path, test, marks_at):
    df = _make_power_readings(spark, [case[0] for case in CASES.values()])
    flags = iter(collect_column(handle_outliers(df, test, action="flag"), "is_outlier"))
    for name, case in CASES.items():
        assert [next(flags) for _ in case[0]] == [
            i in case[marks_at] for i in range(len(case[0]))
        ], name


def test_drops_outliers_for_specified_sensor(spark):
    df = feed(spark, wind_speed=[1.0, 2.0, 3.0, 100.0])
    filtered_df = handle_outliers(df, QuartileTest(), sensor="wind_speed")
    assert filtered_df.columns == df.columns
    assert collect_column(filtered_df, "wind_speed") == [1.0, 2.0, 3.0]


@pytest.mark.parametrize("wrong", [{"action": "mask"}, {"sensor": "rotor_speed"}])
def test_unknown_action_or_sensor_raises(spark, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong.values()))):
        handle_outliers(feed(spark, power_output=[1.0]), **wrong)


def test_iqr_bounds_use_interpolated_quartiles(spark, either_path):
    bounds_df = compute_outlier_bounds(
        _make_power_readings(spark, [[1.0, 2.0, 3.0, 100.0, INF], [4.0]]),
        ["power_output"],
    )
    assert collect_sorted_tuples(bounds_df, "n_values", "iqr_lower", "iqr_upper") == [
        (1, 4.0, 4.0),
        (4, -36.5, 65.5),
    ]
    assert collect_column(bounds_df, "std_lower", "turbine_id")[1] is None


def test_outlier_counts_sum_to_total_row(spark):
    counts_df = count_outliers(
        _make_power_readings(spark, [[10.0] * 9 + [1000.0, None], [3.0]])
    )
    assert collect_sorted_tuples(counts_df) == [
        (0, 11, 1, 2, 1),
        (1, 1, 1, 0, 0),
        (None, 12, 2, 2, 1),
    ]


@pytest.mark.parametrize("values_in_memory", [10**7, 0])
def test_iterative_clipping_removes_masked_outliers(
    spark, either_path, monkeypatch, values_in_memory
):
    monkeypatch.setattr(
        "gustline.operators.clipping._VALUES_IN_MEMORY", values_in_memory
    )
    df = _make_power_readings(
        spark, [[1.0, 2.0] * 20 + [30.0, 1e3, 1e12, INF, None], [5.0], [0.1] * 3]
    )
    assert collect_sorted_tuples(clip_until_stable(df)) == [
        (0, 43, 40, 3, 1.0, 2.0, 1.5),
        (1, 1, 1, 0, 5.0, 5.0, 5.0),
        (2, 3, 3, 0, 0.1, 0.1, pytest.approx(0.1)),
    ]


def test_approx_quartiles_have_rank_error_within_one_percent(spark):
    series = [
        np.random.default_rng(0).lognormal(size=20_000).tolist(),
        [2.0],
        [0.0] * 90 + [5.0] * 10,
    ]
    df = _make_power_readings(
        spark, [powers + [None, NAN, INF] for powers in series]
    ).repartition(16)
    estimates = estimate_quartile_fences(df).collect()
    assert len(estimates) == len(series)
    for row in estimates:
        assert row.n_values == len(series[row.turbine_id])
        assert_near_quantile(row.q1, series[row.turbine_id], 0.25)
        assert_near_quantile(row.q3, series[row.turbine_id], 0.75)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (2.5 * row.q1 - 1.5 * row.q3, 2.5 * row.q3 - 1.5 * row.q1)
        )
