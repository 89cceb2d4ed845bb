"""Test the fitted models on synthetic series with known components and on held-out readings."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from gustline.operators import isolation, power_curves, seasonal, stl
from gustline.operators.summaries import daily_totals
from gustline.queries import models
from gustline.sources.dataset import read_table
from tests.support import (
    INF,
    NAN,
    at,
    collect_column,
    feed,
    make_df,
    collect_sorted_tuples,
)

STL_COMPONENTS = ["trend", "daily_seasonal", "weekly_seasonal", "remainder"]


def _decompose_series(spark, series: dict[int, dict[int, float]]) -> pd.DataFrame:
    rows = [
        (turbine, at(60 * int(h)), float(p))
        for turbine, hours in series.items()
        for h, p in hours.items()
    ]
    hourly_df = make_df(
        spark, rows, "turbine_id bigint, hour_start timestamp_ntz, mean_power double"
    )
    return (
        stl.decompose(hourly_df)
        .toArrow()
        .to_pandas()
        .sort_values(["turbine_id", "hour_start"])
    )


def test_stl_recovers_time_varying_components_despite_gaps_and_spikes(spark):
    rng = np.random.default_rng(0)
    hours = np.flatnonzero(rng.random(62 * stl.WEEK) > 0.05)
    trend = 3 + np.sin(hours / 2000)
    daily = (0.3 + hours / 20_000) * np.sin(2 * np.pi * hours / stl.DAY)
    weekly = -0.7 * ((hours % stl.WEEK < stl.DAY) - 1 / 7)
    is_spike = rng.random(hours.size) < 0.005
    power = trend + daily + weekly + rng.normal(0, 0.05, hours.size) + 6 * is_spike

    result = _decompose_series(spark, {1: dict(zip(hours, power))})

    assert len(result) == hours.size
    for name, expected in zip(STL_COMPONENTS, (trend, daily, weekly)):
        errors = np.abs(result[name] - expected)
        assert errors.mean() < 0.03, name
        assert errors.max() < 0.2, name
    assert result["is_anomaly"].tolist() == is_spike.tolist()


def test_stl_is_shift_invariant_and_large_spike_does_not_mask_smaller_ones(spark):
    hours = np.arange(30 * stl.WEEK)
    power = (
        2
        + np.sin(2 * np.pi * hours / stl.DAY)
        + np.random.default_rng(1).normal(0, 0.05, hours.size)
    )
    power[[500, 2000, 4000]] += 1
    power[3000] = 999.9
    result = _decompose_series(
        spark,
        {weeks: dict(zip(hours + weeks * stl.WEEK, power)) for weeks in (0, 17, 35)},
    )
    assert (
        result["remainder"].to_numpy().reshape(3, -1)
        == result["remainder"].to_numpy()[: hours.size]
    ).all()
    assert (np.flatnonzero(result["is_anomaly"]) % hours.size).tolist() == [
        500,
        2000,
        3000,
        4000,
    ] * 3


def test_stl_handles_single_point_constant_and_sparse_series(spark):
    series = {
        1: {0: 2.0},
        2: dict.fromkeys(range(600), 0.1),
        3: {-200_000: 1.0, 0: 2.0, 1: 3.0, 900: 0.0},
    }
    result = _decompose_series(spark, series)
    assert len(result) == 605
    assert np.isfinite(result[STL_COMPONENTS]).all(axis=None)
    assert result[STL_COMPONENTS].sum(axis=1).tolist() == pytest.approx(
        result["mean_power"].tolist()
    )
    assert result.query("turbine_id < 3")["trend"].tolist() == pytest.approx(
        [2.0] + [0.1] * 600
    )
    assert not result["is_anomaly"].any()


def test_stl_flags_out_of_range_hours_in_sample_archive_with_low_anomaly_rate(
    spark, data_root
):
    result = models.stl_with_archive(spark, f"{data_root}/sf0.01").toArrow().to_pandas()
    out_of_range = result.query("mean_power > 50")
    assert (
        len(out_of_range)
        and out_of_range["is_anomaly"].all()
        and result["is_anomaly"].mean() < 0.03
    )


def test_weekday_decomposition_flags_outage_but_not_weekly_curtailment(spark):
    powers = [
        0.0 if offset == 30 else 4.0 if offset % 7 == 0 else 10.0
        for offset in range(70)
    ]
    totals_df = daily_totals(
        feed(spark, ts=[at(days=offset) for offset in range(70)], power_output=powers)
    )
    assert np.flatnonzero(
        collect_column(seasonal.decompose_by_weekday(totals_df), "is_anomaly", "date")
    ).tolist() == [30]


def test_isolation_forest_flags_anomalous_days_deterministically(spark):
    rng = np.random.default_rng(0)
    speeds = rng.normal(8, 1, 1001).tolist()
    powers = [0.2 * speed + rng.normal(0, 0.05) for speed in speeds]
    speeds[:5], powers[:5] = [25.0, 0.5, 14.0, 8.0, 8.0], [0.0, 4.0, 0.0, 1.6, 1.6]
    df = feed(
        spark, turbine_id=list(range(1001)), wind_speed=speeds, power_output=powers
    )

    scored_df = isolation.flag_anomalous_days(df)
    scores = collect_column(scored_df, "score", "turbine_id")
    flags = collect_column(scored_df, "is_anomaly", "turbine_id")

    assert all(0 < score <= 1 for score in scores)
    assert sum(flags) == math.ceil(1001 / 100)
    assert flags[:5] == [True, True, True, False, False]
    assert scores[3] == scores[4]
    assert (
        collect_column(
            isolation.flag_anomalous_days(df.repartition(3)), "score", "turbine_id"
        )
        == scores
    )


def test_each_tree_samples_independently_from_all_rows(spark):
    samples = (
        isolation.draw_samples(spark.range(50_000), ["id"], n_trees=100, chance=0.01)
        .toArrow()
        .to_pandas()
    )
    assert (
        samples["tree"].nunique() == 100
        and samples["tree"].value_counts().between(400, 600).all()
    )
    assert samples["id"].nunique() == pytest.approx(50_000 * (1 - 0.99**100), rel=0.02)


def test_isolation_forest_breaks_ties_by_date_then_turbine(spark):
    df = feed(spark, turbine_id=[1, 2, 3], ts=[at(days=1), at(), at()])
    assert collect_column(
        isolation.flag_anomalous_days(df), "is_anomaly", "turbine_id"
    ) == [False, True, False]


def test_isolation_forest_gives_high_scores_to_extreme_days_in_sample_data(
    spark, data_root
):
    days = (
        models.isolation_forest_days(spark, f"{data_root}/sf0.01").toArrow().to_pandas()
    )
    features = days[list(isolation.DAY_FEATURES)]
    squared_distance = (((features - features.mean()) / features.std()) ** 2).sum(
        axis=1
    )
    assert days["score"][
        squared_distance.nlargest(len(days) // 100).index
    ].median() >= days["score"].quantile(0.95)


def test_power_model_outperforms_mean_baseline_on_held_out_days(spark, data_root):
    readings = (
        read_table(spark, f"{data_root}/sf0.01", "stored_readings")
        .toArrow()
        .to_pandas()
    )
    training = readings[readings["ts"].dt.date < models.SPLIT_DATE]
    result = (
        models.expected_power_model(spark, f"{data_root}/sf0.01").toArrow().to_pandas()
    )
    baseline = result["turbine_id"].map(
        training.groupby("turbine_id")["power_output"].mean()
    )
    baseline_mae = (
        (result["power_output"] - baseline.fillna(training["power_output"].mean()))
        .abs()
        .mean()
    )
    assert len(result) == len(readings) - len(training)
    assert (
        result["power_output"] - result["expected_power"]
    ).abs().mean() < baseline_mae / 4


def test_power_model_scales_predictions_for_unseen_turbines_without_target_leakage(
    spark, either_path
):
    train_df = feed(
        spark,
        turbine_id=[1, 1, 2, 2],
        wind_speed=[4, 8, 4, 8],
        power_output=[0.5, 1.0, 1.5, 3.0],
    )
    turbines_df = make_df(
        spark,
        [(1, 1.0), (2, 3.0), (3, 6.0), (4, NAN)],
        "turbine_id bigint, rated_power double",
    )
    test_df = feed(
        spark, turbine_id=[1, 2, 3, 4, 5, 1, 1], wind_speed=[6, 6, 8, 8, 8, -3, INF]
    )
    for power in (0.0, 1e9):
        predictions_df = power_curves.predict_power(
            test_df.withColumn("power_output", lit(power)), train_df, turbines_df
        )
        assert collect_column(predictions_df, "expected_power") == pytest.approx(
            [0.75, 2.25, 6.0, 2.0, 2.0, 0.5, 1.0]
        )


def test_power_model_predicts_zero_without_training_data(spark):
    df = feed(spark, wind_speed=[7.0])
    turbines_df = make_df(spark, [(1, 2.0)], "turbine_id bigint, rated_power double")
    assert collect_column(
        power_curves.predict_power(df, df.where("false"), turbines_df), "expected_power"
    ) == [0.0]


def test_low_wind_day_is_not_flagged_as_shortfall(spark):
    history_df = feed(spark, wind_speed=[3.0, 10.0, 10.4], power_output=[0.1, 1.0, 3.0])
    recent_df = feed(
        spark,
        ts=[at(0), at(days=1), at(5, days=1)],
        wind_speed=[3.2, 10.2, 20],
        power_output=[0.1, 1.5, 9],
    )
    result_df = power_curves.compute_power_shortfalls(recent_df, history_df)
    assert collect_sorted_tuples(
        result_df, "n_matched", "actual_power", "expected_power", "is_shortfall"
    ) == [
        (1, 0.1, 0.1, False),
        (1, 1.5, 2.0, True),
    ]
