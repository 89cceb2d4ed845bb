"""Models of expected turbine behaviour: seasonal decomposition, power curves and an isolation forest."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import isolation, power_curves, seasonal, stl
from gustline.operators.cleaning import clean
from gustline.operators.summaries import filter_date_range, daily_totals, hourly_power
from gustline.queries import TARGET_DATE
from gustline.schema import READING_KEY, TURBINE_DAY_KEY, WINDOW_DAYS
from gustline.sources.dataset import read_table

# Train/test split: the power model trains on earlier days and predicts from this date onwards.
SPLIT_DATE = TARGET_DATE - datetime.timedelta(days=WINDOW_DAYS)


def hourly_seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly power into trend, hour-of-day seasonality and residual, and flag anomalous residuals."""
    return seasonal.decompose_by_hour_of_day(
        hourly_power(_read_stored_readings(spark, data_dir))
    )


def weekly_seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily totals into trend, weekday seasonality and residual, so weekly curtailment is not flagged."""
    return seasonal.decompose_by_weekday(
        daily_totals(_read_stored_readings(spark, data_dir)).drop("n_readings")
    )


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly power into a robust trend, time-varying daily and weekly seasonality, and a flagged residual."""
    return stl.decompose(hourly_power(_read_stored_readings(spark, data_dir)))


def stl_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run STL on stored and archived readings, which together cover enough weeks to show drift in weekly seasonality."""
    archived = read_table(spark, data_dir, "archived_power")
    return stl.decompose(
        hourly_power(
            archived.unionByName(
                _read_stored_readings(spark, data_dir).select(archived.columns)
            )
        )
    )


def isolation_forest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every turbine-day for unusual combinations of wind and output, and flag the top 1%."""
    return isolation.flag_anomalous_days(_read_stored_readings(spark, data_dir))


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's measured power curve: its typical output per wind speed bin."""
    return power_curves.compute_power_curves(_read_stored_readings(spark, data_dir))


def expected_power_model(
    spark: SparkSession, data_dir: str, split_date: datetime.date = SPLIT_DATE
) -> DataFrame:
    """Predict power for each reading from ``split_date`` onwards, using a model trained on earlier readings."""
    readings = _read_stored_readings(spark, data_dir).select(
        *READING_KEY, "wind_speed", "power_output"
    )
    return power_curves.predict_power(
        filter_date_range(readings, start=split_date),
        training=filter_date_range(readings, end=split_date),
        turbines=read_table(spark, data_dir, "turbine_metadata"),
    )


def wind_adjusted_shortfall(
    spark: SparkSession, data_dir: str, split_date: datetime.date = TARGET_DATE
) -> DataFrame:
    """Flag days on which a turbine's output is well below what its power curve predicts for that day's wind."""
    recent = filter_date_range(
        read_table(spark, data_dir, "raw_readings"), start=split_date
    )
    history = filter_date_range(_read_stored_readings(spark, data_dir), end=split_date)
    return power_curves.compute_power_shortfalls(
        clean(recent, TURBINE_DAY_KEY), history
    )


def _read_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_readings")
