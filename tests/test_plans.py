"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from gustline.operators import series, snapshots
from gustline.operators.cleaning import drop_repeats, forward_fill
from gustline.operators.outliers import QuartileTest, handle_outliers
from gustline.operators.quality import find_reporting_gaps
from gustline.operators.series import MIN_HOT_ROWS_SETTING
from gustline.operators.slices import MAX_SLICE_ROWS, get_target_slice_rows
from gustline.operators.summaries import daily_totals
from gustline.operators.validation import read_typed_lines
from gustline.plans.loads import LoadOptions, load_feed, stored_baselines
from gustline.queries.catalog import QUERIES
from gustline.schema import SENSORS, TURBINE_DAY_KEY
from gustline.sources import delivery, keyed_table
from gustline.sources.dataset import read_table, restore_landing
from gustline.sources.folders import ScratchSpace, checkpointed
from gustline.sources.keyed_table import KeyScope
from gustline.streaming.days import RunningSummaryJob
from tests.support import (
    at,
    csv_text,
    day,
    feed,
    make_df,
    plan_text,
    settings,
    write_files,
)

# The JVM does not JIT-compile methods larger than this many bytes, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, data_root):
    def explain(name: str) -> str:
        # Disable automatic broadcast joins to mimic a large cluster, where no table is small enough to broadcast.
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            return plan_text(QUERIES[name](spark, f"{data_root}/sf0.001"))

    return explain


@pytest.mark.parametrize(
    ("name", "n_shuffles", "n_sorts"),
    [
        ("physical_limits", 0, 0),
        ("dedup_readings", 1, 0),
        ("daily_summary", 1, 0),
        ("clean_readings", 1, 1),
        ("clean_readings_daily", 1, 1),
        ("outliers_iqr_flag", 1, 1),
        ("outliers_iqr_drop", 1, 2),
        ("stuck_sensor_runs", 1, 1),
        ("late_arrival_report", 1, 1),
        ("duplicate_conflicts", 1, 0),
        ("daily_anomalies_from_raw", 2, 2),
    ],
)
def test_shuffles_and_sorts_stay_within_budget(plan_of, name, n_shuffles, n_sorts):
    plan = plan_of(name)
    assert (plan.count("Exchange "), plan.count("- Sort ")) == (n_shuffles, n_sorts)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "group_daily_output",
        "group_wide_anomalies",
        "referential_integrity",
        "daily_completeness",
    ],
)
def test_range_and_calendar_lookups_use_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|Broadcast", plan_of(name))


def test_forward_fill_spreads_hot_key_burst_across_tasks(spark):
    readings_df = spark.range(60_000).selectExpr(
        "id AS ingest_seq",
        "if(id < 30000, -1, id % 1000) AS turbine_id",
        "timestamp_ntz '2022-03-30' + make_dt_interval(0, 0, 0, id / 1e6) AS ts",
        *[f"nullif(double(id % 7), 0) AS {sensor}" for sensor in SENSORS],
    )
    with settings(
        spark,
        {
            MIN_HOT_ROWS_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        hot_key_df = (
            forward_fill(readings_df)
            .withColumn("task", spark_partition_id())
            .where("turbine_id = -1")
        )
        tasks = (
            hot_key_df.groupBy("task")
            .agg(count("*").alias("n_rows"), F.sum("n_filled"))
            .collect()
        )
    assert sum(task.n_rows for task in tasks) == 30_000
    assert max(task.n_rows for task in tasks) < 12_000


@pytest.mark.parametrize(
    "work",
    [forward_fill, lambda df: handle_outliers(df, QuartileTest(), action="flag")],
)
def test_hot_series_is_scanned_once_with_predicate_pushdown(
    spark, data_root, monkeypatch, work
):
    checkpoint_plans = []
    monkeypatch.setattr(
        series,
        "checkpointed",
        lambda df: checkpoint_plans.append(plan_text(df)) or checkpointed(df),
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: 100}):
        final_plan = plan_text(
            work(read_table(spark, f"{data_root}/sf0.001", "raw_readings"))
        )
    assert [plan.count("FileScan") for plan in (*checkpoint_plans, final_plan)] == [
        1,
        1,
    ]
    assert re.search(
        r"PushedFilters: \[.*(EqualTo|In)\(turbine_id,", checkpoint_plans[0]
    )


def test_gap_detection_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(series, "GATHERED_ROWS", 1000)
    readings_df = spark.range(24_000).selectExpr(
        "id % 2000 AS turbine_id",
        "timestamp_ntz '2022-03-30' + make_dt_interval(int(id / 2000)) AS ts",
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: 1000}):
        gaps_df = find_reporting_gaps(
            readings_df, make_df(spark, [], "turbine_metadata")
        )
    partition_sizes = [
        size for _, size in gaps_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 22_000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("n_copies", [2, 50])
def test_deduplication_uses_map_side_aggregation_only_for_many_duplicates(
    spark, n_copies
):
    readings_df = feed(spark, ts=[at(5), *[at()] * n_copies])
    with settings(spark, {MIN_HOT_ROWS_SETTING: 10}):
        deduplicated_df = drop_repeats(readings_df)
    assert len(
        re.findall(r"Exchange .*\n.*partial_min_by", plan_text(deduplicated_df))
    ) == (n_copies > 10)
    assert sorted(row.ingest_seq for row in deduplicated_df.collect()) == [0, 1]


def test_slice_row_count_is_bounded_for_any_cluster_size(spark):
    assert get_target_slice_rows(spark.range(1), 1e12) == MAX_SLICE_ROWS
    with settings(spark, {"spark.sql.shuffle.partitions": 250_000}):
        assert get_target_slice_rows(spark.range(1), 1e12) == 1_000_000


def test_small_load_or_batch_does_not_aggregate_or_shuffle_unaffected_turbines(
    spark, store, tmp_path
):
    fleet_df = feed(
        spark, turbine_id=list(range(50)) * 2, ts=[at(days=-1)] * 50 + [at()] * 50
    )
    job = RunningSummaryJob(spark, str(tmp_path))
    job.apply_batch(fleet_df, 0)
    store.save_readings(fleet_df)
    late_totals_df = daily_totals(feed(spark, turbine_id=[7, 9]))
    affected_keys = KeyScope.of(late_totals_df.select(*TURBINE_DAY_KEY))
    for df in (
        job.summaries_of(affected_keys),
        stored_baselines(store, late_totals_df, affected_keys, 7),
    ):
        downstream_plan, scan = re.split("FileScan", plan_text(df))
        assert (
            re.findall("Exchange|Aggregate|BroadcastHashJoin", downstream_plan)[-1]
            == "BroadcastHashJoin"
        )
        assert "GreaterThanOrEqual(turbine_id,7), LessThanOrEqual(turbine_id,9)" in scan
        assert df.count() == 2


def test_large_load_shuffles_once_to_clean_and_once_to_write(
    spark, store, monkeypatch, written_plans
):
    monkeypatch.setattr(keyed_table, "SMALL_FOOTPRINT_ROWS", 0)
    monkeypatch.setattr(keyed_table, "WRITER_ROWS", 2)
    store.save_readings(feed(spark, power_output=[9.0]))
    written_plans.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report = load_feed(
            store,
            feed(spark, power_output=[1.0] * 19),
            LoadOptions(update_existing=True),
        )
    assert (report.readings.n_inserted, report.readings.n_updated) == (18, 1)
    assert any(
        re.search(r"rangepartitioning\(.*, 10\)", plan) for plan in written_plans
    )
    assert [
        plan.count("Exchange ") for plan in written_plans if "lag(wind_speed" in plan
    ] == [1, 1]


def test_unpack_archive_limits_arrow_batch_size(spark, scratch, monkeypatch):
    def measure_batch_sizes(batches, root):
        for batch in batches:
            yield batch.drop_columns("content").append_column(
                "n_bytes", pa.array([batch.nbytes] * len(batch))
            )

    monkeypatch.setattr(delivery, "_write_files", measure_batch_sizes)
    archive_df = spark.range(300, numPartitions=1).selectExpr(
        "string(id) AS file_path",
        "timestamp_ntz '2022-03-30' AS arrived_at",
        "lpad(id, 100000, '0') AS csv_text",
    )
    original_conf = spark.conf.getAll
    sizes = [
        row.n_bytes
        for row in delivery.unpack_archive(
            archive_df, scratch.path("landing"), scratch
        ).files.collect()
    ]
    assert len(sizes) == 300 and max(sizes) < 5_000_000
    assert spark.conf.getAll == original_conf


def test_snapshot_comparison_partition_count_scales_with_input_size(
    spark, scratch, groups, tmp_path, monkeypatch
):
    monkeypatch.setattr(series, "GATHERED_ROWS", 10)
    contents = [
        csv_text((at(minute), 1, 10, 90, power) for minute in range(50))
        for power in range(2)
    ]
    paths = write_files(
        tmp_path,
        {f"data_group_1/{day(n)}.csv": text for n, text in enumerate(contents)},
    )
    files = delivery.find_files(spark, paths, scratch, with_folder=True)
    changes_df = snapshots.find_ignored_changes(
        snapshots.validate_snapshots(files, groups, scratch)
    )
    assert re.search(
        r"partial_min_by.*\n.*Exchange hashpartitioning\(file_path#\d+, 20\)",
        plan_text(changes_df),
    )
    assert [row.change for row in changes_df.collect()] == ["changed"] * 50


def test_global_row_numbering_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("sort_readings")


def test_daily_anomalies_pushes_down_date_filter_and_prunes_columns(plan_of):
    scans = [
        line for line in plan_of("daily_anomalies").splitlines() if "FileScan" in line
    ]
    assert all(
        re.search(r"GreaterThanOrEqual\(ts,.*LessThan\(ts,", scan) for scan in scans
    )
    assert ["wind_speed" in scan for scan in scans] == [
        "raw_readings" in scan for scan in scans
    ]


@pytest.mark.parametrize("keep", [None, "ts < '2022-03-30'"])
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, data_root, capsys, monkeypatch, keep
):
    with ScratchSpace(spark) as scratch, settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        delivery = restore_landing(f"{data_root}/sf0.001", scratch)
        monkeypatch.setattr(scratch, "stage", lambda df: df)
        read_typed_lines(delivery, scratch, keep=keep and expr(keep)).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )
