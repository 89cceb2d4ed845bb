"""Compare multi-file loads with a reference implementation that loads one file at a time. All files are synthetic."""

import math
import random

import pytest

from gustline.operators.anomalies import TOTAL_POWER_METRIC
from gustline.operators.summaries import SUMMARY_COLUMNS
from gustline.plans.audit import CleaningCounts
from gustline.plans.loads import LoadOptions, load_feed, load_files, load_snapshots
from gustline.plans.recovery import TableUnavailableError, simulate_restart, with_outage
from gustline.plans.restatement import restate
from gustline.schema import READING_KEY, SENSORS, TURBINE_DAY_KEY
from gustline.streaming.snapshots import SnapshotIngestJob
from tests.by_hand import ReferenceStore
from tests.support import (
    at,
    csv_text,
    day,
    feed,
    make_df,
    collect_sorted_tuples,
    write_files,
)


def _generate_readings(rng: random.Random, offsets: range) -> list[tuple]:
    """Generate dirty readings for three turbines, with random power spikes and 10x power on day 5."""

    def sample_sensor_value(scale: float) -> float | None:
        return (
            rng.choice([None, -1.0])
            if rng.random() < 0.15
            else round(scale * rng.lognormvariate(0, 0.5), 3)
        )

    return [
        (
            at(60 * hour, offset),
            turbine,
            sample_sensor_value(8),
            sample_sensor_value(90),
            sample_sensor_value(level * (10 if offset == 5 else 1)),
        )
        for offset in offsets
        for turbine, level in zip((1, 2, 3), rng.choices([1, 1, 1, 4], k=3))
        for hour in rng.choices(range(24), k=20)
    ]


def _make_conflicting_snapshots() -> dict[str, list[tuple]]:
    """Build snapshots for two folders of the same group, in random arrival order."""
    rng = random.Random(5)
    files = [
        (
            f"{folder}/{day(offset)}.csv",
            _generate_readings(rng, range(offset - 1, offset + 1)),
        )
        for folder in ("data_group_1", "data_group_1_spare")
        for offset in range(7)
    ]
    return dict(rng.sample(files, len(files) - 2))


def _build_reference_store(
    snapshots: list[tuple[str, list[tuple]]], **options
) -> ReferenceStore:
    expected = ReferenceStore()
    for _, rows in snapshots:
        expected.run(rows, rows[-1][0].date(), **options)
    assert expected.anomalies
    return expected


def _sort_by_date(snapshots: dict[str, list[tuple]]) -> list[tuple[str, list[tuple]]]:
    return sorted(snapshots.items(), key=lambda item: (item[0].split("/")[1], item[0]))


def _write(folder, files: dict[str, list[tuple]], first_minute: int = 0) -> list[str]:
    return write_files(
        folder, {name: csv_text(rows) for name, rows in files.items()}, first_minute
    )


def _assert_store_matches(store, expected: ReferenceStore) -> None:
    for table, columns, expected_rows in (
        (store.readings, (*READING_KEY, *SENSORS), expected.readings),
        (store.summaries, (*TURBINE_DAY_KEY, *SUMMARY_COLUMNS), expected.summaries),
        (
            store.anomalies,
            (*TURBINE_DAY_KEY, *TOTAL_POWER_METRIC.columns),
            expected.anomalies,
        ),
    ):
        stored_rows = collect_sorted_tuples(table.read(), *columns)
        assert [row[:2] for row in stored_rows] == sorted(expected_rows)
        assert all(
            row[2:] == pytest.approx(expected_rows[row[:2]]) for row in stored_rows
        )


def test_full_load_daily_load_and_upsert_match_reference(
    store, groups, tmp_path, either_path
):
    rng, expected = random.Random(3), ReferenceStore()
    steps = [
        (range(-4, 0), None, False),
        (range(-1, 2), day(), False),
        (range(1), day(), True),
    ]
    for step, (offsets, date, update) in enumerate(steps):
        files = {
            f"{step}/data_group_1_{name}.csv": _generate_readings(rng, offsets)
            for name in "cab"
        }
        load_files(
            store,
            _write(tmp_path, files),
            groups,
            date,
            options=LoadOptions(update_existing=update),
        )
        for rows in files.values():
            expected.run(rows, date, update)
        _assert_store_matches(store, expected)
    assert expected.anomalies


@pytest.mark.parametrize(("window_days", "update"), [(3, False), (None, True)])
def test_backfill_matches_incremental_daily_loads(
    store, groups, tmp_path, window_days, update
):
    files = _make_conflicting_snapshots()
    _write(tmp_path, files)
    folders = [f"{tmp_path}/data_group_1/", f"{tmp_path}/data_group_1_spare"]
    for _ in range(2):
        report = load_snapshots(
            store, folders, groups, LoadOptions(window_days, update_existing=update)
        )
    assert [
        counts.n_inserted
        for counts in (report.readings, report.summaries, report.anomalies)
    ] == [0, 0, 0]
    _assert_store_matches(
        store,
        _build_reference_store(
            _sort_by_date(files), update=update, window=window_days or math.inf
        ),
    )


def test_restart_recovers_from_failure_between_writes(store, groups, tmp_path, caplog):
    files = _make_conflicting_snapshots()
    paths = _write(tmp_path, files)
    with pytest.raises(TableUnavailableError):
        simulate_restart(
            with_outage(store, "anomalies"),
            lambda target: load_snapshots(target, paths, groups),
        )
    assert "The load failed" in caplog.text
    assert store.summaries.dates() and not store.anomalies.dates()
    load_snapshots(store, paths, groups)
    _assert_store_matches(store, _build_reference_store(_sort_by_date(files)))


@pytest.mark.parametrize("window_days", [3, None])
def test_streamed_snapshots_depend_only_on_earlier_files_after_batch_replay(
    store, groups, tmp_path, window_days
):
    files = list(_make_conflicting_snapshots().items())
    job_args = (
        str(tmp_path / "job"),
        str(tmp_path / "in"),
        groups,
        LoadOptions(window_days),
    )

    _write(tmp_path / "in", dict(files[:7]))
    failing_job = SnapshotIngestJob(with_outage(store, "anomalies"), *job_args)
    with pytest.raises(Exception, match="cannot write"):
        failing_job.catch_up(failing_job.watch())

    _write(tmp_path / "in", dict(files[7:]), first_minute=7)
    restarted_job = SnapshotIngestJob(store, *job_args)
    restarted_job.catch_up(restarted_job.watch())
    _assert_store_matches(
        store, _build_reference_store(files, window=window_days or math.inf)
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_batches_follow_arrival_log_regardless_of_file_mtime(
    spark, store, groups, tmp_path, files_per_batch
):
    def make_snapshot(offset: int, power: float) -> tuple[str, list[tuple]]:
        return f"data_group_1/{day(offset)}.csv", [
            (at(minute, offset), 1, 5, 90, power) for minute in (0, 5)
        ]

    files = [make_snapshot(1, 1.1), make_snapshot(0, 1.0), make_snapshot(2, 9.0)]
    for file, modified_minute in zip(files, (7, 7, 0)):
        _write(tmp_path / "in", dict([file]), modified_minute)
    arrival_log = make_df(
        spark,
        [(name, at(minute), None) for minute, (name, _) in enumerate(files)],
        "feed_files",
    )
    job = SnapshotIngestJob(
        store,
        f"{tmp_path}/job",
        f"{tmp_path}/in",
        groups,
        LoadOptions(),
        arrival_log,
        files_per_batch,
    )
    job.catch_up(job.watch())
    _assert_store_matches(store, _build_reference_store(files))


def test_stream_reports_correct_rejection_reason_per_file(
    spark, store, groups, tmp_path
):
    rows = [(at(minute), 1, 5, 90, 1) for minute in (0, 5)]
    name = f"{day()}.csv"
    contents = {
        f"_old/{name}": csv_text(rows),
        f".new/{name}": csv_text(rows),
        f"data_group_1/{name}": "",
    }
    write_files(tmp_path / "in", contents)
    arrival_log = make_df(
        spark,
        [(f"{folder}/{name}", at(), None) for folder in ("_old", "data_group_2")],
        "feed_files",
    )
    job = SnapshotIngestJob(
        store,
        str(tmp_path / "job"),
        str(tmp_path / "in"),
        groups,
        arrival_log=arrival_log,
    )
    job.catch_up(job.watch())
    reasons = {
        path.partition("/")[0]: notice
        for path, notice in collect_sorted_tuples(
            store.notices.read(), "file_path", "notice"
        )
    }
    assert reasons.pop("_old") == reasons.pop(".new") == "bad_group_name"
    assert reasons == {"data_group_1": "empty", "data_group_2": "missing"}

    _write(tmp_path / "in", {f"data_group_1/{name}": rows}, first_minute=9)
    job.catch_up(job.watch())
    assert store.readings.read().count() == len(rows)


@pytest.mark.parametrize("n_files", [1, 2])
def test_loading_snapshots_by_file_path_matches_loading_by_folder(
    store, groups, tmp_path, n_files
):
    files = {
        f"data_group_1/{day(n)}.csv": [
            (at(minute, n), 1, 5, 90, 1) for minute in (0, 5)
        ]
        for n in range(n_files)
    }
    assert (
        load_snapshots(store, _write(tmp_path, files), groups).readings.n_inserted
        == 2 * n_files
    )
    assert {
        source for (source,) in collect_sorted_tuples(store.readings.read(), "source")
    } == set(files)


def test_load_audit_accounts_for_every_row_and_file(store, groups, tmp_path, caplog):
    clean_rows = [(at(minute), 1, 5, 90, 1) for minute in range(1, 21)]
    dirty_rows = [
        (at(0), 1, None, 90, 1),
        *clean_rows,
        *clean_rows[:3],
        (at(30), 1, 500, 90, 1),
        (at(31), 1, 5, 90, 99),
    ]
    files = {
        "data_group_1.csv": [*dirty_rows, (at(0, -1), 1, 5, 90, 1)],
        "data_group_1_again.csv": [*clean_rows[:4], (at(40), 1, 5, 90, 1)],
        "data_group_2.csv": [(at(0, -1), 6, 5, 90, 1)],
        "data_group_3.csv": clean_rows,
    }
    report = load_files(
        store, _write(tmp_path, files), groups, day(), options=LoadOptions(audit=True)
    )
    assert report.cleaning == CleaningCounts(
        3, n_incomplete=1, n_out_of_limits=1, n_outliers=1, n_clean=25
    )
    assert collect_sorted_tuples(report.audit.drop("n_without_key")) == [
        ("data_group_1.csv", "loaded", 26, 3, 1, 1, 1, 20, 20, 1, 0),
        ("data_group_1_again.csv", "loaded", 5, 0, 0, 0, 0, 5, 1, 0, 0),
        ("data_group_2.csv", "no_data", *[0] * 9),
        ("data_group_3.csv", "id_out_of_range", *[None] * 9),
    ]
    assert (
        "data_group_2.csv: no_data" in caplog.text
        and "missing_turbine: 17, such as" in caplog.text
    )


def test_restatement_recomputes_anomalies_and_is_idempotent(
    spark, store, groups, tmp_path
):
    powers = [power for power in (1.0, 1.1, 9.0, 3.0) for _ in range(4)]
    timestamps = [at(minute, offset) for offset in range(4) for minute in (0, 0, 5, 5)]
    load_feed(
        store, feed(spark, ts=timestamps, turbine_id=[1, 2] * 8, power_output=powers)
    )
    paths = _write(
        tmp_path,
        {"data_group_1.csv": [(at(minute, 2), 1, 5, 90, 1.05) for minute in (0, 5)]},
    )
    files_per_run = []
    for _ in range(2):
        restated = restate(store, paths, groups, str(tmp_path / "repaired"))
        files_per_run.append(set((tmp_path / "repaired").rglob("*.parquet")))
    assert files_per_run[0] == files_per_run[1]
    assert collect_sorted_tuples(store.anomalies.read(), *TURBINE_DAY_KEY) == [
        (day(2), 1),
        (day(2), 2),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(restated.anomalies.path), *TURBINE_DAY_KEY
    ) == [(day(2), 2), (day(3), 1)]
    summaries = collect_sorted_tuples(
        spark.read.parquet(restated.summaries.path),
        *TURBINE_DAY_KEY,
        "max_power_output",
    )
    assert [power for *_, power in summaries] == [
        1.0,
        1.0,
        1.1,
        1.1,
        1.05,
        9.0,
        3.0,
        3.0,
    ]
    assert spark.read.parquet(restated.readings.path).count() == len(timestamps)


def test_reports_rejected_files_and_missing_turbines_and_loads_valid_files(
    store, groups, tmp_path, caplog
):
    rows = [
        (at(minute), turbine, 5, 90, 1) for turbine in (1, 2, 3, 4) for minute in (0, 5)
    ]
    paths = _write(
        tmp_path,
        {"data_group_1.csv": rows, "data_group_2.csv": [*rows, (at(), 6, "ERR", 1, 1)]},
    )
    report = load_files(
        store, [*paths, str(tmp_path / "data_group_3.csv")], groups, day()
    )
    assert report.readings.n_inserted == len(rows)
    assert collect_sorted_tuples(
        store.notices.read(), "file_path", "notice", "is_rejected"
    ) == [
        ("data_group_1.csv", "missing_turbine 5", False),
        ("data_group_2.csv", "bad_value", True),
        ("data_group_3.csv", "missing", True),
    ]
    assert "data_group_2.csv: bad_value" in caplog.text


def test_explicit_group_name_overrides_file_name(store, groups, tmp_path):
    paths = _write(tmp_path, {"dump.csv": [(at(0), 6, 5, 90, 1), (at(5), 6, 5, 90, 1)]})
    assert (
        load_files(
            store, paths, groups, day(1), group_name="data_group_2"
        ).readings.n_offered
        == 0
    )
    assert (
        load_files(
            store, paths, groups, day(0), group_name="data_group_2"
        ).readings.n_inserted
        == 2
    )
    assert set(collect_sorted_tuples(store.readings.read(), "source")) == {
        ("dump.csv",)
    }


def test_single_missing_file_is_reported_and_nothing_is_loaded(store, groups, tmp_path):
    assert (
        load_files(
            store, [str(tmp_path / "data_group_1.csv")], groups
        ).readings.n_offered
        == 0
    )
    assert collect_sorted_tuples(store.notices.read(), "notice") == [("missing",)]


def test_missing_required_column_raises_before_any_write(spark, store):
    with pytest.raises(ValueError, match="power_output"):
        load_feed(store, feed(spark, wind_speed=[1.0, 2.0]).drop("power_output"))
    assert not store.readings.dates()
