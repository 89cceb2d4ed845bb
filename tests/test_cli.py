import json

import pytest

from gustline.cli import main
from gustline.streaming.status import TurbineStatusJob
from tests.support import at, csv_text, day, feed, collect_sorted_tuples, write_files

ROWS = [(at(0), 1, 5, 90, 1), (at(5), 1, 6, 90, 2), (at(10), 1, 50, 90, 3)]


def _run_cli(spark, *args) -> None:
    main([str(arg) for arg in args], spark)


def test_ingest_applies_options_and_prints_write_counts(spark, tmp_path, capsys):
    (path,) = write_files(tmp_path, {"data_group_1.csv": csv_text(ROWS)})
    limits = json.dumps({"wind_speed": {"max": 40}})
    _run_cli(
        spark,
        "ingest",
        path,
        "--store",
        tmp_path / "store",
        "--date",
        day(),
        "--limits",
        limits,
    )
    report = json.loads(capsys.readouterr().out)
    assert [
        report[table]["n_inserted"] for table in ("readings", "summaries", "anomalies")
    ] == [2, 1, 0]


def test_watch_ingests_landed_files_and_reports_zero_byte_files(spark, store, tmp_path):
    write_files(
        tmp_path / "in",
        {f"data_group_1/{day()}.csv": csv_text(ROWS), f"data_group_2/{day()}.csv": ""},
    )
    store_root = store.readings.path.rpartition("/")[0]
    _run_cli(
        spark,
        "watch",
        tmp_path / "in",
        "--store",
        store_root,
        "--state",
        tmp_path / "job",
    )
    assert store.readings.read().count() == len(ROWS)
    rejected_df = store.notices.read().where("is_rejected")
    assert collect_sorted_tuples(rejected_df, "file_path", "arrived_at", "notice") == [
        (f"data_group_2/{day()}.csv", at(1), "empty")
    ]


def test_stream_runs_a_job_on_the_feed(spark, tmp_path):
    df = feed(spark, power_output=[1.0, 2.0])
    df.write.parquet(str(tmp_path / "in"))
    _run_cli(spark, "stream", tmp_path / "in", "status", "--state", tmp_path / "job")
    status_df = TurbineStatusJob(spark, str(tmp_path / "job"), df).read()
    assert collect_sorted_tuples(
        status_df, "turbine_id", "n_rows", "last_power", "is_silent"
    ) == [(1, 2, 2.0, False)]


def test_query_writes_its_result(spark, data_root, tmp_path):
    _run_cli(
        spark,
        "query",
        "limit_violation_counts",
        f"{data_root}/sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize(
    "wrong", [("--window-days", "0"), ("--limits", "[1]"), ("--date", "30.3.2022")]
)
def test_rejects_invalid_options_before_processing(spark, tmp_path, wrong):
    with pytest.raises(SystemExit):
        _run_cli(
            spark, "ingest", "data_group_1.csv", "--store", tmp_path / "store", *wrong
        )
    assert not (tmp_path / "store").exists()
