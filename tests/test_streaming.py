"""Test that streaming job results are unaffected by batch boundaries, restarts and batch replays."""

import pytest

from gustline.sources.dataset import read_table
from gustline.sources.store import Store
from gustline.streaming.days import DayFinalizationJob, RunningSummaryJob
from gustline.streaming.job import read_feed
from gustline.streaming.readings import DeduplicationJob, CleaningJob, UpsertJob
from gustline.streaming.status import TurbineStatusJob
from tests.hostile_fleet import generate_adversarial_tables
from tests.support import (
    assert_same_rows,
    at,
    day,
    feed,
    make_df,
    run_sql,
    get_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

JOBS = {
    "stream_dedup_readings": lambda spark, folder, _: DeduplicationJob(spark, folder),
    "stream_forward_fill": lambda spark, folder, _: CleaningJob(spark, folder),
    "stream_daily_summary": lambda spark, folder, _: RunningSummaryJob(spark, folder),
    "stream_daily_anomalies": lambda spark, folder, _: DayFinalizationJob(
        spark, folder
    ),
    "stream_upsert_readings": lambda spark, folder, _: UpsertJob(
        Store.open(spark, folder), folder
    ),
    "stream_turbine_status": TurbineStatusJob,
}


def _inject_failure_before_checkpoint(job):
    apply_batch = job.apply_batch

    def apply_batch_then_fail(batch, batch_id):
        apply_batch(batch, batch_id)
        raise RuntimeError("stopped for the test")

    job.apply_batch = apply_batch_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, name):
    tables = generate_adversarial_tables(seed=2) | {"stored_readings": []}
    data_dir = write_tables(tmp_path, tables)
    input_dir = str(tmp_path / "inbox")
    rows = sorted(
        tables["raw_readings"],
        key=lambda row: row[-1 if name == "stream_daily_anomalies" else 0],
    )

    def create_job():
        return JOBS[name](
            spark,
            str(tmp_path / "job"),
            read_table(spark, data_dir, "turbine_metadata"),
        )

    def append_and_read_stream(batch_rows: list[tuple]):
        make_df(spark, batch_rows, "raw_readings").write.parquet(
            input_dir, mode="append"
        )
        return read_feed(spark, input_dir)

    create_job().catch_up(append_and_read_stream(rows[:300]))
    with pytest.raises(Exception, match="stopped for the test"):
        _inject_failure_before_checkpoint(create_job()).catch_up(
            append_and_read_stream(rows[300:1200])
        )
    job = create_job()
    job.catch_up(append_and_read_stream(rows[1200:]))
    if isinstance(job, DayFinalizationJob):
        job.close_open_days()

    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job.read().select(expected.column_names).toArrow(), expected)


def test_day_is_finalized_at_1am_and_ignores_late_data(spark, tmp_path):
    def make_readings(offset: int, power: float, received_at):
        timestamps = [at(power, offset), at(power + 5, offset)]
        ingest_seqs = [int(1000 * offset + power * 10 + index) for index in range(2)]
        return feed(
            spark,
            ingest_seq=ingest_seqs,
            ts=timestamps,
            power_output=[power] * 2,
            received_at=[received_at] * 2,
        )

    job = DayFinalizationJob(spark, str(tmp_path))
    job.apply_batch(
        make_readings(0, 1.0, at(10)).union(make_readings(1, 1.0, at(10, 1))), 0
    )
    job.apply_batch(make_readings(2, 5.0, at(59, 3)), 1)
    assert job.read().isEmpty()

    job.apply_batch(make_readings(2, 7.0, at(60, 3)), 2)
    assert collect_sorted_tuples(job.read(), "date", "total_power_output") == [
        (day(2), 10.0)
    ]
    job.close_open_days()
    assert collect_sorted_tuples(job.read(), "date", "total_power_output") == [
        (day(2), 10.0)
    ]


def test_summary_updates_after_each_batch_and_ignores_later_duplicates(spark, tmp_path):
    job = RunningSummaryJob(spark, str(tmp_path))
    job.apply_batch(feed(spark, power_output=[-1.0, 2.0]), 0)
    assert collect_sorted_tuples(job.read(), "n_readings", "total_power_output") == [
        (1, 2.0)
    ]
    job.apply_batch(feed(spark, ingest_seq=[5, 6, 7], power_output=[9.0, 9.0, 4.0]), 1)
    assert collect_sorted_tuples(job.read(), "n_readings", "total_power_output") == [
        (2, 6.0)
    ]
