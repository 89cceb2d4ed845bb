from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from gustline.operators.series import MIN_HOT_ROWS_SETTING
from gustline.plans.quarantine import split_feed
from gustline.sources import keyed_table
from gustline.sources.dataset import read_table, restore_store
from gustline.sources.editions import VersionedTable
from gustline.sources.folders import ScratchSpace, exists, get_checkpoint_root
from gustline.sources.keyed_table import WriteCounts
from gustline.sources.store import read_history
from gustline.streaming.readings import UpsertJob
from tests.support import (
    NAN,
    at,
    day,
    feed,
    settings,
    collect_sorted_tuples,
    write_tables,
)


def _make_readings(spark, *rows: tuple):
    """Build a readings DataFrame from (turbine ID, day offset, power) tuples given in ingestion order."""
    turbine_ids, offsets, powers = map(list, zip(*rows))
    return feed(
        spark,
        turbine_id=turbine_ids,
        ts=[at(days=offset) for offset in offsets],
        power_output=powers,
    )


def _collect_power_values(table) -> list[tuple]:
    rows = collect_sorted_tuples(table.read(), "turbine_id", "date", "power_output")
    return [
        (turbine_id, (date - day()).days, power) for turbine_id, date, power in rows
    ]


def _list_parquet_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_read_table_raises_on_missing_column(spark, tmp_path):
    _make_readings(spark, (1, 0, 1.0)).drop("wind_speed").write.parquet(
        str(tmp_path / "raw_readings.parquet")
    )
    with pytest.raises(ValueError, match="wind_speed"):
        read_table(spark, str(tmp_path), "raw_readings")


def test_new_store_has_empty_tables_with_declared_schemas(store):
    for table in vars(store).values():
        assert Path(table.path).is_dir()
        assert table.read().dtypes == [
            (field.name, field.dataType.simpleString()) for field in table.schema
        ]
        assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("update_existing", "counts", "powers"),
    [
        (
            False,
            WriteCounts(n_inserted=1, n_skipped=1),
            [(1, 0, 2.0), (1, 1, 3.0), (2, 0, 4.0), (3, 0, 6.0)],
        ),
        (
            True,
            WriteCounts(n_inserted=1, n_updated=1),
            [(1, 0, 9.0), (1, 1, 3.0), (2, 0, 4.0), (3, 0, 5.0)],
        ),
    ],
    ids=["insert", "upsert"],
)
@pytest.mark.parametrize("small_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_write_preserves_unrelated_rows_and_is_idempotent(
    spark, store, monkeypatch, small_rows, update_existing, counts, powers
):
    monkeypatch.setattr(keyed_table, "SMALL_FOOTPRINT_ROWS", small_rows)
    store.save_readings(_make_readings(spark, (1, 0, 2.0), (1, 1, 3.0), (2, 0, 4.0)))
    batch = _make_readings(
        spark,
        (1, 0, 9.0),
        (3, 0, None),
        (3, 0, 6.0),
        (3, 0, 5.0),
        (3, 0, NAN),
        (None, 0, 1.0),
    )
    assert (
        store.save_readings(batch, ["ingest_seq"], update_existing=update_existing)
        == counts
    )
    assert _collect_power_values(store.readings) == powers

    files = _list_parquet_files(store.readings)
    assert (
        store.save_readings(
            batch, ["ingest_seq"], update_existing=update_existing
        ).n_inserted
        == 0
    )
    assert _list_parquet_files(store.readings) == files


@pytest.mark.parametrize(
    ("update_existing", "powers"), [(False, [2.0, 6.0]), (True, [9.0, 5.0])]
)
def test_large_write_shuffles_once(
    spark, store, monkeypatch, written_plans, update_existing, powers
):
    monkeypatch.setattr(keyed_table, "SMALL_FOOTPRINT_ROWS", 0)
    store.save_readings(_make_readings(spark, (1, 0, 2.0)))
    batch = _make_readings(spark, (1, 0, 8.0), (1, 0, 9.0), (3, 0, 6.0), (3, 0, 5.0))
    assert (
        store.save_readings(
            batch, ["ingest_seq"], update_existing=update_existing
        ).n_offered
        == 2
    )
    assert written_plans[-1].count("Exchange ") == 1
    assert [power for *_, power in _collect_power_values(store.readings)] == powers


@pytest.mark.parametrize(("update_existing", "power"), [(False, 50.0), (True, 1.0)])
def test_hot_key_is_partially_aggregated_before_shuffle(
    spark, store, written_plans, update_existing, power
):
    batch = _make_readings(spark, (2, 0, 7.0), *[(1, 0, 50.0 - n) for n in range(50)])
    with settings(spark, {MIN_HOT_ROWS_SETTING: 10}):
        assert store.save_readings(
            batch, ["ingest_seq"], update_existing=update_existing
        ) == WriteCounts(2)
    assert "partial_" in written_plans[-1]
    assert _collect_power_values(store.readings) == [(1, 0, power), (2, 0, 7.0)]


def test_restore_avoids_shuffle_and_each_batch_shuffles_once(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(keyed_table, "SMALL_FOOTPRINT_ROWS", 0)
    store = restore_store(
        spark, write_tables(tmp_path, {"stored_readings": [(1, at(), 10.0, 90.0, 1.0)]})
    )
    job = UpsertJob(store, str(tmp_path / "job"))
    for batch_id, power in enumerate((2.0, 3.0)):
        job.apply_batch(_make_readings(spark, (1, 0, power), (2, 0, 5.0)), batch_id)
    assert [plan.count("Exchange ") for plan in written_plans] == [0, 1, 1]
    assert _collect_power_values(store.readings) == [(1, 0, 3.0), (2, 0, 5.0)]


def test_latest_upsert_wins_before_and_after_compaction(spark, store, tmp_path):
    for power in (1.0, 7.0, 3.0, 1.0):
        store.save_readings(
            _make_readings(spark, (1, 0, power), (2, 0, 5.0)), update_existing=True
        )
        assert _collect_power_values(store.readings) == [(1, 0, power), (2, 0, 5.0)]
    compacted = store.compact_into(str(tmp_path / "compact")).readings
    assert _collect_power_values(compacted) == _collect_power_values(store.readings)
    assert len(_list_parquet_files(compacted)) == 1


def test_selective_compaction_writes_only_corrected_partitions_as_sorted_files(
    spark, store, tmp_path
):
    store.save_readings(
        _make_readings(spark, (9, 0, 1.0), (2, 0, 1.0), (5, 0, 1.0), (1, 1, 1.0))
    )
    store.save_readings(_make_readings(spark, (5, 0, 7.0)), update_existing=True)
    compacted = store.readings.compact_into(
        str(tmp_path / "compact"), store.readings.corrected_dates()
    )
    (file,) = _list_parquet_files(compacted)
    assert pq.read_table(file)["turbine_id"].to_pylist() == [2, 5, 9]
    assert (
        _collect_power_values(compacted) == [(2, 0, 1.0), (5, 0, 7.0), (9, 0, 1.0)]
        and not compacted.corrected_dates()
    )


def test_failed_upsert_preserves_existing_rows(spark, store):
    store.save_readings(_make_readings(spark, (1, 0, 1.0), (2, 0, 2.0)))
    failing_expr = when(col("turbine_id") == 2, raise_error("executor lost")).otherwise(
        9.0
    )
    batch = (
        _make_readings(spark, (1, 0, 0.0), (2, 0, 0.0))
        .repartition(2)
        .withColumn("power_output", failing_expr)
    )
    with pytest.raises(Exception, match="executor lost"):
        store.save_readings(batch, update_existing=True, dates=[day()])
    assert _collect_power_values(store.readings) == [(1, 0, 1.0), (2, 0, 2.0)]


def test_retry_completes_partially_committed_upsert(spark, store):
    store.save_readings(_make_readings(spark, (1, 0, 1.0), (1, 1, 1.0), (2, 1, 2.0)))
    files_before = _list_parquet_files(store.readings)
    batch = _make_readings(spark, (1, 0, 9.0), (1, 1, 9.0), (3, 1, 9.0))
    store.save_readings(batch, update_existing=True)
    for file in _list_parquet_files(store.readings) - files_before:
        if file.parent.name == f"date={day(1)}":
            file.unlink()
    assert _collect_power_values(store.readings) == [
        (1, 0, 9.0),
        (1, 1, 1.0),
        (2, 1, 2.0),
    ]
    store.save_readings(batch, update_existing=True)
    assert _collect_power_values(store.readings) == [
        (1, 0, 9.0),
        (1, 1, 9.0),
        (2, 1, 2.0),
        (3, 1, 9.0),
    ]


def test_write_does_not_commit_orphaned_files_from_killed_job(spark, store):
    batch = _make_readings(spark, (1, 0, 1.0))
    # Simulate a killed job: committed task output stays in _temporary until the job commits.
    orphaned_table = replace(
        store.readings, path=f"{store.readings.path}/_temporary/0/task_0000_m_000000"
    )
    replace(store, readings=orphaned_table).save_readings(batch)
    store.save_readings(batch)
    assert _collect_power_values(store.readings) == [(1, 0, 1.0)]


def test_empty_write_is_noop(spark, store):
    assert store.anomalies.insert(store.anomalies.read()) == WriteCounts()
    assert (
        store.save_readings(_make_readings(spark, (1, 0, None)), update_existing=True)
        == WriteCounts()
    )
    assert not _list_parquet_files(store.anomalies) | _list_parquet_files(
        store.readings
    )


def test_read_history_prunes_date_partitions(spark, store):
    store.save_readings(
        _make_readings(spark, *[(1, offset, 1.0) for offset in (-8, -7, -1, 0)])
    )
    week_history = read_history(store.readings, day(), window_days=7)
    assert collect_sorted_tuples(week_history, "date") == [(day(-7),), (day(-1),)]
    assert len(week_history.inputFiles()) == 2
    assert read_history(store.readings, day()).count() == 3
    assert read_history(store.readings, day(-8)).columns == week_history.columns


def test_split_feed_routes_each_row_to_either_clean_or_quarantine(spark, tmp_path):
    clean, quarantined = split_feed(
        feed(spark, wind_speed=[1.0, 2.0, 500.0]), str(tmp_path / "split")
    )
    assert collect_sorted_tuples(clean, "ingest_seq") == [(0,), (1,)]
    assert collect_sorted_tuples(quarantined, "ingest_seq", "reason") == [
        (2, "out_of_limits")
    ]


def test_readers_see_only_committed_versions_and_writers_delete_only_their_own(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), "id bigint").publish(spark.range(0, 1), 0)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 6):
        table.publish(spark.range(version, version + 1), version)
    (tmp_path / f"{6:012d}-unfinished").mkdir()
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert collect_sorted_tuples(table.read(before=5)) == [(4,)]
    assert table.read(before=0).isEmpty()
    assert sorted(int(version_dir.name[:12]) for version_dir in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
        6,
    ]


def test_scratch_space_uses_checkpoint_root_and_deletes_only_its_own_directory(spark):
    with ScratchSpace(spark) as outer:
        with ScratchSpace(spark) as inner:
            assert get_checkpoint_root(spark).removeprefix("file:") in inner.root
            assert inner.stage(spark.range(3)).count() == 3
        assert not exists(spark, inner.root)
        assert exists(spark, outer.root)


def test_get_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
