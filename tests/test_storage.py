"""Tests for the versioned store, logs and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.errors import InputError, ConcurrentModificationError
from lockstep.storage import folders, logs, versions
from lockstep.storage.logs import REMOVED, BatchLog, EventLog, KeyedLog
from lockstep.storage.scratch import resolve_job_folder, materialize, get_checkpoint_dir
from lockstep.storage.versions import VersionedStore
from tests.support import Stopped, assert_rows_equal, at

KEY_VALUE_SCHEMA = "key string, value int"


def test_earlier_versions_stay_readable(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    assert store.latest() is None
    store.commit(numbers=spark.range(1))
    store.commit(numbers=spark.range(2), others=spark.range(3))
    first, second = VersionedStore(spark, str(tmp_path)).versions()
    assert (first.read("numbers").count(), second.read("numbers").count()) == (1, 2)
    assert second.has("others") and not first.has("others")


def test_uncommitted_version_is_never_read_or_reused(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.commit(numbers=spark.range(1))
    with pytest.raises(Stopped), store.new_version() as version:
        version.write(numbers=spark.range(2))
        raise Stopped
    assert store.latest().number == 1
    assert store.commit(numbers=spark.range(3)).number == 3


def test_version_is_not_committed_if_any_table_write_fails(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        store.commit(
            sound=spark.range(1),
            broken=spark.range(1).select(F.raise_error("on purpose").cast("int")),
        )
    assert store.versions() == []


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, tmp_path):
    slow_writer = VersionedStore(spark, str(tmp_path))
    fast_writer = VersionedStore(spark, str(tmp_path))
    stale_df = slow_writer.current_state(spark.range(1))
    fast_writer.commit(
        state=fast_writer.current_state(spark.range(1)).union(spark.range(1, 2))
    )
    with pytest.raises(ConcurrentModificationError):
        slow_writer.commit(state=stale_df.union(spark.range(2, 3)))
    assert_rows_equal(slow_writer.latest().read("state"), [(0,), (1,)])

    slow_writer.commit(
        state=slow_writer.current_state(spark.range(1)).union(spark.range(2, 3))
    )
    assert_rows_equal(slow_writer.latest().read("state"), [(0,), (1,), (2,)])


def test_replayed_batch_overwrites_its_previous_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    for label, rows in [("one", [("a", 1)]), ("two", [("b", 2)]), ("two", [("c", 3)])]:
        log.write(spark.createDataFrame(rows, KEY_VALUE_SCHEMA), label)
    assert_rows_equal(log.read(), [("a", 1), ("c", 3)])


def test_batch_replay_is_idempotent_after_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    log.write(df, "one")
    log.compact()
    log.write(df, "one")
    assert_rows_equal(log.read(), [("a", 1)])


def test_keyed_log_returns_latest_row_per_key_and_applies_tombstones(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"])
    assert_rows_equal(log.read(), [])
    log.write(
        spark.createDataFrame([("a", 5), ("b", 5), (None, 5)], KEY_VALUE_SCHEMA), "one"
    )
    log.write(
        spark.createDataFrame(
            [(None, 1, False), ("b", 5, True)], f"{KEY_VALUE_SCHEMA}, {REMOVED} boolean"
        ),
        "two",
    )
    assert_rows_equal(log.read(), [("a", 5), (None, 1)])
    assert_rows_equal(log.read(before="two"), [("a", 5), ("b", 5), (None, 5)])
    log.write(spark.createDataFrame([], KEY_VALUE_SCHEMA), "three")
    log.compact()
    assert [layer.label for layer in log.layers()] == ["compacted-2", "three"]
    assert_rows_equal(log.read(), [("a", 5), (None, 1)])


def test_ordered_keyed_log_ignores_late_stale_row_after_compaction(spark, tmp_path):
    log = KeyedLog(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], ["value"]
    )
    log.write(spark.createDataFrame([("a", 5), ("b", 5)], KEY_VALUE_SCHEMA))
    log.compact()
    log.write(spark.createDataFrame([("a", 4), ("b", 6)], KEY_VALUE_SCHEMA))
    assert_rows_equal(log.read(), [("a", 5), ("b", 6)])


def test_compacted_event_log_prunes_day_partitions_and_is_not_rewritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "MAX_LAYERS", 1)
    schema = "id int, at timestamp_ntz"
    events = [(n, at(86399, days=n)) for n in range(20)]
    log = EventLog(spark, str(tmp_path), StructType.fromDDL(schema), "id", "at")

    def add_batch(label, rows):
        return log.add(
            spark.createDataFrame(rows, schema),
            label,
            sorted({event_time.date() for _, event_time in rows}),
        )

    add_batch("one", events)
    add_batch("two", [(20, at(days=3))])
    archived_files = set(tmp_path.glob("days/*/*.parquet"))
    assert_rows_equal(add_batch("three", [events[3], events[9], (20, at(days=3))]), [])
    assert [
        path.parent.name
        for path in set(tmp_path.glob("days/*/*.parquet")) - archived_files
    ] == ["day=2025-03-12"]
    day_df = log.read(days=[at(days=3).date()])
    assert_rows_equal(day_df, [events[3], (20, at(days=3))])
    assert {Path(name).parent.name for name in day_df.inputFiles()} == {
        "day=2025-03-12",
        "rows",
    }
    assert log.read().count() == 21


def test_latest_version_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MARKERS_PER_FOLDER", 4)
    for _ in range(30):
        VersionedStore(spark, str(tmp_path)).commit()
    assert [
        version.number for version in VersionedStore(spark, str(tmp_path)).versions()
    ] == list(range(1, 31))
    listed_names = []
    original_names_in = folders.names_in
    monkeypatch.setattr(
        folders,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )
    assert (
        VersionedStore(spark, str(tmp_path)).latest().number == 30
        and len(listed_names) <= 4
    )


def test_upsert_writes_only_new_or_changed_rows(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"])
    for rows in (
        [("a", 1), ("b", None)],
        [("a", 1), ("b", None)],
        [("a", 2), ("b", None)],
    ):
        log.upsert(spark.createDataFrame(rows, KEY_VALUE_SCHEMA))
    assert [layer.read("rows").count() for layer in log.layers()] == [2, 1]
    assert_rows_equal(log.read(), [("a", 2), ("b", None)])


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        Path(checkpoint_dir).as_uri() in name
        for name in materialize(spark.range(3)).inputFiles()
    )
    assert resolve_job_folder(spark, None, "job").startswith(checkpoint_dir)
    assert resolve_job_folder(spark, None, "job") != resolve_job_folder(
        spark, None, "job"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
