"""Tests for streaming jobs with restarts, replayed batches and out-of-order input."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lockstep.errors import InputError
from lockstep.sql import get_job_sql
from lockstep.storage import logs
from lockstep.storage.logs import BatchLog
from lockstep.storage.versions import VersionedStore
from lockstep.streaming.bursts import stream_push_batches
from lockstep.streaming.continuous import deploy_on_push
from lockstep.streaming.health import stream_response_errors
from lockstep.streaming.job import StreamJob
from lockstep.streaming.latest import stream_latest_change
from lockstep.streaming.trigger import trigger_runs
from lockstep.streaming.unserved import stream_unserved_pushes
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_rows_equal,
    assert_table_equal,
    at,
    change,
    item,
    make_push,
    query_duckdb,
    setting,
    write_file,
)

STREAMED_TABLES = ("pushes", "item_changes", "deploy_runs", "service_responses")


class LandingZone:
    """An input directory that simulates incremental file arrival for streaming source tables."""

    def __init__(self, folder: Path, **static_tables):
        self.data_dir = str(folder / "data")
        self.output_dir = str(folder / "output")
        self._n_files = 0
        for table_name, rows in static_tables.items():
            self.replace(table_name, rows)

    def replace(self, table_name, rows):
        write_file(Path(self.data_dir, f"{table_name}.parquet"), table_name, rows)

    def arrive(self, table_name, rows, days_old=0):
        self._n_files += 1
        path = Path(self.data_dir, f"{table_name}.parquet", f"{self._n_files}.parquet")
        write_file(path, table_name, rows)
        os.utime(path, (time.time(), time.time() - days_old * 86400))

    def run(self, spark, job, batches=1, **options):
        return job(
            spark, self.data_dir, batches=batches, output_dir=self.output_dir, **options
        )


@pytest.mark.parametrize(
    ("job", "last_log"),
    [
        (trigger_runs, "queue"),
        (deploy_on_push, "state"),
        (stream_latest_change, "latest"),
        (stream_push_batches, "counted"),
        (stream_push_batches, "bursts"),
        (stream_unserved_pushes, "starts"),
        (stream_unserved_pushes, "alerts"),
        (stream_response_errors, "counted"),
        (stream_response_errors, "hours"),
    ],
)
def test_stream_recovers_from_failure_between_log_write_and_checkpoint(
    spark, tmp_path, monkeypatch, job, last_log
):
    monkeypatch.setattr(logs, "MAX_LAYERS", 1)
    tables = generate_edge_case_tables(seed=2)
    landing = LandingZone(
        tmp_path,
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    for name in STREAMED_TABLES:
        random.Random(3).shuffle(tables[name])
        landing.arrive(name, tables[name][0::3])
        landing.arrive(name, tables[name][1::3])
    original_write = BatchLog.write

    def write_then_fail(log, df, label=""):
        result = original_write(log, df, label)
        if label == "batch-1" and log.store.root.endswith(last_log):
            raise Stopped
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(BatchLog, "write", write_then_fail)
        landing.run(spark, job, batches=2)

    for name in STREAMED_TABLES:
        landing.arrive(name, tables[name][2::3] + tables[name][:20], days_old=30)
    assert_table_equal(
        landing.run(spark, job, batches=2),
        query_duckdb(landing.data_dir, get_job_sql(job)),
    )


def test_single_file_is_split_into_batches_and_processed_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        stream_latest_change(spark, awkward_dir, batches=4, output_dir=str(tmp_path))
        labels = [
            version.label
            for version in VersionedStore(spark, str(tmp_path / "latest")).versions()
        ]
        assert labels == ["batch-0", "batch-1", "batch-2", "batch-3"]


def test_batch_writes_only_affected_keys(spark, tmp_path):
    landing = LandingZone(tmp_path)
    landing.arrive(
        "item_changes", [change(1, "a", "newer", at(5)), change(2, "b", "only", at(5))]
    )
    landing.run(spark, stream_latest_change)
    landing.arrive("item_changes", [change(3, "a", "late and older", at(4))])
    latest_df = landing.run(spark, stream_latest_change)
    assert_rows_equal(
        latest_df.select("item_name", "definition"), [("a", "newer"), ("b", "only")]
    )
    latest_layer = VersionedStore(spark, f"{landing.output_dir}/latest").latest()
    assert_rows_equal(latest_layer.read("rows").select("item_name"), [("a",)])


def test_branches_keys_and_order_are_configurable(spark, tmp_path):
    landing = LandingZone(tmp_path)
    main_changes = [
        change(1, "a", "newer", at(5)),
        change(2, "a", "arrived last", at(4), received_at=at(9)),
    ]
    other_changes = [
        change(3, "a", "draft", at(1), branch="topic"),
        change(4, "a", "ignored", at(1), branch="other"),
    ]
    landing.arrive("item_changes", main_changes + other_changes)
    options = {
        "branches": ["main", "topic"],
        "keys": ["branch", "item_name"],
        "order": ["received_at"],
    }
    latest_df = landing.run(spark, stream_latest_change, **options)
    assert_rows_equal(
        latest_df.select("branch", "definition"),
        [("main", "arrived last"), ("topic", "draft")],
    )


def test_run_request_is_not_duplicated_when_target_changes(spark, tmp_path):
    landing = LandingZone(tmp_path, deploy_settings=[setting(workspace_id="old")])
    landing.arrive("pushes", [make_push(1, 0)])
    landing.run(spark, trigger_runs)
    landing.replace("deploy_settings", [setting(workspace_id="new")])
    landing.arrive("pushes", [make_push(2, 10**7), make_push(1, 0)])
    assert_rows_equal(
        landing.run(spark, trigger_runs).select("push_id", "workspace_id"),
        [(1, "old"), (2, "new")],
    )


def test_late_write_does_not_restore_deleted_item_and_new_targets_are_initialized(
    spark, tmp_path
):
    workspace_items = [
        item("a", item_id=1),
        item("b", item_id=2, workspace_id="prod-2"),
    ]
    landing = LandingZone(
        tmp_path, deploy_settings=[setting(1)], workspace_items=workspace_items
    )
    landing.arrive(
        "item_changes",
        [change(1, "a", None, at(5)), change(2, None, "nameless", at(5))],
    )
    assert_rows_equal(landing.run(spark, deploy_on_push), [])
    quarantine_df = (
        VersionedStore(spark, f"{landing.output_dir}/quarantine").latest().read("rows")
    )
    assert_rows_equal(
        quarantine_df.select("change_id", "definition"), [(2, "nameless")]
    )

    landing.replace("deploy_settings", [setting(1), setting(2)])
    landing.arrive("item_changes", [change(3, "a", "late and older", at(4))])
    assert_rows_equal(
        landing.run(spark, deploy_on_push), [("prod-2", "Report", "b", "text", None)]
    )


def test_late_push_merges_two_stored_bursts(spark, tmp_path):
    landing = LandingZone(tmp_path)
    landing.arrive("pushes", [make_push(1, 0), make_push(2, 1200), make_push(3, 1801)])
    assert landing.run(spark, stream_push_batches).count() == 3
    landing.arrive("pushes", [make_push(4, 600), make_push(1, 0)])
    assert_rows_equal(
        landing.run(spark, stream_push_batches),
        [(1, at(0), at(1200), 3, 2), (1, at(1801), at(1801), 1, 3)],
    )


def test_run_matches_push_regardless_of_arrival_order(spark, tmp_path):
    def make_run(push_id, seconds):
        return {
            "run_id": push_id,
            "repo_id": 1,
            "environment": "prod",
            "push_id": push_id,
            "started_at": at(seconds),
        }

    landing = LandingZone(tmp_path)
    landing.arrive("pushes", [make_push(1, 100), make_push(3, 100), make_push(4, 100)])
    landing.arrive(
        "deploy_runs", [make_run(2, 100), make_run(3, 1001), make_run(4, 99)]
    )
    assert_rows_equal(
        landing.run(spark, stream_unserved_pushes).select("push_id"), [(1,), (3,), (4,)]
    )
    landing.arrive("pushes", [make_push(2, 100)])
    landing.arrive("deploy_runs", [make_run(1, 1000)])
    assert_rows_equal(
        landing.run(spark, stream_unserved_pushes).select("push_id"), [(3,), (4,)]
    )


def test_late_push_merges_into_multi_day_burst(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "MAX_LAYERS", 1)
    landing = LandingZone(tmp_path)
    day_seconds = 86400
    for rows in (
        [make_push(n, 600 * n) for n in range(577)],
        [make_push(1000, 9 * day_seconds)],
        [make_push(1001, 2.5 * day_seconds + 1)],
    ):
        landing.arrive("pushes", rows)
        bursts_df = landing.run(spark, stream_push_batches)
    assert_rows_equal(
        bursts_df,
        [(1, at(0), at(days=4), 578, 576), (1, at(days=9), at(days=9), 1, 1000)],
    )


def test_new_target_is_backfilled_to_match_fresh_run(spark, tmp_path):
    workspace_items = [
        item(name, item_id=1, workspace_id="prod-2") for name in ("listed", "deleted")
    ]
    landing = LandingZone(
        tmp_path, deploy_settings=[setting(1)], workspace_items=workspace_items
    )
    missed_changes = [
        change(1, "a", "x", at(0), repo_id=2),
        change(2, "deleted", None, at(0), repo_id=2),
    ]
    landing.arrive("item_changes", missed_changes)
    assert_rows_equal(landing.run(spark, deploy_on_push), [])
    landing.replace("deploy_settings", [setting(1), setting(2)])
    expected = [
        ("prod-2", "Report", "a", "x", 1),
        ("prod-2", "Report", "listed", "text", None),
    ]
    assert_rows_equal(landing.run(spark, deploy_on_push), expected)


def test_branch_filter_is_applied_before_batch_handler(spark, tmp_path, monkeypatch):
    landing = LandingZone(tmp_path, deploy_settings=[], workspace_items=[])
    captured_rows = []
    original_run = StreamJob.run
    topic_changes = [
        change(2, "a", "x", at(0), branch="topic"),
        change(3, None, "x", at(0), branch="topic"),
    ]
    landing.arrive("item_changes", [change(1, "a", "x", at(0)), *topic_changes])

    def capture_batches(job, stream, store):
        original_run(
            job,
            stream,
            lambda batch_df, label: captured_rows.extend(batch_df.collect()),
        )

    monkeypatch.setattr(StreamJob, "run", capture_batches)
    landing.run(spark, deploy_on_push)
    assert [row.change_id for row in captured_rows] == [1, 3]


def test_unknown_environment_consumes_no_input_and_resume_rejects_changed_options(
    spark, tmp_path
):
    landing = LandingZone(tmp_path, deploy_settings=[setting()])
    landing.arrive("pushes", [make_push(1, 0)])
    with pytest.raises(InputError, match="prdo"):
        landing.run(spark, trigger_runs, environment="prdo")
    assert landing.run(spark, trigger_runs).count() == 1
    changed_configs = [
        (trigger_runs, {"environment": "test"}),
        (trigger_runs, {"branches": ["x"]}),
        (stream_push_batches, {}),
    ]
    for job, options in changed_configs:
        with pytest.raises(InputError, match="other options"):
            landing.run(spark, job, **options)
