"""Tests for run log ingestion, response ingestion and change log compaction."""

import json
import re

from lockstep.functions.times import timestamp_literal
from lockstep.history.compaction import compact_change_log, compact_changes
from lockstep.runs.logs import run_log_ingest
from lockstep.runs.responses import response_ingest
from lockstep.sources.tables import ITEM_CHANGES
from lockstep.storage.versions import VersionedStore
from tests.support import (
    assert_rows_equal,
    at,
    change,
    get_physical_plan,
    read_rows,
    write_tables,
)


def _reference_parse_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def string_or_none(value):
        return value if isinstance(value, str) else None

    try:
        document = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "malformed" if body else "empty", None, None, None, None
    error = document["error"] if isinstance(document.get("error"), dict) else {}
    retry_after = document.get("retry_after")
    retry_after = (
        retry_after
        if type(retry_after) is int and -(2**63) <= retry_after < 2**63
        else None
    )
    return (
        "parsed",
        string_or_none(document.get("state")),
        string_or_none(error.get("code")),
        string_or_none(error.get("message")),
        retry_after,
    )


def test_response_ingest_matches_strict_parser_and_is_idempotent(
    spark, data_dir, tmp_path
):
    runs = {
        run["run_id"]: (run["repo_id"], run["environment"])
        for run in read_rows(data_dir, "deploy_runs")
    }
    responses = {
        row["response_id"]: row for row in read_rows(data_dir, "service_responses")
    }
    expected = [
        (
            response_id,
            *runs.get(row["run_id"], (None, None)),
            row["http_status"],
            *_reference_parse_body(row["body"]),
        )
        for response_id, row in responses.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            response_ingest(spark, data_dir, output_dir=str(tmp_path)), expected
        )

    assert len(VersionedStore(spark, str(tmp_path / "responses")).versions()) == 1
    (quarantine,) = VersionedStore(spark, str(tmp_path / "quarantine")).versions()
    assert_rows_equal(
        quarantine.read("rows").select("response_id", "body"),
        [
            (row[0], responses[row[0]]["body"])
            for row in expected
            if row[4] == "malformed"
        ],
    )


def test_run_results_are_upserted_by_run_id(spark, tmp_path):
    def make_run(run_id, status):
        completion_fields = (
            {
                "finished_at": at(),
                "exit_code": 0,
                "log_text": f"Deployment status: {status}",
            }
            if status
            else {}
        )
        return {
            "run_id": run_id,
            "repo_id": 1,
            "environment": "prod",
            "started_at": at(),
            **completion_fields,
        }

    earlier_dir = write_tables(
        tmp_path / "earlier", deploy_runs=[make_run(1, "completed"), make_run(2, None)]
    )
    later_dir = write_tables(
        tmp_path / "later", deploy_runs=[make_run(2, "failed"), make_run(3, None)]
    )
    store = VersionedStore(spark, str(tmp_path / "results"))
    for data_dir in (earlier_dir, later_dir, later_dir):
        result_df = run_log_ingest(spark, data_dir, output_dir=store.root)
    assert_rows_equal(
        result_df.select("run_id", "outcome"),
        [(1, "completed"), (2, "silent_failure"), (3, "stopped")],
    )
    assert len(store.versions()) == 2


def test_compacted_log_preserves_full_rows_and_can_be_recompacted(
    spark, awkward_dir, tmp_path
):
    changes_df = ITEM_CHANGES.load(spark, awkward_dir)
    compact_change_log(spark, awkward_dir, output_dir=str(tmp_path))
    compacted_df = VersionedStore(spark, str(tmp_path)).latest().read("log")
    assert compacted_df.select(*changes_df.columns).exceptAll(changes_df).isEmpty()
    assert (
        compacted_df.groupBy().sum("n_folded").first()[0]
        == changes_df.distinct().count()
    )

    later_cutoff = timestamp_literal(at(days=7))
    assert_rows_equal(
        compact_changes(compacted_df, later_cutoff),
        compact_changes(changes_df, later_cutoff),
    )


def test_compaction_shuffles_extra_rows_only_for_duplicates(spark, tmp_path):
    changes = [change(n, str(n), "text", at(n)) for n in range(100)]
    changes_df = ITEM_CHANGES.load(
        spark, write_tables(tmp_path, item_changes=changes + changes[:3])
    )
    compacted_df = compact_changes(changes_df, timestamp_literal(at(50)))
    assert len(compacted_df.toArrow()) == 100
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", get_physical_plan(compacted_df)
    )
    assert sorted(map(int, shuffle_row_counts)) == [100, 103]
    assert "Broadcast" not in get_physical_plan(compacted_df)


def test_compaction_counts_duplicates_once_and_is_null_safe(spark):
    schema = """change_id long, item_name string, changed_at timestamp_ntz, n_folded long,
        repo_id long, branch string, item_type string, definition string"""
    duplicate_rows = (
        [(1, "a", at(1), 5)] * 3
        + [(2, "a", at(2), None)] * 2
        + [(3, "a", at(20), 1)] * 4
    )
    shared_id_rows = [(4, "b", at(1), 1), (4, "b", at(2), 1), (4, None, at(2), 1)]
    rows_with_nulls = [
        (None, "c", None, 1),
        (5, "d", None, 1),
        (None, "d", at(20), 1),
    ] * 2
    changes_df = spark.createDataFrame(
        [
            (*row, None, None, None, "text")
            for row in duplicate_rows + shared_id_rows + rows_with_nulls
        ],
        schema,
    )
    compacted_df = compact_changes(changes_df, timestamp_literal(at(10)))
    expected = [
        (2, "a", 6),
        (3, "a", 1),
        (4, "b", 2),
        (4, None, 1),
        (None, "c", 1),
        (None, "d", 2),
    ]
    actual_df = compacted_df.select("change_id", "item_name", "n_folded", "definition")
    assert_rows_equal(actual_df, [(*row, "text") for row in expected])
    assert compact_changes(changes_df.limit(0), timestamp_literal(at(10))).isEmpty()
