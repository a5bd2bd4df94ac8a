"""Tests for the reports, using small examples whose results can be verified by hand."""

from lockstep.history.versions import item_version_history, reverted_changes
from lockstep.plans.checksums import approx_plan_size
from lockstep.plans.deletions import deletion_guard
from lockstep.plans.dependencies import change_impact, publish_waves, safe_unpublish
from lockstep.plans.file_diffs import file_diff
from lockstep.plans.renames import rename_candidates
from lockstep.plans.scope import MAX_SHARERS
from lockstep.runs.overlaps import overlapping_runs
from lockstep.sources.checkout_problems import checkout_check
from tests.support import assert_rows_equal, at, change, item, setting, write_tables

TYPES = [{"item_type": "Report", "deployable": True}]


def _make_repo_files(files):
    return [
        {"repo_id": 1, "path": path, "content": content, "modified_at": at()}
        for path, content in files.items()
    ]


def test_checkout_check_reports_invalid_item_folders(spark, tmp_path):
    files = {
        "sound.Report/a": b"",
        "notes.Report": b"",
        "small.report/a": b"",
        "small.report/b": b"",
        "bi/.Report/a": b"",
        "outer.Report/inner.Report/a": b"",
        "locked.Report/a": None,
        "one/twice.Report/a": b"",
        "two/twice.Report/a": b"",
    }
    problems_df = checkout_check(
        spark,
        write_tables(tmp_path, item_types=TYPES, repo_files=_make_repo_files(files)),
    )
    assert_rows_equal(
        problems_df.drop("repo_id"),
        [
            ("small.report", "miscased", 2),
            ("bi/.Report", "nameless", 1),
            ("outer.Report/inner.Report", "nested", 1),
            ("locked.Report", "unreadable", 1),
            ("one/twice.Report", "repeated", 1),
            ("two/twice.Report", "repeated", 1),
        ],
    )


def test_file_diff_compares_files_when_publish_and_unpublish_are_skipped(
    spark, tmp_path
):
    deployed_files = {"same": b"1", "edited": b"", "gone": b"123"}
    data_dir = write_tables(
        tmp_path,
        item_types=TYPES,
        deploy_settings=[setting(publish_skip=True, unpublish_skip=True)],
        repo_files=_make_repo_files(
            {"a.Report/same": b"1", "a.Report/edited": None, "a.Report/new": b"12"}
        ),
        workspace_files=[
            item("a", file_path=path, content=content)
            for path, content in deployed_files.items()
        ],
    )
    assert_rows_equal(
        file_diff(spark, data_dir).select(
            "file_path", "difference", "source_bytes", "target_bytes"
        ),
        [
            ("edited", "changed", None, 0),
            ("new", "added", 2, None),
            ("gone", "removed", None, 3),
        ],
    )


def test_deletion_guard_flags_only_mistyped_directory_in_shared_workspace(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        deploy_settings=[
            setting(1),
            setting(2, workspace_id="prod-1", repository_directory="typo"),
        ],
        source_items=[
            item(name, repo_id=repo_id) for name in "ab" for repo_id in (1, 2)
        ],
        workspace_items=[item(name) for name in "aabc"],
    )
    flagged_df = deletion_guard(spark, data_dir).select(
        "repo_id", "n_source", "n_deployed", "n_orphans", "armed"
    )
    assert_rows_equal(flagged_df, [(2, 0, 3, 3, True)])


def test_orphans_are_computed_per_deployment_when_workspace_exceeds_max_sharers(
    spark, tmp_path
):
    shared_workspace_settings = [
        setting(repo_id, workspace_id="prod-1") for repo_id in range(1, MAX_SHARERS + 2)
    ]
    data_dir = write_tables(
        tmp_path,
        deploy_settings=[*shared_workspace_settings, setting(0)],
        source_items=[
            item("twin"),
            item("new"),
            item("new", repo_id=2),
            item("APART", None, repo_id=0),
        ],
        workspace_items=[
            item("twin", item_id=2**62 + 1),
            item("old", item_id=2**62 + 2),
            item("apart", item_id=3, workspace_id="prod-0"),
        ],
    )
    assert_rows_equal(
        rename_candidates(spark, data_dir).select(
            "repo_id", "old_name", "new_name", "reason"
        ),
        [(1, "old", "new", "same_definition"), (0, "apart", "APART", "spelling")],
    )
    assert_rows_equal(
        approx_plan_size(spark, data_dir),
        [("prod", "Report", 3, 2 * len(shared_workspace_settings))],
    )


def test_version_history_and_reverts_ignore_noop_writes(spark, tmp_path):
    definitions = ["good", "bad", "bad", "good", None, None, "good"]
    changes = [
        change(change_id, "a", definition, at(change_id))
        for change_id, definition in enumerate(definitions)
    ]
    data_dir = write_tables(tmp_path, item_changes=changes + changes[:2])
    assert_rows_equal(
        item_version_history(spark, data_dir).select(
            "version", "change_id", "valid_to", "ended_by"
        ),
        [
            (1, 0, at(1), "update"),
            (2, 1, at(3), "update"),
            (3, 3, at(4), "delete"),
            (4, 6, None, None),
        ],
    )
    assert_rows_equal(
        reverted_changes(spark, data_dir).select(
            "change_id", "is_delete", "reverted_by", "seconds_to_revert"
        ),
        [(1, False, 3, 2.0), (4, True, 6, 2.0)],
    )


def test_dependencies_determine_waves_impact_and_removable_items(spark, tmp_path):
    source = [
        item("base"),
        item("top", needs=["base", "absent"]),
        item("loop", needs=["loop", "top"]),
    ]
    target = [
        item("top", needs=["old"]),
        item("loop"),
        item("old", needs=["older"]),
        item("older"),
        item("junk"),
    ]
    data_dir = write_tables(
        tmp_path,
        deploy_settings=[setting()],
        source_items=source,
        workspace_items=target,
    )
    assert_rows_equal(
        publish_waves(spark, data_dir).select(
            "item_name", "wave", "n_needs", "n_missing"
        ),
        [("base", 0, 0, 0), ("top", 1, 1, 1), ("loop", None, 2, 0)],
    )
    assert_rows_equal(
        change_impact(spark, data_dir).select("item_name", "hops", "cause_name"),
        [("base", 0, "base"), ("top", 1, "base"), ("loop", 2, "base")],
    )
    assert_rows_equal(
        safe_unpublish(spark, data_dir).select("item_name", "removable", "hops"),
        [("old", False, 1), ("older", False, 2), ("junk", True, None)],
    )


def test_adjacent_runs_do_not_overlap(spark, tmp_path):
    intervals = {1: (0, 10), 2: (2, 5), 3: (0, 3), 4: (10, 20), 5: (4, 4)}
    runs = [
        {
            "run_id": run_id,
            "repo_id": 1,
            "environment": "prod",
            "started_at": at(start),
            "finished_at": at(end),
        }
        for run_id, (start, end) in intervals.items()
    ]
    overlaps_df = overlapping_runs(
        spark, write_tables(tmp_path, deploy_settings=[setting()], deploy_runs=runs)
    )
    assert_rows_equal(
        overlaps_df.drop("workspace_id"), [(1, 2, True), (2, 2, False), (3, 2, False)]
    )
