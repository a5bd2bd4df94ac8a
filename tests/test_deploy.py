"""Tests for the deployment jobs' persisted output and their behavior on reruns and interruptions."""

from datetime import timedelta, timezone

import pytest

from lockstep.deploy.checkout import deploy_checkout
from lockstep.deploy.promote import promote_test_to_prod
from lockstep.deploy.resume import deploy_resume
from lockstep.deploy.rollback import deploy_rollback
from lockstep.deploy.workspaces import (
    deploy,
    deploy_all_environments,
    deploy_environment,
)
from lockstep.errors import DeploymentFailed, InputError
from lockstep.plans.actions import run_responses, sync_plan
from lockstep.storage.versions import Version, VersionedStore
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    change,
    item,
    setting,
    write_tables,
)

STATE_COLUMNS = ("workspace_id", "item_id", "item_name", "definition")
TYPES = {"notes": "Notebook"}
UNTOUCHED = [
    ("prod-2", 4, "old", "text"),
    ("test-1", 5, "edited", "tested"),
    ("prod-1", 6, "notes", "text"),
]
LISTED = [
    ("prod-1", 1, "same", "text"),
    ("prod-1", 2, "edited", "before"),
    ("prod-1", 3, "gone", "text"),
    *UNTOUCHED,
]
DEPLOYED = [
    ("prod-1", 1, "same", "text"),
    ("prod-1", 2, "edited", "after"),
    ("prod-1", None, "new", "text"),
    *UNTOUCHED,
]


@pytest.fixture(scope="module")
def estate(tmp_path_factory):
    """Write input tables where repository 1 is valid and has a test workspace, and repository 2 has a duplicate item."""
    return write_tables(
        tmp_path_factory.mktemp("estate"),
        deploy_settings=[
            setting(1),
            setting(1, "test", publish_skip=True, unpublish_skip=True),
            setting(2),
        ],
        source_items=[
            item("same"),
            item("edited", "after"),
            item("new"),
            *[item("twice", repo_id=2)] * 2,
        ],
        workspace_items=[
            item(
                name,
                definition,
                workspace_id=workspace,
                item_id=item_id,
                item_type=TYPES.get(name, "Report"),
            )
            for workspace, item_id, name, definition in LISTED
        ],
        item_changes=[
            change(1, "same", "text", at(0)),
            change(2, "edited", "at first", at(10)),
            change(3, "dropped", "text", at(10)),
            change(4, "edited", "after", at(11)),
            change(5, "dropped", None, at(11)),
        ],
    )


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "store"))


def test_deploy_writes_state_report_violations_and_responses(spark, estate, store):
    assert_rows_equal(
        deploy_environment(spark, estate, output_dir=store.root).select(*STATE_COLUMNS),
        DEPLOYED,
    )
    version = store.latest()
    assert_rows_equal(
        version.read("report").select("repo_id", "status"),
        [(1, "completed"), (2, "rejected")],
    )
    assert_rows_equal(
        version.read("violations").select("repo_id", "side", "item_name"),
        [(2, "source", "twice")],
    )
    assert_rows_equal(
        version.read("responses").select("item_name", "action"),
        [("new", "create"), ("edited", "update"), ("gone", "delete")],
    )

    assert_rows_equal(
        deploy_environment(spark, estate, output_dir=store.root).select(*STATE_COLUMNS),
        DEPLOYED,
    )
    assert not store.latest().has("responses")
    assert_rows_equal(
        store.versions()[0].read("state").select(*STATE_COLUMNS), DEPLOYED
    )


def test_failure_before_commit_leaves_no_version(spark, estate, store, monkeypatch):
    original_write = Version.write

    def fail_after_state_write(version, **tables):
        original_write(version, **tables)
        if "state" in tables:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Version, "write", fail_after_state_write)
        deploy_all_environments(spark, estate, output_dir=store.root)
    assert store.latest() is None

    report_df = deploy_all_environments(spark, estate, output_dir=store.root)
    assert_rows_equal(
        report_df.select("status", "n_create"),
        [("completed", 1), ("skipped", 0), ("rejected", 0)],
    )
    assert_rows_equal(store.latest().read("state").select(*STATE_COLUMNS), DEPLOYED)
    assert not store.latest().has("responses")


def test_fail_on_rejection_raises_after_deploying_valid_repos(spark, estate, store):
    with pytest.raises(DeploymentFailed):
        deploy_all_environments(
            spark,
            estate,
            environments=["prod"],
            fail_on_rejection=True,
            output_dir=store.root,
        )
    assert_rows_equal(store.latest().read("state").select(*STATE_COLUMNS), DEPLOYED)


def test_from_listing_ignores_stored_state(spark, estate, store):
    paths = {
        "settings_path": f"{estate}/deploy_settings.parquet",
        "source_path": f"{estate}/source_items.parquet",
        "listing_path": f"{estate}/workspace_items.parquet",
    }
    for from_listing in (False, True):
        report_df = deploy(
            spark,
            **paths,
            environments=["prod"],
            output_dir=store.root,
            from_listing=from_listing,
        )
        assert_rows_equal(report_df.select("repo_id", "n_create"), [(1, 1), (2, 0)])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"environment": "Prod"}, "no settings for environment: Prod"),
        ({"environment": ""}, "missing argument: environment"),
        ({"settings_path": "/no/such/table"}, "cannot read"),
    ],
)
def test_invalid_arguments_raise_input_error(
    spark, estate, store, arguments, complaint
):
    with pytest.raises(InputError, match=complaint):
        deploy_environment(spark, estate, output_dir=store.root, **arguments)
    assert store.latest() is None


def test_dry_run_writes_actions_but_not_state(spark, estate, store):
    actions_df = sync_plan(spark, estate, output_dir=store.root)
    assert_rows_equal(store.latest().read("actions"), actions_df)
    assert not store.latest().has("state")


def test_noop_deploy_after_dry_run_reuses_state_files(spark, estate, store):
    state_files = sorted(
        deploy_environment(spark, estate, output_dir=store.root).inputFiles()
    )
    for _ in range(2):
        sync_plan(spark, estate, output_dir=store.root)
        assert (
            sorted(
                deploy_environment(spark, estate, output_dir=store.root).inputFiles()
            )
            == state_files
        )
    with pytest.raises(InputError, match="another kind of job"):
        deploy_checkout(spark, estate, output_dir=store.root)


def test_responses_are_written_only_when_nonempty(spark, estate, store):
    assert run_responses(
        spark, estate, environment="test", output_dir=store.root
    ).isEmpty()
    assert store.latest() is None
    run_responses(spark, estate, output_dir=store.root)
    assert store.latest().read("responses").count() == 3


@pytest.mark.parametrize("asked", [True, False])
def test_responses_are_collected_only_when_enabled(spark, estate, store, asked):
    deploy_all_environments(
        spark, estate, collect_responses=asked, output_dir=store.root
    )
    assert store.latest().has("responses") == asked


def test_promotion_updates_prod_and_leaves_test_unchanged(spark, estate, store):
    promote_test_to_prod(spark, estate, output_dir=store.root)
    assert_rows_equal(
        store.latest().read("state").select(*STATE_COLUMNS),
        [("prod-1", 2, "edited", "tested"), *UNTOUCHED],
    )


def test_rollback_uses_deployed_state_and_preserves_previous_version(
    spark, estate, store
):
    deploy_environment(spark, estate, output_dir=store.root)
    restore_point = at(10 + 3600).replace(tzinfo=timezone(timedelta(hours=1)))
    actions_df = deploy_rollback(
        spark, estate, restore_point=restore_point, output_dir=store.root
    )
    assert_rows_equal(
        actions_df.select("item_name", "action", "change_id"),
        [
            ("edited", "restore", 2),
            ("dropped", "create", 3),
            ("new", "delete", None),
            ("old", "delete", None),
        ],
    )
    before_df, after_df = (
        version.read("state").select(*STATE_COLUMNS) for version in store.versions()
    )
    assert_rows_equal(before_df, DEPLOYED)
    assert_rows_equal(
        after_df,
        [
            LISTED[0],
            ("prod-1", 2, "edited", "at first"),
            ("prod-1", None, "dropped", "text"),
            *UNTOUCHED[1:],
        ],
    )


def test_deploy_checkout_replaces_all_files_of_changed_item(spark, tmp_path, store):
    checkout_files = {
        "bi/a.Report/kept": b"1",
        "bi/a.Report/pages/added": None,
        "n.Notebook/code": b"2",
        "README": b"",
    }
    deployed_files = [
        ("prod-1", "Report", "a", "kept", b"1"),
        ("prod-1", "Report", "a", "stale", b"1"),
        ("prod-1", "Report", "gone", "body", b"1"),
        ("prod-1", "Notebook", "n", "code", b"1"),
    ]
    columns = ("workspace_id", "item_type", "item_name", "file_path", "content")
    data_dir = write_tables(
        tmp_path,
        item_types=[
            {"item_type": name, "deployable": True} for name in ("Report", "Notebook")
        ],
        deploy_settings=[setting()],
        repo_files=[
            {"repo_id": 1, "path": path, "content": content}
            for path, content in checkout_files.items()
        ],
        workspace_files=[dict(zip(columns, row)) for row in deployed_files],
    )
    for expected in ([("a", "update"), ("gone", "delete")], [("a", "unchanged")]):
        assert_rows_equal(
            deploy_checkout(spark, data_dir, output_dir=store.root).select(
                "item_name", "action"
            ),
            expected,
        )
        assert_rows_equal(
            store.latest().read("state"),
            [
                deployed_files[0],
                ("prod-1", "Report", "a", "pages/added", None),
                deployed_files[3],
            ],
        )


def test_resume_is_idempotent(spark, awkward_dir, store):
    initial_queue_df = deploy_resume(spark, awkward_dir, output_dir=store.root)
    deploy_resume(spark, awkward_dir, output_dir=store.root)
    assert not initial_queue_df.isEmpty()
    assert_rows_equal(store.latest().read("queue"), initial_queue_df)
