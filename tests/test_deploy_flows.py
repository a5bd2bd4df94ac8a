"""Tests for config-driven, queued and release deployments, using synthetic configs and logs."""

import inspect
from collections import Counter, defaultdict

import pytest

from lockstep.deploy.from_config import deploy_from_config
from lockstep.deploy.promote import promote_test_to_prod
from lockstep.deploy.releases import release_outcomes
from lockstep.deploy.repository import deploy_repository
from lockstep.deploy.rollback import deploy_rollback
from lockstep.deploy.run_queue import deploy_run_queue
from lockstep.deploy.workspaces import deploy_all_environments
from lockstep.errors import DeploymentFailed, InputError
from lockstep.jobs import JOBS
from lockstep.operators.sync import CHANGE_ACTIONS
from lockstep.sql import get_job_sql
from lockstep.storage.versions import Version, VersionedStore
from lockstep.streaming.trigger import trigger_runs
from tests.support import (
    COMPLETED,
    FAILED,
    Stopped,
    assert_rows_equal,
    at,
    change,
    item,
    make_push,
    query_duckdb,
    read_rows,
    run,
    setting,
    write_tables,
)

pytest.importorskip("yaml")

FILE_COLUMNS = ("workspace_id", "item_type", "item_name", "file_path", "content")

# These jobs also take an environment, but resolve it from the runs or require a service or directory.
SETTINGS_INDEPENDENT_JOBS = (
    "push_lead_time",
    "stream_unserved_pushes",
    "publish_to_service",
    "deploy_directory",
    "table_sync",
)


def make_revision(
    repo_id,
    workspace_id,
    publish_skip="false",
    unpublish_skip="false",
    directory=".",
    revision_id=None,
):
    config_text = f"""
        core:
          workspace_id: {{prod: {workspace_id}}}
          repository_directory: {{prod: "{directory}"}}
          item_types_in_scope: {{prod: [Report]}}
        publish: {{skip: {{prod: {publish_skip}}}}}
        unpublish: {{skip: {{prod: {unpublish_skip}}}}}
        """
    return {
        "revision_id": revision_id or 10 * repo_id,
        "repo_id": repo_id,
        "committed_at": at(0),
        "config_text": config_text,
    }


def find_jobs_with_options(*options):
    job_params = {
        name: inspect.signature(job).parameters
        for name, job in JOBS.items()
        if name not in SETTINGS_INDEPENDENT_JOBS
    }
    return [
        (name, option)
        for name, params in job_params.items()
        for option in options
        if {option, "data_dir"} <= {*params}
    ]


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def checkouts(tmp_path_factory):
    content_by_path = {
        "bi/new.Report/a": b"12",
        "bi/edited.Report/a": None,
        "bi/same.Report/a": b"1",
        "out.Report/a": b"1",
    }
    repo_files = [(1, *file) for file in content_by_path.items()] + [
        (repo_id, "x.Report/a", b"1") for repo_id in range(2, 8)
    ]
    deployed_files = [
        ("w1", "Report", name, "a", b"1") for name in ("edited", "same", "gone")
    ]
    deployed_files += [
        ("w1", "Report", "edited", "b", b"1"),
        ("w1", "Notebook", "n", "a", b"1234"),
    ]
    deployed_files += [("shared", "Report", "x", "a", b"123")]
    return write_tables(
        tmp_path_factory.mktemp("checkouts"),
        item_types=[
            {"item_type": name, "deployable": True} for name in ("Report", "Notebook")
        ],
        config_revisions=[
            make_revision(1, "older", revision_id=9),
            make_revision(1, "w1", directory="bi"),
            make_revision(2, "w1", unpublish_skip="no"),
            make_revision(3, "shared"),
            make_revision(4, "shared"),
            make_revision(5, "w5", "true", "true"),
            make_revision(6, "w6"),
            make_revision(7, "w7"),
        ],
        repo_files=[
            dict(zip(("repo_id", "path", "content"), row))
            for row in [*repo_files, (6, "b/x.Report/a", b"1")]
        ],
        workspace_files=[dict(zip(FILE_COLUMNS, row)) for row in deployed_files],
        pushes=[
            make_push(1, 0, repo_id=3),
            make_push(2, 0, repo_id=7),
            make_push(3, 0, branch="topic"),
        ],
    )


def test_deploy_repository_uses_latest_config_and_is_idempotent(
    spark, checkouts, store
):
    undeployed_rows = [
        (2, 20, "invalid", 0, 0, None, None),
        (3, 30, "rejected", 0, 0, 1, 3),
        (4, 40, "rejected", 0, 0, 1, 3),
        (5, 50, "skipped", 0, 0, 0, 0),
        (6, 60, "rejected", 0, 0, 0, 0),
    ]
    report_df = (
        deploy_repository(spark, checkouts, output_dir=store.root)
        .filter("message <> ''")
        .drop("message")
    )
    assert_rows_equal(
        report_df,
        [
            (1, 10, "completed", 2, 1, 4, 7),
            (7, 70, "completed", 1, 0, 1, 1),
            *undeployed_rows,
        ],
    )
    first_version = store.latest()
    expected_responses = [
        (1, "new", "create"),
        (1, "edited", "update"),
        (1, "gone", "delete"),
        (7, "x", "create"),
    ]
    assert_rows_equal(
        first_version.read("responses").select("repo_id", "item_name", "action"),
        expected_responses,
    )
    assert_rows_equal(
        first_version.read("set_aside").filter("reason <> ''").select("repo_id"),
        [(2,), (3,), (4,), (6,)],
    )

    report_df = deploy_repository(spark, checkouts, output_dir=store.root).drop(
        "message"
    )
    assert_rows_equal(
        report_df,
        [
            (1, 10, "completed", 0, 0, 4, 7),
            (7, 70, "completed", 0, 0, 1, 1),
            *undeployed_rows,
        ],
    )
    assert not store.latest().has("responses")
    assert sorted(store.latest().read("state").inputFiles()) == sorted(
        first_version.read("state").inputFiles()
    )


def test_deployment_can_be_limited_to_named_or_queued_repositories(
    spark, checkouts, tmp_path, store
):
    trigger_runs(spark, checkouts, batches=1, output_dir=str(tmp_path / "queue"))
    report_df = deploy_repository(spark, checkouts, queue_dir=str(tmp_path / "queue"))
    assert_rows_equal(
        report_df.select("repo_id", "status"), [(3, "rejected"), (7, "completed")]
    )
    with pytest.raises(DeploymentFailed, match="1 "):
        deploy_repository(
            spark,
            checkouts,
            repositories=[2, 7],
            fail_on_rejection=True,
            output_dir=store.root,
        )
    assert_rows_equal(store.latest().read("responses").select("repo_id"), [(7,)])
    assert store.latest().read("state").count() == 7


def test_deploy_from_config_resumes_from_per_repository_state(spark, tmp_path, store):
    def deploy(name, revisions, source_items):
        tables = {
            "config_revisions": revisions,
            "source_items": source_items,
            "workspace_items": [item("listed")],
        }
        report_df = deploy_from_config(
            spark, write_tables(tmp_path / name, **tables), output_dir=store.root
        )
        return report_df.select("repo_id", "status", "n_publish", "n_unpublish")

    publish_only_revision = make_revision(1, "prod-1", unpublish_skip="null")
    full_sync_revision = make_revision(2, "prod-1")
    first_df = deploy(
        "first",
        [publish_only_revision, full_sync_revision, make_revision(3, "w3")],
        [item("a"), item("b"), item("c", repo_id=3)],
    )
    assert_rows_equal(
        first_df,
        [(1, "completed", 2, 0), (2, "completed", 0, 1), (3, "completed", 1, 0)],
    )
    assert store.latest().read("responses").count() == 4
    second_df = deploy(
        "second",
        [publish_only_revision, full_sync_revision, make_revision(3, "[")],
        [item("b")],
    )
    assert_rows_equal(
        second_df,
        [(1, "completed", 0, 0), (2, "completed", 0, 0), (3, "invalid", 0, 0)],
    )
    state_df = store.latest().read("state").select("repo_id", "item_name")
    assert_rows_equal(state_df, [(1, "listed"), (1, "a"), (1, "b"), (3, "c")])


def test_queue_processes_requests_once_and_retains_rejected_requests(
    spark, tmp_path, store, monkeypatch
):
    pushes = [
        make_push(1, 10),
        make_push(3, 11),
        make_push(2, 11),
        make_push(2, 11),
        make_push(4, 12, branch="Main"),
    ]
    pushes += [make_push(10 * repo_id, 0, repo_id=repo_id) for repo_id in range(2, 7)]
    tables = {
        "deploy_settings": [
            setting(1),
            setting(2),
            setting(4),
            setting(5, publish_skip=True, unpublish_skip=True),
        ],
        "deploy_runs": [
            run(1, 10),
            run(2, 20, log_text=FAILED),
            run(3, 20, environment="test"),
            run(4, 0, repo_id=2),
        ],
        "source_items": [
            item("a"),
            item("a", repo_id=2),
            item("a", repo_id=3),
            item(None, repo_id=4),
        ],
        "workspace_items": [item("gone")],
    }
    tables["deploy_settings"].append(setting(6, workspace_id=None))
    data_dir = write_tables(tmp_path / "data", pushes=pushes, **tables)
    original_write = Version.write

    def write_then_stop(version, **output_tables):
        original_write(version, **output_tables)
        if "settled" in output_tables:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Version, "write", write_then_stop)
        deploy_run_queue(spark, data_dir, output_dir=store.root)
    rejected_rows = [(4, 40, 1, "rejected", 0, 0), (6, 60, 1, "no_target", 0, 0)]
    assert_rows_equal(
        deploy_run_queue(spark, data_dir, output_dir=store.root)
        .filter("message <> ''")
        .drop("message"),
        [
            (1, 3, 2, "completed", 1, 1),
            (3, 30, 1, "no_target", 0, 0),
            (5, 50, 1, "skipped", 0, 0),
            *rejected_rows,
        ],
    )

    tables["deploy_settings"].append(setting(3))
    write_tables(tmp_path / "data", pushes=[*pushes, make_push(0, 10.5)], **tables)
    assert_rows_equal(
        deploy_run_queue(spark, data_dir, output_dir=store.root).drop("message"),
        [(1, 0, 1, "completed", 0, 0), (3, 30, 1, "completed", 1, 0), *rejected_rows],
    )
    assert_rows_equal(
        store.latest().read("state").select("workspace_id", "item_name"),
        [("prod-1", "a"), ("prod-3", "a")],
    )


def test_release_reports_every_prod_repository(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        deploy_settings=[
            *(setting(repo_id, "test") for repo_id in (1, 3, 5, 6, 7)),
            *(setting(repo_id) for repo_id in (1, 2, 4, 5)),
            setting(3, workspace_id=None),
            setting(4, "test", workspace_id="shared"),
            setting(4, "dev", workspace_id="shared"),
            setting(6, publish_skip=True, unpublish_skip=True),
        ],
        workspace_items=[
            item("a", item_id=1),
            item("gone", item_id=2),
            item("a", item_id=3, workspace_id="test-1", description="reworded"),
            *[item("twice", item_id=4, workspace_id="prod-5")] * 2,
        ],
        item_changes=[
            change(1, "a", "text", at(0)),
            change(2, "b", "x", at(1)),
            change(3, "c", "x", at(days=30)),
        ],
    )
    outcomes = {
        "promote": [
            ("completed", 2),
            ("no_workspace", 0),
            ("no_workspace", 0),
            ("rejected", 0),
            ("rejected", 0),
        ],
        "rollback": [
            ("completed", 1),
            ("completed", 0),
            ("no_workspace", 0),
            ("completed", 0),
            ("completed", 1),
        ],
    }
    report_df = release_outcomes(spark, data_dir, output_dir=str(tmp_path / "store"))
    expected = [
        (n, kind, *row)
        for kind, rows in outcomes.items()
        for n, row in enumerate([*rows, ("skipped", 0)], 1)
    ]
    assert_rows_equal(report_df.drop("message"), expected)
    reasons = [
        "no settings for test",
        "in prod, no workspace",
        "in test, other settings",
        "repeated key",
    ]
    rejected_rows = (
        report_df.filter("kind = 'promote' AND repo_id BETWEEN 2 AND 5")
        .orderBy("repo_id")
        .collect()
    )
    assert all(
        reason in row.message
        for reason, row in zip(reasons, rejected_rows, strict=True)
    )
    for kind in outcomes:
        assert (
            VersionedStore(spark, f"{tmp_path}/store/{kind}")
            .latest()
            .read("responses")
            .count()
            == 2
        )


def test_queue_matches_full_deployment_for_pushed_repositories(spark, data_dir):
    successful_run_starts = defaultdict(list)
    pending_pushes = defaultdict(set)
    for row in read_rows(data_dir, "deploy_runs"):
        if row["environment"] == "prod" and COMPLETED in (
            row["log_text"] or ""
        ).replace("\r\n", "\n").split("\n"):
            successful_run_starts[row["repo_id"]].append(row["started_at"])
    for row in read_rows(data_dir, "pushes"):
        if row["branch"] == "main" and all(
            start < row["pushed_at"] for start in successful_run_starts[row["repo_id"]]
        ):
            pending_pushes[row["repo_id"]].add((row["pushed_at"], row["push_id"]))
    outcomes = defaultdict(lambda: ("no_target", 0, 0))
    for row in query_duckdb(data_dir, get_job_sql(deploy_all_environments)).to_pylist():
        if row["environment"] == "prod" and row["workspace_id"] is not None:
            outcomes[row["repo_id"]] = (
                row["status"],
                row["n_create"] + row["n_update"],
                row["n_delete"],
            )
    expected = [
        (repo_id, max(pushes)[1], len(pushes), *outcomes[repo_id])
        for repo_id, pushes in pending_pushes.items()
    ]
    assert_rows_equal(deploy_run_queue(spark, data_dir).drop("message"), expected)


def test_release_response_counts_match_reference_sql(spark, data_dir):
    promote_rows, rollback_rows = (
        query_duckdb(data_dir, get_job_sql(job)).to_pylist()
        for job in (promote_test_to_prod, deploy_rollback)
    )
    step_counts = Counter(
        (row["repo_id"], "promote")
        for row in promote_rows
        if row["action"] in CHANGE_ACTIONS
    )
    step_counts.update((row["repo_id"], "rollback") for row in rollback_rows)
    prod_repo_ids = [
        row["repo_id"]
        for row in read_rows(data_dir, "deploy_settings")
        if row["environment"] == "prod"
    ]
    expected = [
        (repo_id, kind, step_counts[repo_id, kind])
        for repo_id in prod_repo_ids
        for kind in ("promote", "rollback")
    ]
    assert_rows_equal(
        release_outcomes(spark, data_dir).select("repo_id", "kind", "n_responses"),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "option"),
    find_jobs_with_options("environment", "environments", "origin", "destination"),
)
def test_unknown_environment_raises_input_error(spark, awkward_dir, name, option):
    with pytest.raises(InputError, match="no settings for environment: prdo"):
        JOBS[name](
            spark,
            awkward_dir,
            **{option: ["prod", "prdo"] if option == "environments" else "prdo"},
        )


@pytest.mark.parametrize(
    ("name", "option"),
    find_jobs_with_options(
        "config_path", "settings_path", "checkout_path", "queue_dir"
    ),
)
def test_empty_path_raises_input_error(spark, awkward_dir, name, option):
    with pytest.raises(InputError):
        JOBS[name](spark, awkward_dir, **{option: ""})


@pytest.mark.parametrize(
    ("name", "option"), find_jobs_with_options("fail_on_rejection")
)
def test_fail_on_rejection_raises_for_every_deployment_job(
    spark, tmp_path, name, option
):
    tables = {
        "deploy_settings": [setting(workspace_id=None)],
        "config_revisions": [make_revision(1, "null")],
    }
    with pytest.raises(DeploymentFailed):
        JOBS[name](
            spark,
            write_tables(tmp_path, pushes=[make_push(1, 0)], **tables),
            **{option: True},
        )
