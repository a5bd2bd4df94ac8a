"""Small test cases with hand-written expected rows, covering ties, nulls, duplicates and boundary values.

All logs in this file are synthetic.
"""

from datetime import date

import pytest

from lockstep.jobs import JOBS
from tests.support import (
    COMPLETED,
    FAILED,
    assert_rows_equal,
    at,
    change,
    item,
    make_push,
    run,
    setting,
    write_tables,
)

KNOWN_TYPES = [
    {"item_type": "Report", "deployable": True},
    {"item_type": "Dashboard", "deployable": False},
]


@pytest.fixture
def result(spark, tmp_path, request):
    """Return a function that runs a job on the given tables. The test must be named ``test_<job name>``."""
    return lambda **tables: JOBS[request.node.name.removeprefix("test_")](
        spark, write_tables(tmp_path, **tables)
    )


def response(response_id, item_name, http_status, seconds, phase="publish", run_id=1):
    response_fields = {
        "response_id": response_id,
        "run_id": run_id,
        "phase": phase,
        "http_status": http_status,
    }
    return {**item(item_name), **response_fields, "responded_at": at(seconds)}


def test_settings_check(result):
    settings = [
        setting(1, repository_directory="bi"),
        setting(2, workspace_id=None, item_types_in_scope=None),
        setting(3, workspace_id=None, item_types_in_scope=[]),
        setting(4, workspace_id="shared", item_types_in_scope=["Report", None]),
        setting(
            4,
            "test",
            workspace_id="shared",
            item_types_in_scope=["Dashboard", "report"],
        ),
        setting(5, "Prod", repository_directory="bi"),
    ]
    folders = {1: "bi/deep", 2: None, 4: ".", 5: "bi_old", 6: "."}
    source = [
        item("a", repo_id=repo_id, folder=folder, item_type=None)
        for repo_id, folder in folders.items()
    ]
    problems = {
        (2, "prod"): "no_workspace empty_scope",
        (3, "prod"): "no_workspace empty_scope empty_directory",
        (4, "prod"): "shared_workspace bad_type",
        (4, "test"): "shared_workspace bad_type",
        (5, "Prod"): "empty_directory",
        (5, "prod"): "no_settings",
        (6, "prod"): "no_settings",
    }
    expected = [
        (*key, problem) for key, names in problems.items() for problem in names.split()
    ]
    assert_rows_equal(
        result(deploy_settings=settings, source_items=source, item_types=KNOWN_TYPES),
        expected,
    )


def test_resolve_targets(result):
    explicit_setting = setting(
        1,
        "test",
        repository_directory="bi",
        item_types_in_scope=["B", None, "B"],
        publish_skip=True,
    )
    settings = [
        {"repo_id": 1, "environment": "prod"},
        explicit_setting,
        setting(1, "dev"),
        setting(2, "Prod"),
    ]
    expected = [
        (1, "prod", "Report", None, None, ".", [], False, True),
        (1, "test", "Report", None, "test-1", "bi", ["B", None, "B"], True, False),
    ]
    source = [item(None), item(None), item("a", repo_id=2)]
    assert_rows_equal(
        result(deploy_settings=settings, source_items=source), expected * 2
    )


def test_scope_filter(result):
    settings = [
        setting(
            1,
            repository_directory="b_",
            item_types_in_scope=["Report", "Report", None],
            publish_skip=True,
        ),
        setting(2),
        setting(3, item_types_in_scope=None),
        setting(4, "test"),
    ]
    source = [
        item("a", folder=folder)
        for folder in ("b_", "b_", "b_/x", "bi", "b_old", "B_", None)
    ]
    source += [
        item("a", folder="b_", item_type=item_type) for item_type in (None, "report")
    ]
    source += [item(None, repo_id=repo_id, folder=None) for repo_id in (2, 3, 4)]
    in_scope_df = result(deploy_settings=settings, source_items=source).select(
        "repo_id", "item_name", "folder"
    )
    assert_rows_equal(
        in_scope_df, [(1, "a", "b_"), (1, "a", "b_"), (1, "a", "b_/x"), (2, None, None)]
    )


def test_scope_coverage(result):
    settings = [
        setting(1, repository_directory="bi", publish_skip=None),
        setting(1, "test", publish_skip=True),
    ]
    source = [
        *[item("a", folder="bi")] * 3,
        item("b", folder=None),
        item("c", folder="bi", item_type=None),
    ]
    expected = [
        ("prod", "Report", False, 1, 0, 0, 3, 0.75),
        ("prod", None, False, 0, 1, 0, 0, 0.0),
        ("prod", None, True, 1, 1, 0, 3, 0.6),
        ("test", "Report", False, 0, 0, 4, 0, 0.0),
        ("test", None, False, 0, 1, 0, 0, 0.0),
        ("test", None, True, 0, 1, 4, 0, 0.0),
    ]
    assert_rows_equal(
        result(deploy_settings=settings, source_items=[*source, item("d", repo_id=2)]),
        expected,
    )


def test_unmanaged_items(result):
    settings = [
        setting(1, publish_skip=True),
        setting(2, "dev", workspace_id="prod-1", item_types_in_scope=["Model"]),
    ]
    listing = [
        item("a", item_id=1),
        item("b", item_id=2, item_type="Model"),
        *[item("c", "é", item_id=3, item_type="report", modified_at=at(5))] * 2,
        item("c", None, item_id=4, item_type="report"),
        item("d", item_id=5, workspace_id="stray"),
    ]
    expected = [
        ("prod-1", "report", "out_of_scope", 2, 2, at(5)),
        ("stray", "Report", "unknown_workspace", 1, 4, None),
    ]
    assert_rows_equal(
        result(deploy_settings=settings, workspace_items=listing), expected
    )


def test_key_violations(result):
    source = [
        item("once"),
        *[item("twin")] * 2,
        item(None),
        *[item("notes", item_type="Notebook")] * 2,
    ]
    listing = [
        item("once"),
        item("odd", description=""),
        *[item("odd")] * 2,
        item(None, "x"),
        item(None, None),
    ]
    expected = [
        (1, "prod", "source", "Report", "twin", "repeated", 2, 1),
        (1, "prod", "source", "Report", None, "null_name", 1, 1),
        (1, "prod", "target", "Report", "odd", "repeated", 3, 2),
        (1, "prod", "target", "Report", None, "null_name", 2, 2),
    ]
    settings = [setting(publish_skip=True, unpublish_skip=True)]
    assert_rows_equal(
        result(deploy_settings=settings, source_items=source, workspace_items=listing),
        expected,
    )


def test_incremental_plan(result):
    runs = [run(1, 100), run(2, 200, log_text=FAILED), run(3, 300, environment="test")]
    changes = [
        change(1, "on the mark", "x", at(100)),
        *[change(2, "late", "old", at(10), received_at=at(101))] * 2,
        change(3, "late", "new", at(20)),
        change(5, "tie", None, at(150)),
        change(4, "tie", "x", at(150)),
        change(6, "draft", "x", at(150), branch="topic"),
        change(7, "gone", None, at(0), repo_id=2, folder="bi"),
        change(8, "held", "x", at(0), repo_id=2, folder="bi"),
        change(9, "moved out", "x", at(0), repo_id=2, folder="bi"),
        change(10, "moved out", "x", at(1), repo_id=2, folder="attic"),
    ]
    settings = [
        setting(1),
        setting(2, repository_directory="bi", publish_skip=True, unpublish_skip=None),
    ]
    plan_df = result(
        deploy_settings=settings, deploy_runs=runs, item_changes=changes
    ).drop("repo_id", "item_type")
    expected = [
        ("late", "publish", 3, 1),
        ("tie", "delete", 5, 2),
        ("gone", "keep", 7, 1),
    ]
    assert_rows_equal(plan_df, [*expected, ("held", "skip_publish", 8, 1)])


def test_definition_diff(result):
    definition_pairs = {
        "equal": (None, None),
        "spacing": ("a \t\r\n\nb", "a\nb\n"),
        "indented": (" a", "a"),
        "reordered": ("a\nb", "b\na"),
        "repeats": ("a\na\na\nb", "a\na\nc\nd\ne"),
        "emptied": (None, ""),
        "twice": ("a", "b"),
    }
    source, listing = (
        [item(name, pair[side]) for name, pair in definition_pairs.items()]
        for side in (0, 1)
    )
    diff_df = result(
        deploy_settings=[setting()],
        source_items=source,
        workspace_items=[*listing, listing[-1]],
    )
    expected = [
        ("spacing", 2, 0, 0, True),
        ("indented", 0, 1, 1, False),
        ("reordered", 2, 0, 0, False),
        ("repeats", 2, 2, 3, False),
        ("emptied", 0, 0, 0, True),
    ]
    assert_rows_equal(diff_df.drop("repo_id", "item_type"), expected)


def test_unmet_dependencies(result):
    dependent = item(
        "top",
        folder="bi",
        needs=["brought", "absent", "absent", "elsewhere", "doomed", None],
    )
    dependent["depends_on"] += [
        {"item_type": "Model", "item_name": name} for name in ("unlisted", "deployed")
    ]
    source = [
        dependent,
        item("brought", folder="bi"),
        item("elsewhere"),
        item("unlisted", folder="bi", item_type="Model"),
    ]
    listing = [item("doomed"), item("deployed", item_type="Model")]
    settings = [
        setting(repository_directory="bi"),
        setting(1, "test", publish_skip=True),
    ]
    unmet_df = result(
        deploy_settings=settings, source_items=source, workspace_items=listing
    )
    reasons = {
        "absent": "not_in_repository",
        "elsewhere": "outside_directory",
        "doomed": "unpublished",
        "unlisted": "out_of_scope",
    }
    assert_rows_equal(unmet_df.select("needed_name", "reason"), list(reasons.items()))


def test_change_feed_audit(result):
    source = [item("agrees", "other"), item("agrees"), item("blank", None), item(None)]
    source += map(item, ("unseen", "deleted", "stale", "stale"))
    changes = [
        change(1, "agrees", "text", at(0)),
        change(2, "blank", None, at(0), is_delete=False),
        change(3, "unseen", "text", at(0), branch="Main"),
        change(5, "deleted", None, at(0)),
        change(4, "deleted", "text", at(0)),
        change(7, "stale", "text", at(0)),
        change(6, "stale", "Text", at(1)),
        change(8, "lost", "text", at(0)),
        change(9, "rightly gone", None, at(0)),
    ]
    expected = [
        ("unseen", "missing_in_feed", None),
        ("deleted", "deleted_in_feed", 5),
        ("stale", "definition_differs", 6),
        ("lost", "missing_in_snapshot", 8),
    ]
    assert_rows_equal(
        result(source_items=source, item_changes=changes).drop("repo_id", "item_type"),
        expected,
    )


def test_workspace_drift(result):
    names = ("current", "behind", "unmerged", "edited", "untracked", None)
    listing = [item(name, item_id=item_id) for item_id, name in enumerate(names)] * 2
    changes = [
        change(1, "current", "text", at(0)),
        change(2, "current", "text", at(0)),
        change(3, "current", "draft", at(9), branch="topic"),
        change(4, "behind", "text", at(0)),
        *[change(5, "behind", None, at(1))] * 2,
        change(6, "behind", "new", at(2)),
        change(7, "behind", "text", at(3), branch="topic"),
        change(8, "unmerged", "text", at(0), branch=None),
        change(9, "edited", "text", at(0), is_delete=True),
        change(10, "untracked", "text", at(0), repo_id=2),
    ]
    drift_df = result(
        deploy_settings=[setting()], workspace_items=listing, item_changes=changes
    )
    expected = [
        (0, "current", 2, 0),
        (1, "behind", 4, 2),
        (2, "unmerged", 8, None),
        (3, "edited", None, None),
    ]
    assert_rows_equal(
        drift_df.select("item_id", "origin", "change_id", "n_behind"),
        [*expected, (4, "untracked", None, None)],
    )


def test_branch_preview(result):
    on_main = {
        "updated": ("a", 0),
        "contested": ("a", 6),
        "deleted": ("a", 0),
        "same": ("b", 6),
        "revived": (None, 0),
    }
    on_topic = dict.fromkeys(
        ("new", "updated", "contested", "same", "revived"), "b"
    ) | {"deleted": None, "void": None}
    changes = [
        change(n, name, text, at(seconds))
        for n, (name, (text, seconds)) in enumerate(on_main.items())
    ]
    changes += [
        change(n, name, text, at(5), branch="topic")
        for n, (name, text) in enumerate(on_topic.items(), 10)
    ] * 2
    changes += [
        change(20, "contested", "c", at(7), branch="topic"),
        change(21, "notes", "b", at(5), branch="other", item_type="Notebook"),
        change(22, "tagged", "b", at(5), branch=None),
    ]
    assert_rows_equal(result(item_changes=changes), [(1, "topic", 2, 2, 1, 2, 1)])


def test_verify_deployment(result):
    responses = [
        response(1, "there", 200, 0),
        *[response(2, "missing", 299, 0)] * 2,
        response(3, "missing", 300, 1, "unpublish"),
        response(5, "lingering", 200, 2, "unpublish"),
        response(4, "lingering", 200, 2),
        response(6, "timed out", None, 0),
        response(7, "unknown run", 200, 0, run_id=9),
        response(8, "no workspace", 200, 0, run_id=2),
    ]
    mismatches_df = result(
        deploy_settings=[setting(), setting(1, "test", workspace_id=None)],
        deploy_runs=[run(1, 0), run(2, 0, environment="test")],
        workspace_items=[
            item("there"),
            item("Missing"),
            item("lingering"),
            item("lingering"),
        ],
        service_responses=responses,
    )
    expected = [
        ("prod-1", "missing", "missing", 1, at(0)),
        ("prod-1", "lingering", "still_there", 1, at(2)),
    ]
    assert_rows_equal(mismatches_df.drop("item_type"), expected)


def test_retry_queue(result):
    responses = [
        response(1, "recovered", 500, 0),
        response(2, "recovered", 299, 0),
        response(3, "relapsed", 500, 0),
        response(4, "relapsed", 200, 1),
        *[response(5, "relapsed", 400, 2)] * 2,
        response(6, "relapsed", None, 3, "unpublish", run_id=2),
        response(7, "refused", 499, 0),
        response(8, "refused", 200, 1, run_id=9),
        response(9, "throttled", 429, 0),
        response(10, "broken", 500, 0),
    ]
    queue_df = result(deploy_runs=[run(1, 0), run(2, 0)], service_responses=responses)
    expected = [
        ("relapsed", "unpublish", None, 2, at(2), True),
        ("refused", "publish", 499, 1, at(0), False),
        ("throttled", "publish", 429, 1, at(0), True),
        ("broken", "publish", 500, 1, at(0), True),
    ]
    assert_rows_equal(queue_df.drop("repo_id", "environment", "item_type"), expected)


def test_daily_run_report(result):
    runs = [
        run(1, 0, 0),
        run(2, 10, 15, repo_id=2, log_text=f"start\r\n{COMPLETED}\r\n"),
        run(3, 10, 9),
        run(4, 10, None, exit_code=None),
        run(5, 86399, 90000, log_text=f"Message: {COMPLETED}"),
        run(6, 86400, 86401, log_text=None, exit_code=1),
    ]
    expected = [
        (date(2025, 3, 9), "prod", 5, 2, 4, 1, 1, 2.5),
        (date(2025, 3, 10), "prod", 1, 1, 0, 0, 0, None),
    ]
    assert_rows_equal(result(deploy_runs=runs), expected)


def test_push_lead_time(result):
    pushes = [
        make_push(1, 0),
        make_push(1, 0),
        make_push(2, 50),
        make_push(3, 51),
        make_push(4, 61),
        {**make_push(5, 0), "branch": "Main"},
    ]
    runs = [
        run(1, 10, 11, push_id=1, log_text=FAILED),
        run(2, 20, None, push_id=1),
        run(3, 30, 31, environment="test"),
        run(5, 50, 55, push_id=1),
        run(4, 50, 70, push_id=2),
        run(6, 60, 41),
    ]
    expected = [
        (1, 4, 70.0, False),
        (2, 4, 20.0, True),
        (3, 6, -10.0, False),
        (4, None, None, None),
    ]
    assert_rows_equal(
        result(pushes=pushes, deploy_runs=runs).drop("repo_id", "pushed_at"), expected
    )


def test_outage_spells(result):
    runs = [
        run(1, 0),
        run(2, 10, log_text=FAILED),
        run(3, 20, log_text=None),
        run(4, 30, log_text=""),
        run(5, 30, exit_code=1),
        run(6, 30, log_text=FAILED),
        run(7, 40, environment="Prod"),
    ]
    assert_rows_equal(
        result(deploy_runs=runs),
        [(1, "prod", 2, at(10), 2, 5, 20.0), (1, "prod", 6, at(30), 1, None, None)],
    )


def test_needless_runs(result):
    changes = [
        change(1, "notes", "x", at(0), item_type="Notebook"),
        change(2, "a", "x", at(0), push_id=1),
        change(3, "notes", "x", at(0), item_type="Notebook"),
        change(4, "a", None, at(0)),
        change(5, "a", "x", at(0), repo_id=2),
    ]
    runs = [
        run(1, 0, 100, push_id=1),
        run(2, 0, 7, push_id=3),
        run(3, 9, 0, push_id=3),
        run(4, 0, None, push_id=4),
    ]
    runs += [
        run(5, 0, 100),
        run(6, 0, 100, push_id=99),
        run(7, 0, 100, push_id=5, repo_id=2),
    ]
    settings = [setting(1, unpublish_skip=None), setting(2)]
    assert_rows_equal(
        result(deploy_settings=settings, item_changes=changes, deploy_runs=runs),
        [(1, "prod", 4, 3, 7.0)],
    )


def test_agent_load(result):
    spans_by_agent = {
        "a": [(0, 10), (5, 20), (5, 6), (30, 31)],
        "b": [(0, 10), (10, 20), (15, 15), (18, 12), (1, None)],
    }
    runs = [
        run(n, *span, agent=agent)
        for agent, spans in spans_by_agent.items()
        for n, span in enumerate(spans, 10 * len(spans))
    ]
    assert_rows_equal(
        result(deploy_runs=[*runs, run(1, 0, 9)]),
        [("a", 4, 3, 21.0, 5.0), ("b", 2, 1, 20.0, 0.0)],
    )


def test_failure_causes(result):
    traceback_log = "Message: hidden\nTraceback (most recent call last):\n  File 'x', line 3\nKeyError: 'NAME'\ncleaning up"
    runs = [
        run(1, 0, log_text=f"{FAILED}\nMessage: 3 items refused"),
        run(
            2,
            5,
            log_text=f"{FAILED}\r\nMessage: 41 items refused\r\n",
            repo_id=2,
            exit_code=1,
        ),
        run(3, 1, log_text=traceback_log, exit_code=1),
        run(4, 2, log_text="Message: "),
        run(5, 3, log_text=None),
        run(6, 4, log_text=f"{COMPLETED}\nMessage: fine"),
    ]
    expected = [
        ("prod", "reported", "# items refused", 2, 2, 1, at(0), at(5)),
        ("prod", "exception", "KeyError: 'NAME'", 1, 1, 0, at(1), at(1)),
        ("prod", "unexplained", None, 1, 1, 1, at(2), at(2)),
    ]
    assert_rows_equal(result(deploy_runs=runs), expected)


def test_tool_version_report(result):
    runs = [
        run(
            1, 0, log_text=f"Python 3.11\r\nInstalled deploy-client 1.0\r\n{COMPLETED}"
        ),
        run(
            2,
            5,
            log_text=f"Python 3.11\nInstalled deploy-client 1.0\nInstalled deploy-client 1.1\n{FAILED}",
        ),
        run(3, 9, log_text="Uses Python 2.7"),
        run(4, 9, log_text=None),
    ]
    expected = [
        ("python", "3.11", at(0), at(5), 2, 1, 0.5),
        ("client", "1.0", at(0), at(0), 1, 0, 0.0),
        ("client", "1.1", at(5), at(5), 1, 1, 1.0),
    ]
    assert_rows_equal(result(deploy_runs=runs), expected)
