"""Test config parsing and compare the config jobs against pure-Python reference implementations.

All inline configs, including the malformed ones, are synthetic.
"""

from collections import defaultdict
from operator import itemgetter

import pytest

from lockstep.deploy.from_config import deploy_from_config
from lockstep.errors import InputError
from lockstep.plans.config_changes import config_diff, config_history
from lockstep.sources.config_text import parse_config
from lockstep.sources.configs import config_load
from lockstep.storage.versions import VersionedStore
from tests.support import assert_rows_equal, read_rows

yaml = pytest.importorskip("yaml")

SETTING_SPECS = {
    "workspace_id": ("core", "workspace_id", str),
    "repository_directory": ("core", "repository_directory", str),
    "item_types_in_scope": ("core", "item_types_in_scope", list),
    "publish_skip": ("publish", "skip", bool),
    "unpublish_skip": ("unpublish", "skip", bool),
}


def _read(text):
    """Parse a config, asserting that a long trailing comment does not change its error or entries."""
    config, padded_config = parse_config(text), parse_config(
        f"{text or ''}\n# {'long ' * 4_000}"
    )
    assert (config["error"], config["entries"]) == (
        padded_config["error"],
        padded_config["entries"],
    )
    return config


@pytest.mark.parametrize(
    ("text", "entry"),
    [
        (
            "core:\r\n  workspace_id: # where\r\n    prod: 'it''s #1'\r\n",
            {"workspace_id": "it's #1"},
        ),
        (
            "﻿---\ncore: {workspace_id: {prod: 2025-01-01}}",
            {"workspace_id": "2025-01-01"},
        ),
        (
            "core: {workspace_id: {prod: !!str 12}, repository_directory: {prod: no}}",
            {"workspace_id": "12", "repository_directory": "no"},
        ),
        (
            "core: {workspace_id: {prod: 1_000}, other: [1]}\nowner: 5",
            {"workspace_id": "1_000"},
        ),
        ("core: {workspace_id: {prod: 'null'}}", {"workspace_id": "null"}),
        (
            'core:\n  item_types_in_scope:\n    prod:\n    - B\n    -\n    - "B"',
            {"item_types_in_scope": ["B", None, "B"]},
        ),
        (
            "usual: &usual [A, ~]\ncore: {item_types_in_scope: {prod: *usual}}",
            {"item_types_in_scope": ["A", None]},
        ),
        (
            "publish: {skip: {prod: TRUE}}\nunpublish: {skip: {prod: false}}",
            {"publish_skip": True, "unpublish_skip": False},
        ),
        ('core:\n  workspace_id:\n    prod:\t"w1"\t', {"workspace_id": "w1"}),
        ("core:\n  workspace_id:\n    prod: w1\t# note", {"workspace_id": "w1"}),
        (
            "core: {item_types_in_scope: {prod: [A,\tB]}}",
            {"item_types_in_scope": ["A", "B"]},
        ),
        (
            "# one\u2028comment: [\ncore: {workspace_id: {prod: a\u2029b}}",
            {"workspace_id": "a\u2029b"},
        ),
        (
            'core: {workspace_id: {prod: "a\x85b\\U000F0000\\L"}}',
            {"workspace_id": "a\x85b\U000f0000\u2028"},
        ),
        ("core:\npublish:\n  skip:\n    prod:\n", {}),
    ],
)
def test_parses_yaml_syntax_variants(text, entry):
    assert _read(text) == {
        "error": None,
        "detail": None,
        "entries": [{"environment": "prod", **entry}],
    }


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "# only a comment",
        "words",
        "- a",
        "a:\n\tb: c",
        'a: "cut',
        "a: 1\n---\nb: 2",
        "a: {b: 1, b: 2}",
        "a: \x00",
        "a: *nowhere",
    ],
)
def test_empty_or_malformed_config_is_unreadable(text):
    assert _read(text)["error"] == "unreadable"


def test_parser_handles_deep_nesting_and_recursive_aliases():
    assert parse_config("a: " + "[" * 200_000)["error"] == "unreadable"
    assert parse_config("a: &loop [*loop]")["error"] is None


@pytest.mark.parametrize(
    "text",
    [
        "core: words",
        "publish: {skip: true}",
        "unpublish: {skip: {prod: no}}",
        "unpublish: {skip: {prod: 'false'}}",
        "unpublish: {skip: {prod: !!bool maybe}}",
        "core: {workspace_id: {prod: 1e3}}",
        "core: {workspace_id: {prod: 0o17}}",
        "core: {workspace_id: {~: w}}",
        "core: {item_types_in_scope: {prod: Report}}",
        "core: {item_types_in_scope: {prod: [Report, 5]}}",
    ],
)
def test_rejects_invalid_value_types(text):
    assert _read(text)["error"] == "bad_value"


def _reference_parse_config(text):
    """Return (error, values by environment and column). Only valid for text that parses the same in YAML 1.1 and 1.2."""
    try:
        document = yaml.safe_load(text or "")
    except yaml.YAMLError:
        document = None
    if not isinstance(document, dict):
        return "unreadable", {}
    error, values = None, defaultdict(dict)
    for column, (section, key, expected_type) in SETTING_SPECS.items():
        node = document
        for segment in (section, key):
            node = node.get(segment)
            if not isinstance(node, dict):
                error = error if node is None else "bad_value"
                node = {}
        for environment, value in node.items():
            values[environment][column] = value
            error = error if isinstance(value, expected_type | None) else "bad_value"
    return error, values


def _read_latest_revisions(data_dir):
    revisions = sorted(
        read_rows(data_dir, "config_revisions"),
        key=itemgetter("committed_at", "revision_id"),
    )
    return {row["repo_id"]: row for row in revisions}


def test_config_load(spark, data_dir, tmp_path):
    expected, quarantined = [], []
    for revision in read_rows(data_dir, "config_revisions"):
        ids, (error, values) = (
            revision["revision_id"],
            revision["repo_id"],
        ), _reference_parse_config(revision["config_text"])
        if error := error or (None if values else "no_environment"):
            expected.append((*ids, *[None] * 6, error))
            quarantined.append((ids[0], revision["config_text"], error))
        else:
            expected += [
                (*ids, environment, *map(entry.get, SETTING_SPECS), None)
                for environment, entry in values.items()
            ]

    assert_rows_equal(config_load(spark, data_dir, output_dir=str(tmp_path)), expected)
    version = VersionedStore(spark, str(tmp_path)).latest()
    assert_rows_equal(
        version.read("quarantine").select("revision_id", "config_text", "error"),
        quarantined,
    )
    assert version.read("settings").count() == len(expected) - len(quarantined)


def _reference_diff_settings(before, after):
    def normalize_value(value):
        if isinstance(value, list):
            return ",".join(sorted(set(value) - {None}))
        return str(value).lower() if isinstance(value, bool) else value

    for environment in {*before, *after}:
        for column in SETTING_SPECS:
            old, new = (
                normalize_value(settings.get(environment, {}).get(column))
                for settings in (before, after)
            )
            if old != new:
                yield environment, column, old, new, (column, new) == (
                    "unpublish_skip",
                    "false",
                )


def test_config_diff(spark, data_dir):
    settings = read_rows(data_dir, "deploy_settings")
    expected = []
    for repo_id, revision in _read_latest_revisions(data_dir).items():
        error, proposed = _reference_parse_config(revision["config_text"])
        current = {
            row["environment"]: row for row in settings if row["repo_id"] == repo_id
        }
        if not error:
            expected += [
                (repo_id, revision["revision_id"], *diff)
                for diff in _reference_diff_settings(current, proposed)
            ]
    assert_rows_equal(config_diff(spark, data_dir), expected)


def test_config_history(spark, data_dir):
    previous_by_repo, expected = defaultdict(dict), []
    for revision in sorted(
        read_rows(data_dir, "config_revisions"),
        key=itemgetter("committed_at", "revision_id"),
    ):
        error, values = _reference_parse_config(revision["config_text"])
        if not error:
            ids = itemgetter("repo_id", "revision_id", "committed_at")(revision)
            expected += [
                (*ids, *diff)
                for diff in _reference_diff_settings(
                    previous_by_repo[revision["repo_id"]], values
                )
            ]
            previous_by_repo[revision["repo_id"]] = values
    assert_rows_equal(config_history(spark, data_dir), expected)


def _reference_deploy(entry, source, listing):
    """Return (status, published count, unpublished count, resulting workspace state) for one repository."""
    if entry.get("workspace_id") is None or any(
        not isinstance(entry[name], SETTING_SPECS[name][2] | None) for name in entry
    ):
        return "invalid", 0, 0, []
    scope = set(entry.get("item_types_in_scope") or []) - {None}
    directory = entry.get("repository_directory")

    def to_keyed_items(rows):
        return [
            (
                (row["item_type"], row["item_name"]),
                (row["definition"], row["description"]),
            )
            for row in rows
        ]

    def is_in_directory(folder):
        return directory in (None, ".") or (
            folder is not None and f"{folder}/".startswith(f"{directory}/")
        )

    workspace_items = to_keyed_items(
        row for row in listing if row["workspace_id"] == entry["workspace_id"]
    )
    source_items = to_keyed_items(
        row
        for row in source
        if row["item_type"] in scope and is_in_directory(row["folder"])
    )
    target_items = [
        (key, content) for key, content in workspace_items if key[0] in scope
    ]
    if any(
        len(dict(items)) < len(items) or any(key[1] is None for key, _ in items)
        for items in (source_items, target_items)
    ):
        return "rejected", 0, 0, []
    if entry.get("publish_skip") and entry.get("unpublish_skip"):
        return "skipped", 0, 0, []
    upserts = (
        {} if entry.get("publish_skip") else dict(set(source_items) - set(target_items))
    )
    deleted_keys = (
        dict(target_items).keys() - dict(source_items).keys()
        if entry.get("unpublish_skip") is False
        else set()
    )
    unchanged_items = [
        (key, content)
        for key, content in workspace_items
        if key not in upserts and key not in deleted_keys
    ]
    return (
        "completed",
        len(upserts),
        len(deleted_keys),
        unchanged_items + list(upserts.items()),
    )


def test_deploy_from_config(spark, data_dir, tmp_path):
    source = read_rows(data_dir, "source_items")
    listing = read_rows(data_dir, "workspace_items")
    expected_report, expected_state = [], []
    for repo_id, revision in _read_latest_revisions(data_dir).items():
        entry = _reference_parse_config(revision["config_text"])[1].get("prod", {})
        *outcome, state = _reference_deploy(
            entry, [row for row in source if row["repo_id"] == repo_id], listing
        )
        expected_report.append((repo_id, revision["revision_id"], *outcome))
        expected_state += [(repo_id, *key, *content) for key, content in state]

    report_df = deploy_from_config(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        report_df.filter("message <> ''").drop("message"), expected_report
    )
    version = VersionedStore(spark, str(tmp_path)).latest()
    assert_rows_equal(
        version.read("state").select(
            "repo_id", "item_type", "item_name", "definition", "description"
        ),
        expected_state,
    )
    assert_rows_equal(
        version.read("invalid").filter("reason <> ''").select("repo_id"),
        [row[:1] for row in expected_report if row[2] == "invalid"],
    )


@pytest.mark.parametrize(
    "arguments", [{"environment": None}, {"config_path": "/no/such/table"}]
)
def test_deploy_requires_valid_config_path_and_environment(
    spark, awkward_dir, arguments
):
    with pytest.raises(InputError):
        deploy_from_config(spark, awkward_dir, **arguments)
