"""Tests for deploying from config files and item folders on disk. All configs, including invalid ones, are synthetic."""

import pytest

from lockstep.deploy.directory import deploy_directory
from lockstep.errors import DeploymentFailed, InputError
from lockstep.storage.versions import VersionedStore
from tests.support import assert_rows_equal, write_file

pytest.importorskip("yaml")

FILE_COLUMNS = ("workspace_id", "item_type", "item_name", "file_path", "content")


def _config(workspace, directory=".", unpublish_skip="true"):
    return f"""
        core:
          workspace_id: {{prod: {workspace}}}
          repository_directory: {{prod: "{directory}"}}
          item_types_in_scope: {{prod: [Report, SemanticModel]}}
        unpublish:
          skip: {{prod: {unpublish_skip}}}
        """.encode()


def _write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "store"))


def test_successive_checkouts_deploy_incrementally(spark, tmp_path, store):
    def deploy(name, files):
        directory = _write_files(
            tmp_path / name,
            {"config.yml": _config("w"), "README.md": b"no item", **files},
        )
        report_df = deploy_directory(
            spark,
            directory=directory,
            environment="prod",
            output_dir=store.root,
            other_types=["Notebook"],
        )
        return report_df.select("status", "n_create", "n_update", "n_keep")

    initial_files = {
        "Sales.Report/.meta": b"",
        "bi/Sales.SemanticModel/t/1": b"\xff",
        "n.Notebook/in.Report/a": b"nested",
    }
    assert_rows_equal(deploy("first", initial_files), [("completed", 2, 0, 0)])
    assert_rows_equal(
        deploy("second", {"Sales.Report/page": b"new"}), [("completed", 0, 1, 1)]
    )
    assert_rows_equal(
        store.latest().read("state"),
        [
            ("w", "Report", "Sales", "page", b"new"),
            ("w", "SemanticModel", "Sales", "t/1", b"\xff"),
        ],
    )


def test_invalid_checkouts_do_not_block_valid_checkouts(spark, tmp_path, store):
    configs = {
        "team/sound": _config("w", "./bi/", unpublish_skip="false"),
        "team/twin": _config("shared"),
        "other/twin": _config("shared"),
        "other/garbled": b"\xff\xfe",
    }
    files = {
        "config.yml": b"above the checkouts",
        "team/sound/drafts/b.Report/page": b"outside the directory",
    }
    for checkout, config in configs.items():
        files.update(
            {f"{checkout}/config.yml": config, f"{checkout}/bi/a.Report/page": b"text"}
        )
    exported_files = [
        ("w", "Report", "old", "page", b""),
        ("w", "Notebook", "notes", "code", b""),
    ]
    write_file(
        tmp_path / "export",
        "workspace_files",
        [dict(zip(FILE_COLUMNS, row)) for row in exported_files],
    )

    with pytest.raises(DeploymentFailed, match="3 "):
        deploy_directory(
            spark,
            directory=_write_files(tmp_path / "checkouts", files),
            depth=2,
            environment="prod",
            output_dir=store.root,
            export_path=str(tmp_path / "export"),
            fail_on_rejection=True,
        )
    expected_statuses = [
        (checkout, "completed" if checkout == "team/sound" else "rejected")
        for checkout in configs
    ]
    assert_rows_equal(
        store.latest().read("report").select("repo_id", "status"), expected_statuses
    )
    assert_rows_equal(
        store.latest().read("state"),
        [("w", "Report", "a", "page", b"text"), exported_files[1]],
    )


def test_missing_config_raises_input_error(spark, tmp_path, store):
    directory = _write_files(
        tmp_path / "checkout",
        {"a.Report/page": b"text", "deeper/config.yml": _config("w")},
    )
    with pytest.raises(InputError, match="config.yml"):
        deploy_directory(
            spark, directory=directory, environment="prod", output_dir=store.root
        )


def test_item_types_are_isolated_per_checkout(spark, tmp_path, store):
    many_types_config = _config("g").replace(
        b"Report,", b"'c++(', v2," + b"".join(b"T%d," % n for n in range(1500))
    )
    files = {"sound/config.yml": _config("w"), "sound/bi.v2/a.Report/page": b"1"}
    directory = _write_files(
        tmp_path / "checkouts",
        {**files, "greedy/config.yml": many_types_config, "greedy/b.c++(/x": b"2"},
    )
    deploy_directory(
        spark, directory=directory, depth=1, environment="prod", output_dir=store.root
    )
    assert_rows_equal(
        store.latest().read("state"),
        [("w", "Report", "a", "page", b"1"), ("g", "c++(", "b", "x", b"2")],
    )
