"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from lockstep import cli
from lockstep.session import SHUFFLE_PARTITIONS_KEY, overridden, tune_shuffle_partitions
from lockstep.storage.versions import VersionedStore
from tests.support import assert_rows_equal, item, setting, write_tables


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return cli.main


def test_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    rollback_args = parse_args(
        ["deploy_rollback", "data", "--restore-point", "2025-05-01T12:00"]
    )
    assert (rollback_args.data_dir, rollback_args.environment) == ("data", "prod")
    assert rollback_args.restore_point == datetime(2025, 5, 1, 12)
    trigger_args = parse_args(
        ["trigger_runs", "data", "--branches", "main", "release", "--batches", "7"]
    )
    assert (trigger_args.branches, trigger_args.batches) == (["main", "release"], 7)
    assert parse_args(["deploy_environment", "data"]).collect_responses
    assert not parse_args(
        ["deploy_environment", "data", "--no-collect-responses"]
    ).collect_responses


@pytest.mark.parametrize(
    ("input_bytes", "n_tasks"), [(1 << 40, "16384"), (100 << 40, "100000")]
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, input_bytes, n_tasks
):
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "5"}):
        tune_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        tune_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == n_tasks


def test_missing_required_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["deploy", "--settings-path", "somewhere"])
    assert "--environments" in capsys.readouterr().err.splitlines()[-1]


def test_writes_result_to_result_path(spark, main, tmp_path):
    data_dir = write_tables(
        tmp_path, deploy_settings=[setting()], workspace_items=[item("old", item_id=1)]
    )
    assert main(["orphans", data_dir, "--result-path", str(tmp_path / "result")]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("item_name", "action"),
        [("old", "delete")],
    )


def test_table_sync_supports_arbitrary_schema(spark, main, tmp_path):
    options = [
        "--type-column",
        "kind",
        "--keys",
        "id",
        "--scope",
        "A",
        "--environment",
        "prod",
    ]
    options += ["--output-dir", str(tmp_path / "store")]
    for name, rows, flags, expected_state in [
        (
            "first",
            [("A", 1, "x"), ("A", 2, "x"), ("B", 3, "x")],
            [],
            [("A", 1, "x"), ("A", 2, "x")],
        ),
        ("second", [("A", 1, "y")], [], [("A", 1, "y"), ("A", 2, "x")]),
        ("third", [("A", 1, "z")], ["--skip-publish", "--unpublish"], [("A", 1, "y")]),
    ]:
        spark.createDataFrame(rows, "kind string, id int, text string").write.parquet(
            str(tmp_path / name)
        )
        assert (
            main(
                ["table_sync", "--source-path", str(tmp_path / name), *options, *flags]
            )
            == 0
        )
        assert_rows_equal(
            VersionedStore(spark, str(tmp_path / "store/prod")).latest().read("state"),
            expected_state,
        )


def test_failed_deployment_returns_nonzero_exit_code(main, tmp_path, capsys):
    data_dir = write_tables(tmp_path, deploy_settings=[setting(workspace_id=None)])
    assert main(["deploy_all_environments", data_dir, "--fail-on-rejection"]) == 1
    assert "did not go through" in capsys.readouterr().err
