"""Tests for the failure risk model, evaluated on a holdout set of runs."""

import pandas as pd
import pytest

from lockstep.errors import InputError
from lockstep.runs.risk import (
    build_run_features,
    run_failure_risk,
    score_with_stored_model,
)
from lockstep.sources.tables import DEPLOY_RUNS, ITEM_CHANGES
from tests.support import assert_rows_equal, at, query_duckdb, write_tables

HOLDOUT_SQL = r"""
WITH run AS (SELECT * FROM deploy_runs WHERE log_text IS NOT NULL)
SELECT run_id, (SELECT count(DISTINCT change_id) FROM item_changes c WHERE c.push_id = run.push_id) AS n_changes,
       NOT regexp_matches(log_text, '(^|\n)Deployment status: completed(\r?\n|$)') AS failed
FROM run WHERE started_at >= (SELECT max(started_at) - INTERVAL 45 DAY FROM run)
"""


def _area_under_curve(scores: pd.Series, failed: pd.Series) -> float:
    n_failed = failed.sum()
    return (scores.rank()[failed].sum() - n_failed * (n_failed + 1) / 2) / (
        n_failed * (~failed).sum()
    )


def _make_run(run_id, started_at, finished_at, status="failed"):
    timestamps = {"started_at": started_at, "finished_at": finished_at}
    return {
        "run_id": run_id,
        "repo_id": 1,
        "environment": "prod",
        "log_text": f"Deployment status: {status}",
        **timestamps,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_auc_exceeds_push_size_baseline(spark, sample_root, scale):
    data_dir = str(sample_root / scale)
    scored = run_failure_risk(spark, data_dir).toArrow()
    assert_rows_equal(scored.drop("risk"), query_duckdb(data_dir, HOLDOUT_SQL))
    scored = scored.to_pandas()
    assert scored.risk.between(0, 1).all()
    assert _area_under_curve(scored.risk, scored.failed) > _area_under_curve(
        scored.n_changes, scored.failed
    )


def test_stored_model_scores_runs_without_retraining(spark, awkward_dir, tmp_path):
    with pytest.raises(InputError, match="no model"):
        score_with_stored_model(spark, awkward_dir, model_dir=str(tmp_path))
    scored_df = run_failure_risk(spark, awkward_dir, output_dir=str(tmp_path))
    assert_rows_equal(scored_df.drop("risk"), query_duckdb(awkward_dir, HOLDOUT_SQL))
    rescored_df = score_with_stored_model(spark, awkward_dir, model_dir=str(tmp_path))
    assert_rows_equal(rescored_df.join(scored_df, "run_id", "left_semi"), scored_df)


def test_features_use_only_runs_finished_before_run_start(spark, tmp_path):
    runs = [
        _make_run(1, at(10), at(5)),
        _make_run(2, at(10), at(30)),
        _make_run(3, at(20), None),
        _make_run(4, at(30), None),
        _make_run(5, at(31), None),
    ]
    data_dir = write_tables(tmp_path, deploy_runs=runs)
    features_df = build_run_features(
        DEPLOY_RUNS.load(spark, data_dir), ITEM_CHANGES.load(spark, data_dir)
    )
    track_records = dict(features_df.select("run_id", "track_record").collect())
    assert (
        0
        == track_records[1]
        == track_records[2]
        < track_records[3]
        == track_records[4]
        < track_records[5]
    )


def test_risk_defaults_to_one_half_without_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, deploy_runs=[_make_run(1, at(), at(1))])
    assert_rows_equal(run_failure_risk(spark, data_dir), [(1, 0, True, 0.5)])
