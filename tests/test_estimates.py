"""Tests that compare checksums and sketch estimates with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from lockstep.history.churn import approx_item_churn, estimate_churn
from lockstep.plans.checksums import (
    approx_plan_size,
    estimate_plan_size,
    sync_checksums,
)
from lockstep.plans.scope import load_deployment_inputs
from lockstep.runs.calls import approx_latency_quantiles
from tests.support import item, query_duckdb, setting, write_tables

SOURCE_TARGET_SQL = """
WITH side AS (
    SELECT repo_id, environment, true AS in_source, item_type, item_name, description, definition
    FROM deploy_settings JOIN source_items USING (repo_id)
    WHERE list_contains(item_types_in_scope, item_type)
      AND (coalesce(repository_directory, '.') = '.' OR starts_with(folder || '/', repository_directory || '/'))
    UNION ALL
    SELECT repo_id, environment, false, item_type, item_name, description, definition
    FROM deploy_settings JOIN workspace_items USING (workspace_id)
    WHERE list_contains(item_types_in_scope, item_type)
)
"""


def _index_by_key(table, *key_columns):
    table = table.toArrow() if hasattr(table, "toArrow") else table
    rows_by_key = {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def test_checksums_match_if_and_only_if_contents_match(spark, data_dir):
    contents_sql = """
    SELECT repo_id, environment, count(*) FILTER (in_source) AS n_source, count(*) FILTER (NOT in_source) AS n_target,
           list(member ORDER BY member) FILTER (in_source) AS source,
           list(member ORDER BY member) FILTER (NOT in_source) AS target
    FROM deploy_settings
    LEFT JOIN (SELECT *, [item_type, item_name, description, definition] AS member FROM side)
        USING (repo_id, environment)
    GROUP BY ALL"""
    expected = _index_by_key(
        query_duckdb(data_dir, SOURCE_TARGET_SQL + contents_sql),
        "repo_id",
        "environment",
    )
    actual = _index_by_key(sync_checksums(spark, data_dir), "repo_id", "environment")
    assert actual.keys() == expected.keys()

    pairs = set()
    for key, row in actual.items():
        assert row["in_sync"] == (expected[key]["source"] == expected[key]["target"])
        for side in ("source", "target"):
            assert row[f"n_{side}"] == expected[key][f"n_{side}"]
            assert len(row[f"{side}_checksum"]) == 64
            pairs.add((row[f"{side}_checksum"], repr(expected[key][side])))
    assert (
        len(pairs)
        == len({checksum for checksum, _ in pairs})
        == len({content for _, content in pairs})
    )


def test_checksums_do_not_collide_for_similar_contents(spark, tmp_path):
    contents = [
        [],
        [item("a")],
        [item("a")] * 2,
        [item("a")] * 3,
        [item("a", "", description=None)],
        [item("a", None, description="")],
        [item("a", "1:", description="")],
        [item("a1:", "", description="")],
        [item("a", "x"), item("b", "y")],
        [item("a", "y"), item("b", "x")],
    ]
    data_dir = write_tables(
        tmp_path,
        deploy_settings=[setting(repo_id) for repo_id in range(len(contents))],
        source_items=[
            {**row, "repo_id": repo_id}
            for repo_id, rows in enumerate(contents)
            for row in rows
        ],
    )
    assert sync_checksums(spark, data_dir).select(
        "source_checksum"
    ).distinct().count() == len(contents)


def test_plan_size_estimates_are_within_three_percent(spark, data_dir):
    sizes_sql = """
    SELECT environment, item_type, count(*) AS n_versions, count(*) FILTER (only_in_source) AS est_publish,
           count(DISTINCT (repo_id, item_name)) FILTER (NOT key_in_source) AS est_orphans
    FROM (
        SELECT environment, item_type, repo_id, item_name, bool_and(in_source) AS only_in_source,
               bool_or(bool_or(in_source))
                   OVER (PARTITION BY environment, item_type, repo_id, item_name) AS key_in_source
        FROM side WHERE item_name IS NOT NULL
        GROUP BY environment, item_type, repo_id, item_name, description, definition
    )
    GROUP BY ALL"""
    expected = _index_by_key(
        query_duckdb(data_dir, SOURCE_TARGET_SQL + sizes_sql),
        "environment",
        "item_type",
    )
    actual = _index_by_key(
        approx_plan_size(spark, data_dir), "environment", "item_type"
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for column in ("est_publish", "est_orphans"):
            assert abs(row[column] - expected[key][column]) <= max(
                2, 0.03 * expected[key]["n_versions"]
            )


def test_churn_estimates_are_within_five_percent(spark, data_dir):
    churn_sql = """
    WITH touch AS (
        SELECT DISTINCT changed_at::DATE AS touched_on, (repo_id, item_type, item_name) AS item FROM item_changes
        WHERE branch = 'main' AND item_type IS NOT NULL AND item_name IS NOT NULL
    )
    SELECT change_date, count(*) FILTER (touched_on = change_date) AS est_items_day,
           count(DISTINCT item) AS est_items_week
    FROM (SELECT DISTINCT touched_on AS change_date FROM touch) JOIN touch ON change_date - touched_on BETWEEN 0 AND 6
    GROUP BY ALL"""
    expected = _index_by_key(query_duckdb(data_dir, churn_sql), "change_date")
    actual = _index_by_key(approx_item_churn(spark, data_dir), "change_date")
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for column in ("est_items_day", "est_items_week"):
            assert abs(row[column] - expected[key][column]) <= max(
                2, 0.05 * expected[key][column]
            )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    def create_items_df(start, end):
        constants = {**item(None), "description": "", "branch": "main"}
        columns = {
            name: F.lit(value)
            for name, value in constants.items()
            if name != "depends_on"
        }
        return spark.range(start, end).withColumns(
            {**columns, "item_name": F.col("id").cast("string")}
        )

    deployments = load_deployment_inputs(
        spark, write_tables(tmp_path, deploy_settings=[setting()])
    ).deployments
    plan_size = estimate_plan_size(
        deployments, create_items_df(0, 700_000), create_items_df(200_000, 1_000_000)
    ).first()
    assert (
        abs(plan_size.est_publish - 200_000) < 30_000
        and abs(plan_size.est_orphans - 300_000) < 30_000
    )

    changed_at = F.lit("2025-01-01").cast("timestamp_ntz")
    churn = estimate_churn(
        create_items_df(0, 700_000).withColumn("changed_at", changed_at)
    ).first()
    assert (
        abs(churn.est_items_day - 700_000) < 35_000
        and abs(churn.est_items_week - 700_000) < 35_000
    )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    latencies_sql = """
    SELECT phase, item_type, list(latency_ms ORDER BY latency_ms) AS latencies
    FROM (SELECT DISTINCT * FROM service_responses WHERE latency_ms IS NOT NULL) GROUP BY ALL"""
    expected = _index_by_key(
        query_duckdb(data_dir, latencies_sql), "phase", "item_type"
    )
    actual = _index_by_key(
        approx_latency_quantiles(spark, data_dir), "phase", "item_type"
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        latencies = expected[key]["latencies"]
        n = len(latencies)
        tolerance = 0.005 * len(latencies) + 1
        assert row["n_responses"] == n
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = bisect_left(latencies, row[column]) + 1
            max_rank = bisect_right(latencies, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
