"""Tests that jobs with reference SQL match its results and avoid unscalable physical operators."""

import pytest
from pyspark.sql import DataFrameWriter

from lockstep.jobs import JOBS
from lockstep.sql import get_job_sql
from tests.support import assert_table_equal, get_physical_plan, query_duckdb

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, stored_plans, name):
    expected = query_duckdb(data_dir, get_job_sql(JOBS[name]))
    assert expected.num_rows > 0
    result_df = JOBS[name](spark, data_dir)
    assert_table_equal(result_df, expected)
    assert not [
        op
        for plan in (*stored_plans, get_physical_plan(result_df))
        for op in UNSCALABLE_OPERATORS
        if op in plan
    ]
