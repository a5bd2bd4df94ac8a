"""Test helpers for building input tables and comparing results."""

import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lockstep.sources.tables import ALL_TABLES

START = datetime(2025, 3, 9)
COMPLETED = "Deployment status: completed"
FAILED = "Deployment status: failed"

_DUCKDB_TYPES = {
    "array<struct<item_type: string, item_name: string>>": "struct(item_type text, item_name text)[]",
    "array<string>": "text[]",
    "timestamp_ntz": "timestamp",
}


def at(seconds=0.0, days=0):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(days=days, seconds=seconds)


@cache
def arrow_schema(name):
    (schema_ddl,) = (table.schema for table in ALL_TABLES if table.name == name)
    for spark_type, duckdb_type in _DUCKDB_TYPES.items():
        schema_ddl = schema_ddl.replace(spark_type, duckdb_type)
    with duckdb.connect() as connection:
        return (
            connection.execute(f"CREATE TABLE shape ({schema_ddl})")
            .table("shape")
            .to_arrow_table()
            .schema
        )


def write_file(path, name, rows):
    """Write dict rows to a single Parquet file using the schema of table `name`. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(name)), path)


def write_tables(folder, **tables):
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_file(
            Path(table.path(str(folder))), table.name, tables.get(table.name, [])
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return round(value, 7) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list of rows to a multiset of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def assert_table_equal(actual, expected):
    """Assert that a DataFrame has the same column names, types and rows as the expected Arrow table."""
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_sizes(df):
    """Execute a DataFrame and return the uncompressed size of each shuffle in bytes."""
    df.toArrow()
    stages = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        get_physical_plan(df),
    )
    return [
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in stages
    ]


def setting(repo_id=1, environment="prod", **values):
    """Build a settings row that deploys all reports in the repository, with publish and unpublish enabled."""
    return {
        "repo_id": repo_id,
        "environment": environment,
        "workspace_id": f"{environment}-{repo_id}",
        "item_types_in_scope": ["Report"],
        "publish_skip": False,
        "unpublish_skip": False,
        **values,
    }


def item(item_name, definition="text", needs=(), **values):
    """Build a source or workspace listing row. Defaults to a report in repository 1's production workspace."""
    return {
        "repo_id": 1,
        "workspace_id": "prod-1",
        "item_type": "Report",
        "item_name": item_name,
        "folder": ".",
        "definition": definition,
        "depends_on": [{"item_type": "Report", "item_name": name} for name in needs],
        **values,
    }


def change(change_id, item_name, definition, changed_at, **values):
    """Build a change event on the main branch of repository 1. A null definition marks a delete."""
    return {
        **item(item_name, definition),
        "change_id": change_id,
        "push_id": change_id,
        "branch": "main",
        "is_delete": definition is None,
        "changed_at": changed_at,
        "received_at": changed_at,
        **values,
    }


def make_push(push_id, seconds, **values):
    """Build a push event on the main branch of repository 1."""
    timestamps = {"pushed_at": at(seconds), "received_at": at(seconds)}
    return {"push_id": push_id, "repo_id": 1, "branch": "main", **timestamps, **values}


def run(run_id, started, finished=None, **values):
    """Build a row for a successful production deployment run of repository 1."""
    timestamps = {
        "started_at": at(started),
        "finished_at": None if finished is None else at(finished),
    }
    outcome = {"exit_code": 0, "log_text": COMPLETED}
    return {
        "run_id": run_id,
        "repo_id": 1,
        "environment": "prod",
        **timestamps,
        **outcome,
        **values,
    }


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""
