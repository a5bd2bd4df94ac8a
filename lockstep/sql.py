"""Reference SQL queries that define each job's expected output.

A NAME.sql file next to a job implements the same logic in DuckDB SQL, written for clarity rather than
scale. The tests compare each job's output against it.
"""

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None if it has none. The query reads views named after the input tables."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
