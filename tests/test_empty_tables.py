"""Tests that jobs handle empty input tables."""

import inspect

import pytest

from lockstep.errors import InputError
from lockstep.jobs import JOBS
from tests.support import write_tables

# These jobs raise an error if their environment has no settings.
JOBS_REQUIRING_DATA = ("deploy_environment", "resolve_targets")


def _needs_only_data(job):
    required_params = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    return required_params == ["spark", "data_dir"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if _needs_only_data(job)]
)
def test_job_handles_empty_input(spark, empty_dir, name):
    if name in JOBS_REQUIRING_DATA:
        with pytest.raises(InputError, match="no settings for environment"):
            JOBS[name](spark, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).collect() == []
