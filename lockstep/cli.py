"""Command-line interface: `python -m lockstep JOB ...`. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from lockstep.errors import JobError
from lockstep.jobs import JOBS
from lockstep.session import build_session, tune_shuffle_partitions
from lockstep.storage import folders

# Help text for common parameters. Job-specific parameters are documented in the job's docstring.
_HELP = {
    "data_dir": "the folder that holds each input table as NAME.parquet",
    "output_dir": "where results and progress are kept; without it, a new folder below spark.checkpoint.dir",
    "environment": "the environment to work on",
    "environments": "the environments to work on",
    "branches": "the branches that count",
    "batches": "in about how many batches to work off the backlog",
    "collect_responses": "also store one response per changed item, if there are any",
    "fail_on_rejection": "exit with 1 if a deployment did not go through, after storing the others",
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    help_text = _HELP.get(parameter.name, "")
    if parameter.kind is not inspect.Parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, help=help_text)
        return
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = (
            member for member in get_args(arg_type) if member is not NoneType
        )
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) is Sequence:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": datetime.fromisoformat if arg_type is datetime else arg_type}
    required = parameter.default is inspect.Parameter.empty
    default = None if required else parameter.default
    if default is not None:
        help_text += " (default: %(default)s)"
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=default,
        help=help_text,
        **kwargs,
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lockstep", description="Run a deployment job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result-path",
            help="write the whole result there as Parquet, instead of a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit code: 0 on success, 1 if the job raises `JobError`."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    result_path = arguments.pop("result_path")
    logging.basicConfig(format="%(asctime)s lockstep: %(message)s")
    logging.getLogger("lockstep").setLevel(logging.INFO)
    spark = build_session()
    if input_path := arguments.get("data_dir") or arguments.get("source_path"):
        tune_shuffle_partitions(spark, folders.size_in_bytes(spark, input_path))
    try:
        result = job(spark, **arguments)
    except JobError as error:
        print(f"lockstep: {error}", file=sys.stderr)
        return 1
    if result_path:
        result.write.mode("errorifexists").parquet(result_path)
    else:
        result.show(truncate=60)
    return 0
