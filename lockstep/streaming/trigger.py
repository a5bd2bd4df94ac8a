"""Streaming job that converts push events into deployment run requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.errors import require_arguments
from lockstep.functions.times import get_covered_dates
from lockstep.model import MAIN_BRANCH, PRODUCTION
from lockstep.operators.skew import salted_lookup
from lockstep.plans.settings import validate_environment_names
from lockstep.sources.tables import DEPLOY_SETTINGS, PUSHES
from lockstep.storage.logs import EventLog
from lockstep.streaming.job import DEFAULT_BATCHES, StreamJob

_REQUEST_SCHEMA = """push_id bigint, repo_id bigint, pushed_at timestamp_ntz, environment string, workspace_id string,
    state string"""


def open_request_queue(spark: SparkSession, output_dir: str) -> EventLog:
    """Open the request queue that `trigger_runs` stores in its output directory."""
    return EventLog(
        spark,
        f"{output_dir}/queue",
        StructType.fromDDL(_REQUEST_SCHEMA),
        "push_id",
        "pushed_at",
    )


def build_run_requests(
    pushes: DataFrame, settings: DataFrame, environment: str
) -> DataFrame:
    """Build one request per push: 'queued' if its repository has a workspace in the environment, else 'no_target'."""
    workspaces = settings.filter(F.col("environment") == environment).select(
        "repo_id", "workspace_id"
    )
    state = F.when(F.col("workspace_id").isNotNull(), "queued").otherwise("no_target")
    return salted_lookup(pushes, workspaces, ["repo_id"], "left").select(
        "push_id",
        "repo_id",
        "pushed_at",
        F.lit(environment).alias("environment"),
        "workspace_id",
        state.alias("state"),
    )


def trigger_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    branches: Sequence[str] = (MAIN_BRANCH,),
    environment: str = PRODUCTION,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Enqueue exactly one run request for each push to an allowed branch, and return the persisted queue."""
    require_arguments(branches=branches, environment=environment)
    settings = DEPLOY_SETTINGS.load(spark, data_dir)
    validate_environment_names(settings, [environment])
    job = StreamJob.open(
        spark,
        output_dir,
        "trigger_runs",
        batches,
        branches=sorted(branches),
        environment=environment,
    )
    pushes = job.feed(PUSHES, data_dir, "push_id", "repo_id", "pushed_at", "branch")
    pushes = pushes.filter(F.col("branch").isin(*branches)).drop("branch")
    queue = open_request_queue(spark, job.folder)

    def enqueue_batch(batch: DataFrame, batch_label: str) -> None:
        queue.add(
            build_run_requests(batch, settings, environment),
            batch_label,
            get_covered_dates(batch, F.col("pushed_at")),
        )

    job.run(pushes, enqueue_batch)
    return queue.read()
