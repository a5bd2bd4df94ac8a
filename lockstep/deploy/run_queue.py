"""Deploy only the repositories with pending pushes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.deploy.outcome import build_outcome_tables, phase_counts
from lockstep.deploy.workspaces import next_items
from lockstep.errors import require_arguments
from lockstep.functions.outcomes import run_succeeded
from lockstep.model import DEPLOYMENT_KEY, PRODUCTION
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup
from lockstep.operators.sync import raise_on_rejected
from lockstep.plans.actions import plan_item_sync
from lockstep.plans.settings import get_accepted_deployments, validate_settings
from lockstep.sources.tables import (
    DEPLOY_RUNS,
    DEPLOY_SETTINGS,
    SOURCE_ITEMS,
    WORKSPACE_ITEMS,
)
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import Version, VersionedStore, open_job_store
from lockstep.streaming.trigger import trigger_runs


def find_pending_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the requests for which no successful run has started since the push.

    A run deploys all of main regardless of what triggered it, so it covers every earlier push.
    """
    successes = (
        runs.filter(run_succeeded())
        .groupBy(*DEPLOYMENT_KEY)
        .agg(F.max("started_at").alias("carried_until"))
    )
    joined = salted_lookup(
        requests.select(*DEPLOYMENT_KEY, "push_id", "pushed_at"),
        successes,
        DEPLOYMENT_KEY,
        "left",
    )
    return joined.filter(
        F.coalesce(F.col("pushed_at") > F.col("carried_until"), F.lit(True))
    ).drop("carried_until")


def process_requests(
    store: VersionedStore,
    requests: DataFrame,
    validated_settings: DataFrame,
    source: DataFrame,
    listing: DataFrame,
) -> Version:
    """Run one deployment per repository that has `requests` not yet processed by an earlier run on this store.

    The new version contains the tables from `build_outcome_tables`, plus the processed requests as `settled`, so a
    request and its changes are committed atomically. Requests that are rejected or have no target stay pending
    and are retried.
    """
    state = store.current_state(listing)
    previous = store.latest(having="settled")
    requests = materialize(requests)
    pending = (
        requests.join(previous.read("settled"), ["push_id", "environment"], "left_anti")
        if previous
        else requests
    )
    latest_push_id = F.max(F.struct("pushed_at", "push_id")).push_id.alias("push_id")
    deployments = pending.groupBy(*DEPLOYMENT_KEY).agg(
        latest_push_id, F.count("*").alias("n_pushes")
    )
    deployments = materialize(
        deployments.join(validated_settings, list(DEPLOYMENT_KEY), "left")
    )

    no_target = F.col("workspace_id").isNull()
    deployments = deployments.withColumn(
        "refusal",
        F.coalesce("refusal", F.when(no_target, "the repository has no settings")),
    )
    plan = plan_item_sync(get_accepted_deployments(deployments), source, state)
    report = materialize(
        plan.report(
            deployments,
            F.when(no_target, "no_target").otherwise("rejected"),
            "push_id",
            "n_pushes",
        )
    )

    finished = report.filter(F.col("status").isin("completed", "skipped")).select(
        *DEPLOYMENT_KEY
    )
    processed = lookup(pending, finished, DEPLOYMENT_KEY, "left_semi").select(
        "push_id", "environment"
    )
    if previous:
        processed = processed.unionByName(previous.read("settled"))
    tables = build_outcome_tables(
        plan, report, state, lambda changes: next_items(state, source, changes)
    )
    return store.commit(**tables, settled=processed)


def deploy_run_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    queue_dir: str | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue new pushes to main, deploy each repository with a pending request, and return the report.

    `trigger_runs` maintains the queue in `queue_dir`, which defaults to a directory inside the store.
    """
    store = open_job_store(spark, output_dir, "deploy_run_queue")
    queue_dir = (
        f"{store.root}/requests/{environment}" if queue_dir is None else queue_dir
    )
    require_arguments(data_dir=data_dir, environment=environment, queue_dir=queue_dir)
    queue = trigger_runs(
        spark, data_dir, environment=environment, batches=1, output_dir=queue_dir
    )
    version = process_requests(
        store,
        find_pending_requests(
            queue,
            DEPLOY_RUNS.load(spark, data_dir).filter(
                F.col("environment") == environment
            ),
        ),
        validate_settings(DEPLOY_SETTINGS.load(spark, data_dir), [environment]),
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
    )
    if fail_on_rejection:
        raise_on_rejected(version.read("report"))
    return version.read("report").select(
        "repo_id", "push_id", "n_pushes", "status", *phase_counts(), "message"
    )
