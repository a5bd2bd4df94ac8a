"""Resume interrupted deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import call_succeeded
from lockstep.model import (
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    ITEM_KEY,
    RESPONSE_ORDER,
    RUN_ORDER,
)
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.skew import salted_lookup
from lockstep.plans.scope import filter_named_items, join_source_items
from lockstep.plans.settings import get_effective_settings
from lockstep.sources.tables import (
    DEPLOY_RUNS,
    DEPLOY_SETTINGS,
    SERVICE_RESPONSES,
    SOURCE_ITEMS,
)
from lockstep.storage.scratch import materialize
from lockstep.storage.versions import open_job_store


def find_unconfirmed_items(
    deployments: DataFrame, runs: DataFrame, responses: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the items not confirmed by the service, for each deployment whose latest run never finished."""
    run_item_key = ["run_id", *ITEM_KEY]
    latest_runs = get_latest_per_key(
        runs.select(*DEPLOYMENT_KEY, *RUN_ORDER, "finished_at"),
        DEPLOYMENT_KEY,
        RUN_ORDER,
    )
    enabled = deployments.filter(
        F.col("workspace_id").isNotNull() & ~F.col("publish_skip")
    )
    interrupted = materialize(
        enabled.join(
            latest_runs.filter(F.col("finished_at").isNull()), list(DEPLOYMENT_KEY)
        )
    )

    calls = responses.filter(F.col("phase") == "publish").select(
        *run_item_key, *RESPONSE_ORDER, "http_status"
    )
    calls = salted_lookup(calls, interrupted.select("run_id"), ["run_id"], "left_semi")
    attempts = get_latest_per_key(
        calls,
        run_item_key,
        RESPONSE_ORDER,
        F.count_distinct("response_id").alias("n_attempts"),
    )
    items = (
        join_source_items(interrupted, filter_named_items(source))
        .select("run_id", *DEPLOYMENT_ITEM_KEY)
        .distinct()
    )
    return (
        items.join(attempts, run_item_key, "left")
        .filter(~call_succeeded())
        .fillna(0, ["n_attempts"])
        .select(*items.columns, "n_attempts", F.col("http_status").alias("last_status"))
    )


def deploy_resume(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Queue the items that interrupted runs still need to publish.

    Each call writes the full queue as a new version, so rerunning does not create duplicate entries.
    """
    queue = find_unconfirmed_items(
        get_effective_settings(DEPLOY_SETTINGS.load(spark, data_dir)),
        DEPLOY_RUNS.load(spark, data_dir),
        SERVICE_RESPONSES.load(spark, data_dir),
        SOURCE_ITEMS.load(spark, data_dir),
    )
    return (
        open_job_store(spark, output_dir, "deploy_resume")
        .commit(queue=queue)
        .read("queue")
    )
