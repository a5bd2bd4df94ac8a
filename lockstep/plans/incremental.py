"""Incremental planning from the change log alone, for items changed since the last successful run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.outcomes import run_succeeded
from lockstep.functions.scope import in_directory, type_in_scope
from lockstep.history.changes import filter_main_changes
from lockstep.model import (
    CHANGE_ORDER,
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    PRODUCTION,
    REPO_ITEM_KEY,
)
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.skew import salted_lookup
from lockstep.plans.settings import get_effective_settings
from lockstep.sources.tables import DEPLOY_RUNS, DEPLOY_SETTINGS, ITEM_CHANGES


def plan_pending_changes(
    deployments: DataFrame, changes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one action per item with a change received after its deployment's last successful run started.

    Arrival time determines what is pending, so late-arriving changes are included. Event time determines the action.
    """
    watermarks = (
        runs.filter(run_succeeded())
        .groupBy(*DEPLOYMENT_KEY)
        .agg(F.max("started_at").alias("mark"))
    )
    deployments_with_watermark = deployments.join(
        watermarks, list(DEPLOYMENT_KEY), "left"
    )
    changes = filter_main_changes(changes).select(
        *REPO_ITEM_KEY, *CHANGE_ORDER, "received_at", "is_delete", "folder"
    )
    is_pending = F.col("mark").isNull() | (F.col("received_at") > F.col("mark"))
    action = (
        F.when(
            F.col("is_delete"),
            F.when(F.col("unpublish_skip"), "keep").otherwise("delete"),
        )
        .when(F.col("publish_skip"), "skip_publish")
        .otherwise("publish")
    )
    change_actions = (
        salted_lookup(changes, deployments_with_watermark, ["repo_id"])
        .filter(type_in_scope())
        .select(
            *DEPLOYMENT_ITEM_KEY,
            *CHANGE_ORDER,
            F.when(in_directory(), action).alias("action"),
            F.when(is_pending, F.col("change_id")).alias("pending_id"),
        )
    )
    latest_actions = get_latest_per_key(
        change_actions,
        DEPLOYMENT_ITEM_KEY,
        CHANGE_ORDER,
        F.count_distinct("pending_id").alias("n_pending"),
    )
    pending_actions = latest_actions.filter(
        (F.col("n_pending") > 0) & F.col("action").isNotNull()
    )
    return pending_actions.select(
        *DEPLOYMENT_ITEM_KEY, "action", "change_id", "n_pending"
    )


def incremental_plan(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Plan only the items changed since each repository's last successful run, including late-arriving changes."""
    deployments = get_effective_settings(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    plan = plan_pending_changes(
        deployments,
        ITEM_CHANGES.load(spark, data_dir),
        DEPLOY_RUNS.load(spark, data_dir),
    )
    return plan.drop("environment")
