"""Item-level deployment plans, key validation and orphan detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.model import (
    CONTENT_COLUMNS,
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    ITEM_KEY,
    PRODUCTION,
    SKIP_FLAGS,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.joins import lookup
from lockstep.operators.sync import SyncColumns, SyncPlan
from lockstep.plans.scope import (
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
    join_target_items,
)
from lockstep.plans.settings import get_exclusive_deployments
from lockstep.sources.tables import DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS
from lockstep.storage.versions import open_job_store

ITEM_SYNC_COLUMNS = SyncColumns(
    deployment=(*DEPLOYMENT_KEY, "workspace_id"),
    keys=ITEM_KEY,
    compared=CONTENT_COLUMNS,
)

# Columns required on both sides of the diff, in addition to the content columns.
PLANNED_ITEM_COLUMNS = (*ITEM_SYNC_COLUMNS.deployment, *SKIP_FLAGS, *ITEM_KEY)


def plan_item_sync(
    deployments: DataFrame, source: DataFrame, target: DataFrame
) -> SyncPlan:
    """Compare each deployment's repository with its workspace.

    The plan includes `source_folder`, which identifies the originating source row, and `target_item_id`.
    """
    return SyncPlan(
        get_desired_items(deployments, source),
        get_deployed_items(deployments, target),
        ITEM_SYNC_COLUMNS,
    )


def get_desired_items(deployments: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source side of `plan_item_sync`."""
    return join_source_items(
        deployments, source, *map(fingerprint, CONTENT_COLUMNS)
    ).select(*PLANNED_ITEM_COLUMNS, *CONTENT_COLUMNS, "folder")


def get_deployed_items(
    deployments: DataFrame, target: DataFrame, on: Sequence[str] = ("workspace_id",)
) -> DataFrame:
    """Return the target side of `plan_item_sync`. `on` is the join key between workspace items and deployments."""
    items = join_target_items(
        deployments, target, *map(fingerprint, CONTENT_COLUMNS), "item_id", on=on
    )
    return items.select(*PLANNED_ITEM_COLUMNS, *CONTENT_COLUMNS, "item_id")


def describe_changes(changes: DataFrame) -> DataFrame:
    """Return one response per created, updated or deleted item, including the changed fields of an update."""
    item_id_cols = (
        [F.col("target_item_id").alias("item_id")]
        if "target_item_id" in changes.columns
        else []
    )
    return changes.select(
        *ITEM_SYNC_COLUMNS.deployment,
        *ITEM_KEY,
        "action",
        "changed_fields",
        *item_id_cols
    )


def find_key_violations(
    deployments: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Find null and duplicate keys on each side of each deployment, with row and distinct content counts."""
    variant = F.struct(*(fingerprint(name) for name in CONTENT_COLUMNS)).alias(
        "variant"
    )
    has_null_name = F.col("item_name").isNull()

    def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("variant").alias("n_variants"),
        )
        return counts.filter(has_null_name | (F.col("n_rows") > 1))

    def format_violations(df: DataFrame, side: str) -> DataFrame:
        problem = (
            F.when(has_null_name, "null_name").otherwise("repeated").alias("problem")
        )
        return df.select(
            *DEPLOYMENT_KEY,
            F.lit(side).alias("side"),
            *ITEM_KEY,
            problem,
            "n_rows",
            "n_variants"
        )

    source_violations = find_invalid_keys(
        join_source_items(deployments, source, variant), DEPLOYMENT_ITEM_KEY
    )
    # Validate each workspace once, regardless of how many deployments target it.
    workspace_violations = find_invalid_keys(
        target.select(*WORKSPACE_ITEM_KEY, variant), WORKSPACE_ITEM_KEY
    )
    target_violations = join_target_items(
        deployments, workspace_violations, "n_rows", "n_variants", join=lookup
    )
    return format_violations(source_violations, "source").unionByName(
        format_violations(target_violations, "target")
    )


def find_orphans(
    deployments: DataFrame, source: DataFrame, target: DataFrame, *columns: str
) -> DataFrame:
    """Return named target items missing from a deployment's source, once per distinct value of `columns`."""
    source_keys = (
        join_source_items(deployments, source).select(*DEPLOYMENT_ITEM_KEY).distinct()
    )
    deployed = (
        join_target_items(deployments, filter_named_items(target), *columns)
        .select(*PLANNED_ITEM_COLUMNS, *columns)
        .distinct()
    )
    return lookup(deployed, source_keys, DEPLOYMENT_ITEM_KEY, "left_anti")


def sync_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    environments: Sequence[str] | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Plan the action for every item as a dry run, and store the actions for review."""
    deployments = get_exclusive_deployments(
        DEPLOY_SETTINGS.load(spark, data_dir), environments
    )
    plan = plan_item_sync(
        deployments,
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
    )
    actions = plan.actions().select(
        *DEPLOYMENT_ITEM_KEY, "action", F.col("target_item_id").alias("item_id")
    )
    return (
        open_job_store(spark, output_dir, "sync_plan")
        .commit(actions=actions)
        .read("actions")
    )


def run_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = PRODUCTION,
    output_dir: str | None = None
) -> DataFrame:
    """Return one response per item that a run would change, and store the result unless it is empty.

    Deployments only collect responses when `collect_responses` is set. This job does so without deploying.
    """
    deployments = get_exclusive_deployments(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    plan = plan_item_sync(
        deployments,
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
    )
    responses = describe_changes(plan.changes()).drop("environment")
    if responses.isEmpty():
        return responses
    store = open_job_store(spark, output_dir, "run_responses")
    return store.commit(responses=responses).read("responses")


def key_violations(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """List the null and duplicate item keys that cause a deployment to be rejected."""
    return find_key_violations(*load_deployment_inputs(spark, data_dir, environments))


def orphans(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """List deployed items that are no longer in the source, and whether a run would delete them."""
    orphaned_items = find_orphans(
        *load_deployment_inputs(spark, data_dir, environments), "item_id", "modified_at"
    )
    action = F.when(F.col("unpublish_skip"), "keep").otherwise("delete").alias("action")
    return orphaned_items.select(
        *DEPLOYMENT_KEY, "item_id", *ITEM_KEY, "modified_at", action
    )
