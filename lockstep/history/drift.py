"""Detect workspace drift by tracing deployed content back to the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.model import (
    CHANGE_ORDER,
    DEPLOYMENT_KEY,
    ITEM_KEY,
    MAIN_BRANCH,
    PRODUCTION,
    REPO_ITEM_KEY,
)
from lockstep.operators.joins import lookup
from lockstep.operators.latest import get_latest_per_key
from lockstep.operators.ordered import AFTER, OrderedGroups
from lockstep.plans.scope import filter_named_items, join_target_items
from lockstep.plans.settings import get_effective_settings
from lockstep.sources.tables import DEPLOY_SETTINGS, ITEM_CHANGES, WORKSPACE_ITEMS


def trace_origins(
    deployments: DataFrame, listing: DataFrame, changes: DataFrame
) -> DataFrame:
    """Match each deployed item to the change that wrote its definition, preferring the main branch.

    The history is first deduplicated to one row per item and definition, so each deployed item joins to at most
    one change regardless of the length of its history.
    """
    content_key = [*REPO_ITEM_KEY, "definition"]
    on_main = F.col("on_main")
    item_groups = OrderedGroups(REPO_ITEM_KEY, CHANGE_ORDER)
    events = filter_named_items(changes).withColumn(
        "on_main", F.col("branch").eqNullSafe(MAIN_BRANCH)
    )
    events = events.select(
        *REPO_ITEM_KEY, *CHANGE_ORDER, "on_main", "is_delete", fingerprint("definition")
    )
    events = item_groups.annotate(
        item_groups.split(events, DataFrame.distinct), n_behind=AFTER.total(on_main)
    )
    matches = get_latest_per_key(
        events.filter(~F.col("is_delete")), content_key, ["on_main", *CHANGE_ORDER]
    )
    tracked = changes.select(*REPO_ITEM_KEY, F.lit(True).alias("tracked")).distinct()

    deployed = join_target_items(
        deployments, filter_named_items(listing), "item_id", fingerprint("definition")
    )
    deployed = deployed.select(*content_key, "environment", "item_id").distinct()
    origin = (
        F.when(on_main, F.when(F.col("n_behind") == 0, "current").otherwise("behind"))
        .when(~on_main, "unmerged")
        .when(F.col("tracked"), "edited")
        .otherwise("untracked")
    )
    return lookup(
        lookup(deployed, matches, content_key, "left"), tracked, REPO_ITEM_KEY, "left"
    ).select(
        *DEPLOYMENT_KEY,
        "item_id",
        *ITEM_KEY,
        origin.alias("origin"),
        "change_id",
        F.when(on_main, F.col("n_behind")).alias("n_behind"),
    )


def workspace_drift(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Trace each deployed item's origin to detect manual edits and unmerged changes before a run overwrites them."""
    deployments = get_effective_settings(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    origins = trace_origins(
        deployments,
        WORKSPACE_ITEMS.load(spark, data_dir),
        ITEM_CHANGES.load(spark, data_dir),
    )
    return origins.drop("environment")
