"""Source and target item selection for deployments, and scope coverage reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.scope import in_directory, type_in_scope
from lockstep.model import DEPLOYMENT_KEY, ITEM_KEY, PRODUCTION, REPO_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup, split_by_group_size
from lockstep.plans.settings import get_effective_settings
from lockstep.sources.tables import DEPLOY_SETTINGS, SOURCE_ITEMS, WORKSPACE_ITEMS

# A workspace's items are duplicated for each deployment that targets it. Fan-out up to this limit is acceptable.
MAX_SHARERS = 16

_COVERAGE_COLUMNS = (
    "n_outside_directory",
    "n_outside_scope",
    "n_publish_off",
    "n_covered",
)


class DeploymentInputs(NamedTuple):
    """Effective deployment settings, repository items and workspace listings."""

    deployments: DataFrame
    source: DataFrame
    listing: DataFrame


def load_deployment_inputs(
    spark: SparkSession, data_dir: str, environments: Sequence[str] | None = None
) -> DeploymentInputs:
    """Load the deployment inputs for the given environments (default: all)."""
    return DeploymentInputs(
        get_effective_settings(DEPLOY_SETTINGS.load(spark, data_dir), environments),
        SOURCE_ITEMS.load(spark, data_dir),
        WORKSPACE_ITEMS.load(spark, data_dir),
    )


def filter_named_items(items: DataFrame) -> DataFrame:
    """Return the rows with a non-null item type and name."""
    return items.filter(F.col("item_type").isNotNull() & F.col("item_name").isNotNull())


def join_source_items(
    deployments: DataFrame,
    items: DataFrame,
    *columns: Column | str,
    join: Callable = salted_lookup,
) -> DataFrame:
    """Join each deployment's settings to the repository items in its directory and scope.

    Items are projected to their key, folder and `columns` before the `join`. For aggregated items, `lookup` is enough.
    """
    projected_items = items.select(*REPO_ITEM_KEY, "folder", *columns)
    return join(projected_items, deployments, ["repo_id"]).filter(
        type_in_scope() & in_directory()
    )


def join_target_items(
    deployments: DataFrame,
    items: DataFrame,
    *columns: Column | str,
    join: Callable = salted_lookup,
    on: Sequence[str] = ("workspace_id",),
) -> DataFrame:
    """Join each deployment's settings to the workspace items in its scope.

    Items are projected to their key and `columns` before the `join`. For aggregated items, `lookup` is enough.
    """
    projected_items = items.select(*on, *ITEM_KEY, *columns)
    deployments_with_workspace = deployments.filter(F.col("workspace_id").isNotNull())
    return join(projected_items, deployments_with_workspace, on).filter(type_in_scope())


def count_target_items(deployments: DataFrame, items: DataFrame) -> DataFrame:
    """Join each deployment's settings to its workspace's item `count` for each in-scope type."""
    type_counts = items.groupBy("workspace_id", "item_type").count()
    return lookup(deployments, type_counts, ["workspace_id"]).filter(type_in_scope())


def split_by_workspace_fanout(
    deployments: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split deployments into low fan-out (at most `MAX_SHARERS` per workspace) and high fan-out (None if empty)."""
    null_workspace_key = F.when(
        F.col("workspace_id").isNull(), F.struct(*DEPLOYMENT_KEY)
    )
    return split_by_group_size(
        deployments.withColumn("_alone", null_workspace_key),
        ["workspace_id", "_alone"],
        MAX_SHARERS,
    )


def measure_coverage(deployments: DataFrame, source: DataFrame) -> DataFrame:
    """Count source rows by the first setting that excludes them, per environment and type, with environment totals."""
    item_counts = source.groupBy("repo_id", "folder", "item_type").count()
    coverage_category = (
        F.when(~in_directory(), "n_outside_directory")
        .when(~type_in_scope(), "n_outside_scope")
        .when(F.col("publish_skip"), "n_publish_off")
        .otherwise("n_covered")
    )
    return (
        lookup(item_counts, deployments, ["repo_id"])
        .select("environment", "item_type", "count", coverage_category.alias("verdict"))
        .groupingSets(
            [["environment", "item_type"], ["environment"]], "environment", "item_type"
        )
        .agg(
            (F.grouping("item_type") == 1).alias("is_total"),
            *(
                F.sum(
                    F.when(F.col("verdict") == name, F.col("count")).otherwise(0)
                ).alias(name)
                for name in _COVERAGE_COLUMNS
            ),
        )
        .withColumn(
            "covered_share",
            F.col("n_covered") / sum(F.col(name) for name in _COVERAGE_COLUMNS),
        )
    )


def find_unmanaged_items(settings: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize the items not covered by any settings row, per workspace and type."""
    group_key = ["workspace_id", "item_type"]
    managed_types = settings.select(
        "workspace_id", F.explode("item_types_in_scope").alias("item_type")
    ).distinct()
    known_workspaces = settings.select(
        "workspace_id", F.lit("out_of_scope").alias("reason")
    ).distinct()
    type_stats = (
        listing.select(
            *group_key,
            "item_id",
            "modified_at",
            F.octet_length("definition").alias("n_bytes"),
        )
        .distinct()
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("n_items"),
            F.sum(F.zeroifnull("n_bytes")).alias("n_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    unmanaged = lookup(
        type_stats.join(managed_types, group_key, "left_anti"),
        known_workspaces,
        ["workspace_id"],
        "left",
    )
    reason = F.coalesce("reason", F.lit("unknown_workspace")).alias("reason")
    return unmanaged.select(
        *group_key, reason, "n_items", "n_bytes", "last_modified_at"
    )


def scope_filter(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Select the source rows in scope for a run, by item type and source directory."""
    deployments = get_effective_settings(
        DEPLOY_SETTINGS.load(spark, data_dir), [environment]
    )
    in_scope_items = join_source_items(
        deployments, SOURCE_ITEMS.load(spark, data_dir), "modified_at"
    )
    return in_scope_items.select(*REPO_ITEM_KEY, "folder", "modified_at")


def scope_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the source each environment deploys, and which setting excludes the rest."""
    deployments = get_effective_settings(DEPLOY_SETTINGS.load(spark, data_dir))
    return measure_coverage(deployments, SOURCE_ITEMS.load(spark, data_dir))


def unmanaged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployed content that no run will ever update or remove."""
    return find_unmanaged_items(
        DEPLOY_SETTINGS.load(spark, data_dir), WORKSPACE_ITEMS.load(spark, data_dir)
    )
