"""Item dependency analysis: publish order, change impact and safe removal of orphans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.functions.scope import in_directory, type_in_scope
from lockstep.model import (
    DEPLOYMENT_KEY,
    DEPLOYMENT_ITEM_KEY,
    ITEM_KEY,
    PRODUCTION,
    REPO_ITEM_KEY,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.graphs import compute_longest_paths, find_nearest_targets
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup
from lockstep.plans.actions import find_orphans
from lockstep.plans.scope import (
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
)
from lockstep.sources.tables import SOURCE_ITEMS
from lockstep.storage.scratch import materialize


def build_dependency_edges(items: DataFrame, owner_column: str) -> DataFrame:
    """Build an edge from each named item (`node`) to each of its `depends_on` entries (`next`), keeping duplicates.

    Both endpoints are structs of `owner_column`, item type and item name. The item at `next` need not exist.
    """
    dependencies = filter_named_items(items).select(
        owner_column,
        F.struct(owner_column, *ITEM_KEY).alias("node"),
        F.inline("depends_on"),
    )
    return filter_named_items(dependencies).select(
        "node", F.struct(owner_column, *ITEM_KEY).alias("next")
    )


def assign_waves(items: DataFrame) -> DataFrame:
    """Assign each repository item a `wave` after those of all its dependencies, or null if a cycle blocks it."""
    nodes = filter_named_items(items).select(F.struct(*REPO_ITEM_KEY).alias("node"))
    existing_nodes = nodes.select(
        F.col("node").alias("next"), F.lit(True).alias("found")
    ).distinct()
    edges = materialize(
        lookup(
            build_dependency_edges(items, "repo_id").distinct(),
            existing_nodes,
            ["next"],
            "left",
        )
    )
    depths = compute_longest_paths(edges.filter("found"), F.col("node.repo_id"))
    return (
        nodes.unionByName(
            edges.select("node", F.col("found").isNotNull().alias("found")),
            allowMissingColumns=True,
        )
        .unionByName(depths, allowMissingColumns=True)
        .groupBy(*(f"node.{name}" for name in REPO_ITEM_KEY))
        .agg(
            F.when(F.count_if("found") == 0, 0).otherwise(F.max("hops")).alias("wave"),
            F.count_if("found").alias("n_needs"),
            F.count_if(~F.col("found")).alias("n_missing"),
        )
    )


def find_impacted_items(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the changed items and their transitive dependents. Expects one deployment per repository."""
    content_key = [*WORKSPACE_ITEM_KEY, "definition"]
    target_items = listing.select(
        *WORKSPACE_ITEM_KEY, fingerprint("definition")
    ).distinct()
    source_items = (
        join_source_items(
            deployments, filter_named_items(source), fingerprint("definition")
        )
        .select("repo_id", *content_key)
        .distinct()
    )
    changed_nodes = lookup(source_items, target_items, content_key, "left_anti").select(
        F.struct(*REPO_ITEM_KEY).alias("node")
    )
    return find_nearest_targets(
        build_dependency_edges(source, "repo_id"), changed_nodes, F.col("node.repo_id")
    ).select(
        "node.*",
        "hops",
        F.col("goal.item_type").alias("cause_type"),
        F.col("goal.item_name").alias("cause_name"),
    )


def find_removable_orphans(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each orphan's distance in `hops` to its nearest retained dependent. Orphans without one are removable."""
    orphans = materialize(
        find_orphans(deployments, source, listing).select(
            *DEPLOYMENT_KEY,
            F.struct(*WORKSPACE_ITEM_KEY).alias("next"),
            F.struct(*DEPLOYMENT_ITEM_KEY).alias("orphan"),
        )
    )
    # Traverse the edges in reverse, from each orphan to its dependents, until a retained item is reached.
    dependent = F.struct(*DEPLOYMENT_KEY, "node.item_type", "node.item_name")
    edges_to_orphans = lookup(
        build_dependency_edges(listing, "workspace_id").distinct(), orphans, ["next"]
    )
    reversed_edges = edges_to_orphans.select(
        F.col("orphan").alias("node"), dependent.alias("next")
    )
    orphan_nodes = orphans.select(F.col("orphan").alias("node"))
    retained_nodes = lookup(
        reversed_edges.select(F.col("next").alias("node")),
        orphan_nodes,
        ["node"],
        "left_anti",
    )
    distances = find_nearest_targets(
        reversed_edges, retained_nodes, F.xxhash64("node.repo_id", "node.environment")
    )
    return orphan_nodes.join(distances, "node", "left").select(
        "node.*", F.col("hops").isNull().alias("removable"), "hops"
    )


def find_unmet_dependencies(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the source item dependencies that will be missing from each deployment's workspace after the run.

    `reason` is 'unpublished' if the run itself deletes the dependency. Otherwise it explains why the run does
    not publish it: 'not_in_repository', 'out_of_scope' or 'outside_directory'.
    """
    publishing_deployments = deployments.filter(
        F.col("workspace_id").isNotNull() & ~F.col("publish_skip")
    )
    exploded = join_source_items(
        publishing_deployments,
        filter_named_items(source),
        F.explode("depends_on").alias("need"),
    )
    dependencies = filter_named_items(
        exploded.withColumns(
            {
                "needer": F.struct(*ITEM_KEY),
                **{name: F.col("need")[name] for name in ITEM_KEY},
            }
        )
    )
    dependencies = dependencies.select(
        *DEPLOYMENT_ITEM_KEY,
        "needer",
        "workspace_id",
        "unpublish_skip",
        type_in_scope().alias("in_scope"),
    ).distinct()

    source_items = salted_lookup(
        source.select(*REPO_ITEM_KEY, "folder"), publishing_deployments, ["repo_id"]
    )
    source_items = source_items.groupBy(*DEPLOYMENT_ITEM_KEY).agg(
        F.bool_or(in_directory()).alias("in_directory")
    )
    listed_items = listing.select(
        *WORKSPACE_ITEM_KEY, F.lit(True).alias("listed")
    ).distinct()
    excluded_dependencies = lookup(
        dependencies, source_items, DEPLOYMENT_ITEM_KEY, "left"
    ).filter(~(F.col("in_scope") & F.col("in_directory").eqNullSafe(True)))
    reason = (
        F.when(
            F.col("listed"),
            F.when(F.col("in_scope") & ~F.col("unpublish_skip"), "unpublished"),
        )
        .when(F.col("in_directory").isNull(), "not_in_repository")
        .when(~F.col("in_scope"), "out_of_scope")
        .otherwise("outside_directory")
    )
    return (
        lookup(excluded_dependencies, listed_items, WORKSPACE_ITEM_KEY, "left")
        .withColumnsRenamed({"item_type": "needed_type", "item_name": "needed_name"})
        .select(
            *DEPLOYMENT_KEY,
            "needer.*",
            "needed_type",
            "needed_name",
            reason.alias("reason"),
        )
        .dropna(subset=["reason"])
    )


def unmet_dependencies(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """Find items that would be deployed with a missing dependency, such as a report without its model."""
    return find_unmet_dependencies(
        *load_deployment_inputs(spark, data_dir, environments)
    )


def publish_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into publish waves in dependency order, and report cycles and missing dependencies."""
    return assign_waves(SOURCE_ITEMS.load(spark, data_dir))


def change_impact(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Find every item that the next deployment affects, directly or through its dependencies."""
    return find_impacted_items(*load_deployment_inputs(spark, data_dir, [environment]))


def safe_unpublish(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """Report which orphans are safe to delete and which are still required, before enabling deletion."""
    return find_removable_orphans(
        *load_deployment_inputs(spark, data_dir, environments)
    )
