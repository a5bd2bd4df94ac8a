"""Detect deployments that would mass-delete items from their workspace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.model import DEPLOYMENT_KEY, ITEM_KEY, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.plans.scope import (
    count_target_items,
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
)


def find_mass_deletions(
    deployments: DataFrame, source: DataFrame, target: DataFrame, max_share: float
) -> DataFrame:
    """Return deployments whose orphans exceed `max_share` of their distinct in-scope deployed items.

    `armed` is true if unpublishing is already enabled. An `n_source` of 0 suggests a mistyped directory.
    Each workspace is counted once, regardless of how many deployments target it.
    """
    group_cols = [*DEPLOYMENT_KEY, "workspace_id", "unpublish_skip"]
    target_keys = (
        filter_named_items(target)
        .select(*WORKSPACE_ITEM_KEY, F.lit(True).alias("held"))
        .distinct()
    )
    source_keys = (
        join_source_items(deployments, filter_named_items(source))
        .select(*group_cols, *ITEM_KEY)
        .distinct()
    )
    return (
        lookup(source_keys, target_keys, WORKSPACE_ITEM_KEY, "left")
        .unionByName(
            count_target_items(deployments, target_keys).select(*group_cols, "count"),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("item_name").alias("n_source"),
            F.sum("count").alias("n_deployed"),
            (F.sum("count") - F.count("held")).alias("n_orphans"),
        )
        .withColumns(
            {
                "orphan_share": F.try_divide("n_orphans", "n_deployed"),
                "armed": ~F.col("unpublish_skip"),
            }
        )
        .filter(F.col("orphan_share") > max_share)
        .drop("unpublish_skip")
    )


def deletion_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    max_share: float = 0.5,
    environments: Sequence[str] | None = None
) -> DataFrame:
    """Flag deployments where unpublishing would delete more than `max_share` of the workspace's in-scope items."""
    return find_mass_deletions(
        *load_deployment_inputs(spark, data_dir, environments), max_share
    )
