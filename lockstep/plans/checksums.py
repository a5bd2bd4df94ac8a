"""Low-cost checksums and size estimates to run before building an item-level deployment plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import (
    CHECKSUM_TERMS,
    checksum,
    checksum_terms,
    row_digest,
    sum_checksum_terms,
)
from lockstep.functions.scope import in_directory, type_in_scope
from lockstep.model import CONTENT_COLUMNS, DEPLOYMENT_KEY, ITEM_KEY, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.plans.scope import (
    count_target_items,
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
    split_by_workspace_fanout,
    join_target_items,
)

# A sketch is exact up to 2**16 entries; beyond that its standard error is at most 0.4%.
_SKETCH_BITS = 16
_ESTIMATE_GROUP_KEY = ("environment", "item_type")


def compare_checksums(
    deployments: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Return one row per deployment with the row count and checksum of each side.

    A checksum is a sum of row digests, so it is order-independent, counts duplicates, and can be
    pre-aggregated by folder and type before joining the settings.
    """

    def pre_aggregate(items: DataFrame, *keys: str) -> DataFrame:
        terms = items.select(
            *keys, row_digest(*ITEM_KEY, *CONTENT_COLUMNS).alias("digest")
        ).withColumns(checksum_terms("digest"))
        return terms.groupBy(*keys).agg(F.count("*").alias("n"), *sum_checksum_terms())

    def sum_by_deployment(subtotals: DataFrame, side: str) -> DataFrame:
        subtotals = subtotals.select(*DEPLOYMENT_KEY, "n", *CHECKSUM_TERMS)
        with_all_deployments = subtotals.unionByName(
            deployments.select(*DEPLOYMENT_KEY), allowMissingColumns=True
        )
        totals = with_all_deployments.groupBy(*DEPLOYMENT_KEY).agg(
            F.sum("n").alias("n"), *sum_checksum_terms()
        )
        return totals.select(
            *DEPLOYMENT_KEY,
            F.zeroifnull("n").alias(f"n_{side}"),
            checksum().alias(f"{side}_checksum"),
        )

    source_subtotals = lookup(
        pre_aggregate(source, "repo_id", "folder", "item_type"),
        deployments,
        ["repo_id"],
    )
    target_subtotals = lookup(
        pre_aggregate(target, "workspace_id", "item_type"),
        deployments,
        ["workspace_id"],
    )
    source_totals = sum_by_deployment(
        source_subtotals.filter(type_in_scope() & in_directory()), "source"
    )
    target_totals = sum_by_deployment(
        target_subtotals.filter(type_in_scope()), "target"
    )
    in_sync = (F.col("source_checksum") == F.col("target_checksum")).alias("in_sync")
    return source_totals.join(target_totals, list(DEPLOYMENT_KEY)).select(
        *DEPLOYMENT_KEY,
        "n_source",
        "n_target",
        "source_checksum",
        "target_checksum",
        in_sync,
    )


def estimate_plan_size(
    deployments: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Estimate the number of items to publish and the number of orphans, per environment and type."""
    # xxhash64 skips nulls, so add flags to distinguish which fields were null.
    content_hash = F.xxhash64(
        "item_name", *CONTENT_COLUMNS, *(F.isnull(name) for name in CONTENT_COLUMNS)
    )
    source, target = (
        filter_named_items(items).withColumn("content", content_hash)
        for items in (source, target)
    )
    low_fanout, high_fanout = split_by_workspace_fanout(deployments)
    estimates = _estimate_with_sketches(low_fanout, source, target)
    if high_fanout is None:
        return estimates
    counts = estimates.union(_tally(high_fanout, source, target))
    return counts.groupBy(*_ESTIMATE_GROUP_KEY).agg(
        *(F.sum(name).alias(name) for name in ("est_publish", "est_orphans"))
    )


def _estimate_with_sketches(
    deployments: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Estimate the counts from theta sketch differences, avoiding a shuffle join of source and target items."""

    def tag_side(df: DataFrame, in_source: bool) -> DataFrame:
        return df.select(
            *DEPLOYMENT_KEY, *ITEM_KEY, "content", F.lit(in_source).alias("in_source")
        )

    def estimate_set_difference(column: str, in_source: bool) -> Column:
        sketch, other_sketch = (
            F.theta_sketch_agg(
                F.when(F.col("in_source") == side, F.xxhash64("repo_id", column)),
                _SKETCH_BITS,
            )
            for side in (in_source, not in_source)
        )
        return F.theta_sketch_estimate(F.theta_difference(sketch, other_sketch))

    tagged_items = tag_side(
        join_source_items(deployments, source, "content"), True
    ).unionByName(tag_side(join_target_items(deployments, target, "content"), False))
    return tagged_items.groupBy(*_ESTIMATE_GROUP_KEY).agg(
        estimate_set_difference("content", in_source=True).alias("est_publish"),
        estimate_set_difference("item_name", in_source=False).alias("est_orphans"),
    )


def _tally(deployments: DataFrame, source: DataFrame, target: DataFrame) -> DataFrame:
    """Return rows that sum to the exact counts. Orphans are target keys minus matches, avoiding workspace fan-out."""
    version_key = [*WORKSPACE_ITEM_KEY, "content"]
    desired = (
        join_source_items(deployments, source, "content")
        .select(*DEPLOYMENT_KEY, *version_key)
        .distinct()
    )
    target_keys = target.select(*WORKSPACE_ITEM_KEY).distinct()
    to_publish = lookup(
        desired, target.select(*version_key).distinct(), version_key, "left_anti"
    )
    matched = lookup(
        desired.drop("content").distinct(), target_keys, WORKSPACE_ITEM_KEY, "left_semi"
    )

    def to_deltas(
        df: DataFrame, publish_delta: int = 0, orphan_delta: Column | int = 0
    ) -> DataFrame:
        return df.select(
            *_ESTIMATE_GROUP_KEY, F.lit(publish_delta), F.lit(orphan_delta)
        )

    target_deltas = to_deltas(
        count_target_items(deployments, target_keys), orphan_delta=F.col("count")
    )
    return (
        to_deltas(to_publish, publish_delta=1)
        .union(target_deltas)
        .union(to_deltas(matched, orphan_delta=-1))
    )


def sync_checksums(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """Compute source and target checksums, so that deployments already in sync can be skipped."""
    return compare_checksums(*load_deployment_inputs(spark, data_dir, environments))


def approx_plan_size(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """Estimate how many items a full deployment would publish and how many orphans it would find."""
    return estimate_plan_size(*load_deployment_inputs(spark, data_dir, environments))
