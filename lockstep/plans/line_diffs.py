"""Line-level diff statistics for pending updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.model import (
    DEPLOYMENT_ITEM_KEY,
    PRODUCTION,
    REPO_ITEM_KEY,
    WORKSPACE_ITEM_KEY,
)
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.plans.scope import (
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
)
from lockstep.storage.scratch import materialize


def clean_lines(column: str) -> Column:
    """Split text into non-empty lines, stripping trailing spaces, tabs and CRs. Null yields an empty array."""
    lines = F.split(F.coalesce(column, F.lit("")), "\n")
    return F.array_remove(
        F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\r"))), ""
    )


def count_common_lines(new_lines: str, old_lines: str) -> Column:
    """Count the lines common to two arrays, including duplicates and ignoring order.

    Sorting the combined array puts a line's old occurrences directly before its new ones, so one pass matches them.
    """

    def tag_lines(lines: str, is_new: bool) -> Column:
        return F.transform(
            lines,
            lambda line: F.struct(line.alias("line"), F.lit(is_new).alias("is_new")),
        )

    def build_accumulator(line: Column, unpaired: Column, paired: Column) -> Column:
        return F.struct(
            line.alias("line"), unpaired.alias("unpaired"), paired.alias("paired")
        )

    def update_accumulator(acc: Column, entry: Column) -> Column:
        unpaired = F.when(acc.line == entry.line, acc.unpaired).otherwise(0)
        found_pair = (entry.is_new & (unpaired > 0)).cast("int")
        return build_accumulator(
            entry.line,
            unpaired + F.when(entry.is_new, -1).otherwise(1),
            acc.paired + found_pair,
        )

    sorted_lines = F.sort_array(
        F.concat(tag_lines(old_lines, False), tag_lines(new_lines, True))
    )
    return F.aggregate(
        sorted_lines,
        build_accumulator(F.lit(""), F.lit(0), F.lit(0)),
        update_accumulator,
        lambda acc: acc.paired.cast("long"),
    )


def diff_definitions(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count common, added and removed lines for each changed item whose key is unique in both source and target.

    Changes are detected by digest, so full definitions are fetched and split only for the changed keys.
    """

    def filter_unique_keys(
        items: DataFrame, key: Sequence[str], *value_columns: str
    ) -> DataFrame:
        key_counts = items.groupBy(*key).agg(
            F.count("*").alias("n_rows"),
            *(F.max(name).alias(name) for name in value_columns),
        )
        return key_counts.filter(F.col("n_rows") == 1).drop("n_rows")

    source_items = join_source_items(
        deployments, filter_named_items(source), fingerprint("definition").alias("new")
    )
    source_items = filter_unique_keys(
        source_items, [*DEPLOYMENT_ITEM_KEY, "workspace_id"], "folder", "new"
    )
    target_items = filter_unique_keys(
        listing.withColumn("old", fingerprint("definition")), WORKSPACE_ITEM_KEY, "old"
    )
    updates = lookup(source_items, target_items, WORKSPACE_ITEM_KEY).filter(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    updates = materialize(updates.drop("new", "old"))

    new_definitions = source.select(
        *REPO_ITEM_KEY, "folder", F.col("definition").alias("new")
    )
    old_definitions = listing.select(
        *WORKSPACE_ITEM_KEY, F.col("definition").alias("old")
    )
    new_definitions = (
        KeySet(updates, [*REPO_ITEM_KEY, "folder"])
        .fetch(new_definitions)
        .select(*DEPLOYMENT_ITEM_KEY, "new")
    )
    old_definitions = (
        KeySet(updates, WORKSPACE_ITEM_KEY)
        .fetch(old_definitions)
        .select(*DEPLOYMENT_ITEM_KEY, "old")
    )
    return (
        new_definitions.join(old_definitions, list(DEPLOYMENT_ITEM_KEY))
        .withColumns({"new": clean_lines("new"), "old": clean_lines("old")})
        .withColumn("n_common", count_common_lines("new", "old"))
        .select(
            *DEPLOYMENT_ITEM_KEY,
            "n_common",
            (F.size("new") - F.col("n_common")).alias("n_added"),
            (F.size("old") - F.col("n_common")).alias("n_removed"),
            (F.col("new") == F.col("old")).alias("cosmetic"),
        )
    )


def definition_diff(
    spark: SparkSession, data_dir: str, *, environment: str = PRODUCTION
) -> DataFrame:
    """Count changed lines per pending update, and flag cosmetic changes to line endings and trailing whitespace."""
    return diff_definitions(
        *load_deployment_inputs(spark, data_dir, [environment])
    ).drop("environment")
