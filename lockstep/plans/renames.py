"""Rename detection. A run treats a rename as a new item plus an orphan, which remains as a stale duplicate."""

import string
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lockstep.functions.digests import fingerprint
from lockstep.model import DEPLOYMENT_KEY, DEPLOYMENT_ITEM_KEY, WORKSPACE_ITEM_KEY
from lockstep.operators.joins import lookup
from lockstep.operators.latest import aggregate_by_key
from lockstep.plans.scope import (
    load_deployment_inputs,
    filter_named_items,
    join_source_items,
    split_by_workspace_fanout,
    join_target_items,
)
from lockstep.storage.scratch import materialize

_MATCH_KEY = ("item_type", "reason", "value")
_RENAME_COLUMNS = (*DEPLOYMENT_KEY, "item_type", "old_name", "new_name", "reason")


@F.pandas_udf(StringType())
def _normalize_nfc(names: pd.Series) -> pd.Series:
    """Normalize names to Unicode NFC. Spark has no built-in function for this."""
    return names.str.normalize("NFC")


def normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(
        F.trim(_normalize_nfc(column)), string.ascii_uppercase, string.ascii_lowercase
    )


def find_renames(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Find one-to-one matches between new items and orphans of the same type, by definition or normalized name.

    Items are grouped by the match value rather than joined on it, so a template shared by thousands of
    items produces a single row instead of a join explosion.
    """
    source, listing = (
        filter_named_items(items).withColumn("definition", fingerprint("definition"))
        for items in (source, listing)
    )
    low_fanout, high_fanout = split_by_workspace_fanout(deployments)
    matches = _match_by_grouping(low_fanout, source, listing)
    return (
        matches
        if high_fanout is None
        else matches.unionByName(_match_by_subtraction(high_fanout, source, listing))
    )


def _summarize_per_key(
    items: DataFrame, key: Sequence[str], *value_columns: str
) -> DataFrame:
    """Return one row per key. Its definition and `value_columns` are meaningful only if the key is unique (`single`)."""
    aggregations = (F.max(name).alias(name) for name in ("definition", *value_columns))
    return aggregate_by_key(
        items, key, (F.count("*") == 1).alias("single"), *aggregations
    )


def _build_match_keys(items: DataFrame) -> DataFrame:
    """Unpivot each item with a unique key into one row per match `reason`, with the `value` to match on."""
    match_values = {
        "same_definition": F.nullif("definition", F.lit(b"")),
        "spelling": normalize_name("item_name").cast("binary"),
    }
    match_keys = (
        items.where("single")
        .withColumns(match_values)
        .unpivot(items.columns, list(match_values), "reason", "value")
    )
    return match_keys.where(F.col("value").isNotNull())


def _match_by_grouping(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    def tag_items(items: DataFrame, is_new: bool) -> DataFrame:
        return items.select(
            *DEPLOYMENT_ITEM_KEY, "definition", F.lit(is_new).alias("is_new")
        )

    is_new = F.col("is_new")
    combined_items = tag_items(
        join_source_items(deployments, source, "definition"), True
    ).unionByName(
        tag_items(join_target_items(deployments, listing, "definition"), False)
    )
    return (
        _build_match_keys(
            _summarize_per_key(combined_items, DEPLOYMENT_ITEM_KEY, "is_new")
        )
        .groupBy(*DEPLOYMENT_KEY, *_MATCH_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.when(~is_new, F.col("item_name"))).alias("old_name"),
            F.max(F.when(is_new, F.col("item_name"))).alias("new_name"),
        )
        .where(
            (F.col("n_items") == 2)
            & F.col("old_name").isNotNull()
            & F.col("new_name").isNotNull()
        )
        .select(*_RENAME_COLUMNS)
    )


def _match_by_subtraction(
    deployments: DataFrame, source: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the same matches as `_match_by_grouping` without enumerating each deployment's orphans.

    For a given match value, the orphans are the workspace's items minus those also in the deployment's source.
    If exactly one remains, the XOR of the IDs in both sets is that orphan's ID.
    """
    workspace_match_key = ["workspace_id", *_MATCH_KEY]
    deployment_match_key = [*DEPLOYMENT_KEY, "workspace_id", *_MATCH_KEY]
    source_items = _summarize_per_key(
        join_source_items(deployments, source, "definition"),
        [*DEPLOYMENT_KEY, *WORKSPACE_ITEM_KEY],
    )
    target_items = materialize(
        _build_match_keys(
            _summarize_per_key(listing, WORKSPACE_ITEM_KEY, "item_id")
        ).drop("definition", "single")
    )

    new_items = _build_match_keys(
        lookup(
            source_items,
            listing.select(*WORKSPACE_ITEM_KEY).distinct(),
            WORKSPACE_ITEM_KEY,
            "left_anti",
        )
    )
    new_items = new_items.groupBy(*deployment_match_key).agg(
        F.count("*").alias("n_new"), F.max("item_name").alias("new_name")
    )
    target_totals = target_items.groupBy(*workspace_match_key).agg(
        F.count("*").alias("n_held"), F.bit_xor("item_id").alias("held_ids")
    )
    retained_items = lookup(source_items, target_items, WORKSPACE_ITEM_KEY)
    retained_items = retained_items.groupBy(*deployment_match_key).agg(
        F.count("*").alias("n_kept"), F.bit_xor("item_id").alias("kept_ids")
    )
    matches = (
        lookup(
            new_items.join(retained_items, deployment_match_key, "left").fillna(
                0, ["n_kept", "kept_ids"]
            ),
            target_totals,
            workspace_match_key,
        )
        .where((F.col("n_new") == 1) & (F.col("n_held") - F.col("n_kept") == 1))
        .withColumn("item_id", F.col("held_ids").bitwiseXOR(F.col("kept_ids")))
    )
    old_names = target_items.select(
        "item_id", "reason", F.col("item_name").alias("old_name")
    )
    return lookup(matches, old_names, ["item_id", "reason"]).select(*_RENAME_COLUMNS)


def rename_candidates(
    spark: SparkSession, data_dir: str, *, environments: Sequence[str] | None = None
) -> DataFrame:
    """Match new items to orphans that are likely the same item under a previous name."""
    return find_renames(*load_deployment_inputs(spark, data_dir, environments))
