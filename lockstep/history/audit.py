"""Reconcile the change log against the source snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.digests import fingerprint
from lockstep.history.changes import filter_main_changes
from lockstep.model import CHANGE_ORDER, REPO_ITEM_KEY
from lockstep.operators.latest import get_latest_per_key
from lockstep.plans.scope import filter_named_items
from lockstep.sources.tables import ITEM_CHANGES, SOURCE_ITEMS


def audit_feed(changes: DataFrame, source: DataFrame) -> DataFrame:
    """Return the items whose latest main-branch change does not match the snapshot, with the type of mismatch."""
    content_columns = [*REPO_ITEM_KEY, fingerprint("definition")]
    records = filter_main_changes(changes).select(
        *content_columns, F.struct(*CHANGE_ORDER, "is_delete").alias("change")
    )
    records = records.unionByName(
        filter_named_items(source).select(*content_columns), allowMissingColumns=True
    )
    change = F.col("change")
    definitions = records.groupBy(*REPO_ITEM_KEY, "definition").agg(
        F.max(change).alias("change"),
        F.bool_or(change.isNull()).alias("content_in_snapshot"),
    )
    items = get_latest_per_key(
        definitions.drop("definition"),
        REPO_ITEM_KEY,
        ["change"],
        F.bool_or("content_in_snapshot").alias("in_snapshot"),
    )
    problem = (
        F.when(~F.col("in_snapshot"), F.when(~change.is_delete, "missing_in_snapshot"))
        .when(change.isNull(), "missing_in_feed")
        .when(change.is_delete, "deleted_in_feed")
        .when(~F.col("content_in_snapshot"), "definition_differs")
    )
    return items.select(
        *REPO_ITEM_KEY, problem.alias("problem"), "change.change_id"
    ).dropna(subset=["problem"])


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that would be deployed incorrectly from the change feed."""
    return audit_feed(
        ITEM_CHANGES.load(spark, data_dir), SOURCE_ITEMS.load(spark, data_dir)
    )
