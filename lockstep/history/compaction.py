"""Compact the change log to prevent unbounded growth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.times import days_before_latest
from lockstep.model import CHANGE_ORDER, ITEM_KEY
from lockstep.operators.latest import get_latest_per_key
from lockstep.sources.tables import ITEM_CHANGES
from lockstep.storage.versions import open_job_store

_BRANCH_ITEM_KEY = ("repo_id", "branch", *ITEM_KEY)


def compact_changes(changes: DataFrame, cutoff: Column) -> DataFrame:
    """Keep all changes at or after `cutoff`, plus the latest earlier change per branch and item.

    If that change is a delete, it is retained as a tombstone so a late-arriving older write cannot recreate the item.
    `n_folded` is the number of changes that a row represents, and accumulates across compactions.
    """
    weight = (
        F.coalesce("n_folded", F.lit(1)) if "n_folded" in changes.columns else F.lit(1)
    )
    recent_id = F.when(F.col("changed_at") >= cutoff, F.col("change_id"))
    full_rows = changes.withColumn("weight", weight).drop("n_folded")
    # Full rows are pre-aggregated and shuffled only once. Narrow correction rows subtract duplicates from the count.
    duplicates = (
        full_rows.groupBy(*_BRANCH_ITEM_KEY, *CHANGE_ORDER, "weight")
        .count()
        .filter(F.col("count") > 1)
    )
    corrections = duplicates.withColumn(
        "weight", F.col("weight") * (1 - F.col("count"))
    ).drop("count")
    combined = full_rows.withColumn("is_whole", F.lit(True)).unionByName(
        corrections, allowMissingColumns=True
    )
    compacted = get_latest_per_key(
        combined.withColumn("recent_id", recent_id),
        [*_BRANCH_ITEM_KEY, "recent_id"],
        ["is_whole", *CHANGE_ORDER],
        F.sum("weight").alias("n_folded"),
    )
    return compacted.select(*full_rows.drop("weight").columns, "n_folded")


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_days: int = 30,
    output_dir: str | None = None
) -> DataFrame:
    """Commit a compacted change log as a new version, keeping recent changes and each item's latest older change."""
    changes = ITEM_CHANGES.load(spark, data_dir)
    compacted = compact_changes(
        changes, days_before_latest(changes, "changed_at", keep_days)
    )
    version = open_job_store(spark, output_dir, "compact_change_log").commit(
        log=compacted
    )
    return version.read("log").select(
        "change_id", *_BRANCH_ITEM_KEY, "is_delete", "changed_at", "n_folded"
    )
