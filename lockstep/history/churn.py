"""Estimate daily and weekly item churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.history.changes import filter_main_changes
from lockstep.model import REPO_ITEM_KEY
from lockstep.sources.tables import ITEM_CHANGES

# 2**15 registers give a standard error of 0.6% and use 16 KB per daily sketch.
_SKETCH_BITS = 15
_DAYS_PER_WEEK = 7


def estimate_churn(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct items changed on the main branch per day and per trailing 7-day window.

    A single scan builds one HyperLogLog sketch per day. Weekly estimates come from unions of the daily sketches.
    """
    daily_sketches = (
        filter_main_changes(changes)
        .groupBy(F.col("changed_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64(*REPO_ITEM_KEY), _SKETCH_BITS).alias("items"))
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("change_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("items"))).alias(
                "est_items_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("est_items_week"),
        )
        .dropna(subset=["est_items_day"])
    )


def approx_item_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed items per day and trailing week, to compare daily and weekly deployment sizes."""
    return estimate_churn(ITEM_CHANGES.load(spark, data_dir))
