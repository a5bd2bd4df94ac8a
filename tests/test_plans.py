"""Tests for physical plans: column pruning, predicate pushdown and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lockstep.history.churn import approx_item_churn
from lockstep.history.versions import build_history
from lockstep.operators.joins import lookup
from lockstep.operators.skew import (
    N_SPLITS,
    hot_keys,
    salted_lookup,
    split_by_group_size,
)
from lockstep.operators.sync import in_scope
from lockstep.plans.actions import orphans
from lockstep.plans.incremental import incremental_plan
from lockstep.plans.scope import scope_coverage, scope_filter
from lockstep.session import overridden
from lockstep.sources.tables import ITEM_CHANGES, SOURCE_ITEMS
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    "job", [scope_filter, scope_coverage, orphans, incremental_plan, approx_item_churn]
)
def test_unused_definition_column_is_pruned(spark, awkward_dir, job):
    scans = re.findall("ReadSchema: .*", get_physical_plan(job(spark, awkward_dir)))
    assert scans and not any("definition" in scan for scan in scans)


def test_scope_list_filter_is_pushed_down(spark, awkward_dir):
    df = in_scope(
        SOURCE_ITEMS.load(spark, awkward_dir), "item_type", ["Report", "Theme"]
    )
    assert "PushedFilters: [In(item_type, [Report,Theme])]" in get_physical_plan(df)


def test_stream_can_be_filtered_by_scope_table(spark):
    stream_df = spark.readStream.format("rate").load()
    assert in_scope(
        stream_df, "value", spark.createDataFrame([(1,)], "member long")
    ).isStreaming


def test_history_without_hot_keys_uses_one_shuffle_and_one_sort(spark, awkward_dir):
    plan = get_physical_plan(build_history(ITEM_CHANGES.load(spark, awkward_dir)))
    assert "EqualTo(branch,main)" in plan
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", plan) == ["Exchange", "Sort"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(300_000).select(
        F.greatest("id", F.lit(200_000)).alias("key"), F.xxhash64("id").alias("value")
    )
    lookup_df = spark.range(200_000, 250_000).groupBy(F.col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, skew_conf):
        joined_df = lookup(skewed_df, lookup_df, ["key"], how)
        aggregated_df = joined_df.groupBy("key").agg(
            F.max(F.xxhash64(*joined_df.columns))
        )
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize(
    ("how", "copied_key", "n_rows"),
    [
        ("inner", 0, 400_000),
        ("left", 1, 600_000),
        ("left_semi", 0, 400_000),
        ("left_anti", None, 400_000),
    ],
)
def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    spark, how, copied_key, n_rows
):
    key = F.when(F.col("id") % 3 == 0, F.lit(copied_key)).otherwise(F.col("id"))
    skewed_df = spark.range(600_000, numPartitions=16).select(key.alias("key"))
    even_keys_df = spark.range(0, 600_000, 2)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = salted_lookup(skewed_df, even_keys_df.toDF("key"), ["key"], how)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 2.5 * n_rows / len(partition_sizes)


def test_hot_keys_may_be_null_and_of_any_type(spark):
    is_cold = F.col("id") % 3 > 0
    day = F.date_add(
        F.lit(date(2025, 3, 9)),
        F.when(is_cold, F.col("id") % 1000).otherwise(0).cast("int"),
    )
    df = spark.range(600_000).select(
        day.alias("day"), F.when(is_cold, "prod").alias("environment")
    )
    assert_rows_equal(
        hot_keys(df, ["day", "environment"]).drop(N_SPLITS), [(date(2025, 3, 9), None)]
    )
    assert hot_keys(df.dropna(), ["day", "environment"]) is None


def test_groups_are_split_exactly_at_size_threshold(spark):
    df = spark.createDataFrame([("two",)] * 2 + [(None,)] * 3, "key string")
    within_limit_df, oversized_df = split_by_group_size(df, ["key"], 2)
    assert_rows_equal(within_limit_df, [("two",)] * 2)
    assert_rows_equal(oversized_df, [(None,)] * 3)
    assert split_by_group_size(df, ["key"], 3)[1] is None
