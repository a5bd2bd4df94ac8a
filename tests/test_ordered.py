"""Tests for running aggregates over ordered groups that are split into chunks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.ordered import AFTER, BEFORE, CHUNK, OrderedGroups, exact_median
from lockstep.session import overridden
from tests.support import assert_rows_equal, get_physical_plan

GROUPS = OrderedGroups(["key"], ["time", "id"])


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request):
    if request.param == "cut":
        request.getfixturevalue("as_if_large")


def _rows(seed, count=600):
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 5 + [f"cold{i}" for i in range(35)]
    return [
        (
            rng.choice(keys),
            rng.choice([None, 0, 0, 0, 1, 2]),
            i,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for i in range(count)
    ]


def test_running_aggregates_match_python_reference(spark, whole_or_cut):
    rows = _rows(seed=1)
    value = F.col("value")
    result_df = GROUPS.split(
        spark.createDataFrame(rows, "key string, time int, id int, value int")
    )
    result_df = GROUPS.annotate(
        result_df, sum_before=BEFORE.total(value), min_after=AFTER.smallest(value)
    )
    result_df = GROUPS.annotate(
        result_df, sum_after=AFTER.total(value), max_before=BEFORE.largest(value)
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            expected.append(
                (
                    row[2],
                    sum(preceding),
                    max(preceding, default=None),
                    sum(following),
                    min(following, default=None),
                )
            )
    assert_rows_equal(
        result_df.select("id", "sum_before", "max_before", "sum_after", "min_after"),
        expected,
    )


def test_lag_and_lead_cross_chunk_boundaries_after_deduplication(spark, whole_or_cut):
    rows = [(key, 0, row_id) for key, _, row_id, _ in _rows(seed=3)]
    result_df = GROUPS.split(
        spark.createDataFrame(rows + rows[::3], "key string, time int, id int"),
        DataFrame.distinct,
    )
    result_df = GROUPS.annotate(
        result_df,
        previous=BEFORE.adjacent(F.col("id")),
        next=AFTER.adjacent(F.col("id")),
    )

    expected = []
    for key in {row[0] for row in rows}:
        ids = [None, *sorted(row[2] for row in rows if row[0] == key), None]
        expected += zip(ids, ids[1:], ids[2:])
    assert_rows_equal(result_df.select("previous", "id", "next"), expected)


def test_only_hot_group_is_chunked_and_ranks_are_correct(spark):
    row_id = F.col("id")
    is_cold = F.col("id") >= 100_000
    key = F.when(is_cold, F.floor(row_id / 50))
    expected_rank = F.when(is_cold, row_id % 50).otherwise(row_id)
    df = GROUPS.split(
        spark.range(300_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    )
    assert_rows_equal(
        df.select("key", CHUNK)
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key"),
        [(None,)],
    )
    assert (
        GROUPS.annotate(df, rank=BEFORE.total(F.lit(1)))
        .filter(F.col("rank") == expected_rank)
        .count()
        == 300_000
    )


def test_cold_groups_use_one_shuffle_and_are_not_materialized(spark):
    key = F.when(F.col("id") >= 100_000, F.floor(F.col("id") / 50))
    df = GROUPS.split(
        spark.range(300_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    )
    ranked_df = GROUPS.annotate(df, rank=BEFORE.total(F.lit(1)))
    assert spark.read.parquet(*ranked_df.inputFiles()).count() == 100_000
    assert get_physical_plan(ranked_df).count(") Range") == 1
    assert get_physical_plan(ranked_df.filter("NOT _is_hot")).count(") Exchange") == 1


def test_hot_group_is_chunked_when_all_times_are_equal(spark, as_if_large):
    df = spark.range(30_000).select(
        F.least(F.col("id"), F.lit(20_000)).alias("key"), F.lit(0).alias("time"), "id"
    )
    max_chunk_size = (
        GROUPS.split(df).groupBy("key", CHUNK).count().agg(F.max("count")).first()[0]
    )
    assert max_chunk_size < 1.5 * 30_000 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize(
    ("n_rows", "n_in_one_group", "is_cut"),
    [
        (900_000, 300_000, True),
        (900_000, 1, False),
        (9_000, 9_000, False),
        (0, 0, False),
    ],
)
def test_rows_are_chunked_only_when_a_hot_group_exists(
    spark, n_rows, n_in_one_group, is_cut
):
    key = F.greatest(F.col("id"), F.lit(n_in_one_group - 1))
    df = spark.range(n_rows).select(key.alias("key"), F.lit(0).alias("time"), "id")
    assert (CHUNK in GROUPS.split(df).columns) == is_cut


def test_ranks_are_correct_with_many_small_chunks(spark, as_if_large):
    df = spark.range(300).select(
        F.lit("only").alias("key"), F.lit(0).alias("time"), "id"
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        df = GROUPS.split(df)
    assert (
        GROUPS.annotate(df, rank=BEFORE.total(F.lit(1)))
        .filter(F.col("rank") == F.col("id"))
        .count()
        == 300
    )


def test_exact_median(spark, whole_or_cut):
    rows = _rows(seed=2) + [
        ("single", 0, 0, 7),
        ("pair", 0, 0, 1),
        ("pair", 0, 0, 2),
        ("no values", 0, 0, None),
    ]
    values_by_key = defaultdict(list)
    for key, _, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = exact_median(
        spark.createDataFrame(rows, "key string, time int, id int, value int"),
        ["key"],
        "value",
    )
    assert_rows_equal(
        medians_df,
        [
            (key, float(statistics.median(values)))
            for key, values in values_by_key.items()
        ],
    )
