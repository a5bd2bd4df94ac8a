"""Data skew handling: hot key detection, salted joins and repartitioning."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.joins import broadcast_if_small, lookup
from lockstep.session import SHUFFLE_PARTITIONS_KEY, small_enough_to_broadcast
from lockstep.storage.scratch import materialize_and_measure

logger = logging.getLogger(__name__)

N_SPLITS = "_n_shares"
_SALT = "_salt"

# Groups of up to this many rows are too small to cause straggler tasks.
MIN_HOT_ROWS = 50_000

# Fraction of rows sampled to detect hot keys. The sample affects only the query plan, never the result.
_SAMPLE_FRACTION = 0.001

# Salt buckets hash to arbitrary partitions, so they are made smaller than an average partition.
_SALTS_PER_SPLIT = 4


def n_tasks(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is far more expensive than the input size suggests to Spark."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of large groups that exceed the average partition size, or None if there are none.

    `N_SPLITS` estimates how many partitions each group would fill. There are fewer hot keys than tasks, so
    the result is safe to broadcast.
    """
    sample = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    size = F.col("_size")
    group_sizes = sample.groupBy(*keys).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("_size")
    )
    rows_per_task = group_sizes.agg(F.sum(size) / n_tasks(rows)).scalar()
    large_groups = group_sizes.filter(size > MIN_HOT_ROWS).select(
        *keys, F.ceil(size / rows_per_task).alias(N_SPLITS)
    )
    hot_keys_table = large_groups.filter(F.col(N_SPLITS) > 1).toArrow()
    if not hot_keys_table.num_rows:
        return None
    logger.info(
        "splitting %d hot value(s) of %s", hot_keys_table.num_rows, ", ".join(keys)
    )
    return rows.sparkSession.createDataFrame(hot_keys_table, large_groups.schema)


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware `lookup` on raw input rows, which may contain many exact duplicates.

    Spark detects skewed partitions by compressed size, and duplicates compress to almost nothing. So when
    `table` is too large to broadcast, hot keys are detected by row count and salted across several tasks.
    This evaluates the join keys of `rows` again, which is cheap for a scan but not after an aggregation.
    """
    hot_keys_df = (
        None
        if rows.isStreaming or small_enough_to_broadcast(table)
        else hot_keys(rows, on)
    )
    return lookup_with_hot_keys(rows, table, on, how, hot_keys_df)


def lookup_with_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Run `lookup`, salting the keys returned by `hot_keys` to spread their rows across several tasks."""
    if hot_keys_df is None:
        return lookup(rows, table, on, how)
    rows, table = (
        lookup(side, F.broadcast(hot_keys_df), on, "left") for side in (rows, table)
    )
    n_salts = F.coalesce(F.col(N_SPLITS) * _SALTS_PER_SPLIT, F.lit(1))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    rows = rows.withColumn(_SALT, F.spark_partition_id() % n_salts)
    table = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return lookup(rows.drop(N_SPLITS), table.drop(N_SPLITS), [*on, _SALT], how).drop(
        _SALT
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with an exact count of at most `max_rows`, and the rest (None if empty)."""
    oversized_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    oversized_keys, n_oversized = materialize_and_measure(oversized_keys, F.count("*"))
    if not n_oversized:
        return rows, None
    oversized_keys = broadcast_if_small(oversized_keys, n_oversized)
    return lookup(rows, oversized_keys, keys, "left_anti"), lookup(
        rows, oversized_keys, keys, "left_semi"
    )
