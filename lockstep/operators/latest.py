"""Aggregate or deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)`, optimized for aggregates that select strings or structs.

    Spark uses sort-based aggregation for these, which is fast only if the first grouping column is selective.
    Repository and workspace ids are not, especially for large ones, so a hash of the full key is prepended.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key when sorted by `order_by` (nulls first), plus any per-key `aggregates`.

    This uses an aggregation instead of a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return (
        aggregate_by_key(df, keys, latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )
