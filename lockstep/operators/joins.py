"""Join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 200_000


def broadcast_if_small(keys: DataFrame, max_key_count: int) -> DataFrame:
    """Add a broadcast hint if `max_key_count`, an upper bound on the row count of `keys`, is small enough.

    Otherwise, return `keys` unchanged for a shuffle join.
    """
    return F.broadcast(keys) if max_key_count <= MAX_BROADCAST_KEYS else keys


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a lookup `table` with few rows per key.

    The join is null-safe. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Spark broadcasts `table` if its measured size is small. Otherwise it shuffles both sides and AQE splits
    skewed partitions, but only if the join reads directly from two shuffles and nothing downstream depends
    on their partitioning. A plain equi-join adjacent to an aggregation on the same key does not qualify, which
    leaves the hot key in one task. A null-safe join uses its own partitioning expressions, so it does qualify,
    unless an input comes directly from another lookup on the same keys. Materialize that input first.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
