"""Exact running aggregates over ordered groups of any size.

A window partitioned by repository sorts all rows of the largest repository in one task. To avoid this skew,
group sizes are checked first and hot groups are range-partitioned into task-sized chunks. The window runs
within each chunk, and its result is merged with the broadcast aggregates of the group's other chunks. All
other groups use a single shuffle and a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lockstep.operators.joins import lookup
from lockstep.operators.skew import hot_keys, n_tasks
from lockstep.storage.scratch import materialize

CHUNK = "_chunk"
_IS_HOT = "_is_hot"

# Spark's fast prefix sort only covers the first column, so a hash of the group keys is placed before the keys.
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows whose partial results can be merged."""

    before: bool
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, value: Column, window: WindowSpec, order: Sequence[str]) -> Column:
        """Aggregate `value` over the group's preceding or following rows, excluding the current row."""
        ordered_window = window.orderBy(*map(F.asc if self.before else F.desc, order))
        running_value = self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.merge(running_value, F.lit(None))


class _AdjacentAggregate(RunningAggregate):
    """Reads only the adjacent row with lag or lead, so both directions share one ascending sort."""

    def over(self, value: Column, window: WindowSpec, order: Sequence[str]) -> Column:
        return (F.lag if self.before else F.lead)(value).over(window.orderBy(*order))


@dataclass(frozen=True)
class WindowSide:
    """A window frame covering the rows of a group strictly `BEFORE` or `AFTER` the current row."""

    before: bool

    def total(self, value: Column) -> RunningAggregate:
        """Return the running sum of integers, or count of true values. An empty frame gives 0."""
        return RunningAggregate(
            self.before,
            value.cast("long"),
            F.sum,
            lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        )

    def smallest(self, value: Column) -> RunningAggregate:
        """Return the minimum non-null value: the first row, for a struct that starts with the order columns."""
        return RunningAggregate(self.before, value, F.min, F.least)

    def largest(self, value: Column) -> RunningAggregate:
        """Return the maximum non-null value: the last row, for a struct that starts with the order columns."""
        return RunningAggregate(self.before, value, F.max, F.greatest)

    def adjacent(self, value: Column) -> RunningAggregate:
        """Return the adjacent row's `value`, which must be non-null and increase with the sort order."""
        return _AdjacentAggregate(
            self.before, value, F.max if self.before else F.min, F.coalesce
        )


BEFORE = WindowSide(before=True)
AFTER = WindowSide(before=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each group.

    Call `split` once, then call `annotate` on the result as often as needed.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(
        self,
        df: DataFrame,
        merge_ties: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Repartition by group. Rows of hot groups get a `CHUNK` ID that increases with the sort order.

        If `order` has ties, `merge_ties` must collapse them into one row, as `DataFrame.distinct` does for
        exact duplicates. This needs no extra shuffle unless a group is hot.
        """
        hot_keys_df = hot_keys(df, self.keys)
        if hot_keys_df is None:
            partitioned = merge_ties(df.repartition(*self.keys))
        else:
            cold, hot = (
                lookup(df, F.broadcast(hot_keys_df), self.keys, how)
                for how in ("left_anti", "left_semi")
            )
            unsplit = merge_ties(cold.repartition(*self.keys)).withColumns(
                {_IS_HOT: F.lit(False), CHUNK: F.lit(0)}
            )
            partitioned = unsplit.unionByName(
                self._cut(merge_ties(hot)).withColumn(_IS_HOT, F.lit(True))
            )
        return partitioned.withColumn(_KEY_HASH, F.xxhash64(*self.keys))

    def annotate(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates as columns."""
        if _IS_HOT not in df.columns:
            return self._within(df, self.keys, aggs)

        # The flag is constant in each union branch, so Spark prunes the other branch and keeps the partitioning.
        cold = df.filter(~F.col(_IS_HOT))
        hot = df.filter(_IS_HOT)
        chunk_key = [CHUNK, _IS_HOT, *self.keys]
        carried = {f"_carried_{name}": agg for name, agg in aggs.items()}
        merged = {
            name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        hot = lookup(
            self._within(hot, chunk_key, aggs),
            F.broadcast(self._across_chunks(hot, carried)),
            chunk_key,
            "left",
        )
        cold = self._within(cold, [_IS_HOT, *self.keys], aggs)
        return cold.unionByName(hot.withColumns(merged).drop(*carried))

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(_KEY_HASH, *partition_cols)
        return df.withColumns(
            {
                name: agg.over(agg.value, window, self.order)
                for name, agg in aggs.items()
            }
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into one chunk per task."""
        partitioned = df.repartitionByRange(n_tasks(df), *self.keys, *self.order)
        # Spark resamples the range boundaries on every evaluation, so materialize to keep the chunk IDs stable.
        return materialize(
            partitioned.withColumn(CHUNK, F.spark_partition_id())
        ).repartitionById(n_tasks(df), CHUNK)

    def _across_chunks(
        self, df: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute running aggregates across each hot group's chunks. Returns fewer than two rows per task."""
        window = Window.partitionBy(*self.keys)
        return (
            df.groupBy(CHUNK, _IS_HOT, *self.keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .withColumns(
                {
                    name: agg.over(F.col(name), window, [CHUNK])
                    for name, agg in aggs.items()
                }
            )
        )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the `median` of each group's non-null values without loading a hot group into a single task."""
    groups = OrderedGroups(keys, [value])
    frequency = F.col("count")
    counts = groups.split(
        df.dropna(subset=[value]), lambda values: values.groupBy(*keys, value).count()
    )
    counts = groups.annotate(
        counts, n_below=BEFORE.total(frequency), n_above=AFTER.total(frequency)
    )
    # Keep the one or two middle values, which have at most half of the group on either side.
    middle_values = counts.filter(
        F.abs(F.col("n_below") - F.col("n_above")) <= frequency
    )
    return middle_values.groupBy(*keys).agg(F.avg(value).cast("double").alias("median"))
