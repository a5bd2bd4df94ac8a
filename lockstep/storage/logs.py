"""Log-structured tables whose update cost scales with the batch size rather than the table size.

Each write adds a layer, and older layers are compacted as they accumulate. Tables with a time column compact
into ROOT/days, an append-only archive partitioned by day, so a batch reads only the partitions it needs.
Other tables are rewritten as a single layer, with superseded rows dropped.
"""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from lockstep.operators.latest import get_latest_per_key
from lockstep.storage import folders
from lockstep.storage.scratch import materialize_and_measure
from lockstep.storage.versions import Version, VersionedStore

REMOVED = "_removed"
_LAYER = "_layer"
_DAY = "day"
_ROWS = "rows"

# Label prefix for compactions, followed by the number of the last compacted layer.
_COMPACTED = "compacted-"

# Compact once the layer count exceeds this threshold, to limit the number of folders scanned per read.
MAX_LAYERS = 64

# Maximum number of time ranges in a date filter pushed down to the layers.
_MAX_RANGES = 16


class BatchLog:
    """An append-only table. Writing with an existing label replaces that label's layer.

    `span` names either a single timestamp column or a pair of start and end timestamp columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        span: Sequence[str] = (),
    ):
        self.spark = spark
        self.store = VersionedStore(spark, root)
        self.columns = schema.fieldNames()
        self.span = span
        self._stored_schema = (
            StructType([*schema]).add(REMOVED, BooleanType()).add(_LAYER, LongType())
        )
        self._archive = f"{root}/days"

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` as a new layer and return the stored rows."""
        is_removed = F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
        with self.store.new_version(label) as version:
            layer_number = F.lit(version.number).cast("long")
            version.write(
                **{
                    _ROWS: df.select(
                        *self.columns,
                        is_removed.alias(REMOVED),
                        layer_number.alias(_LAYER),
                    )
                }
            )
        if version.number > MAX_LAYERS and len(self.layers()) > MAX_LAYERS:
            self.compact()
        return version.read(_ROWS).select(*self.columns)

    def read(
        self, before: str | None = None, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the table. Pass the latest label as `before` to read it as it was before that label was written.

        If sorted `days` are given, return all rows whose span overlaps one of them. Other rows may be included too.
        """
        return (
            self._merged(self._folders(before, days), days)
            .filter(~F.col(REMOVED))
            .select(*self.columns)
        )

    def compact(self) -> None:
        """Compact the layers before the latest label, which is excluded because its batch may still be replayed."""
        labels = [
            layer.label
            for layer in self.layers()
            if layer.label and not _is_compaction(layer)
        ]
        layers = self.layers(before=labels[-1] if labels else None)
        layer_numbers = [layer.number for layer in layers if not _is_compaction(layer)]
        if not layer_numbers:
            return
        merged = self._merged([layer.path(_ROWS) for layer in layers])
        with self.store.new_version(f"{_COMPACTED}{max(layer_numbers)}") as version:
            if self.span:
                start_date, end_date = (
                    F.col(name).cast("date") for name in (self.span[0], self.span[-1])
                )
                by_day = merged.withColumn(
                    _DAY, F.explode_outer(F.sequence(start_date, end_date))
                ).hint("rebalance", _DAY)
                by_day.write.mode("append").partitionBy(_DAY).parquet(self._archive)
            else:
                version.write(**{_ROWS: merged})

    def layers(self, before: str | None = None) -> list[Version]:
        """Return the active layers. Pass the latest label as `before` to get only those that precede it."""
        compaction = None
        last_compacted = 0
        uncompacted = []
        for version in self.store.newest_first():
            if version.number <= last_compacted:
                break
            if not _is_compaction(version):
                uncompacted.append(version)
            elif not compaction:
                compaction = version
                last_compacted = int(version.label.removeprefix(_COMPACTED))
        prior_versions = takewhile(
            lambda version: version.label != before, reversed(uncompacted)
        )
        active_layers = {
            version.label or version.number: version for version in prior_versions
        }.values()
        return (
            [compaction, *active_layers]
            if compaction and not self.span
            else list(active_layers)
        )

    def _folders(self, before: str | None, days: Sequence[date] | None) -> list[str]:
        archive_paths = (
            [self._archive]
            if self.span and folders.exists(self.spark, self._archive)
            else []
        )
        if archive_paths and days is not None:
            partition_paths = (f"{self._archive}/{_DAY}={day}" for day in days)
            archive_paths = [
                path for path in partition_paths if folders.exists(self.spark, path)
            ]
        return [*archive_paths, *(layer.path(_ROWS) for layer in self.layers(before))]

    def _merged(
        self, paths: Sequence[str], days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read `paths`, removing duplicates left in the archive when an interrupted compaction was retried."""
        df = self._scan(paths, days)
        return (
            df.distinct()
            if any(path.startswith(self._archive) for path in paths)
            else df
        )

    def _scan(self, paths: Sequence[str], days: Sequence[date] | None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._stored_schema).filter(
                F.lit(False)
            )
        df = self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if days is None else df.filter(self._touches(days))

    def _touches(self, days: Sequence[date]) -> Column:
        """Build a Parquet pushdown predicate that covers `days` and excludes the longest gaps between them."""
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > timedelta(days=1)
        ]
        longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        date_bounds = sorted(
            [*days[:1], *days[-1:], *(day for gap in longest_gaps for day in gap)]
        )
        time_bounds = [F.lit(day).cast("timestamp_ntz") for day in date_bounds]
        one_day = F.make_dt_interval(F.lit(1))
        overlaps = (
            (F.col(self.span[-1]) >= start) & (F.col(self.span[0]) < end + one_day)
            for start, end in zip(time_bounds[::2], time_bounds[1::2])
        )
        return reduce(operator.or_, overlaps, F.lit(False))


class EventLog(BatchLog):
    """An append-only table that deduplicates events by ID, no matter how late a duplicate arrives."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        id_column: str,
        time_column: str,
    ):
        super().__init__(spark, root, schema, [time_column])
        self.id_column = id_column

    def add(self, events: DataFrame, label: str, days: Sequence[date]) -> DataFrame:
        """Deduplicate `events`, then write and return those not already stored by a batch before `label`.

        Duplicates of an event share its timestamp, so only the `days` that the events fall on are scanned.
        """
        new_events = events.dropDuplicates([self.id_column])
        if prior_paths := self._folders(label, days):
            new_events = new_events.join(
                self._scan(prior_paths, days), self.id_column, "left_anti"
            )
        return self.write(new_events, label)


class KeyedLog(BatchLog):
    """A merge-on-read table with one row per key.

    Keys must be unique within a layer. Reads select the row with the greatest `order`, breaking ties by the
    newest layer. If that row is a tombstone (`REMOVED` is true), the key is deleted. The `span` of a key's
    later rows must contain the span of its earlier rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        span: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, span)
        self.keys = keys
        self.order = order

    def upsert(self, df: DataFrame) -> None:
        """Write only new or changed rows. An existing table is left unchanged if there are none."""
        if not self.store.latest():
            self.write(df)
            return
        changes, n_changes = materialize_and_measure(
            df.select(*self.columns).subtract(self.read()), F.count("*")
        )
        if n_changes:
            self.write(changes)

    def _merged(
        self, paths: Sequence[str], days: Sequence[date] | None = None
    ) -> DataFrame:
        df = self._scan(paths, days)
        is_single_layer = len(paths) < 2 and not any(
            path.startswith(self._archive) for path in paths
        )
        return (
            df
            if is_single_layer
            else get_latest_per_key(df, self.keys, [*self.order, _LAYER])
        )


def _is_compaction(version: Version) -> bool:
    return version.label.startswith(_COMPACTED)
