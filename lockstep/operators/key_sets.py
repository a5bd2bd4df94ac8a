"""Filter wide rows by key while avoiding a shuffle of non-matching rows."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.operators import joins, skew
from lockstep.session import small_enough_to_broadcast
from lockstep.storage.scratch import materialize

# Cap the Bloom filter at this many 64-bit words, regardless of key count, to limit its broadcast size.
MAX_FILTER_WORDS = 1 << 23
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class KeySet:
    """A set of keys from the `on` columns (default: all) of a narrow, materialized `table`. Matching is null-safe.

    The table is broadcast if its measured size is small. Otherwise a Bloom filter of bounded size is built:
    rows it rejects are not shuffled, and only those that pass go through the exact join. A saturated filter
    sends more false positives to that join but never changes the result.
    """

    def __init__(self, table: DataFrame, on: Sequence[str] | None = None):
        self._table = table
        self._keys = table.select(*(on or table.columns))

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(df, self._keys, "left_semi")

    def fetch(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the underlying table on the key columns."""
        return self._join(df, self._table, "inner")

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        unmatched = self._join(df, self._keys, "left_anti")
        return (
            unmatched
            if self._is_small
            else self._screen(df, "left_anti").unionByName(unmatched)
        )

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Apply the Bloom filter without shuffling `df`. False positives may remain, so an exact join must follow."""
        return self._screen(df, "left_semi")

    @cached_property
    def _n_keys(self) -> int:
        return self._keys.count()

    @cached_property
    def _is_small(self) -> bool:
        return (
            small_enough_to_broadcast(self._table)
            or self._n_keys <= joins.MAX_BROADCAST_KEYS
        )

    def _join(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return joins.lookup(df, F.broadcast(table), self._keys.columns, how)
        hot_keys = skew.hot_keys(df, self._keys.columns)
        return skew.lookup_with_hot_keys(
            self._screen(df, "left_semi"), table, self._keys.columns, how, hot_keys
        )

    def _screen(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place()
        might_contain = (word_index == F.col("_filter_word")) & (
            F.col("_filter_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self._filter), might_contain, how)

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._place()
        return materialize(
            self._keys.groupBy(word_index.alias("_filter_word")).agg(
                F.bit_or(mask).alias("_filter_bits")
            )
        )

    def _place(self) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in self._keys.schema)
        )
        n_words = min(self._n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        positions = (
            F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
        return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
