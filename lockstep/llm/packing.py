"""Pack documents into training sequences of several lengths, and group the sequences into balanced steps.

Implements hierarchical balance packing (Yao et al., 2025). Short documents are assigned to short context windows,
where attention is cheap, while long documents keep their context in long windows.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lockstep.errors import InputError
from lockstep.llm.arrays import (
    to_binary_array,
    bounded_batches,
    offsets_of,
    to_ragged_array,
    concat_ranges,
)
from lockstep.llm.tables import repartition_for_write, ensure_parallelism
from lockstep.llm.token_ids import ID_TYPE, Encoder
from lockstep.storage.scratch import materialize, materialize_and_measure

# Approximate number of tokens a task packs at a time. A pool this large has an exact fit for nearly every gap.
POOL_TOKENS = 1 << 20

_CHUNK_BYTES = 2 << 20
_SEGMENT_COLUMNS = ("doc_id", "start", "doc_tokens", "token_ids")
_PIECE_SCHEMA = """doc_id long, start long, doc_tokens long, token_ids binary,
    length long, sequence_id long, offset long, window long, padding long"""


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack_documents`.

    `pieces` has one row per document segment: doc_id, start (token offset within the document), doc_tokens,
    token_ids (little-endian uint32), length, sequence_id and offset (within the sequence).

    `sequences` has one row per sequence: sequence_id, window, n_tokens, attention_cost (the sum of the squared
    lengths of its pieces), step (zero-based within each window) and rank (the worker that trains on it).
    """

    pieces: DataFrame
    sequences: DataFrame

    def in_steps(self) -> DataFrame:
        """Return each piece with its `ids_crc32` checksum and the window, step and rank of its sequence."""
        checksum = F.crc32("token_ids").alias("ids_crc32")
        placement_cols = ("sequence_id", "offset")
        pieces = self.pieces.select(
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            *placement_cols,
            "token_ids",
        )
        return pieces.join(self.sequences, "sequence_id").select(
            *pieces.columns, "window", "step", "rank"
        )


class Piece(NamedTuple):
    """A contiguous range of token ids in one row of a pool."""

    length: int
    row: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        return Piece(length, self.row, self.start), Piece(
            self.length - length, self.row, self.start + length
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    windows: Sequence[int],
    end_id: int = 0,
    n_ranks: int = 8,
) -> PackingResult:
    """Tokenize `documents` (doc_id, text), append `end_id` to each, and pack all tokens into sequences.

    `windows` are the context sizes. At most one sequence does not fill its window exactly. A step contains
    sequences with the same window and similar cost, and assigns each of `n_ranks` workers as many as fit in the
    longest window. Only the last step of a window can be incomplete.

    Null text is treated as empty and produces only the end id. Every row is packed, even with a null or duplicate id.
    Packing is partition-local, so only the tokens of unfilled sequences are shuffled.
    """
    windows = sorted(set(windows))
    if not windows or windows[0] < 1 or n_ranks < 1:
        raise InputError("windows and n_ranks must be positive")
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    tokenize = partial(
        _tokenize, documents.sparkSession.sparkContext.broadcast(tokenizer), end_id
    )
    packed = texts.mapInArrow(
        lambda batches: _pack_partition(windows, tokenize(batches)), _PIECE_SCHEMA
    )
    completed, is_unfilled = [], F.col("padding") > 0
    while True:
        # Sequence ids start at 0 in each partition, so encode the pass and partition id in the upper bits.
        id_prefix = F.shiftleft(
            F.spark_partition_id().cast("long") + (len(completed) << 26), 32
        )
        with_ids = packed.withColumn("sequence_id", id_prefix + F.col("sequence_id"))
        materialized, n_unfilled = materialize_and_measure(
            with_ids, F.count_if(is_unfilled & (F.col("offset") == 0))
        )
        if n_unfilled <= 1:
            break
        completed.append(materialized.filter(~is_unfilled))
        n_pools = ceil(n_unfilled / max(POOL_TOKENS // windows[-1], 2))
        unfilled = (
            materialized.filter(is_unfilled)
            .select(*_SEGMENT_COLUMNS)
            .repartition(n_pools)
            .sortWithinPartitions(*_SEGMENT_COLUMNS)
        )
        packed = unfilled.mapInArrow(partial(_repack_partition, windows), _PIECE_SCHEMA)
    pieces = reduce(DataFrame.unionByName, [*completed, materialized])
    return PackingResult(
        pieces.drop("window", "padding"), _balance_steps(pieces, windows[-1], n_ranks)
    )


def pack_into_windows(
    lengths: Iterable[int], windows: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack rows of the given lengths, yielding each sequence's window and pieces. `windows` must be ascending.

    Rows are split at multiples of the longest window, and each piece is assigned to the tier of the shortest window
    it fits in. Tiers are packed longest first using best fit, taking their own pieces before those of shorter
    tiers. If no piece fits the remaining space, it is filled with a prefix of the shortest piece.
    """
    tiers: list[list[Piece]] = [[] for _ in windows]

    def add_to_tier(piece: Piece) -> None:
        insort(tiers[bisect_left(windows, piece.length)], piece)

    for row, length in enumerate(lengths):
        for start in range(0, length, windows[-1]):
            add_to_tier(Piece(min(windows[-1], length - start), row, start))
    for window, current_tier in zip(reversed(windows), reversed(tiers)):
        while current_tier:
            sequence, free_space = [], window
            for tier in reversed(tiers):
                while n_fitting := bisect_left(tier, (free_space + 1,)):
                    sequence.append(tier.pop(n_fitting - 1))
                    free_space -= sequence[-1].length
            if free_space and any(tiers):
                prefix, remainder = next(filter(None, tiers)).pop(0).cut(free_space)
                sequence.append(prefix)
                add_to_tier(remainder)
            yield window, sequence


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        encoder = encoder or Encoder(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"])
        lengths = np.diff(offsets) + 1
        token_ids = to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets_of(lengths)
        )
        yield pa.record_batch(
            [batch["doc_id"], np.zeros_like(lengths), lengths, token_ids],
            names=_SEGMENT_COLUMNS,
        )


def _pack_partition(
    windows: Sequence[int], stretches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pool, n_sequences = [], 0
    for batch in stretches:
        pool.append(batch)
        if (
            sum(buffered["token_ids"].nbytes for buffered in pool)
            >= POOL_TOKENS * ID_TYPE.itemsize
        ):
            pieces = _pack_pool(windows, pa.concat_batches(pool), n_sequences)
            pool, n_sequences = [], pieces["sequence_id"][-1].as_py() + 1
            yield pieces
    if pool:
        yield _pack_pool(windows, pa.concat_batches(pool), n_sequences)


def _repack_partition(
    windows: Sequence[int], stretches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a whole partition as a single pool. The caller sizes partitions accordingly."""
    if pool := list(stretches):
        yield _pack_pool(windows, pa.concat_batches(pool), 0)


def _pack_pool(
    windows: Sequence[int], pool: pa.RecordBatch, start_id: int
) -> pa.RecordBatch:
    ids, id_offsets = to_ragged_array(pool["token_ids"], ID_TYPE)
    records = []
    for seq_id, (window, sequence) in enumerate(
        pack_into_windows(np.diff(id_offsets).tolist(), windows), start_id
    ):
        offset = 0
        padding = window - sum(piece.length for piece in sequence)
        for piece in sequence:
            records.append((*piece, seq_id, offset, window, padding))
            offset += piece.length
    lengths, rows, starts, *placement_cols = np.array(records, np.int64).T
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + starts,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "token_ids": to_binary_array(
                ids[concat_ranges(id_offsets[rows] + starts, lengths)],
                offsets_of(lengths),
            ),
            "length": lengths,
            **dict(zip(("sequence_id", "offset", "window", "padding"), placement_cols)),
        }
    )


def _balance_steps(pieces: DataFrame, longest_window: int, n_ranks: int) -> DataFrame:
    """Sort each window's sequences by attention cost and assign consecutive sequences to the ranks of a step."""
    sequences = pieces.groupBy("sequence_id", "window").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(F.col("length") * F.col("length")).alias("attention_cost"),
    )
    # A window function would sort a whole tier in one task. Instead, number the rows within each range partition.
    ordered = sequences.orderBy("window", "attention_cost", "sequence_id")
    index_cols = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    ordered = materialize(repartition_for_write(ordered.withColumns(index_cols)))
    task_stats = ordered.groupBy("window", "task").agg(
        F.count("*").alias("n_rows"), F.min("row").alias("first_row")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("window").orderBy("task")
    ) - F.col("n_rows")
    task_offsets = task_stats.select(
        "window", "task", (n_preceding - F.col("first_row")).alias("shift")
    )

    position = F.col("row") + F.col("shift")
    round_idx = F.floor(position / n_ranks)
    slot = position % n_ranks
    step = F.floor(round_idx / F.floor(longest_window / F.col("window")))
    # Reverse the round-robin order on alternate rounds so all ranks get a similar total cost.
    rank = F.when(round_idx % 2 == 0, slot).otherwise(n_ranks - 1 - slot)
    with_offsets = ordered.join(F.broadcast(task_offsets), ["window", "task"])
    return with_offsets.select(
        *sequences.columns, step.alias("step"), rank.alias("rank")
    )
