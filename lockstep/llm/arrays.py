"""Utilities for processing ragged arrays and Arrow batches within a task.

A ragged array is a flat array of values with `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed overhead added to the size of each text, so that a byte limit also bounds the row count.
BYTES_PER_ROW = 256


def offsets_of(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row with a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def order_rows_by_length(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row start offsets, longest row first, and the number of rows with a value at each position.

    Used to iterate over positions while vectorizing across rows.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    return offsets[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes, including the per-row overhead."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + BYTES_PER_ROW
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array of texts into chunks of bounded size. Individual texts are never split."""
    return (
        texts[chunk_slice] for chunk_slice in chunk_slices(text_sizes(texts), max_bytes)
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the size of their `text` column, releasing unused Arrow memory after each input batch."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in chunk_slices(text_sizes(batch["text"]), max_bytes)
        )
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric `key` so that no key spans multiple batches."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_key_start = run_offsets(combined[key].to_numpy())[:-1].max(initial=0)
        buffer = [combined[last_key_start:]]
        if last_key_start:
            yield combined[:last_key_start]
    yield from buffer


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_ragged_array(array: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a string or binary array without nulls as `dtype` values, and return the values and offsets."""
    array = array.cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    content = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    return content.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
