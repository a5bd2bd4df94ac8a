"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

The top bits of a shingle's hash select a bucket. For the minimum hash in each bucket, a 16-bit register stores
the number of leading zeros and the ten bits after the first set bit.
"""

import numpy as np
import pyarrow as pa

from lockstep.llm.arrays import offsets_of, row_indices, row_sums, run_offsets
from lockstep.llm.words import combine_hashes, shingle_hashes, split_words

_BUCKET_BITS = 8
N_REGISTERS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_MAX_RANK = 31
_DENSIFIED_FLAG = np.uint16(1 << 15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array."""
    words = split_words(texts)
    hashes, offsets = shingle_hashes(words.hashes(), words.offsets, shingle_size)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_offsets(hashes)] = is_run_start[offsets] = True
    return hashes[is_run_start[:-1]], offsets_of(row_sums(is_run_start[:-1], offsets))


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set returned by `shingle_sets`. An empty set gives all zeros."""
    register_indices = row_indices(offsets) * N_REGISTERS + (
        hashes >> np.uint64(64 - _BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_offsets(register_indices)[:-1]
    hash_suffixes = (hashes[min_indices] << np.uint64(_BUCKET_BITS)) >> np.uint64(11)
    fraction, exponent = np.frexp(np.maximum(hash_suffixes / 2.0**53, 2.0**-_MAX_RANK))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    registers.ravel()[register_indices[min_indices]] = (
        1 - exponent
    ) << _MANTISSA_BITS | mantissa
    return _densify(registers)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence (Shrivastava, 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    buckets = np.arange(N_REGISTERS, dtype=np.uint64)
    probe_order = np.argsort(
        combine_hashes(combine_hashes(buckets[:, None] * N_REGISTERS + buckets, 1), 1),
        axis=0,
    )
    dense = registers.copy()
    rows, empty_buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in probe_order:
        source_values = registers[rows, source_buckets[empty_buckets]]
        is_filled = source_values > 0
        dense[rows[is_filled], empty_buckets[is_filled]] = (
            source_values[is_filled] | _DENSIFIED_FLAG
        )
        rows = rows[~is_filled]
        empty_buckets = empty_buckets[~is_filled]
    return dense


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is at most `max_miss_rate`."""
    widths = range(1, N_REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (N_REGISTERS // w) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` registers into an LSH key."""
    n_bands = N_REGISTERS // width
    keys = np.zeros((len(registers), n_bands), np.uint64)
    for position in range(width):
        keys = combine_hashes(keys, registers[:, position : n_bands * width : width])
    return keys


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    exponent = (left_sizes + right_sizes - 1.0)[:, None]
    edges = 2.0 ** -(_BUCKET_BITS + np.arange(_MAX_RANK + 1))
    # Hashes between adjacent edges have the same leading zero count; the mantissa splits that interval evenly.
    both_in_interval = np.diff(np.exp(exponent * np.log1p(-edges)), axis=1) / exponent
    return (
        both_in_interval
        @ (edges[1:] / (1 << _MANTISSA_BITS))
        * left_sizes
        * right_sizes
        * N_REGISTERS
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and number of buckets used for each pair of non-empty sets."""
    left_filled = left < _DENSIFIED_FLAG
    n_equal = np.count_nonzero((left == right) & left_filled, axis=1)
    n_filled = np.count_nonzero(left_filled | (right < _DENSIFIED_FLAG), axis=1)
    return (
        np.maximum(n_equal - expected_collisions(left_sizes, right_sizes), 0)
        / n_filled,
        n_filled,
    )
