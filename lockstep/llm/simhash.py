"""SimHash fingerprints of sliding windows (Charikar, 2002), and multi-index search (Norouzi et al., 2012)."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from lockstep.llm.arrays import concat_ranges, chunk_slices

MAX_WEIGHT = 7

_BLOCK_EDGES = (0, 21, 42, 64)
_N_BLOCKS = len(_BLOCK_EDGES) - 1
_PAIRS_PER_BATCH = 1 << 20


def word_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each word's 64 bit votes (+weight if set, else -weight), offset by `MAX_WEIGHT` to be non-negative."""
    votes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    weights = weights.astype(np.uint8)[:, None]
    votes *= 2 * weights
    votes += MAX_WEIGHT - weights
    return votes


class SlidingSimHash:
    """Computes fingerprints for all sliding windows of a word sequence from prefix sums of its `word_votes`."""

    def __init__(self, votes: np.ndarray, max_size: int):
        # Several counters are packed into one 64-bit integer and summed together. Carries between them cancel out
        # when two prefix sums are subtracted, as long as one window's total fits in a counter.
        self._counter = np.min_scalar_type(2 * MAX_WEIGHT * max_size)
        lanes = votes.astype(self._counter).view(np.uint64)
        self._sums = np.zeros((len(lanes) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=self._sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of `size` consecutive words."""
        totals = (self._sums[size:] - self._sums[:-size]).view(self._counter)
        return np.packbits(totals > MAX_WEIGHT * size).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance `radii` (scalar or per fingerprint) of a query.

    The 64 bits are split into blocks. Two fingerprints within a radius differ by at most radius // blocks bits in
    at least one block, so each block of a fingerprint is indexed under every key within that distance.

    Most pairs just outside the radius also collide in some block. Those at most `slack` bits outside it are kept.
    """

    def __init__(
        self, fingerprints: np.ndarray, radii: np.ndarray | int, slack: int = 0
    ):
        radii = np.broadcast_to(radii, fingerprints.shape)
        self._fingerprints = fingerprints
        self._limits = (radii + slack).astype(np.uint8)
        self._blocks = []
        for low, high in pairwise(_BLOCK_EDGES):
            flip_masks = _bit_flip_masks(high - low, radii.max(initial=0))
            mask = (1 << (high - low)) - 1
            n_masks = np.searchsorted(
                np.bitwise_count(flip_masks), radii // _N_BLOCKS, "right"
            )
            entries = np.repeat(np.arange(len(fingerprints), dtype=np.int32), n_masks)
            keys = (fingerprints.view(np.int64) >> low & mask).astype(np.int32)[entries]
            keys ^= flip_masks[concat_ranges(np.zeros_like(n_masks), n_masks)]
            counts = np.zeros(mask + 2, np.int32)
            np.add.at(counts[1:], keys, np.int32(1))
            offsets = np.cumsum(counts, dtype=np.int32)
            self._blocks.append(
                (low, mask, counts[1:] > 0, offsets, entries[np.argsort(keys)])
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        """Return the number of index entries for a fingerprint with the given radius."""
        return sum(
            len(_bit_flip_masks(high - low, radius))
            for low, high in pairwise(_BLOCK_EDGES)
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (query indices, fingerprint indices). Pairs are not deduplicated."""
        for low, mask, occupied, offsets, entries in self._blocks:
            keys = queries.view(np.int64) >> low & mask
            probes = np.flatnonzero(occupied.take(keys))
            starts = offsets.take(keys[probes])
            counts = offsets.take(keys[probes] + 1) - starts
            for chunk in chunk_slices(counts, _PAIRS_PER_BATCH):
                query = np.repeat(probes[chunk], counts[chunk])
                entry = entries[concat_ranges(starts[chunk], counts[chunk])]
                is_match = np.bitwise_count(
                    queries[query] ^ self._fingerprints.take(entry)
                ) <= self._limits.take(entry)
                if is_match.any():
                    yield query[is_match], entry[is_match]


def _bit_flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks of width `n_bits` with at most radius // blocks bits set, ordered by popcount."""
    n_flips = range(radius // _N_BLOCKS + 1)
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for n in n_flips
            for bits in combinations(range(n_bits), n)
        ],
        "i4",
    )
