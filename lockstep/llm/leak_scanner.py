"""Scan a chunk of texts for items from a size-limited shard of a benchmark."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lockstep.llm.arrays import (
    offsets_of,
    row_indices,
    concat_ranges,
    run_offsets,
    chunk_slices,
)
from lockstep.llm.simhash import MAX_WEIGHT, HammingIndex, SlidingSimHash, word_votes
from lockstep.llm.words import combine_hashes, split_alphanumeric_words, shingle_hashes

# Maximum number of windows indexed per item. Together they cover the whole item.
WINDOWS_PER_ITEM = 4

# Window sizes grow by this factor, so that items of similar length share a window size.
_SIZE_STEP = 1.25

# Sized so that a batch's prefix sums fit in the CPU cache.
_WORDS_PER_BATCH = 8192

_PASSAGE_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for matching a passage to a benchmark item.

    A passage is a candidate if a window's SimHash is within Hamming distance `radius` of one of the item's. Edits
    flip more bits in short texts, so items under `short_words` words use `short_radius` instead. Windows up to
    `slack` bits further away also qualify if the index lookup finds them, which needs no extra index entries.

    A candidate is a leak if its weighted Jaccard similarity to the item, over shingles of `shingle_size` words, is
    at least `threshold`. Items with fewer than `min_words` words are ignored because they can match by chance.
    """

    radius: int = 8
    shingle_size: int = 3
    threshold: float = 0.6
    min_words: int = 5
    short_words: int = 25
    short_radius: int = 11
    slack: int = 4


class LeakScanner:
    """An index of benchmark `items`. `common_words` are sorted hashes with `weights`; other words get `MAX_WEIGHT`."""

    def __init__(
        self,
        items: pa.Array,
        common_words: np.ndarray,
        weights: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._common_words = np.append(common_words, ~np.uint64(0))
        self._criteria = criteria
        self._weights = np.append(weights, MAX_WEIGHT)
        words = split_alphanumeric_words(items)
        hashes = words.hashes()
        self._item_lengths = np.diff(words.offsets)
        item_indices, shingles, shingle_weights = self._weighted_shingles(
            hashes, words.offsets
        )
        self._item_shingles = np.sort(_hash_with_row_index(shingles, item_indices))
        self._item_weights = np.bincount(item_indices, shingle_weights, len(items))

        entries, fingerprints = [], []
        for item_index in np.flatnonzero(
            self._item_lengths >= max(criteria.min_words, 1)
        ):
            item_hashes = hashes[
                words.offsets[item_index] : words.offsets[item_index + 1]
            ]
            size = window_size(len(item_hashes))
            windows = SlidingSimHash(self._votes(item_hashes), size).windows(size)
            for start in np.unique(
                np.linspace(0, len(windows) - 1, WINDOWS_PER_ITEM).astype(int)
            ):
                entries.append((item_index, size, start))
                fingerprints.append(windows[start])
        self._entry_items, self._entry_sizes, self._entry_starts = (
            np.array(entries, np.int64).reshape(-1, 3).T
        )
        is_short = self._item_lengths[self._entry_items] < criteria.short_words
        radii = np.where(is_short, criteria.short_radius, criteria.radius)
        self._index = HammingIndex(
            np.array(fingerprints, np.uint64), radii, criteria.slack
        )

    def scan(self, texts: pa.Array) -> np.ndarray:
        """Return the position and similarity of the best passage per (text, item) match. Ties go to the earliest."""
        words = split_alphanumeric_words(texts)
        hashes = words.vocabulary_hashes()
        candidates = self._candidates(self._votes(hashes), words.codes, words.offsets)
        text_indices, item_indices, starts = np.unique(
            np.hstack([np.zeros((3, 0), np.int64), *candidates]), axis=1
        )
        stops = np.minimum(
            starts + self._item_lengths[item_indices],
            np.diff(words.offsets)[text_indices],
        )
        starts = np.maximum(starts, 0)
        n_words = stops - starts
        similarity = np.zeros(len(text_indices))
        for batch in chunk_slices(n_words, _PASSAGE_WORDS_PER_BATCH):
            codes = words.codes[
                concat_ranges(
                    words.offsets[text_indices[batch]] + starts[batch], n_words[batch]
                )
            ]
            similarity[batch] = self._similarities(
                item_indices[batch], hashes[codes], offsets_of(n_words[batch])
            )

        fields = {
            "text": text_indices,
            "item": item_indices,
            "start_word": starts,
            "n_words": n_words,
            "similarity": similarity,
        }
        passages = np.rec.fromarrays(list(fields.values()), names=list(fields))[
            np.lexsort((-similarity, item_indices, text_indices))
        ]
        leaks = passages[passages["similarity"] >= self._criteria.threshold]
        return leaks[
            run_offsets(leaks["text"] * len(self._item_lengths) + leaks["item"])[:-1]
        ]

    def _candidates(
        self, votes: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield SimHash matches as three rows: text index, item index and the item's implied start word in the text."""
        sizes = np.unique(self._entry_sizes).tolist()
        word_to_text = row_indices(offsets)
        max_size = max(sizes, default=1)
        stride = max(_WORDS_PER_BATCH, max_size)
        for batch_start in range(0, len(codes), stride):
            simhash = SlidingSimHash(
                votes.take(
                    codes[batch_start : batch_start + stride + max_size - 1], axis=0
                ),
                max_size,
            )
            for size in sizes:
                for hits, entries in self._index.search(simhash.windows(size)[:stride]):
                    text_indices = word_to_text[batch_start + hits]
                    is_valid = (self._entry_sizes[entries] == size) & (
                        batch_start + hits + size <= offsets[text_indices + 1]
                    )
                    if is_valid.any():
                        starts = (
                            batch_start
                            + hits
                            - offsets[text_indices]
                            - self._entry_starts[entries]
                        )
                        yield np.array(
                            [text_indices, self._entry_items[entries], starts]
                        )[:, is_valid]

    def _similarities(
        self, items: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each item's weighted Jaccard similarity to its passage, a row of the ragged word `hashes`."""
        passage_indices, shingles, weights = self._weighted_shingles(hashes, offsets)
        lookup_keys = _hash_with_row_index(shingles, items[passage_indices])
        in_item = (
            self._item_shingles.take(
                np.searchsorted(self._item_shingles, lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        intersection = np.bincount(passage_indices, weights * in_item, len(items))
        return intersection / (
            np.bincount(passage_indices, weights, len(items))
            + self._item_weights[items]
            - intersection
        )

    def _weigh(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._common_words, hashes)
        return np.where(
            self._common_words[indices] == hashes, self._weights[indices], MAX_WEIGHT
        )

    def _votes(self, hashes: np.ndarray) -> np.ndarray:
        return word_votes(hashes, self._weigh(hashes))

    def _weighted_shingles(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and weight (sum of word weights) of each row's distinct shingles."""
        size = self._criteria.shingle_size
        prefix_sums = offsets_of(self._weigh(hashes))
        shingles, shingle_offsets = shingle_hashes(hashes, offsets, size)
        rows = row_indices(shingle_offsets)
        starts = concat_ranges(offsets[:-1], np.diff(shingle_offsets))
        weights = (
            prefix_sums[np.minimum(starts + size, offsets[rows + 1])]
            - prefix_sums[starts]
        )
        unique_indices = np.unique(
            _hash_with_row_index(shingles, rows), return_index=True
        )[1]
        return rows[unique_indices], shingles[unique_indices], weights[unique_indices]


def _hash_with_row_index(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return combine_hashes(shingles, rows.astype(np.uint64))


def window_size(n_words: int) -> int:
    """Return the largest of the geometrically spaced window sizes that fits in an item of `n_words` words."""
    size = 1
    while (next_size := max(size + 1, int(size * _SIZE_STEP))) <= n_words:
        size = next_size
    return size
