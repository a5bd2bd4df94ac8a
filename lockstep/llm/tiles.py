"""Pairwise document comparison within a tile: a subset of an LSH band bucket that is small enough for one task.

Pairs are generated only here, in bounded in-memory batches. A task never outputs more rows than it reads.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lockstep.llm import hyperminhash
from lockstep.llm.arrays import (
    offsets_of,
    to_ragged_array,
    concat_ranges,
    row_sums,
    run_offsets,
    chunk_slices,
    text_sizes,
    rebatch_by_key,
)

_PAIRS_PER_BATCH = 8192
_CHUNK_BYTES = 2 << 20

# A pair is pruned on its sketches only if the Jaccard estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 5.0


@dataclass(frozen=True)
class TileComparison:
    """Two-pass comparison of rows sorted by `tile`: filter on sketches, then verify candidates on their full text."""

    shingle_size: int
    threshold: Fraction
    band_width: int

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to at least one candidate pair in their tile."""
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._candidates(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges that merge the components of candidates whose exact Jaccard similarity meets the threshold."""
        for batch in rebatch_by_key(batches, "tile"):
            tile_offsets = run_offsets(batch["tile"].to_numpy())
            for chunk in chunk_slices(
                row_sums(text_sizes(batch["text"]), tile_offsets), _CHUNK_BYTES
            ):
                yield self._links(
                    batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
                )

    def _reaches_threshold(
        self, numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row index pairs, ordered by left index. A pair is emitted only in its first matching band."""
        bands, components, sizes = (
            batch[name].to_numpy() for name in ("band", "component", "n_shingles")
        )
        registers = to_ragged_array(batch["registers"], np.uint16)[0].reshape(
            -1, hyperminhash.N_REGISTERS
        )
        keys = hyperminhash.band_keys(registers, self.band_width)
        threshold = float(self.threshold)
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        idx = np.arange(len(batch))
        n_pairs = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - idx - 1
        for chunk in chunk_slices(n_pairs, _PAIRS_PER_BATCH):
            pairs = np.stack(
                [
                    np.repeat(idx[chunk], n_pairs[chunk]),
                    concat_ranges(idx[chunk] + 1, n_pairs[chunk]),
                ]
            )
            pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
            pairs = pairs[
                :,
                self._reaches_threshold(
                    np.minimum(*sizes[pairs]), np.maximum(*sizes[pairs])
                ),
            ]
            left, right = pairs[
                :, (keys[pairs[0]] == keys[pairs[1]]).argmax(axis=1) == bands[pairs[0]]
            ]
            estimate, n = hyperminhash.estimate_jaccard(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate = (
                estimate
                >= threshold
                - _SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / n)
                - 1 / n
            )
            yield left[is_candidate], right[is_candidate]

    def _links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = hyperminhash.shingle_sets(batch["text"], self.shingle_size)
        sizes = np.diff(offsets)
        components = batch["component"].to_numpy()
        roots = components.copy()
        for left_indices, right_indices in self._candidates(batch):
            bounds = run_offsets(left_indices)
            for left, candidates in zip(
                left_indices[bounds[:-1]], np.split(right_indices, bounds[1:-1])
            ):
                candidates = candidates[roots[candidates] != roots[left]]
                if not len(candidates):
                    continue
                left_hashes = hashes[offsets[left] : offsets[left + 1]]
                right_hashes = hashes[
                    concat_ranges(offsets[candidates], sizes[candidates])
                ]
                is_shared = (
                    left_hashes.take(
                        np.searchsorted(left_hashes, right_hashes), mode="clip"
                    )
                    == right_hashes
                )
                n_shared = row_sums(is_shared, offsets_of(sizes[candidates]))
                matches = candidates[
                    self._reaches_threshold(
                        n_shared, len(left_hashes) + sizes[candidates] - n_shared
                    )
                ]
                roots[np.isin(roots, roots[matches])] = roots[left]
        return pa.record_batch({"node": components, "root": roots}).filter(
            components != roots
        )
