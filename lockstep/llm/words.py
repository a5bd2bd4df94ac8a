"""Split batches of texts into words, and hash words and shingles."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lockstep.llm.arrays import offsets_of, concat_ranges

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: a ragged array of `codes` that index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into case-folded runs of Unicode letters and digits. The vocabulary may contain duplicates."""
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pN\pM \n]+", " "))
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(words.vocabulary)), "ß", "ss"
    )
    return replace(words, vocabulary=casefolded)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of each text as a ragged array. `texts` must not contain nulls."""
    strings = texts.to_numpy(zero_copy_only=False)
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32), offsets_of(
        list(map(len, strings))
    )


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the corresponding element of `next_hashes`."""
    mixed = (hashes ^ next_hashes) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of `size` consecutive words in each text. Shorter non-empty texts produce one shingle."""
    lengths = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], size), 0)
    hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for position in range(size):
        hashes = combine_hashes(hashes, padded[position : position + len(hashes)])
    n_shingles = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return hashes[
        concat_ranges(offsets[:-1] + size * np.arange(len(lengths)), n_shingles)
    ], offsets_of(n_shingles)
