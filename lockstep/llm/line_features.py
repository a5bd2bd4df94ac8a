"""Line-level feature extraction for the quality model. Blank lines are skipped."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lockstep.llm.arrays import offsets_of, row_indices, row_sums, run_offsets
from lockstep.llm.words import code_points, combine_hashes, split_words

N_WORD_SLOTS = 1 << 15

# Unicode categories used for per-line character ratios: uppercase letters, other letters and marks, digits, spaces,
# punctuation and symbols. The empty prefix matches everything else, and _PROSE_MARKS get a separate ratio.
_CHARACTER_KINDS = ("Lu", ("L", "M"), "N", "Z", "P", "S", "")
_PROSE_MARKS = ".,"

_N_MEASURES = len(_CHARACTER_KINDS) + 9
N_FEATURES = 4 * _N_MEASURES + 1


@dataclass(frozen=True)
class Lines:
    """Line features for a batch of texts. `offsets` groups lines by text; `word_offsets` groups `word_slots` by line."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray
    word_slots: np.ndarray
    word_offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    """Split texts on newlines and compute per-line features. Line `numbers` are zero-based and count blank lines."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = pc.utf8_trim_whitespace(split.values)
    all_offsets = split.offsets.to_numpy()
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_indices)
    offsets = np.searchsorted(non_blank_indices, all_offsets)
    characters, character_offsets = code_points(lines)
    words = split_words(lines)
    hashes = words.hashes()
    return Lines(
        offsets=offsets,
        numbers=non_blank_indices - all_offsets[row_indices(offsets)],
        lengths=np.diff(character_offsets),
        measures=np.column_stack(
            [
                *_shape_features(characters, character_offsets),
                *_repetition_features(hashes, words.offsets, offsets),
            ]
        ),
        word_slots=(hashes % np.uint64(N_WORD_SLOTS)).astype(np.intp),
        word_offsets=words.offsets,
    )


def concatenate(parts: list[Lines]) -> Lines:
    """Concatenate several `Lines` batches, recomputing their offsets."""

    def concat_field(name: str) -> np.ndarray:
        if name.endswith("offsets"):
            return offsets_of(
                np.concatenate([np.diff(getattr(part, name)) for part in parts])
            )
        return np.concatenate([getattr(part, name) for part in parts])

    return Lines(**{name: concat_field(name) for name in vars(parts[0])})


def build_context_features(lines: Lines, offsets: np.ndarray) -> np.ndarray:
    """Build the feature matrix for lines grouped into sequences by `offsets`.

    Each row holds the line's base features, a copy scaled by log length (longer lines are stronger evidence), the
    features of the previous and next lines, and a bias term. Sequence boundaries are padded with the line itself.
    """
    indices = np.arange(len(lines.lengths))
    sequence_ids = row_indices(offsets)
    features = lines.measures
    prev_idx = np.maximum(indices - 1, offsets[sequence_ids])
    next_idx = np.minimum(indices + 1, offsets[sequence_ids + 1] - 1)
    return np.column_stack(
        [
            features,
            features * np.log10(lines.lengths)[:, None],
            features[prev_idx],
            features[next_idx],
            np.ones(len(features)),
        ]
    )


def _character_kind(character: str) -> int:
    if character in _PROSE_MARKS:
        return len(_CHARACTER_KINDS)
    category = unicodedata.category(character)
    return next(
        kind
        for kind, prefixes in enumerate(_CHARACTER_KINDS)
        if category.startswith(prefixes)
    )


def _shape_features(characters: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Compute character-class and repeated-character ratios, log length, and a flag for a trailing period or comma."""
    lengths = np.diff(offsets)
    n_kinds = len(_CHARACTER_KINDS) + 1
    char_counts = np.bincount(characters)
    kind_lookup = np.zeros(len(char_counts), np.uint8)
    kind_lookup[char_counts > 0] = [
        _character_kind(chr(code_point)) for code_point in np.flatnonzero(char_counts)
    ]
    kinds = kind_lookup[characters]
    kind_counts = np.bincount(
        row_indices(offsets) * n_kinds + kinds, minlength=len(lengths) * n_kinds
    ).reshape(-1, n_kinds)
    repeats_previous = characters == np.roll(characters, 1)
    repeats_previous[offsets[:-1]] = False
    # The square root spreads out small ratios, where low-quality text differs most from prose.
    ratios = np.sqrt(
        np.column_stack([kind_counts, row_sums(repeats_previous, offsets)])
        / lengths[:, None]
    )
    return [ratios, np.log10(lengths) / 3, kinds[offsets[1:] - 1] == n_kinds - 1]


def _repetition_features(
    hashes: np.ndarray, word_offsets: np.ndarray, line_offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute per-line duplicate ratios for consecutive words, words within the line, and 1- to 3-grams within the text."""
    line_ids = row_indices(word_offsets)
    text_ids = row_indices(line_offsets)[line_ids]
    has_previous = np.diff(text_ids, prepend=-1) == 0
    prev_hashes = np.roll(hashes, 1) * has_previous
    unigrams = combine_hashes(hashes, text_ids.astype(np.uint64))
    bigrams = combine_hashes(unigrams, prev_hashes)
    trigrams = combine_hashes(bigrams, np.roll(prev_hashes, 1) * has_previous)
    flags = [
        hashes == prev_hashes,
        *map(
            _is_repeated,
            (
                combine_hashes(hashes, line_ids.astype(np.uint64)),
                unigrams,
                bigrams,
                trigrams,
            ),
        ),
    ]
    return [row_sums(flag, word_offsets) / np.diff(word_offsets) for flag in flags]


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    repeated = np.empty(len(keys), bool)
    repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    return repeated
