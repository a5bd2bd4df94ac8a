"""Encode texts as token ids using a tokenizer from the `tokenizers` library."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from lockstep.errors import InputError
from lockstep.llm.arrays import to_binary_array, offsets_of, to_ragged_array

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 12 << 20
_SEGMENTS_PER_CALL = 512

# UTF-8 leading bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def read_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file. `folder` defaults to the TOKENIZER_DIR environment variable.

    The tokenizer is broadcast, so only the machine that submits the job needs the file.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise InputError(
            f"there is no tokenizer at {path}; name its folder, or set TOKENIZER_DIR"
        )
    return Tokenizer.from_file(str(path))


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode` without adding special tokens.

    Plain byte-level BPE never merges across words, or between a word and its trailing punctuation. For such
    tokenizers, texts are split at those boundaries and each distinct segment is encoded once. All other
    tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_segments = _splits_at_spaces(self._tokenizer)
        self._known = self._known_ids = pa.array([], pa.binary())
        self._solid = np.isin(np.arange(256), _NON_WHITESPACE_BYTES)
        self._starts_word = self._solid.copy()
        self._letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._ends_word = np.isin(
            np.arange(256), list(f" \n{string.punctuation}".encode())
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._starts_word[added_token.content.encode()[0]] = False
            self._ends_word[list(added_token.content.encode())] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array. Null texts produce no tokens."""
        texts = texts.fill_null("")
        if not self._by_segments:
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.array(
                [token_id for row in ids for token_id in row], ID_TYPE
            ), offsets_of(list(map(len, ids)))

        content, offsets = to_ragged_array(texts, np.uint8)
        boundaries = self._cuts(content, offsets)
        segments = to_binary_array(content, boundaries).dictionary_encode()
        ids, id_offsets = to_ragged_array(
            self._look_up(segments.dictionary).take(segments.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the texts can be split without changing their pre-tokenization."""
        delims = np.flatnonzero(self._ends_word[content[1:-1]]) + 1
        prev = content[delims - 1]
        current = content[delims]
        word_follows = self._starts_word[content[delims + 1]]
        follows_word = self._solid[prev]
        is_space = current == ord(" ")
        is_newline = current == ord("\n")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[delims] = (
            self._letter[prev]
            | (follows_word & (is_space | is_newline))
            | (is_space & word_follows)
        )
        is_boundary[delims[follows_word & is_newline & word_follows] + 1] = is_boundary[
            offsets
        ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding any cache misses.

        The cache keeps the earliest segments seen, which tend to include the most frequent ones.
        """
        indices = pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        misses = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses.slice(start, _SEGMENTS_PER_CALL)
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_segments, batches)])
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(indices)

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode segments in one tokenizer call, then use token byte lengths to split the ids by segment."""
        words = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoded,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        return to_binary_array(
            ids,
            np.searchsorted(
                offsets_of(self._token_bytes[ids]),
                to_ragged_array(segments, np.uint8)[1],
            ),
        )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
