"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    bounded_batches,
    offsets_of,
    row_sums,
    run_offsets,
    chunk_texts,
)
from lockstep.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from lockstep.llm.training import (
    VECTOR_SCHEMA,
    collect_labelled_sample,
    sum_vectors,
    vector_to_rows,
)
from lockstep.llm.words import code_points

UNDETERMINED = "und"

_MAX_ORDER = 4
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)

# Keeps chunks small enough to pack a text's row index and a feature index into 32 bits.
_CHUNK_BYTES = 1 << 18

_CALIBRATION_STRIDE = 5
_MAX_EXCERPT_WORDS = 8
_EXCERPTS_PER_TEXT = 2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with (languages, columns) `weights`. `columns` maps features to columns; the last is all zeros."""

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def language(self, text: Column | str) -> Column:
        """Return a struct column with the predicted language `lang_pred` and its calibrated probability `score`.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
            )

        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        return identify_language(text)

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute calibrated logits for TF-IDF rows."""
        columns = self.columns.take(rows.columns)
        return (
            SparseRows(columns, rows.values, rows.offsets).times(self.weights)
            / self.temperature
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        rows = tf_idf(texts, self.idf)
        probabilities = softmax(self.logits(rows))
        has_letter = np.diff(rows.offsets) > 0
        labels = pc.if_else(
            has_letter,
            pa.array(self.languages).take(probabilities.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [labels, probabilities.max(axis=1) * has_letter], ["lang_pred", "score"]
        )


def train_language_identifier(
    documents: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 6 << 20,
    learner: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a language identifier on `documents` (text, lang), ignoring rows where either column is null.

    Document frequencies are computed over all rows. The weights are fitted on a sample of distinct full texts,
    limited to `max_documents` and `max_bytes`, with one fifth held out for probability calibration. The sample is
    augmented with short excerpts, because short texts are the hardest to classify.
    """
    labelled = documents.select(F.col("lang").alias("label"), "text").dropna()
    doc_counts = sum_vectors(
        labelled.select("text").mapInArrow(_document_frequencies, VECTOR_SCHEMA),
        _N_FEATURES + 1,
    )
    idf = (np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])) + 1).astype(np.float32)
    sample = collect_labelled_sample(labelled, max_documents, max_bytes)
    if not len(sample):
        return LanguageIdentifier(
            [], idf, np.zeros(_N_FEATURES, np.intp), np.zeros((0, 1))
        )

    sample = sample.sort_by("label")
    languages, labels = np.unique(
        sample["label"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    held_out = np.tile(
        index_in_language % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1,
        1 + _EXCERPTS_PER_TEXT,
    )
    labels = np.tile(labels, 1 + _EXCERPTS_PER_TEXT)
    texts = pa.concat_arrays(
        [
            sample["text"],
            *(
                _sample_excerpts(sample["text"], seed)
                for seed in range(_EXCERPTS_PER_TEXT)
            ),
        ]
    )
    rows = SparseRows.stack(
        [tf_idf(chunk, idf) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
    )

    features, weights = learner.fit(
        rows.take(np.flatnonzero(~held_out)), labels[~held_out], len(languages)
    )
    columns = np.full(_N_FEATURES, len(features), np.intp)
    columns[features] = np.arange(len(features))
    model = LanguageIdentifier(
        languages.tolist(), idf, columns, np.pad(weights, ((0, 0), (0, 1)))
    )
    held_out_logits = model.logits(rows.take(np.flatnonzero(held_out)))
    return replace(
        model, temperature=fit_temperature(held_out_logits, labels[held_out])
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text of a chunk. Texts without letters have no n-grams.

    Letters are lowercased. Each text is padded with spaces, and runs of non-letters collapse to a single space.
    """
    keys, offsets = _ngram_keys(texts)
    for start, stop in pairwise(offsets.tolist()):
        keys[start:stop].sort()
    bounds = run_offsets(keys)
    features = keys.take(bounds[:-1]) & (_N_FEATURES - 1)
    return SparseRows(
        features.astype(np.int32),
        np.diff(bounds).astype(np.float32),
        np.searchsorted(bounds, offsets),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute an L2-normalised TF-IDF vector for each text, using sublinear term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    values /= np.repeat(
        np.sqrt(row_sums(values * values, counts.offsets), dtype=np.float32),
        np.diff(counts.offsets),
    )
    return SparseRows(counts.columns, values, counts.offsets)


def _ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (row index, feature index) key for every n-gram of each text, as a ragged array."""
    characters, offsets = _extract_letters(texts)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(characters) + 1, np.uint32)
    keys = []
    for lookahead in range(_MAX_ORDER):
        hashes = (hashes[:-1] + characters[lookahead:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        keys.append((hashes >> (32 - _FEATURE_BITS)) | row_prefixes[: len(hashes)])
    # Drop n-grams that start in the last `lookahead` characters of a text, as they would cross into the next text.
    valid_keys = [
        order_keys[start : max(start, stop - lookahead)]
        for start, stop in pairwise(offsets.tolist())
        for lookahead, order_keys in enumerate(keys)
    ]
    n_ngrams = np.maximum(np.diff(offsets)[:, None] - np.arange(_MAX_ORDER), 0).sum(
        axis=1
    )
    return np.concatenate(valid_keys or keys), offsets_of(n_ngrams)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.string()).fill_null("")
    characters, offsets = code_points(pc.binary_join_element_wise(" ", texts, " ", ""))
    characters = _normalize_characters(characters)
    is_space = characters == ord(" ")
    keep_mask = ~(is_space & np.roll(is_space, 1))
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False),
        np.diff(offsets),
    )
    return characters[keep_mask], offsets_of(row_sums(keep_mask, offsets))


def _normalize_characters(characters: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks and replace the rest with spaces, processing each distinct character once."""
    characters = characters.astype(np.intp)
    is_present = np.zeros(characters.max(initial=0) + 1, bool)
    is_present[characters] = True
    alphabet = np.flatnonzero(is_present)
    lowercased = pc.utf8_lower(pa.array(map(chr, alphabet.tolist()), pa.string()))
    lookup = np.zeros(len(is_present), np.uint32)
    lookup[alphabet], _ = code_points(
        pc.if_else(pc.match_substring_regex(lowercased, r"[\pL\pM]"), lowercased, " ")
    )
    return lookup.take(characters)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in this partition. The last element is the document count."""
    doc_counts = np.zeros(_N_FEATURES + 1, np.int64)
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        np.add.at(doc_counts, ngram_counts(batch["text"]).columns, 1)
        doc_counts[-1] += len(batch)
    yield vector_to_rows(doc_counts)


def _sample_excerpts(texts: pa.Array, seed: int) -> pa.Array:
    """Sample a short span of consecutive words from each text."""
    words = pc.utf8_split_whitespace(texts)
    rng = np.random.default_rng(seed)
    n_words = words.value_lengths().to_numpy()
    lengths = np.minimum(
        rng.integers(1, _MAX_EXCERPT_WORDS, len(texts), endpoint=True), n_words
    )
    starts = rng.integers(0, n_words - lengths, endpoint=True)
    excerpts = (
        row.values[start : start + length].to_pylist()
        for row, start, length in zip(words, starts, lengths)
    )
    return pa.array(map(" ".join, excerpts), texts.type)
