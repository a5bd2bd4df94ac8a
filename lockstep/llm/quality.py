"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.llm import crf
from lockstep.llm.arrays import row_sums, chunk_texts
from lockstep.llm.line_features import (
    N_FEATURES,
    N_WORD_SLOTS,
    Lines,
    concatenate,
    extract_line_features,
    build_context_features,
)
from lockstep.llm.training import collect_labelled_sample
from lockstep.operators.joins import broadcast_if_small
from lockstep.storage.scratch import materialize

MIN_QUALITY = 0.3

_CHUNK_BYTES = 1 << 20
_N_WEIGHTS = N_FEATURES + N_WORD_SLOTS + 4
_MAX_TRAINING_CHAIN = 128
_MAX_STEPS = 60

# Added to each feature's standard deviation so that scaling does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line and context features, hashed words, and label transitions."""

    feature_weights: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, weights: np.ndarray) -> "QualityModel":
        """Build a model from a flat vector of feature, word and transition weights."""
        return cls(
            weights[:N_FEATURES], weights[N_FEATURES:-4], weights[-4:].reshape(2, 2)
        )

    def quality(self, text: Column | str) -> Column:
        """Return the expected fraction of a text's characters that are in good lines, from 0 to 1.

        Null or blank text has no good lines and scores 0.
        """

        @F.arrow_udf("double")
        def document_quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._score_texts(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
            )

        return document_quality(text)

    def line_quality(self, text: Column | str) -> Column:
        """Return each non-blank line's zero-based line number and the probability that it is good."""

        @F.arrow_udf("array<struct<line: long, score: double>>")
        def line_quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._score_lines(chunk) for chunk in chunk_texts(texts, _CHUNK_BYTES)]
            )

        return line_quality(text)

    def evidence(self, lines: Lines, features: np.ndarray) -> np.ndarray:
        """Compute each line's emission score for the good label from its features and words."""
        word_scores = row_sums(
            self.word_weights[lines.word_slots], lines.word_offsets
        ) / np.diff(lines.word_offsets)
        return np.einsum("lf,f->l", features, self.feature_weights) + word_scores

    def _marginals(self, lines: Lines) -> np.ndarray:
        emissions = self.evidence(lines, build_context_features(lines, lines.offsets))
        return crf.forward_backward(
            emissions, lines.offsets, self.transitions
        ).marginals

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        expected_good_chars = row_sums(
            self._marginals(lines) * lines.lengths, lines.offsets
        )
        return pa.array(
            expected_good_chars / np.maximum(row_sums(lines.lengths, lines.offsets), 1)
        )

    def _score_lines(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores = pa.StructArray.from_arrays(
            [lines.numbers, self._marginals(lines)], ["line", "score"]
        )
        return pa.ListArray.from_arrays(
            pa.array(lines.offsets, pa.int32()), line_scores
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 8 << 20,
    penalty: float = 1.0,
) -> QualityModel:
    """Train the CRF on `documents` (doc_id, text) and their `labels` (doc_id, quality: 1 for good, 0 for bad).

    Training uses an L2 `penalty` and a sample of whole documents, capped at `max_documents` and `max_bytes`. Each
    line inherits its document's label. Documents are concatenated in random pairs so that the model sees both
    document boundaries and transitions between good and bad lines. Rows with a null or invalid label are
    ignored, and duplicates count once.

    Unless both classes are present, the returned model scores every line 0.5.
    """
    if penalty <= 0:
        raise InputError("penalty must be positive")
    labels = (
        labels.select("doc_id", F.col("quality").alias("label")).dropna().distinct()
    )
    negatives, positives = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(
        materialize(negatives.union(positives)), max_documents
    )
    sample = collect_labelled_sample(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        max_documents,
        max_bytes,
    )
    if len(sample):
        lines = concatenate(
            [
                extract_line_features(chunk)
                for chunk in chunk_texts(sample["text"], _CHUNK_BYTES)
            ]
        )
        line_labels = np.repeat(sample["label"].to_numpy(), np.diff(lines.offsets))
        if 0 < line_labels.sum() < len(line_labels):
            return _fit(lines, line_labels, penalty)
    return QualityModel.from_vector(np.zeros(_N_WEIGHTS))


def _fit(lines: Lines, labels: np.ndarray, penalty: float) -> QualityModel:
    n_words = np.diff(lines.word_offsets)
    chains = np.union1d(
        lines.offsets[::2], [*range(0, len(labels), _MAX_TRAINING_CHAIN), len(labels)]
    )
    features = build_context_features(lines, chains)
    means = np.append(features.mean(axis=0)[:-1], 0)
    scales = features.std(axis=0) + _MIN_FEATURE_SCALE
    features = (features - means) / scales

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = QualityModel.from_vector(weights)
        emissions = model.evidence(lines, features)
        loss, emission_grad, transition_grad = crf.negative_log_likelihood(
            emissions, chains, model.transitions, labels
        )
        word_grad = np.bincount(
            lines.word_slots, np.repeat(emission_grad / n_words, n_words), N_WORD_SLOTS
        )
        gradient = np.concatenate(
            [
                np.einsum("lf,l->f", features, emission_grad),
                word_grad,
                transition_grad.ravel(),
            ]
        )
        return (
            loss + penalty / 2 * np.square(weights).sum(),
            gradient + penalty * weights,
        )

    model = QualityModel.from_vector(crf.minimize(objective, _N_WEIGHTS, _MAX_STEPS))
    unscaled_weights = model.feature_weights / scales
    unscaled_weights[-1] -= unscaled_weights @ means
    return replace(model, feature_weights=unscaled_weights)
