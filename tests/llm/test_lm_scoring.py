import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from lockstep.llm import gru, jobs, lm_scoring
from lockstep.llm.arrays import offsets_of
from lockstep.llm.gru import Network
from lockstep.llm.lm_scoring import score_documents, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

NETWORK = Network(class_offsets=np.array([0, 1, 3, 7]), end_symbol=2, n_hidden=3)
WEIGHTS = np.random.default_rng(0).normal(size=len(NETWORK.initial_weights(np.ones(7))))


def log_probabilities(*sequences):
    return NETWORK.log_probabilities(
        WEIGHTS, np.concatenate(sequences), offsets_of([len(seq) for seq in sequences])
    )


def tokens(text):
    return [*re.findall(rb"\S+", (text or "").encode().lower()), "end"]


def test_next_symbol_probabilities_sum_to_one():
    assert sum(
        np.exp(log_probabilities([4, 0, symbol, 2])[2]) for symbol in range(7)
    ) == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    sequences = [[1, 5, 6, 0, 3, 3, 4, 2], [2], [6, 1, 2]]
    expected = np.concatenate([log_probabilities(seq) for seq in sequences])
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 2)
    assert log_probabilities(*sequences) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    batch = np.array([[1, 5, 2, 6, 0, 2], [4, 4, 3, 1, 6, 2]])
    offsets = np.array([0, 3, 6, 12])

    def loss(weights):
        return -NETWORK.log_probabilities(weights, batch.ravel(), offsets).mean()

    gradient, _ = NETWORK.gradient(
        WEIGHTS, np.roll(batch, 1, axis=1).T, batch.T, np.ones((3, 2))
    )
    numerical_gradient = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_token_counts_match_brute_force_and_model_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MAX_SHIPPED_COUNTS", 60)
    ordered = "one two three four five " * 8
    reversed_order = "five four three two one " * 8
    train_texts = [
        *(random_text(seed, 50) for seed in range(100)),
        *[ordered] * 1500,
        None,
        "x",
    ]
    model = train_language_model(
        documents(spark, enumerate(train_texts), "token", "count"),
        n_words=20,
        n_classes=5,
    )
    rows = [
        *enumerate(
            [
                ordered,
                reversed_order,
                random_text(1, 50),
                random_text(999, 400).upper(),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (0, ordered),
    ]
    actual = sorted(
        score_documents(documents(spark, rows, "score", "row"), model).collect()
    )

    counts = Counter(token for text in train_texts for token in tokens(text))
    for row, (doc_id, text) in zip(actual, sorted(rows), strict=True):
        freqs = [counts[token] for token in tokens(text)]
        assert row[:4] == (
            doc_id,
            len(freqs),
            sum(count > 0 for count in freqs),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / (row.train_tokens + len(counts) + 1)) for n in freqs)
        )
        assert -np.inf < row.score < 0
    assert (
        actual[0].score > actual[0].base_score / 3
        and actual[2].score < actual[2].base_score
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(None, "a b")]), model).collect()
    assert row[:5] == (None, 3, 0, 0, 0) and -np.inf < row.score <= 0
    assert score_documents(documents(spark, []), model).isEmpty()


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    held_out = jobs.document_likelihoods(spark, corpus_dir).filter("held_out").collect()
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
