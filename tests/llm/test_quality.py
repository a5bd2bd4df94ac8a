from itertools import pairwise, product

import numpy as np
import pytest

from lockstep.llm import crf, jobs
from lockstep.llm.quality import train_quality_model
from lockstep.llm.tables import LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"
TRANSITIONS = np.array([[0.7, -1.1], [0.2, 1.6]])


def good_lines(seed, n_lines):
    return [f"{random_text(seed * 100 + line, 12)}." for line in range(n_lines)]


def bad_lines(seed, n_lines):
    # Synthetic spam for testing.
    return [
        "!!! ".join(random_words(seed * 100 + line, 12)).upper()
        for line in range(n_lines)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, "\n".join((good_lines if n % 2 else bad_lines)(n, 1 + n % 7)))
        for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (200, 1),
        (201, 0),
    ]
    corpus_df = documents(
        spark, [*rows, rows[0], (200, None), (201, ""), (None, "x")], "label", "quality"
    )
    return train_quality_model(corpus_df, table(spark, LABEL_SCHEMA, labels, "text"))


def test_forward_backward_matches_brute_force():
    chains = [[0.3], [], [1.0, -2.0, 0.5, 0.1], [-40.0, 3.0]]
    marginals, log_partition = [], 0
    for chain in filter(None, chains):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        path_weights = np.exp(
            [
                path @ chain + sum(TRANSITIONS[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        marginals.extend(path_weights @ paths / path_weights.sum())
        log_partition += np.log(path_weights.sum())
    posterior = crf.forward_backward(
        np.concatenate(chains), np.array([0, 1, 1, 5, 7]), TRANSITIONS
    )
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_gradients_match_finite_differences():
    def loss(params):
        labels = np.array([1, 0, 0, 1, 1, 0])
        return crf.negative_log_likelihood(
            params[:6], np.array([0, 4, 6]), params[6:].reshape(2, 2), labels
        )

    params = np.random.default_rng(0).normal(size=10)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert np.append(*loss(params)[1:]) == pytest.approx(numerical_gradient, abs=1e-6)


def test_classifies_mixed_quality_lines_and_weights_score_by_length(spark, model):
    lines = [*good_lines(901, 5), "", *bad_lines(902, 4), *good_lines(903, 3)]
    scored_df = documents(spark, [(1, "\n".join(lines))]).select(
        model.quality("text"), model.line_quality("text")
    )
    doc_score, line_scores = scored_df.first()
    assert [i for i, score in line_scores if score < 0.5] == [6, 7, 8, 9]
    assert doc_score == pytest.approx(
        sum(score * len(lines[i]) for i, score in line_scores) / sum(map(len, lines))
    )


def test_edge_case_scores_are_valid_and_independent_of_adjacent_rows(spark, model):
    rows = (
        documents(spark, enumerate(EDGE_CASE_TEXTS * 3))
        .select("doc_id", model.quality("text"))
        .collect()
    )
    scores = [score for _, score in sorted(rows)]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores == pytest.approx(scores[: len(EDGE_CASE_TEXTS)] * 3)


def test_score_defaults_to_half_without_both_label_classes(spark):
    corpus_df = documents(spark, [(1, "a\nb")])
    for train_df, labels in ((corpus_df, [(1, 1)]), (documents(spark, []), [])):
        untrained_model = train_quality_model(
            train_df, table(spark, LABEL_SCHEMA, labels)
        )
        assert corpus_df.select(untrained_model.quality("text")).first()[0] == 0.5


def test_held_out_accuracy(spark, corpus_dir):
    eval_df = (
        jobs.document_quality(spark, corpus_dir)
        .filter("held_out")
        .join(LABELS.load(spark, corpus_dir), "doc_id")
    )
    assert np.mean([row.predicted == row.quality for row in eval_df.collect()]) >= 0.97
