import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lockstep.llm import jobs
from lockstep.llm.ftrl import Ftrl, fit_temperature, softmax
from lockstep.llm.language_id import ngram_counts, tf_idf, train_language_identifier
from lockstep.llm.tables import DOCUMENTS
from lockstep.llm.training import collect_labelled_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table

SCHEMA = "text string, lang string"

# Synthetic test languages. Two of them share an alphabet.
SYLLABLES = {"ka": "ka ri to mu", "ak": "aak iir oot uum", "zh": "жа бо ли ну"}


def generate_text(language, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def predict_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.language("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_handles_rare_languages_and_edge_case_texts(spark):
    rows = [
        (generate_text(lang, seed), lang)
        for lang, n in (("ka", 900), ("ak", 40), ("zh", 3))
        for seed in range(n)
    ]
    rows += [(None, "xx"), (generate_text("ka", 0), None), ("", "ka"), *rows[:1] * 300]
    model = train_language_identifier(
        table(spark, SCHEMA, rows, "label", "score"), max_documents=150
    )
    predictions = predict_languages(
        spark,
        model,
        [
            *(generate_text(lang, 10**6, 4).upper() for lang in SYLLABLES),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert [lang for lang, _ in predictions[:3]] == list(SYLLABLES)
    assert [
        index - 3
        for index, prediction in enumerate(predictions)
        if prediction == ("und", 0)
    ] == [0, 1, 2, 4]
    assert all(
        0 <= score <= 1 and lang in (*SYLLABLES, "und") for lang, score in predictions
    )


def test_handles_empty_and_single_language_training_data(spark):
    assert predict_languages(
        spark, train_language_identifier(table(spark, SCHEMA, [])), ["a"]
    ) == [("und", 0)]
    assert predict_languages(
        spark, train_language_identifier(table(spark, SCHEMA, [("", "ka")])), ["a"]
    ) == [("ka", 1)]


def test_ngrams_do_not_cross_document_boundaries():
    batch_counts = ngram_counts(pa.array(["skipped", "Ab, ab", None, "1", "ab ab"])[1:])
    single_counts = ngram_counts(pa.array(["ab ab"]))
    assert batch_counts.offsets.tolist() == [0, 12, 12, 12, 24]
    assert batch_counts.columns.tolist() == single_counts.columns.tolist() * 2
    assert single_counts.values.sum() == 7 + 6 + 5 + 4


def reference_counts(text):
    if not pc.match_substring_regex(text or "", r"\pL").as_py():
        return []
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(f" {text} "), r"[^\pL\pM]+", " "
    ).as_py()
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            ngram_hash ^= ngram_hash >> 15
            counts[ngram_hash >> 14] += 1
    return sorted(counts.items())


def test_ngram_counts_match_reference_for_all_unicode_scripts():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [*EDGE_CASE_TEXTS, all_chars, "\u0301", "E\u0301", "ΟΔΟΣ", "x", "x", None]
    counts = ngram_counts(pa.array(texts))
    pairs = list(zip(counts.columns.tolist(), counts.values.tolist()))
    actual = [
        pairs[start:stop] for start, stop in zip(counts.offsets, counts.offsets[1:])
    ]
    assert actual == [reference_counts(text) for text in texts]
    assert ngram_counts(pa.array([None, "", "1"])).offsets.tolist() == [0, 0, 0, 0]


def test_lowercases_each_distinct_character_once(monkeypatch):
    recorded_chars, original_lower = [], pc.utf8_lower

    def recording_lower(texts):
        recorded_chars.extend("".join(texts.to_pylist()))
        return original_lower(texts)

    monkeypatch.setattr(pc, "utf8_lower", recording_lower)
    ngram_counts(pa.array(["Aé, b" * 100] * 3))
    assert sorted(recorded_chars) == sorted("Aé, b")


def test_l1_penalty_produces_sparse_weights():
    labels = np.arange(90) % 3
    features = tf_idf(
        pa.array(
            generate_text(list(SYLLABLES)[n], seed) for seed, n in enumerate(labels)
        ),
        np.ones(1 << 18, "f"),
    )
    dense, sparse = (Ftrl(l1=l1).fit(features, labels, 3)[1] for l1 in (0, 0.5))
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 3


def test_calibration_recovers_a_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (4000, 3))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((4000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_sample_respects_size_limits_and_retains_rare_labels(spark):
    rows = [*((f"text {n} " * 50, "common") for n in range(2000)), ("few", "rare")]
    sample = collect_labelled_sample(
        table(spark, "text string, label string", rows), max_rows=100, max_bytes=40_000
    )
    assert 10 < len(sample) <= 100 and sample["text"].nbytes <= 40_000
    assert "rare" in sample["label"].to_pylist()


def test_held_out_accuracy(spark, corpus_dir):
    predictions = jobs.document_languages(spark, corpus_dir).filter("held_out")
    predictions = predictions.join(DOCUMENTS.load(spark, corpus_dir), "doc_id")
    assert np.mean([row.lang_pred == row.lang for row in predictions.collect()]) >= 0.97
