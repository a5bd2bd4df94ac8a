import os

import pytest

import corpus_pipeline
from lockstep.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from lockstep.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    labelled = DOCUMENTS.load(spark, corpus_dir).join(
        LABELS.load(spark, corpus_dir), "doc_id"
    )
    sample = labelled.orderBy("doc_id").collect()
    benchmark_text = BENCHMARK.load(spark, corpus_dir).first().text
    words = [
        word
        for row in sample
        if row.quality and row.lang == "en"
        for word in row.text.split()
    ]
    clean_text = " ".join(words[::50][:300])
    other_text = " ".join(words[1::50][:300])
    # Inject synthetic low-quality, duplicate and contaminated documents.
    injected = {
        -9: clean_text,
        -8: f"{clean_text} more",
        -7: "!! ".join(clean_text.upper().split()),
        -6: f"{other_text} {benchmark_text}",
        -5: None,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (*injected.items(), (-9, clean_text), (None, other_text))
    ]
    rows += [
        (10**6 + n, text, "en", "odd", 0) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(
        spark,
        DOCUMENTS.schema,
        [*(row[:5] for row in sample), *rows],
        "score",
        "kept",
        "label",
        "item_id",
    )

    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    assert [sorted(ids & injected.keys()) for ids in ids_by_stage.values()] == [
        [-9, -8, -6],
        [-9, -8, -6],
        [-9, -6],
        [-9],
        [-9],
    ]
    assert (
        ids_by_stage["packing"] == ids_by_stage["decontamination"]
        and None in ids_by_stage["packing"]
    )
    assert docs.filter("doc_id = -9 AND start = 0").count() == 1
    high_quality_ids = {row.doc_id for row in sample if row.quality}
    assert len(high_quality_ids - ids_by_stage["language"]) <= 0.01 * len(
        high_quality_ids
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    for source in (DOCUMENTS, LABELS, BENCHMARK):
        source.empty(spark).write.parquet(source.path(str(tmp_path)))
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in chunks.columns and not chunks.collect()
