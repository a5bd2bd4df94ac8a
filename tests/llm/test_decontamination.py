import numpy as np
import pytest

from lockstep.llm import decontamination, jobs
from lockstep.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from lockstep.llm.simhash import MAX_WEIGHT, HammingIndex, SlidingSimHash, word_votes
from lockstep.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    table,
)


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows, "doc_id")


@pytest.mark.parametrize("size", [1, 18, 19, 5000])
def test_sliding_simhash_matches_per_window_simhash(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size + 300, np.uint64)
    weights = rng.integers(1, MAX_WEIGHT + 1, size + 300)
    signed_weights = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    expected = np.packbits(
        [signed_weights[start : start + size].sum(axis=0) > 0 for start in range(301)]
    ).view(np.uint64)
    assert (
        SlidingSimHash(word_votes(hashes, weights), size).windows(size).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("radius", [0, 5, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((5000, 64)) < rng.random((5000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 5000) ^ noise
    matches = {
        pair
        for pairs in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_hamming_index_uses_per_fingerprint_radius_and_slack_only_adds_matches():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 60, np.uint64)
    radii = np.arange(60) % 12
    queries = rng.choice(fingerprints, 5000) ^ np.packbits(
        rng.random((5000, 64)) < rng.random((5000, 1)) / 4
    ).view("u8")
    matches = {
        pair
        for pairs in HammingIndex(fingerprints, radii, slack=3).search(queries)
        for pair in zip(*pairs)
    }
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    assert (
        set(zip(*np.nonzero(distances <= radii)))
        < matches
        <= set(zip(*np.nonzero(distances <= radii + 3)))
    )


@pytest.mark.parametrize(
    "bound",
    [("MAX_PART_BYTES", 1 << 20), ("MAX_PART_BYTES", 4000), ("MAX_PART_ENTRIES", 3e5)],
)
def test_detects_leaks_at_any_offset_and_keeps_clean_documents(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(decontamination, *bound)
    items = {n: f"straße {random_text(n, n - 1)}" for n in (*range(5, 40), 700)}
    rows = [
        (
            n,
            f"{random_text(n + 5000, n * 211)} {text}\n{random_text(n + 1000, n % 3 * 40)}",
        )
        for n, text in items.items()
    ]
    rows += [
        (1000, items[20].upper().replace(" ", ", ")),
        (1001, f"{items[30]} {items[31]} {items[30]}"),
    ]
    halves = items[39].split()[:20], items[39].split()[20:]
    clean_texts = [
        *map(" ".join, (*halves, reversed(items[38].split()))),
        "yes it is",
        random_text(7777, 9000),
        *EDGE_CASE_TEXTS,
    ]
    corpus = documents(
        spark, [*rows, *enumerate(clean_texts, 2000)], "item_id", "similarity"
    )
    edge_case_items = [(1, None), (2, ""), (3, "yes it is"), (20, items[20])]
    leaks = find_leaks(corpus, benchmark(spark, [*items.items(), *edge_case_items]))
    expected = [(n, n, n * 211, n, 1) for n in items]
    expected += [(1000, 20, 0, 20, 1), (1001, 30, 0, 30, 1), (1001, 31, 30, 31, 1)]
    assert sorted(map(tuple, leaks.collect())) == expected
    clean_rows = drop_contaminated(corpus, leaks).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, clean_rows)) == [
        (2000 + n, "mine") for n in range(len(clean_texts))
    ]


def test_detects_near_duplicate_leaks(spark):
    items = [random_words(seed, 50) for seed in range(90)]
    edits = (
        lambda w: [*w[:20], "other", *w[21:]],
        lambda w: [*w[:30], "more", *w[30:]],
        lambda w: w[:9] + w[10:],
    )
    passages = {n: " ".join(edits[n % 3](words)) for n, words in enumerate(items, 1000)}
    rows = [
        (n, f"{random_text(n, 80)} {passage} {random_text(n, 80)}")
        for n, passage in passages.items()
    ]
    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, list(enumerate(map(" ".join, items), 1000))),
    ).collect()
    assert all(
        leak.doc_id == leak.item_id and 0.6 <= leak.similarity < 1 for leak in leaks
    )
    assert len(leaks) >= 0.95 * len(items)


def test_detects_edited_short_items_and_reports_exact_similarity(spark):
    # The first three words appear in every item, so they get the lowest weight. All other words are unique to one item.
    items = {
        n: [
            "which",
            "of",
            "these",
            *(f"i{n}w{position}" for position in range(12 + n % 10)),
        ]
        for n in range(200)
    }
    passages = {
        n: [f"other{n}" if word == words[n % 13] else word for word in words]
        for n, words in items.items()
    }

    def compute_weighted_jaccard(*texts):
        left, right = (set(zip(words, words[1:], words[2:])) for words in texts)
        shingle_words = (
            [word for shingle in shingles for word in shingle]
            for shingles in (left & right, left | right)
        )
        intersection_weight, union_weight = (
            sum(1 if word.isalpha() else MAX_WEIGHT for word in words)
            for words in shingle_words
        )
        return intersection_weight / union_weight

    rows = [
        (n, f"{random_text(n, 30)} {' '.join(words)} {random_text(n + 500, 30)}")
        for n, words in passages.items()
    ]
    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, [(n, " ".join(words)) for n, words in items.items()]),
    )
    leak_rows, texts = leaks.collect(), dict(rows)
    for leak in leak_rows:
        passage = texts[leak.doc_id].split()[leak.start_word :][: leak.n_words]
        assert leak.doc_id == leak.item_id and leak.similarity >= 0.6
        assert passage != passages[
            leak.doc_id
        ] or leak.similarity == compute_weighted_jaccard(items[leak.item_id], passage)
    expected = {
        n for n in items if compute_weighted_jaccard(items[n], passages[n]) >= 0.6
    }
    assert len(expected) > 150 and len(
        expected - {leak.doc_id for leak in leak_rows}
    ) <= 0.02 * len(expected)


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark):
    item = random_text(1, 20)
    corpus = documents(spark, [(None, item), (1, item), (1, item), (2, "clean")])
    items = benchmark(spark, [(None, item)])
    report = (
        contamination_report(corpus, find_leaks(corpus, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in report] == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert (
        find_leaks(corpus, benchmark(spark, [])).isEmpty()
        and find_leaks(documents(spark, []), items).isEmpty()
    )


def test_sample_contamination_matches_substring_search(spark, corpus_dir):
    items = [row.text.casefold() for row in BENCHMARK.load(spark, corpus_dir).collect()]
    texts = {
        row.doc_id: row.text.casefold()
        for row in DOCUMENTS.load(spark, corpus_dir).collect()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_contamination(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
