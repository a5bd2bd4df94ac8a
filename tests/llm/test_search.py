from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest
import regex

from lockstep.llm import search
from lockstep.llm.postings import MAX_SHARD_BYTES, Postings, invert
from lockstep.llm.search import SearchIndex
from lockstep.llm.wand import BlockMaxWand, Bm25
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table


def terms(text):
    return Counter(regex.findall(r"[\pL\pN\pM]+", (text or "").casefold()))


def brute_force_search(corpus, queries, k):
    term_counts = [(doc_id, terms(text)) for doc_id, text in corpus]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in term_counts) / len(corpus)
    idf = {
        term: log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(query_terms, counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return sum(
            n * idf[term] * 2.2 * counts[term] / (counts[term] + length_norm)
            for term, n in query_terms
            if term in counts
        )

    hits = {}
    for query_id, text in queries:
        query_terms = terms(text).items()
        top_k = sorted(
            (-score(query_terms, counts), doc_id) for doc_id, counts in term_counts
        )[:k]
        hits[query_id] = [
            (doc_id, pytest.approx(-neg_score, rel=1e-4))
            for neg_score, doc_id in top_k
            if neg_score
        ]
    return {query_id: query_hits for query_id, query_hits in hits.items() if query_hits}


def collect_hits(result_df):
    hits = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        hits[row.query_id].append((row.doc_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


def test_sharded_search_matches_brute_force(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 100_000)
    monkeypatch.setattr(search, "MERGE_FAN_IN", 5)
    texts = [
        *(random_text(seed, 5 + seed % 200) for seed in range(600)),
        *[random_text(1, 30)] * 300,
        *EDGE_CASE_TEXTS,
    ]
    corpus = [((i * 7919) % 1000, text) for i, text in enumerate(texts)]
    queries = list(enumerate([*texts[::25], *EDGE_CASE_TEXTS, "W1, w2!", "unheard"]))
    SearchIndex.build(
        documents(spark, [*corpus, (None, "w1")], "id", "score"),
        str(tmp_path / "index"),
        40_000,
    )
    queries_df = table(
        spark,
        "query_id long, text string",
        [*queries, queries[0], (None, "w1")],
        "doc_id",
    )
    index = SearchIndex.load(spark, str(tmp_path / "index"))
    assert collect_hits(index.search(queries_df, k=7)) == brute_force_search(
        corpus, queries, 7
    )


def search_one_shard(corpus, queries, k):
    def build_postings(rows):
        batch = pa.record_batch(dict(zip(("id", "text"), map(list, zip(*rows)))))
        return Postings.from_row(
            next(invert(MAX_SHARD_BYTES, [batch])).to_struct_array()[0]
        )

    shard = build_postings(corpus)
    query_block = build_postings(queries)
    doc_freqs = np.diff(shard.offsets)[np.searchsorted(shard.terms, query_block.terms)]
    idf = np.log1p((len(corpus) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    wand = BlockMaxWand(query_block, idf, Bm25(1.2, 0.75, shard.lengths.mean()), k)
    wand.search(shard)
    rows = zip(query_block.ids, wand.hits.ids, wand.hits.scores)
    return wand, {
        query_id: [hit for hit in zip(doc_ids, scores) if hit[1]]
        for query_id, doc_ids, scores in rows
    }


def test_pruning_skips_blocks_without_dropping_hits():
    corpus = [(seed, random_text(seed, 20 + seed % 60)) for seed in range(4000)]
    queries = [(n, f"w1 w2 w{300 + n} w{900 + n}") for n in range(30)]
    wand, actual = search_one_shard(corpus, queries, 2)
    assert actual == brute_force_search(corpus, queries, 2)
    assert wand.n_blocks_skipped > wand.n_blocks_read


def test_rounding_does_not_drop_tied_hits_in_later_blocks():
    # Documents are clustered by their most frequent term, so they are not scanned in ID order.
    corpus = [(n, random_text(1, 200) + f" filler{n % 7}" * 60) for n in range(700)]
    queries = [
        (n, " ".join(random_text(1, 200).split()[n:] * (1 + n % 5))) for n in range(100)
    ]
    _, actual = search_one_shard(corpus, queries, 7)
    assert all(
        [doc_id for doc_id, _ in hits] == list(range(7)) for hits in actual.values()
    )


def test_rare_terms_are_weighted_by_query_term_frequency():
    corpus = [(seed, f"{random_text(seed, 10)} rare{seed}") for seed in range(600)]
    queries = [(n, f"rare{n} " * n + f"rare{n + 1}") for n in (*range(40), 300)]
    assert search_one_shard(corpus, queries, 3)[1] == brute_force_search(
        corpus, queries, 3
    )


@pytest.mark.parametrize(
    "corpus, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, corpus, queries):
    index = SearchIndex.build(documents(spark, corpus))
    assert not index.search(
        table(spark, "query_id long, text string", queries)
    ).collect()
