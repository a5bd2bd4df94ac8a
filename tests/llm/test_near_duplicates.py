import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from lockstep.llm import components, hyperminhash, jobs, near_duplicates
from lockstep.llm.arrays import offsets_of
from lockstep.llm.crowds import prune_candidates
from lockstep.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lockstep.llm.tiles import TileComparison
from lockstep.operators import joins, key_sets
from lockstep.session import overridden
from lockstep.sql import get_job_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    table,
)
from tests.support import assert_rows_equal, measure_shuffle_sizes


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_deduplicate(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    )


def edited(words, rng, n_edits):
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), n_edits))
    return [
        f"e{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_duplicate_corpus():
    """Build a corpus of exact and near duplicates, chained edits, near misses, threshold pairs and edge cases."""
    rng = random.Random(1)
    chain = [random_words(1, 100)]
    for _ in range(80):
        chain.append(edited(chain[-1], rng, rng.choice([1, 1, 2, 2, 3])))
    cluster = [
        edited(random_words(2, 100), rng, rng.choice([0, 1, 1, 3, 4]))
        for _ in range(150)
    ]
    near_misses = [edited(random_words(3, 100), rng, 2) for _ in range(80)]
    at_threshold = [
        [f"p{n}-{i}" for i in range(k * n + 3)] for n in range(1, 30) for k in (4, 5)
    ]
    below_threshold = [
        [f"q{n}-{i}" for i in range(k)]
        for n in range(1, 30)
        for k in (4 * n + 3, 5 * n + 4)
    ]
    texts = [
        *map(" ".join, chain + cluster + near_misses + at_threshold + below_threshold),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["One  two", "one\ttwo\n", "one two three", "É", "é", "one two"]
    return dict(zip(rng.sample(range(-500, 2**40, 2**20), len(texts)), texts))


@pytest.mark.parametrize("block_size", [256, 3])
def test_groups_match_brute_force(spark, monkeypatch, block_size):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", block_size)
    texts = make_duplicate_corpus()
    groups_df = near_duplicate_groups(
        documents(spark, texts.items(), "component_id", "text_hash"), shingle_size=4
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_deduplicate(texts, 4)


def make_text_with_shared_passage(prefix, n_unique):
    """Build a text from a shared 80-word passage followed by `n_unique` words specific to `prefix`."""
    return " ".join(
        [
            *(f"common{i}" for i in range(80)),
            *(f"{prefix}-{i}" for i in range(n_unique)),
        ]
    )


def test_groups_with_shared_passage_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 4)
    texts = {n: make_text_with_shared_passage(n, 11 + n % 30) for n in range(150)}
    texts |= {150: make_text_with_shared_passage(150, 5), 151: f"{texts[29]} more"}
    groups_df = near_duplicate_groups(
        documents(spark, [*texts.items(), *texts.items()]), shingle_size=4
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        brute_force_deduplicate(texts, 4) * 2
    )


def test_documents_without_bucket_collisions_are_excluded_from_joins(
    spark, monkeypatch
):
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        shuffle_sizes.extend(measure_shuffle_sizes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 3)
    texts = [
        *(make_text_with_shared_passage(n, 3 * n) for n in range(10)),
        *(f"alone {n}" for n in range(2000)),
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        near_duplicate_groups(documents(spark, enumerate(texts)))
    # One shuffle deduplicates exact copies, and the other counts the members of each bucket.
    assert (
        sum(size >= len(texts) * 2 * hyperminhash.N_REGISTERS for size in shuffle_sizes)
        == 2
    )


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_edge_case_groups_are_unaffected_by_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_sets, "MAX_FILTER_WORDS", filter_words)
    text = make_text_with_shared_passage("a", 0)
    similar = make_text_with_shared_passage("b", 1)
    rows = [
        (1, text),
        (2, similar),
        (2, similar),
        (None, similar),
        (3, None),
        (4, " "),
        (5, "alone"),
        (5, text),
    ]
    grouped = [
        (1, 80, 1, True),
        (2, 81, 1, False),
        (2, 81, 1, False),
        (5, 80, 1, False),
    ]
    singletons = [
        (None, 81, None, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
    ]
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows), shingle_size=1),
        grouped + singletons,
    )


def test_pruning_keeps_only_candidates_that_can_reach_threshold(spark):
    # A pair reaches Jaccard similarity 0.8 if it has at most 20 unshared words in total. Sets 0 to 2 form the core.
    unique_word_counts = {0: 5, 1: 6, 2: 12, 3: 14, 4: 15, 5: 16, 6: 60}
    rows = [
        (n, n if n > 2 else 0, 80 + count, make_text_with_shared_passage(n, count))
        for n, count in unique_word_counts.items()
    ]
    texts_df = table(
        spark, "set_id long, component long, n_shingles long, text string", rows
    )
    buckets = {1: range(7), 2: range(2, 7), 3: range(3)}
    members = [
        (bucket, *rows[n][:2], 0)
        for bucket, set_ids in buckets.items()
        for n in set_ids
    ]
    members = table(
        spark, "bucket long, set_id long, component long, core long", members
    )
    candidates = prune_candidates(
        members, texts_df, TileComparison(1, Fraction(4, 5), 6)
    ).collect()
    assert sorted(row[:2] for row in candidates) == [(1, 0), (1, 1), (1, 3), (1, 4)]


def test_sample_corpus_groups_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_job_sql(jobs.near_duplicates)).fetchall()
    assert sorted(
        map(tuple, jobs.near_duplicates(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, other_text),
        (None, text),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows, "kept", "n_rows")
    ).collect()
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated) == [
        (n, "mine") for n in (0, 3, 5, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    nodes = random.Random(2).sample(range(1000), 130)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[40], node) for node in nodes[41:120]),
        (nodes[120], nodes[121]),
    ]
    actual = components.connected_components(
        table(spark, "a long, b long", edges)
    ).collect()
    roots = reference_connected_components(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_jaccard_estimates_are_close_to_exact_similarity():
    texts = pa.array(
        " ".join(f"w{i}" for i in range(start, start + 3000))
        for start in range(0, 3001, 300)
    )
    registers = hyperminhash.sketch(*hyperminhash.shingle_sets(texts, 1))
    sizes = np.full(len(texts), 3000)
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[[0] * len(texts)], registers, sizes, sizes
    )
    assert estimates == pytest.approx(
        [(3000 - start) / (3000 + start) for start in range(0, 3001, 300)], abs=0.09
    )


def test_expected_collisions_match_observed_for_random_sets():
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (300, 2000), np.uint64)
    )
    registers = hyperminhash.sketch(hashes.ravel(), offsets_of([2000] * 300))
    observed = (registers[:150, None] == registers[None, 150:]).sum(axis=2).mean()
    assert hyperminhash.expected_collisions(np.array([2000]), np.array([2000]))[
        0
    ] == pytest.approx(observed, rel=0.15)
