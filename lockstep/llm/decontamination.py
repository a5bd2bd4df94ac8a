"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in a corpus.

Each task scans its own documents with item-sized sliding SimHash windows, so no text is shuffled. The benchmark is
sent to the tasks in chunks of bounded size, and each chunk requires one pass over the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.llm.arrays import bounded_batches, row_indices
from lockstep.llm.leak_scanner import WINDOWS_PER_ITEM, LeakCriteria, LeakScanner
from lockstep.llm.simhash import MAX_WEIGHT, HammingIndex
from lockstep.llm.tables import repartition_for_write, ensure_parallelism
from lockstep.llm.words import split_alphanumeric_words
from lockstep.operators.key_sets import KeySet
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize

# Limits for each benchmark chunk: text size in bytes, and number of Hamming index entries.
MAX_PART_BYTES = 16 << 20
MAX_PART_ENTRIES = 16 << 20

_MAX_RADIUS = 11
_CHUNK_BYTES = 2 << 20
_LEAK_SCHEMA = (
    "doc_id long, item_id long, start_word long, n_words long, similarity double"
)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Find `benchmark` items (item_id, text) in `documents` (doc_id, text), with one row per matching pair.

    Returns doc_id, item_id, and the start_word, n_words and similarity of the most similar passage. Words are
    case-insensitive runs of letters and digits, weighted by inverse document frequency across items to downweight
    question boilerplate. Exact copies are always found. Null and blank texts never match; duplicate items count once.
    """
    distances = criteria.radius, criteria.short_radius, criteria.slack
    if (
        not all(0 <= n_bits <= _MAX_RADIUS for n_bits in distances)
        or criteria.shingle_size < 1
    ):
        raise InputError(
            f"both radii and slack must be from 0 to {_MAX_RADIUS}, and shingle_size at least 1"
        )
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset=["text"]
    )
    items = materialize(repartition_for_write(items.distinct()))
    weights = _word_weights(items)
    scan_fns = (
        partial(_scan, chunk, weights, criteria)
        for chunk in _collect_in_chunks(items, _max_index_entries(criteria))
    )
    return reduce(
        DataFrame.union,
        (materialize(texts.mapInArrow(scan_fn, _LEAK_SCHEMA)) for scan_fn in scan_fns),
    )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_leaks and the maximum similarity (0 if no leaks) for each row of `documents`.

    Rows with the same doc_id share one result, as do all rows with a null doc_id.
    """
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_leaks"), F.max("similarity").alias("similarity")
    )
    report = salted_lookup(
        documents.select("doc_id"), leak_stats, ["doc_id"], "left"
    ).fillna(0, ["n_leaks", "similarity"])
    return report.select(
        "doc_id", (F.col("n_leaks") > 0).alias("contaminated"), "n_leaks", "similarity"
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of `documents` that `contamination_report` flags as contaminated, preserving all columns."""
    return KeySet(leaks.select("doc_id").distinct()).remove_from(documents)


def _word_weights(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the words weighted below MAX_WEIGHT, and their weights.

    Each such word occurs in over 2 ** -MAX_WEIGHT of the items, so the result size does not grow with the benchmark.
    """
    counts = (
        items.mapInArrow(_item_frequencies, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    weight = 1 + F.floor(F.log2(items.agg(F.count("*")).scalar() / F.col("n")))
    common_words = (
        counts.select("word", weight.alias("weight"))
        .filter(F.col("weight") < MAX_WEIGHT)
        .toArrow()
    )
    word_hashes = common_words["word"].to_numpy().view(np.uint64)
    return (
        np.sort(word_hashes),
        common_words["weight"].to_numpy()[np.argsort(word_hashes)],
    )


def _item_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        words = split_alphanumeric_words(batch["text"])
        pairs = pa.table(
            {"word": words.hashes().view(np.int64), "item": row_indices(words.offsets)}
        )
        counts = pairs.group_by("word", use_threads=False).aggregate(
            [("item", "count_distinct")]
        )
        yield from counts.rename_columns(["word", "n"]).to_batches()


def _max_index_entries(criteria: LeakCriteria) -> Column:
    """Return an upper bound on the number of Hamming index entries for each item."""
    short_entries, default_entries = map(
        HammingIndex.entries_per_fingerprint, (criteria.short_radius, criteria.radius)
    )
    n_words = F.regexp_count("text", F.lit(r"[\pL\pN\pM]+"))
    return (
        F.when(n_words < criteria.short_words, short_entries).otherwise(default_entries)
        * WINDOWS_PER_ITEM
    )


def _collect_in_chunks(
    items: DataFrame, entries: Column, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition the items until each chunk fits the size limits, and collect one chunk at a time."""
    totals = (F.zeroifnull(F.sum(size)) for size in (entries, F.octet_length("text")))
    n_items, n_entries, n_bytes = items.agg(F.count("*"), *totals).first()
    load_factor = max(n_entries / MAX_PART_ENTRIES, n_bytes / MAX_PART_BYTES)
    if load_factor <= 1 or n_items == 1:
        yield items.toArrow()
        return
    n_chunks = ceil(1.1 * load_factor)
    chunk_id_col = F.pmod(F.xxhash64(F.lit(depth), "item_id", "text"), n_chunks)
    for chunk_id in range(n_chunks):
        yield from _collect_in_chunks(
            items.filter(chunk_id_col == chunk_id), entries, depth + 1
        )


def _scan(
    items: pa.Table,
    weights: tuple[np.ndarray, np.ndarray],
    criteria: LeakCriteria,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scanner = None
    item_ids = items["item_id"].combine_chunks()
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        scanner = scanner or LeakScanner(
            items["text"].combine_chunks(), *weights, criteria
        )
        leaks = scanner.scan(batch["text"])
        ids = {
            "doc_id": batch["doc_id"].take(leaks["text"]),
            "item_id": item_ids.take(leaks["item"]),
        }
        yield pa.record_batch(
            {
                **ids,
                **{
                    name: leaks[name]
                    for name in ("start_word", "n_words", "similarity")
                },
            }
        )
