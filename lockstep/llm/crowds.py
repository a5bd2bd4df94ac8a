"""Candidate pruning for oversized buckets of documents that share a passage but are not near-duplicates.

A shingle is `private` if it occurs in only one known component among these documents. When sets from two components
are compared, such a shingle adds to the union but never to the intersection. Each set therefore has a budget (`room`):
the most private shingles the other set can have before their Jaccard similarity must fall below the threshold.
The bound is exact and requires no pairwise comparisons.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import bounded_batches, row_indices
from lockstep.llm.hyperminhash import shingle_sets
from lockstep.llm.tables import repartition_for_write, ensure_parallelism
from lockstep.llm.tiles import TileComparison
from lockstep.operators.joins import lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize

_CHUNK_BYTES = 1 << 20


def prune_candidates(
    members: DataFrame, texts: DataFrame, comparison: TileComparison
) -> DataFrame:
    """Keep the `members` (bucket, set_id, component, core) that could still match another component in their bucket.

    `core` is the ID of the bucket's largest component. `texts` has one row per set: set_id, component, n_shingles, text.
    """
    with_bounds = materialize(
        repartition_for_write(
            lookup(members, _compute_overlap_bounds(texts, comparison), ["set_id"])
        )
    )
    n_private = F.col("private")
    budget = F.col("room")
    is_non_core = F.col("component") != F.col("core")
    bucket_bounds = with_bounds.groupBy("bucket").agg(
        F.min(n_private).alias("fewest_private"),
        F.max(F.when(is_non_core, budget)).alias("most_stray_room"),
    )
    is_candidate = (budget >= F.col("fewest_private")) & (
        is_non_core | (n_private <= F.col("most_stray_room"))
    )
    return (
        salted_lookup(with_bounds, bucket_bounds, ["bucket"])
        .filter(is_candidate)
        .select(*members.columns)
    )


def _compute_overlap_bounds(texts: DataFrame, comparison: TileComparison) -> DataFrame:
    """Compute each set's private shingle count (`private`) and its budget for another set's private shingles (`room`)."""
    texts = materialize(repartition_for_write(texts))
    explode_shingles = partial(_explode_shingles, comparison.shingle_size)
    shingles = ensure_parallelism(texts, "set_id").mapInArrow(
        explode_shingles, "set_id long, component long, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = KeySet(
        materialize(
            repartition_for_write(shingle_flags.filter("several").select("shingle"))
        )
    )
    shared_counts = (
        shared_shingles.among(shingles)
        .groupBy("set_id")
        .agg(F.count("*").alias("n_shared"))
    )

    n_shared = F.zeroifnull("n_shared")
    n_shingles = F.col("n_shingles")
    threshold = comparison.threshold
    max_union_size = F.floor(n_shared * threshold.denominator / threshold.numerator)
    with_counts = texts.select("set_id", "n_shingles").join(
        shared_counts, "set_id", "left"
    )
    return with_counts.select(
        "set_id",
        (n_shingles - n_shared).alias("private"),
        (max_union_size - n_shingles).alias("room"),
    )


def _explode_shingles(
    shingle_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        hashes, offsets = shingle_sets(batch["text"], shingle_size)
        repeated_ids = batch.select(["set_id", "component"]).take(row_indices(offsets))
        yield repeated_ids.append_column("shingle", pa.array(hashes.view(np.int64)))
