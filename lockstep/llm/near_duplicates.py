"""Near-duplicate detection: generate candidates with HyperMinHash LSH, then verify them on the full shingle sets."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.llm import hyperminhash
from lockstep.llm.arrays import to_binary_array, bounded_batches
from lockstep.llm.components import connected_components
from lockstep.llm.crowds import prune_candidates
from lockstep.llm.tables import repartition_for_write, ensure_parallelism
from lockstep.llm.tiles import TileComparison
from lockstep.operators.joins import broadcast_if_small, lookup
from lockstep.operators.key_sets import KeySet
from lockstep.operators.latest import aggregate_by_key, get_latest_per_key
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize, materialize_and_measure

# Buckets are split into blocks of about this many documents. A long document takes up several slots.
BLOCK_SIZE = 256
_SHINGLES_PER_SLOT = 2048

# Above this many blocks outside a bucket's largest component, pruning candidates is cheaper than comparing them all.
MAX_NON_CORE_BLOCKS = 4

_CHUNK_BYTES = 1 << 20
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_digest binary, registers binary"
)
_TEXT_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster `documents` (doc_id, text), returning doc_id, n_shingles, component_id and kept for each row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component, and that document is `kept`. Every edge is verified
    on the full sets. The LSH false negative rate is about `max_miss_rate` at the threshold, and far lower above it.

    Text shorter than a shingle yields one shingle. Null or blank text yields none and never matches. Rows with
    the same id are treated as one document. Rows with a null id never match and are always kept.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise InputError(
            "shingle_size must be at least 1, and threshold above 0 and at most 1"
        )
    band_width = hyperminhash.band_width(threshold, max_miss_rate)
    comparison = TileComparison(
        shingle_size, Fraction(threshold).limit_denominator(10_000), band_width
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketches = materialize(
        ensure_parallelism(texts, "doc_id").mapInArrow(
            partial(_sketch_partition, shingle_size), _SKETCH_SCHEMA
        )
    )

    shingle_sets = _deduplicate_sets(sketches)
    members, has_split_buckets = _find_candidate_buckets(shingle_sets, band_width)
    roots = connected_components(
        _links(_tiles_within_blocks(members), shingle_sets, None, texts, comparison)
    )
    if has_split_buckets:
        tiles = _tiles_across_blocks(
            _find_unresolved_members(
                members, _with_components(shingle_sets, roots), texts, comparison
            )
        )
        cross_block_edges = _links(tiles, shingle_sets, roots, texts, comparison)
        roots = connected_components(roots.unionByName(cross_block_edges))

    grouped = salted_lookup(
        sketches,
        _with_components(shingle_sets, roots).select("set_digest", "component"),
        ["set_digest"],
        "left",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document kept by `near_duplicate_groups`, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_size, threshold).dropna(
        subset=["doc_id"]
    )
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = repartition_for_write(doc_status.filter("NOT kept OR n_rows > 1"))
    duplicates, n_repeated_ids = materialize_and_measure(duplicates, F.count_if("kept"))
    unique_docs = KeySet(duplicates.select("doc_id")).remove_from(documents)
    if not n_repeated_ids:
        return unique_docs
    repeated_id_docs = KeySet(duplicates.filter("kept").select("doc_id")).among(
        documents
    )
    return unique_docs.unionByName(
        get_latest_per_key(repeated_id_docs, ["doc_id"], ["text"])
    )


def _sketch_partition(
    shingle_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        hashes, offsets = hyperminhash.shingle_sets(batch["text"], shingle_size)
        registers = hyperminhash.sketch(hashes, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "set_digest": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                "registers": to_binary_array(
                    registers.ravel(),
                    np.arange(len(offsets)) * hyperminhash.N_REGISTERS,
                ),
            }
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, keeping the smallest doc_id, so exact duplicates add no downstream work."""
    representative = F.min_by(
        F.struct(*_TEXT_KEY, "n_shingles", "registers"), "doc_id"
    ).alias("first")
    shingle_sets = aggregate_by_key(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
        ["set_digest"],
        representative,
    )
    set_id = F.monotonically_increasing_id().alias("set_id")
    return materialize(
        repartition_for_write(shingle_sets).select(set_id, "set_digest", "first.*")
    )


def _with_components(shingle_sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add a `component` column with each set's current connected component, defaulting to its doc_id."""
    if roots is None:
        return shingle_sets.withColumn("component", F.col("doc_id"))
    joined = lookup(shingle_sets, roots.toDF("doc_id", "component"), ["doc_id"], "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_candidate_buckets(
    shingle_sets: DataFrame, band_width: int
) -> tuple[DataFrame, bool]:
    """Return the members of LSH buckets with more than one set, and whether any such bucket spans multiple blocks."""
    band_starts = range(
        1, 2 * (hyperminhash.N_REGISTERS - band_width) + 2, 2 * band_width
    )
    band_hashes = F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("registers", start, 2 * band_width))
            for start in band_starts
        )
    )
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    members = shingle_sets.select(
        "set_id", n_slots, F.posexplode(band_hashes).alias("band", "bucket")
    )
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.sum("places") / BLOCK_SIZE).alias("n_blocks"),
        F.min("set_id").alias("leader"),
        F.bit_xor(F.xxhash64("set_id")).alias("membership"),
    )
    # Similar documents collide in many bands. Deduplicate buckets with identical members, keeping the first band.
    by_membership = buckets.filter("n_members > 1").groupBy(
        "membership", "leader", "n_blocks"
    )
    unique_buckets = repartition_for_write(
        by_membership.agg(
            F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket")
        )
    )
    unique_buckets, (n_buckets, n_split) = materialize_and_measure(
        unique_buckets, F.expr("struct(count(*), count_if(n_blocks > 1))")
    )
    members = KeySet(unique_buckets, ["bucket"]).prefilter(members)
    candidates = salted_lookup(
        members,
        broadcast_if_small(unique_buckets.drop("membership"), n_buckets),
        ["band", "bucket"],
    )
    return materialize(repartition_for_write(candidates)), n_split > 0


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "set_id"), n_blocks)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each bucket's leader to all its blocks to connect large duplicate clusters."""
    n_blocks = F.col("n_blocks")
    is_leader = F.col("set_id") == F.col("leader")
    block_ids = F.when(is_leader, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_block_id(n_blocks))
    )
    assignments = members.withColumn("block", F.explode(block_ids))
    return assignments.select(
        "set_id", "band", F.xxhash64("bucket", "block").alias("tile")
    )


def _compute_bucket_layout(members: DataFrame) -> DataFrame:
    """Return each bucket's largest component (`core`) and the block counts for its core and non-core members."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("places")
    )
    return component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("places", "component")).alias("core"),
        F.ceil(F.max("places") / BLOCK_SIZE).alias("core_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / BLOCK_SIZE).alias("stray_blocks"),
    )


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    texts: DataFrame,
    comparison: TileComparison,
) -> DataFrame:
    """Return split-bucket members with their components, pruning those in oversized buckets that cannot gain an edge."""
    members = lookup(
        members.filter("n_blocks > 1"),
        shingle_sets.select("set_id", "component"),
        ["set_id"],
    )
    members = materialize(repartition_for_write(members))
    oversized_buckets = (
        _compute_bucket_layout(members)
        .filter(F.col("stray_blocks") > MAX_NON_CORE_BLOCKS)
        .select("bucket", "core")
    )
    oversized_buckets, n_oversized = materialize_and_measure(
        repartition_for_write(oversized_buckets), F.count("*")
    )
    if not n_oversized:
        return members
    oversized_buckets = KeySet(oversized_buckets, ["bucket"])
    candidates = oversized_buckets.fetch(members)
    candidate_sets = shingle_sets.join(candidates, "set_id", "left_semi").select(
        *_TEXT_KEY, "set_id", "component", "n_shingles"
    )
    candidate_texts = (
        KeySet(materialize(repartition_for_write(candidate_sets)), _TEXT_KEY)
        .fetch(texts)
        .distinct()
    )
    pruned = prune_candidates(candidates, candidate_texts, comparison).drop("core")
    return materialize(
        repartition_for_write(
            oversized_buckets.remove_from(members).unionByName(pruned)
        )
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members in a bucket, except pairs within its largest component (the core).

    The cost is O(non-core members * all members), so a bucket that is already a single component needs no work.
    """
    layout = _compute_bucket_layout(members)
    n_core = F.col("core_blocks")
    n_non_core = F.col("stray_blocks")
    in_core = F.col("component") == F.col("core")
    block_id = F.when(in_core, n_non_core + _block_id(n_core)).otherwise(
        _block_id(n_non_core)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    assignments = salted_lookup(
        members, layout.filter(n_non_core > 0), ["bucket"]
    ).withColumn("other", F.explode(paired_block_ids))
    tile_id = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return materialize(
        repartition_for_write(
            assignments.select("set_id", "band", tile_id.alias("tile"))
        )
    )


def _links(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame | None,
    texts: DataFrame,
    comparison: TileComparison,
) -> DataFrame:
    """Return verified edges between components. Only sketches assigned to tiles and candidate texts are shuffled."""
    tiled_sets = KeySet(tiles.select("set_id").distinct()).prefilter(
        shingle_sets.drop("set_digest")
    )
    with_sketches = lookup(tiles, _with_components(tiled_sets, roots), ["set_id"]).drop(
        "set_id"
    )
    candidates = materialize(
        repartition_for_write(
            _partition_by_tile(with_sketches).mapInArrow(
                comparison.screen, with_sketches.schema
            )
        )
    )
    candidate_texts = (
        KeySet(candidates.select("doc_id").distinct()).among(texts).distinct()
    )
    with_texts = _partition_by_tile(lookup(candidates, candidate_texts, _TEXT_KEY))
    return repartition_for_write(
        with_texts.mapInArrow(comparison.confirm, "node long, root long")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")
