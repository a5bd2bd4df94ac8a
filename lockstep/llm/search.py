"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so building the index shuffles no text and frequent terms are spread across all
shards. Scoring uses corpus-wide statistics, so per-shard hits can be merged by score alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.llm.arrays import BYTES_PER_ROW, offsets_of
from lockstep.llm.postings import MAX_SHARD_BYTES, SHARD_SCHEMA, Postings, invert
from lockstep.llm.tables import ensure_parallelism
from lockstep.llm.wand import BlockMaxWand, Bm25
from lockstep.operators.joins import lookup
from lockstep.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
    write_table,
)

# Approximate bytes of query text per block. A task evaluates a whole block against a shard at once.
QUERY_BLOCK_BYTES = 13 << 20

# Approximate number of hit lists per query that one merge step combines.
MERGE_FAN_IN = 1024

_HITS_SCHEMA = "query_id long, source long, hits array<struct<negated_score: double, doc_id: long>>"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as one row per shard, with corpus-wide statistics."""

    shards: DataFrame
    n_shards: int
    n_documents: int
    n_words: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        shard_bytes: int = MAX_SHARD_BYTES,
    ) -> "SearchIndex":
        """Index `documents` (doc_id, text) into a new directory at `path`, or into scratch storage by default.

        Terms are case-insensitive alphanumeric tokens. Null text is treated as an empty document. Rows with a null
        id cannot be returned as hits and are dropped. Rows with duplicate ids are indexed as separate documents.
        """
        if not 0 < shard_bytes <= MAX_SHARD_BYTES:
            raise InputError(f"shard_bytes must be from 1 to {MAX_SHARD_BYTES}")
        spark = documents.sparkSession
        path = new_scratch_path(spark) if path is None else path
        texts = ensure_parallelism(_select_id_and_text(documents, "doc_id"), "id")
        write_table(texts.mapInArrow(partial(invert, shard_bytes), SHARD_SCHEMA), path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an existing index from `path`."""
        shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        n_words = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda total, length: total + length
        )
        totals = shards.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.size("ids"))),
            F.zeroifnull(F.sum(n_words)),
        )
        return cls(shards, *totals.first())

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top `k` hits for each of `queries` (query_id, text) as query_id, rank (from 1), doc_id and score.

        Every occurrence of a query term contributes to the score. Ties are broken by ascending doc_id. A document
        must share a term with the query to match, so null or blank queries return no hits. Queries are deduplicated
        by id, keeping the lexicographically greatest text; rows with a null id are dropped.

        Query blocks are cross joined with shards, so the work left after pruning scales with queries times documents.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise InputError("k must be at least 1, k1 at least 0, and b from 0 to 1")
        blocks = self._query_blocks(queries).select(F.struct("*").alias("queries"))
        block_shard_pairs = blocks.hint("shuffle_replicate_nl").join(
            self.shards.select(F.struct("*").alias("shard"))
        )
        bm25 = Bm25(k1, b, max(self.n_words, 1) / max(self.n_documents, 1))
        hits = block_shard_pairs.mapInArrow(
            partial(_search_shards, bm25, k), _HITS_SCHEMA
        )

        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        n_sources = self.n_shards
        while n_sources > 1:
            n_sources = ceil(n_sources / MERGE_FAN_IN)
            hits = hits.groupBy(
                "query_id", F.pmod(F.xxhash64("source"), n_sources).alias("source")
            )
            hits = hits.agg(top_k.alias("hits"))
        return hits.select(
            "query_id", F.posexplode("hits").alias("place", "hit")
        ).select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            "hit.doc_id",
            (-F.col("hit.negated_score")).alias("score"),
        )

    def _query_blocks(self, queries: DataFrame) -> DataFrame:
        """Index the queries into blocks of posting lists and attach each term's corpus-wide `idf`."""
        texts = (
            _select_id_and_text(queries, "query_id")
            .groupBy("id")
            .agg(F.max("text").alias("text"))
        )
        size_expr = F.zeroifnull(
            F.sum(F.zeroifnull(F.octet_length("text")) + BYTES_PER_ROW)
        )
        texts, n_bytes = materialize_and_measure(texts, size_expr)
        repartitioned = texts.repartition(ceil(n_bytes / QUERY_BLOCK_BYTES) or 1)
        blocks = repartitioned.mapInArrow(
            partial(invert, MAX_SHARD_BYTES), SHARD_SCHEMA
        )
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

        shard_doc_freqs = self.shards.select(
            F.inline(F.arrays_zip("terms", "list_lengths")).alias("term", "n_holders")
        )
        doc_freqs = shard_doc_freqs.groupBy("term").agg(
            F.sum("n_holders").alias("n_holders")
        )
        terms = lookup(
            blocks.select("block", F.explode("terms").alias("term")),
            doc_freqs,
            ["term"],
            "left",
        )
        doc_freq = F.zeroifnull("n_holders")
        idf = F.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = terms.groupBy("block").agg(
            F.collect_list(F.struct("term", idf.alias("idf"))).alias("weights")
        )
        return materialize(
            blocks.join(
                weights.select("block", F.sort_array("weights")["idf"].alias("idf")),
                "block",
            )
        )


def _select_id_and_text(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(F.col(id_column).cast("long").alias("id"), "text").dropna(
        subset=["id"]
    )


def _search_shards(
    bm25: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one hit list per query for each run of consecutive shards paired with its query block."""
    pairs = (
        pair for batch in batches for pair in zip(batch["queries"], batch["shard"])
    )
    for _, block_pairs in groupby(pairs, lambda pair: pair[0]["block"].as_py()):
        wand = None
        for block, shard_row in block_pairs:
            if wand is None:
                queries = Postings.from_row(block)
                wand = BlockMaxWand(queries, block["idf"].values.to_numpy(), bm25, k)
            shard = Postings.from_row(shard_row)
            wand.search(shard)
        found = wand.hits.scores > 0
        hits = pa.StructArray.from_arrays(
            [-wand.hits.scores[found], wand.hits.ids[found]],
            ["negated_score", "doc_id"],
        )
        top_k = pa.ListArray.from_arrays(
            pa.array(offsets_of(found.sum(axis=1)), pa.int32()), hits
        )
        yield pa.record_batch(
            {
                "query_id": queries.ids,
                "source": np.full(len(top_k), shard.ids[0]),
                "hits": top_k,
            }
        )
