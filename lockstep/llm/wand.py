"""Block-max WAND (Ding and Suel, 2011) over one shard, vectorized across a batch of queries.

All posting lists use the same document ranges as block boundaries (Dimopoulos et al., 2013), so the cursors of all
terms and queries advance together, one block at a time. A document is a pivot for a query if the upper bounds of
its terms reach the query's threshold, the k-th best score so far. For a long list the upper bound is the block
maximum; a short list has so few postings per block that their exact scores are used. A block's long lists are read
only for queries with a pivot in that block. Each hit raises the threshold, so later blocks are skipped more often.

Weights and impacts are quantized to multiples of 2 ** -18. For scores up to 2 ** 17, their products sum exactly in
any order, so duplicate documents tie exactly and upper bounds never underestimate a score. Each block is first
scored in single precision, rounded up, then rescored exactly for the queries whose threshold that estimate reaches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np

from lockstep.llm.arrays import offsets_of, concat_ranges, row_sums, chunk_slices
from lockstep.llm.postings import Postings

BLOCK_DOCUMENTS = 128

# A posting list is long if the fraction of query-document pairs it matches exceeds the pair ratio or,
# regardless of the queries, the fraction of documents it contains exceeds the document ratio.
_LONG_LIST_PAIR_RATIO = 1 / 150
_LONG_LIST_DOCUMENT_RATIO = 1 / 8

_MAX_LONG_LISTS = 2048

# Sized so that a batch of matches or query weights fits in the CPU cache.
_MATCHES_PER_BATCH = 1 << 15
_QUERIES_PER_BATCH = 256

# A term's query indices are fetched in rows of this width, which costs little more than fetching a single index.
_ROW_WIDTH = 8

_QUANTIZATION_SCALE = 2.0**18

# Safety factor that exceeds the worst-case single-precision rounding error of a sum over all long lists.
_ROUNDING_ALLOWANCE = 1 + _MAX_LONG_LISTS * 2.0**-22


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, including the average document length across all shards."""

    k1: float
    b: float
    average_length: float

    def impacts(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of query term weight."""
        length_norm = self.k1 * (1 - self.b + self.b / self.average_length * lengths)
        return _quantize(frequencies * (self.k1 + 1.0) / (frequencies + length_norm))


class TopHits:
    """The running top k documents per query, by descending score and then ascending id. Empty slots score 0."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k))
        self.ids = np.zeros((n_queries, k), np.int64)

    def thresholds(self) -> np.ndarray:
        """Return the minimum score a document needs to be a top-k candidate for each query."""
        return np.maximum(self.scores[:, -1], _QUANTIZATION_SCALE**-2)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge `scores`, a matrix of `queries` (rows) by document `ids` (columns), into the top k."""
        k = self.scores.shape[1]
        is_candidate = scores >= self.thresholds()[queries, None]
        rows, columns = np.nonzero(is_candidate)
        slots = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
        all_scores = np.zeros((len(queries), slots.max(initial=k) + 1))
        all_ids = np.zeros_like(all_scores, np.int64)
        all_scores[:, :k], all_ids[:, :k] = self.scores[queries], self.ids[queries]
        all_scores[rows, slots], all_ids[rows, slots] = (
            scores[rows, columns],
            ids[columns],
        )
        top_k = np.lexsort([all_ids, -all_scores])[:, :k]
        self.scores[queries] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(all_ids, top_k, axis=1)


class QueryTermIndex:
    """Inverted index from each term in a query batch to the queries containing it, with one entry per occurrence.

    All occurrences of a term have the same weight, so scoring a posting only requires the query indices.
    """

    def __init__(self, queries: Postings):
        self.counts = row_sums(queries.frequencies, queries.offsets)
        self._n_queries = len(queries.ids)
        row_offsets = offsets_of(-(-self.counts // _ROW_WIDTH))
        self._spans = np.stack([row_offsets[:-1], np.diff(row_offsets)], axis=1).astype(
            np.int32
        )
        # Pad each term's last row with out-of-range query indices.
        padding = np.arange(self._n_queries, self._n_queries + _ROW_WIDTH)
        self._rows = np.tile(
            padding.astype(np.min_scalar_type(padding[-1])), (row_offsets[-1], 1)
        )
        positions = concat_ranges(row_offsets[:-1] * _ROW_WIDTH, self.counts)
        self._rows.ravel()[positions] = np.repeat(queries.members, queries.frequencies)

    def sum_by_block(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
        n_documents: int,
    ) -> Iterator[np.ndarray]:
        """Yield the summed posting scores for each block as a (documents, queries) matrix."""
        order = np.argsort(documents, kind="stable")
        spans = self._spans.take(terms, axis=0).take(order, axis=0)
        scores = scores.take(order)
        offsets = offsets_of(np.bincount(documents, minlength=n_documents))
        for start in range(0, n_documents, BLOCK_DOCUMENTS):
            block_offsets = offsets[start : start + BLOCK_DOCUMENTS + 1]
            yield self._sum(
                *spans[block_offsets[0] : block_offsets[-1]].T.astype(np.intp),
                scores[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0]
            )

    def _sum(
        self,
        row_starts: np.ndarray,
        n_rows: np.ndarray,
        scores: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        sums = np.empty((len(offsets) - 1, self._n_queries))
        n_matches = n_rows * _ROW_WIDTH
        match_offsets = offsets_of(n_matches)[offsets]
        for batch in chunk_slices(np.diff(match_offsets), _MATCHES_PER_BATCH):
            postings = slice(offsets[batch.start], offsets[batch.stop])
            queries = self._rows.take(
                concat_ranges(row_starts[postings], n_rows[postings]), axis=0
            ).ravel()
            match_scores = np.repeat(scores[postings], n_matches[postings])
            batch_offsets = (
                match_offsets[batch.start : batch.stop + 1] - match_offsets[batch.start]
            ).tolist()
            for doc_sums, (start, stop) in zip(sums[batch], pairwise(batch_offsets)):
                doc_sums[:] = np.bincount(
                    queries[start:stop], match_scores[start:stop], len(doc_sums)
                )[: len(doc_sums)]
        return sums


class BlockMaxWand:
    """Top-k search for a batch of queries. The `hits`, and therefore the thresholds, carry over between shards."""

    def __init__(self, queries: Postings, idf: np.ndarray, bm25: Bm25, k: int):
        self._queries = queries
        self._mentions = QueryTermIndex(queries)
        self._idf = _quantize(idf)
        self._bm25 = bm25
        self.hits = TopHits(len(queries.ids), k)
        self.n_blocks_read = self.n_blocks_skipped = 0

    def search(self, shard: Postings) -> None:
        """Search a shard and merge the results into `hits`."""
        _, query_terms, shard_terms = np.intersect1d(
            self._queries.terms, shard.terms, assume_unique=True, return_indices=True
        )
        is_long = self._long_lists(
            self._mentions.counts[query_terms],
            np.diff(shard.offsets)[shard_terms] / len(shard.ids),
        )
        weights = self._weight_matrix(query_terms[is_long])
        approx_weights = (weights * _ROUNDING_ALLOWANCE).astype(np.float32)
        maxima, long_blocks = self._long_blocks(shard, shard_terms[is_long])
        partial_scores = self._sum_short_lists(
            shard, query_terms[~is_long], shard_terms[~is_long]
        )
        block_ids = np.split(
            shard.ids, range(BLOCK_DOCUMENTS, len(shard.ids), BLOCK_DOCUMENTS)
        )

        for ids, bounds, partial, (flat_indices, impacts) in zip(
            block_ids, maxima @ weights.T, partial_scores, long_blocks
        ):
            pivot_queries = np.flatnonzero(
                partial.max(axis=0) + bounds >= self.hits.thresholds()
            )
            self.n_blocks_read += len(pivot_queries)
            self.n_blocks_skipped += len(weights) - len(pivot_queries)
            if len(pivot_queries):
                block = np.zeros((len(ids), weights.shape[1]))
                block.ravel()[flat_indices] = impacts
                candidates = self._within_reach(
                    pivot_queries, partial, block.astype(np.float32), approx_weights
                )
                self.hits.offer(
                    candidates,
                    ids,
                    weights[candidates] @ block.T + partial[:, candidates].T,
                )

    def _within_reach(
        self,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        block: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the queries that may have a hit in the block, based on single-precision upper bounds."""
        max_scores = np.empty(len(queries))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            scores = partial_scores.take(batch, axis=1)
            scores += block @ weights.take(batch, axis=0).T
            max_scores[start : start + len(batch)] = scores.max(axis=0)
        return queries[max_scores >= self.hits.thresholds()[queries]]

    def _long_lists(
        self, n_occurrences: np.ndarray, document_ratio: np.ndarray
    ) -> np.ndarray:
        pair_ratio = document_ratio * n_occurrences / len(self._queries.ids)
        is_long = (pair_ratio > _LONG_LIST_PAIR_RATIO) | (
            document_ratio > _LONG_LIST_DOCUMENT_RATIO
        )
        long_indices = np.flatnonzero(is_long)
        is_long[
            long_indices[np.argsort(-pair_ratio[long_indices])[_MAX_LONG_LISTS:]]
        ] = False
        return is_long

    def _weight_matrix(self, terms: np.ndarray) -> np.ndarray:
        """Return the weights of `terms` as a (queries, terms) matrix."""
        matrix, (term_indices, positions) = np.zeros(
            (len(self._queries.ids), len(terms))
        ), _locate_postings(self._queries, terms)
        matrix[self._queries.members[positions], term_indices] = (
            self._queries.frequencies[positions]
        )
        matrix *= self._idf[terms]
        return matrix

    def _read(
        self, shard: Postings, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read the postings of `terms` and return each one's index into `terms`, document and impact."""
        term_indices, positions = _locate_postings(shard, terms)
        documents = shard.members.take(positions)
        return (
            term_indices,
            documents,
            self._bm25.impacts(
                shard.frequencies.take(positions), shard.lengths.take(documents)
            ),
        )

    def _long_blocks(
        self, shard: Postings, terms: np.ndarray
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
        """Return the maximum impacts of `terms` as a (blocks, terms) matrix, and an iterator over the blocks.

        Each block is a pair of flat indices into a (documents, terms) matrix and the impacts at those indices.
        """
        term_indices, documents, impacts = self._read(shard, terms)
        blocks, rows = np.divmod(documents, BLOCK_DOCUMENTS)
        maxima = np.zeros((ceil(len(shard.ids) / BLOCK_DOCUMENTS), len(terms)))
        np.maximum.at(
            maxima.ravel(), blocks.astype(np.intp) * len(terms) + term_indices, impacts
        )
        order = np.argsort(blocks, kind="stable")
        splits = np.cumsum(np.bincount(blocks, minlength=len(maxima)))[:-1]
        flat_indices = rows.astype(np.int32) * len(terms) + term_indices
        return maxima, zip(
            np.split(flat_indices.take(order), splits),
            np.split(impacts.take(order), splits),
        )

    def _sum_short_lists(
        self, shard: Postings, query_terms: np.ndarray, shard_terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        term_indices, documents, impacts = self._read(shard, shard_terms)
        terms = query_terms.take(term_indices)
        return self._mentions.sum_by_block(
            terms, documents, impacts * self._idf.take(terms), len(shard.ids)
        )


def _locate_postings(
    postings: Postings, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each posting of `terms`, return its index into `terms` and its position in `postings`."""
    counts = np.diff(postings.offsets)[terms]
    return np.repeat(np.arange(len(terms), dtype=np.int32), counts), concat_ranges(
        postings.offsets[terms], counts
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(values * _QUANTIZATION_SCALE), 1) / _QUANTIZATION_SCALE
