"""Posting lists for a size-bounded shard of documents, serialized as a single table row."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lockstep.llm.arrays import bounded_batches, offsets_of, row_indices, text_sizes
from lockstep.llm.words import split_alphanumeric_words

SHARD_SCHEMA = """ids array<long>, lengths array<long>, terms array<long>, list_lengths array<int>,
    members binary, frequencies binary"""

# Shard-local document indices are 16-bit. Each document counts as at least BYTES_PER_ROW, so this prevents overflow.
MAX_SHARD_BYTES = 16 << 20

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Postings:
    """Inverted index from sorted term hashes to document indices (`members`, ascending) and term frequencies."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    members: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Postings":
        """Deserialize a `SHARD_SCHEMA` row."""
        ids, lengths, terms = (
            row[name].values.to_numpy() for name in ("ids", "lengths", "terms")
        )
        list_lengths = row["list_lengths"].values.to_numpy()
        members = np.frombuffer(row["members"].as_buffer(), "<u2")
        freq_buffer = row["frequencies"].as_buffer()
        frequencies = np.frombuffer(
            freq_buffer, f"<u{freq_buffer.size // len(members) if len(members) else 1}"
        )
        return cls(ids, lengths, terms, offsets_of(list_lengths), members, frequencies)


def invert(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index (id, text) rows into `SHARD_SCHEMA` rows, each covering at most `shard_bytes` or a single document."""
    buffered, n_bytes = [], 0
    for batch in bounded_batches(batches, min(shard_bytes, _CHUNK_BYTES)):
        batch_bytes = text_sizes(batch["text"]).sum()
        if buffered and n_bytes + batch_bytes > shard_bytes:
            yield _build_shard(*map(np.concatenate, zip(*buffered)))
            buffered, n_bytes = [], 0
        buffered.append(_count_terms(batch))
        n_bytes += batch_bytes
    if buffered:
        yield _build_shard(*map(np.concatenate, zip(*buffered)))


def _count_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each document's id, length, top term and distinct term count, then each posting's term and frequency."""
    words = split_alphanumeric_words(batch["text"])
    terms, codes = np.unique(
        words.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    pairs, counts = np.unique(
        row_indices(words.offsets) << 32 | codes[words.codes], return_counts=True
    )
    doc_indices = pairs >> 32
    doc_terms = terms[pairs & 0xFFFFFFFF]
    max_counts, top_terms = np.zeros((2, len(batch)), np.int64)
    np.maximum.at(max_counts, doc_indices, counts)
    is_top_term = counts == max_counts[doc_indices]
    top_terms[doc_indices[is_top_term]] = doc_terms[is_top_term]
    n_terms = np.bincount(doc_indices, minlength=len(batch))
    return (
        batch["id"].to_numpy(),
        np.diff(words.offsets),
        top_terms,
        n_terms,
        doc_terms,
        counts.astype(np.uint32),
    )


def _build_shard(
    ids: np.ndarray,
    lengths: np.ndarray,
    top_terms: np.ndarray,
    n_terms: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    # Cluster documents by their most frequent term, since similar documents give tighter block-max bounds. Long
    # documents match more terms, so sort them first to raise the pruning thresholds early.
    _, cluster_ids, cluster_sizes = np.unique(
        top_terms, return_inverse=True, return_counts=True
    )
    doc_order = np.lexsort([ids, -lengths, cluster_ids, -cluster_sizes[cluster_ids]])
    encoded = pa.array(terms).dictionary_encode()
    unique_terms, term_ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    term_ranks = term_ranks[encoded.indices.to_numpy()]
    members = np.repeat(np.argsort(doc_order).astype("<u2"), n_terms)
    posting_order = np.argsort(term_ranks << 16 | members)
    array_cols = {
        "ids": ids[doc_order],
        "lengths": lengths[doc_order],
        "terms": unique_terms,
    }
    array_cols["list_lengths"] = np.bincount(term_ranks).astype(np.int32)
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in array_cols.items()
            },
            "members": [members[posting_order].tobytes()],
            "frequencies": [
                counts.astype(np.min_scalar_type(counts.max(initial=0)))[
                    posting_order
                ].tobytes()
            ],
        }
    )
