"""Document scoring with a recurrent language model trained on the corpus itself.

Each document is tokenized into words followed by an EOS token. Frequent words get a dedicated network symbol. The
rest are bucketed into shared symbols by suffix, and split that symbol's probability by their add-one counts. Every
word therefore has its own probability, so scores are comparable with an add-one smoothed unigram baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    bounded_batches,
    offsets_of,
    row_indices,
    to_ragged_array,
    row_sums,
    run_offsets,
)
from lockstep.llm.gru import Network, Trainer
from lockstep.llm.tables import repartition_for_write, ensure_parallelism
from lockstep.llm.training import VECTOR_SCHEMA, sum_vectors, vector_to_rows
from lockstep.llm.words import Words, split_words
from lockstep.operators.joins import lookup
from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize

# Maximum number of top token counts serialized with each task. Counts for the long tail are looked up with a join.
MAX_SHIPPED_COUNTS = 1 << 18

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_EOS_TOKEN = ""
_N_SUFFIX_BUCKETS = 251
_CHUNK_BYTES = 8 << 20

# Training runs for one epoch, split into stages of (fraction of documents, learning rate).
_TRAINING_SCHEDULE = ((0.1, 0.03), (0.3, 0.02), (0.6, 0.01))

_SCORED_SCHEMA = """doc_id long, n_tokens long, n_known long, log_counts double, score double,
    tail_tokens array<string>, tail_repeats array<long>"""


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `tokens`, their `counts` and `symbols` (-1: use the suffix bucket), and symbol frequencies."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray
    frequencies: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol, whether that symbol is shared, and its count (0 if not in the lexicon)."""
        indices = (
            pc.index_in(tokens, self.tokens.cast(tokens.type))
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        word_symbols = np.append(self.symbols, -1)[indices]
        symbols = np.where(
            word_symbols < 0, self.ending_symbols[_hash_suffixes(tokens)], word_symbols
        )
        return (
            symbols.astype(np.int32),
            word_symbols < 0,
            np.append(self.counts, 0)[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the `counts` table of all training tokens."""

    network: Network
    weights: np.ndarray
    lexicon: Lexicon
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    documents: DataFrame,
    n_words: int = 4096,
    n_classes: int = 48,
    n_hidden: int = 16,
    window: int = 16,
) -> LanguageModel:
    """Train a language model on all tokens in `documents` (doc_id, text). Null text is treated as an empty document.

    The top `n_words` words get a dedicated symbol, and backpropagation is truncated to `window` tokens. In each stage,
    all tasks train on their partition from the same weights, and the updates are averaged, weighted by token count.
    Empty input yields a model with an empty vocabulary that still gives every text a finite score.
    """
    documents = ensure_parallelism(documents.select("doc_id", "text"), "doc_id")
    counts = documents.select("text").mapInArrow(
        _count_tokens, "token string, ending int, count long"
    )
    counts = materialize(
        repartition_for_write(
            counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
        )
    )
    suffix_stats = np.zeros((2, _N_SUFFIX_BUCKETS), np.int64)
    for suffix_bucket, n_tokens, n_distinct in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        suffix_stats[:, suffix_bucket] = n_tokens, n_distinct

    lexicon = _build_lexicon(counts, suffix_stats.sum(axis=0), n_words)
    eos_symbol = lexicon.look_up(pa.array([_EOS_TOKEN]))[0][0]
    network = Network(
        _class_offsets(lexicon.frequencies, n_classes), eos_symbol, n_hidden
    )
    weights = network.initial_weights(lexicon.frequencies)
    doc_bucket = F.pmod(F.xxhash64("doc_id"), 1000)
    bounds = offsets_of([round(1000 * fraction) for fraction, _ in _TRAINING_SCHEDULE])
    for low, high, (_, learning_rate) in zip(
        bounds.tolist(), bounds[1:].tolist(), _TRAINING_SCHEDULE
    ):
        train_fn = partial(
            _train_partition, lexicon, Trainer(network, weights, learning_rate, window)
        )
        updates = (
            documents.filter(doc_bucket.between(low, high - 1))
            .select("text")
            .mapInArrow(train_fn, VECTOR_SCHEMA)
        )
        update_sum = sum_vectors(updates, len(weights) + 1)
        weights = (weights + update_sum[:-1] / max(update_sum[-1], 1)).astype(
            np.float32
        )
    return LanguageModel(
        network, weights, lexicon, counts, *suffix_stats.sum(axis=1).tolist()
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of the full text for each row of `documents` (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one unigram
    baseline) and score (from the network). Null or blank text is scored as a single EOS token. Rows with null or
    duplicate ids are preserved and scored independently.
    """
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    scored = texts.mapInArrow(
        partial(_score_partition, model.lexicon, model.network, model.weights),
        _SCORED_SCHEMA,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    tail_tokens = scored.select(
        "row", F.inline(F.arrays_zip("tail_tokens", "tail_repeats"))
    ).toDF("row", "token", "repeats")
    tail_stats = (
        salted_lookup(tail_tokens, model.counts.select("token", "count"), ["token"])
        .groupBy("row")
        .agg(
            F.sum("repeats").alias("tail_known"),
            F.expr("sum(repeats * log10(count + 1))").alias("tail_log_counts"),
        )
    )
    tail_log_counts = F.zeroifnull("tail_log_counts")
    log_total = log10(model.n_tokens + model.n_distinct + 1)
    return lookup(scored, tail_stats, ["row"], "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + tail_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + tail_log_counts).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_EOS_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token into a suffix bucket."""
    token_bytes, offsets = to_ragged_array(tokens, np.uint8)
    token_bytes, lengths = np.append(token_bytes, np.zeros(2, np.uint8)), np.diff(
        offsets
    )
    last, second_last = (
        token_bytes[offsets[1:] - i].astype(np.int32) * (lengths >= i) for i in (1, 2)
    )
    return (second_last * 31 + last) % _N_SUFFIX_BUCKETS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes)
        columns = {
            "token": tokens.vocabulary,
            "ending": _hash_suffixes(tokens.vocabulary),
            "count": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _build_lexicon(
    counts: DataFrame, suffix_totals: np.ndarray, n_words: int
) -> Lexicon:
    """Assign symbol ids by descending frequency. `suffix_totals` sums count + 1 over the tokens in each suffix bucket."""
    # Only a limited number of tokens can reach this relative frequency, which bounds the top-k input for any corpus.
    is_frequent = (
        F.col("count") >= suffix_totals.sum().item() / (16 * MAX_SHIPPED_COUNTS)
    ) | (F.col("token") == _EOS_TOKEN)
    top_tokens = counts.filter(is_frequent).orderBy(
        F.col("token") != _EOS_TOKEN, F.desc("count"), "token"
    )
    top_tokens = top_tokens.limit(MAX_SHIPPED_COUNTS).toArrow()
    top_counts = top_tokens["count"].to_numpy()
    word_freqs = top_counts[: n_words + 1] + 1
    # Reserve a count of one in each suffix bucket for words not seen in training.
    suffix_freqs = (
        suffix_totals
        - np.bincount(
            top_tokens["ending"].to_numpy()[: len(word_freqs)],
            word_freqs,
            _N_SUFFIX_BUCKETS,
        )
        + 1
    )
    frequencies = np.concatenate([word_freqs, suffix_freqs])
    order = np.argsort(-frequencies, kind="stable")
    word_symbols, suffix_symbols = np.split(np.argsort(order), [len(word_freqs)])
    symbols = np.concatenate(
        [word_symbols, np.full(len(top_tokens) - len(word_freqs), -1)]
    )
    return Lexicon(
        top_tokens["token"].combine_chunks(),
        top_counts,
        symbols,
        suffix_symbols,
        frequencies[order],
    )


def _class_offsets(frequencies: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin symbols into classes of about equal total sqrt(frequency), so frequent symbols get smaller classes."""
    sqrt_freqs = np.sqrt(frequencies)
    return run_offsets(
        ((np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * n_classes).astype(
            int
        )
    )


def _train_partition(
    lexicon: Lexicon, trainer: Trainer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weight delta scaled by the token count, with that count appended."""
    initial_weights, n_tokens = trainer.weights, 0
    trainer = Trainer(
        trainer.network, initial_weights, trainer.learning_rate, trainer.window
    )
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        tokens = _tokenize(batch["text"])
        trainer.learn(lexicon.look_up(tokens.vocabulary)[0][tokens.codes])
        n_tokens += len(tokens.codes)
    yield vector_to_rows(np.append(trainer.weights - initial_weights, 1.0) * n_tokens)


def _score_partition(
    lexicon: Lexicon,
    network: Network,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score one partition using a count of 0 for tokens outside the lexicon, and emit those tokens for the join."""
    for batch in bounded_batches(batches, _CHUNK_BYTES):
        tokens = _tokenize(batch["text"])
        codes, offsets = tokens.codes, tokens.offsets
        symbols, is_shared, counts = lexicon.look_up(tokens.vocabulary)
        log_counts = np.log10(counts + 1)
        conditional_log_probs = is_shared * (
            log_counts - np.log10(lexicon.frequencies[symbols])
        )
        symbol_scores = row_sums(
            network.log_probabilities(weights, symbols[codes], offsets), offsets
        ) / log(10)

        in_lexicon = (counts > 0)[codes]
        doc_token_keys, tail_repeats = np.unique(
            row_indices(offsets)[~in_lexicon] * len(counts) + codes[~in_lexicon],
            return_counts=True,
        )
        tail_offsets = pa.array(
            np.searchsorted(doc_token_keys, np.arange(len(offsets)) * len(counts)),
            pa.int32(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(in_lexicon, offsets),
                "log_counts": row_sums(log_counts[codes], offsets),
                "score": symbol_scores
                + row_sums(conditional_log_probs[codes], offsets),
                "tail_tokens": pa.ListArray.from_arrays(
                    tail_offsets, tokens.vocabulary.take(doc_token_keys % len(counts))
                ),
                "tail_repeats": pa.ListArray.from_arrays(tail_offsets, tail_repeats),
            }
        )
