import os
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from lockstep.errors import InputError
from lockstep.llm import jobs, packing
from lockstep.llm.packing import Piece, pack_into_windows, pack_documents
from lockstep.llm.token_ids import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

WINDOWS = (16, 32, 64)
FRAGMENTS = [
    *"aé日😀1.'s<",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'ll",
    "the",
    "<|endoftext|>",
]


def make_byte_tokenizer():
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE({char: token_id for token_id, char in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)
@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder(read_tokenizer(name))
    tokenizer = read_tokenizer(name)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist() for doc_token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    assert list(pack_into_windows([50, 14, 20, 16, 64 + 12], WINDOWS)) == [
        (64, [Piece(64, 4, 0)]),
        (64, [Piece(50, 0, 0), Piece(14, 1, 0)]),
        (32, [Piece(20, 2, 0), Piece(12, 4, 64)]),
        (16, [Piece(16, 3, 0)]),
    ]


def test_splits_shortest_piece_when_no_piece_fits_gap():
    assert list(pack_into_windows([60, 20], WINDOWS)) == [
        (64, [Piece(60, 0, 0), Piece(4, 1, 0)]),
        (16, [Piece(16, 1, 4)]),
    ]


def test_every_token_is_packed_once_into_full_sequences_and_balanced_steps(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_TOKENS", 200)
    texts = [
        *(
            random_text(seed, seed % 7 if seed % 3 else seed % 50)
            for seed in range(900)
        ),
        *EDGE_CASE_TEXTS,
    ]
    tokenizer = make_byte_tokenizer()
    result = pack_documents(
        documents(spark, enumerate(texts), "start", "window"),
        tokenizer,
        WINDOWS,
        300,
        4,
    )
    pieces = result.pieces.orderBy("start").collect()
    sequences = result.sequences.collect()

    by_document = group_rows(pieces, "doc_id")
    for doc_id, text in enumerate(texts):
        doc_pieces, expected_ids = by_document[doc_id,], [
            *tokenizer.encode(text or "").ids,
            300,
        ]
        assert (
            np.frombuffer(b"".join(p.token_ids for p in doc_pieces), "<u4").tolist()
            == expected_ids
        )
        assert [*(p.start for p in doc_pieces), doc_pieces[0].doc_tokens] == [
            0,
            *accumulate(p.length for p in doc_pieces),
        ]

    by_sequence = group_rows(sorted(pieces, key=lambda p: p.offset), "sequence_id")
    assert len(by_sequence) == len(sequences)
    for sequence in sequences:
        seq_pieces = by_sequence[sequence.sequence_id,]
        assert [*(p.offset for p in seq_pieces), sequence.n_tokens] == [
            0,
            *accumulate(p.length for p in seq_pieces),
        ]
    assert sum(sequence.n_tokens != sequence.window for sequence in sequences) <= 1

    by_step = group_rows(sequences, "window", "step")
    assert {window for window, _ in by_step} == set(WINDOWS)
    for (window, step), batch in by_step.items():
        if next_batch := by_step.get((window, step + 1)):
            assert sorted(seq.rank for seq in batch) == sorted(
                [0, 1, 2, 3] * (64 // window)
            )
            assert max(seq.attention_cost for seq in batch) <= min(
                seq.attention_cost for seq in next_batch
            )


def test_packing_handles_null_ids_duplicate_ids_and_empty_input(spark):
    tokenizer = make_byte_tokenizer()
    packed = pack_documents(
        documents(spark, [(None, "ab"), (1, "c"), (1, "c")]), tokenizer, WINDOWS
    )
    assert sorted((row.length, row.doc_id) for row in packed.pieces.collect()) == [
        (2, 1),
        (2, 1),
        (3, None),
    ]
    assert (
        not pack_documents(documents(spark, []), tokenizer, WINDOWS)
        .in_steps()
        .collect()
    )


def test_missing_tokenizer_raises_input_error(tmp_path):
    with pytest.raises(InputError, match="no tokenizer"):
        read_tokenizer("absent.json", str(tmp_path))
