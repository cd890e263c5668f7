"""Test that sequence packing is lossless and needs little padding."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyvet.llm.packing import (
    Packer,
    Piece,
    pack_documents,
    pack_sequences,
    pad_sequences,
    explode_pieces,
)
from skyvet.llm.text import Texts
from skyvet.llm.tokenization import TokenizerFile
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sorted_rows, make_prose


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load("byte_bpe_50k.json")


def make_piece(doc_id, length):
    return Piece(doc_id, 0, length, bytes(4 * length))


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = Packer(sequence_length=10, open_windows=2, max_padding=10)
    emitted = [
        [[p.doc_id for p in w.pieces] for w in packer.place(make_piece(*doc))]
        for doc in enumerate([5, 7, 2, 6, 5])
    ]
    assert emitted == [[], [], [], [[1, 2]], [[0, 4]]]


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5), st.integers(0, 4))
def test_open_windows_and_padding_are_bounded(lengths, open_windows, max_padding):
    packer, windows = Packer(20, open_windows, max_padding), []
    for doc in enumerate(lengths):
        windows += packer.place(make_piece(*doc))
        assert len(packer.windows) <= open_windows
    windows += packer.drain()
    packed_positions = [
        (p.doc_id, p.start + pos)
        for window in windows
        for p in window.pieces
        for pos in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (doc_id, pos) for doc_id, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(window.room >= 0 for window in windows)
    assert sum(window.room > max_padding for window in windows) <= 1


def test_round_trip(spark, tokenizer):
    rows = [
        *((doc_id, make_prose(doc_id % 150, doc_id % 150)) for doc_id in range(300)),
        (400, make_prose(1, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumns(
        {"open": F.lit(True), "start": F.lit("clash")}
    )
    pieces = pack_documents(
        docs, tokenizer, sequence_length=128, open_windows=8, max_padding=2
    ).collect()

    encoded = [
        (doc_id, [*tokenizer.library.encode(text or "").ids, 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    ]
    unpacked = [(p, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces]
    actual = [
        (p.doc_id, p.doc_tokens, pos, token)
        for p, ids in unpacked
        for pos, token in enumerate(ids, p.start)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)

    sequence_lengths = defaultdict(int)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert (
            p.offset == sequence_lengths[p.sequence_id]
            and 4 * p.length == len(p.ids) > 0
        )
        sequence_lengths[p.sequence_id] += p.length
    assert (
        max(sequence_lengths.values()) == 128
        and sum(length < 126 for length in sequence_lengths.values()) <= 1
    )


def test_padding_preserves_pieces(spark, tokenizer):
    docs = documents(
        spark,
        [
            *((doc_id, make_prose(doc_id, 3 * doc_id)) for doc_id in range(40)),
            *EDGE_CASE_ROWS,
        ],
    )
    sequences_df = pack_sequences(docs, tokenizer, sequence_length=64, open_windows=4)
    padded_df = pad_sequences(sequences_df, 64, padding_id=70_000)
    for row in padded_df.collect():
        assert (
            row.n_tokens
            == sum(p.length for p in row.pieces)
            == row.pieces[-1].offset + row.pieces[-1].length
        )
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [70_000] * (
            64 - row.n_tokens
        )
    expected = sorted_rows(explode_pieces(sequences_df).collect())
    assert sorted_rows(explode_pieces(padded_df).collect()) == expected
    assert (
        sorted_rows(explode_pieces(pad_sequences(sequences_df, 8)).collect())
        == expected
    )


SNIPPETS = [
    "\n",
    "\n\n",
    "\r\n",
    " ",
    "\t",
    "\xa0",
    "Word",
    "é",
    "×",
    "'s",
    ".",
    "7",
    "中",
    "<|endoftext|>",
    "\u0301",
]
TEXT_BATCHES = st.lists(
    st.lists(st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1, max_size=4),
    max_size=5,
)


@settings(deadline=None, max_examples=300)
@given(TEXT_BATCHES, st.sampled_from([0, 20, 100, 10_000]))
def test_token_ids_are_independent_of_encoder_cache(tokenizer, batches, cache_bytes):
    encode = tokenizer.encoder(cache_bytes)
    for texts in batches:
        assert encode(Texts(pa.array(texts))).to_pylist() == [
            tokenizer.library.encode(text).ids for text in texts
        ]


def test_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
