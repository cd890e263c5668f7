"""Test the trie-based BPE encoder and the decoder against the ``tokenizers`` library."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyvet.llm.bpe import Merges, decode_documents, encode_documents
from skyvet.llm.text import Texts
from skyvet.llm.tokenization import TokenizerFile
from skyvet.sources.tables import create_local_table
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sorted_rows, make_prose

EDGE_CASE_CHARS = [
    *"aeAÉéßÿ×÷ªİΣς1٣.,!'=- \n\t\x0b\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"
]
EDGE_CASE_CHARS += ["  ", "'ll", "the", "</w>", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return TokenizerFile.load(request.param)


@pytest.fixture(scope="module")
def merges(tokenizer):
    return Merges(tokenizer.spec["model"])


def reference_token_ids(tokenizer, text):
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, merges, texts):
    batch = Texts(pa.array(texts, pa.string()))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert tokenizer.encode(batch, merges.encode_words).to_pylist() == expected
    assert tokenizer.encode(batch).to_pylist() == expected


def test_encoding_matches_reference_for_repeats_and_latin_characters(tokenizer, merges):
    texts = [
        unit * count
        for unit in ("a", "ha", "!", "-", "=", "0", " ", "😀")
        for count in range(1, 70)
    ]
    texts += [
        f"{letter} {letter}{letter}. a{letter}," for letter in map(chr, range(0x250))
    ]
    ids = tokenizer.encode(Texts(pa.array(texts)), merges.encode_words)
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]


def test_shared_prefix_is_encoded_once(merges, monkeypatch):
    calls, original_last_token = [], merges.last_token
    monkeypatch.setattr(
        merges,
        "last_token",
        lambda *args: calls.append(args) or original_last_token(*args),
    )
    merges.encode_words(pa.array(["international" + suffix for suffix in "abc"]))
    assert len(calls) == len("international") + 3


def test_document_round_trip_matches_reference(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_prose(1, 50_000)),
        (2, "ab" * 20_000),
        (3, "<|startoftext|>Hi<|endoftext|>"),
    ]
    docs = documents(spark, rows).withColumn("ids", F.lit("clash"))
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    single_pass_df = encode_documents(docs, tokenizer, round_trip=True)
    for result_df in (
        single_pass_df,
        decode_documents(encode_documents(docs, tokenizer), tokenizer),
    ):
        assert sorted_rows(
            result_df.select("doc_id", "n_tokens", "ids", "decoded").collect()
        ) == sorted_rows(expected)
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decoding_handles_unknown_and_malformed_ids(spark, tokenizer):
    ids = [99_999, 172, 64, 2**32 - 1, 127]
    ids_df = create_local_table(
        spark, [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary"
    ).coalesce(1)
    assert [row.decoded for row in decode_documents(ids_df, tokenizer).collect()] == [
        tokenizer.library.decode(ids),
        "",
    ]


def test_rejects_unsupported_tokenizer_file(tokenizer, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer.spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="supported kind"):
        TokenizerFile.load("other.json", str(tmp_path))
