"""Tests for batch tokenization and hashing against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyvet.llm.text import Texts, text_batches, window_hashes
from tests.llm.made_up import reference_words

TEXTS = st.lists(st.none() | st.text("ab é\n\r\t\x00\x1c ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_and_repeated_bigrams_match_reference(values):
    texts = Texts(pa.array(values, pa.string()))
    tokenized_docs = [reference_words(text) for text in values]
    assert texts.n_words.tolist() == list(map(len, tokenized_docs))
    assert texts.single_spaced()[0].tobytes().decode() == "".join(
        f"{word} " for words in tokenized_docs for word in words
    )
    expected = []
    for words in tokenized_docs:
        bigrams = list(zip(words, words[1:]))
        repeat_starts = {
            start
            for start, bigram in enumerate(bigrams)
            if Counter(bigrams)[bigram] > 1
        }
        expected += [
            i in repeat_starts or i - 1 in repeat_starts for i in range(len(words))
        ]
    assert texts.in_repeated_window(2).tolist() == expected


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(20)
        for char in "ab\x00"
    }
    hashes = Texts(pa.array([" ".join(words)] * 2)).word_hashes
    assert len(set(hashes)) == len(words)
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_window_hashes_are_consistent_and_do_not_collide():
    words = np.random.default_rng(1).choice(["a", "b"], 3000).tolist()
    hashes = Texts(pa.array([" ".join(words)])).word_hashes
    for width in (1, 2, 3, 7, 12):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        pairs = set(zip(windows, window_hashes(hashes, width)))
        assert (
            len(pairs)
            == len(set(windows))
            == len({window_hash for _, window_hash in pairs})
        )


def test_batches_contain_each_row_exactly_once():
    input_batch = pa.record_batch(
        {"text": ["x" * 50, None, "", "y" * 7, "z" * 7, "w"], "number": range(6)}
    )
    batches = list(text_batches(input_batch, 10))
    assert len(batches) > 2
    assert [row_id for _, row_ids in batches for row_id in row_ids.to_pylist()] == list(
        range(6)
    )
    assert list(text_batches(input_batch[:0])) == []
