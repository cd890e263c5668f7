"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyvet.llm.language_model import count_ngrams, score_corpus, score_documents
from tests.llm.made_up import EDGE_CASE_ROWS, documents, make_prose, reference_words


def ngrams(text, order):
    words = reference_words(text)
    return Counter(
        tuple(words[i : i + n])
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def backoff_score(ngram, get_count):
    if len(ngram) == 1:
        return max(get_count(ngram), 0.4) / max(get_count(()), 1)
    return (
        get_count(ngram) / get_count(ngram[:-1])
        if get_count(ngram)
        else 0.4 * backoff_score(ngram[1:], get_count)
    )


def assert_scores(result_df, rows, order, corpus, without_own):
    counts, expected = Counter(), []
    for _, text in corpus:
        counts.update(ngrams(text, order))
    for doc_id, text in rows:
        held_out, words = ngrams(text if without_own else "", order), reference_words(
            text
        )
        windows = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        log_score = sum(
            math.log(
                backoff_score(window, lambda ngram: counts[ngram] - held_out[ngram])
            )
            for window in windows
        )
        expected.append(
            (
                repr(doc_id),
                len(words),
                sum(counts[word,] == held_out[word,] for word in words),
                log_score,
            )
        )
    actual = sorted(
        (repr(row.doc_id), *row[1:])
        for row in result_df.fillna(-1.0, "perplexity").collect()
    )
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sorted(expected)]
    )
    assert [row[4] for row in actual] == pytest.approx(
        [math.exp(-row[3] / row[1]) if row[1] else -1 for row in actual]
    )


def test_score_corpus_uses_leave_one_out_counts(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("aaaabbcdefgh", k=rng.randint(0, 12))))
        for doc_id in range(80)
    ]
    rows += [
        *((doc_id, make_prose(3, 30)) for doc_id in range(100, 140)),
        (200, make_prose(1, 40_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumns(
        {"block": F.lit("clash"), "n_words": F.lit(-1)}
    )
    assert_scores(
        score_corpus(docs, block_bytes=700, partition_words=2_000),
        rows,
        3,
        rows,
        without_own=True,
    )


def test_score_documents_uses_precomputed_counts(spark):
    corpus = [(doc_id, make_prose(doc_id, 200)) for doc_id in range(20)]
    rows = [(1, make_prose(1, 200)), (2, make_prose(77, 200)), *EDGE_CASE_ROWS]
    result_df = score_documents(
        documents(spark, rows),
        count_ngrams(documents(spark, corpus), order=2),
        block_bytes=1,
    )
    assert_scores(result_df, rows, 2, corpus, without_own=False)


def test_empty_input(spark):
    assert score_corpus(documents(spark, []), order=1).collect() == []
