"""Tests for repeated passage removal against a brute-force n-gram count."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyvet.llm.substrings import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_prose,
    reference_words,
)


def brute_force_deduplicate(rows, window):
    tokenized_docs = [reference_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(
        documents(spark, rows), window, keep_layout=False
    ).drop("removed_spans")
    assert sorted_rows(result.collect()) == sorted_rows(
        brute_force_deduplicate(rows, window)
    )


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_on_branching_and_cyclic_ngrams(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 30))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (70, "z " * 8), (71, "x y " * 20), (72, "q " * 7), *EDGE_CASE_ROWS],
        window,
    )


def test_handles_duplicates_frequent_passage_and_long_document(spark):
    passage = make_prose(1, 60)
    long_text = make_prose(2, 200_000)
    rows = [
        (doc_id, f"{make_prose(doc_id, 9)} {passage} {make_prose(-doc_id, doc_id % 5)}")
        for doc_id in range(10, 260)
    ]
    rows += [(doc_id, make_prose(3, 80)) for doc_id in range(300, 550)]
    rows += [
        (1, long_text),
        (2, " ".join(long_text.split()[-35:])),
        (3, " ".join(long_text.split()[:34])),
        (4, make_prose(3, 80)[30:]),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " A\tb\n\nx y z\nC  d "),
        (2, "E\nx  y z \n"),
        (3, "  left \r\n alone "),
        (4, None),
    ]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("digest", "row", "spans", "n_rows", "salt", "n_words")
    }
    result = (
        remove_repeated_passages(
            documents(spark, rows).withColumns(conflicting_columns), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        " A\tb\n\nC  d ",
        "E\n",
        "  left \r\n alone ",
        "",
    ]
    assert [row.removed_spans for row in result] == [[(2, 5)], [(1, 4)], [], []]
    assert [row.n_words for row in result] == [7, 4, 2, 0]
    assert all(
        row[name] == name
        for row in result
        for name in conflicting_columns.keys() - {"n_words"}
    )


def test_handles_empty_input(spark):
    result = remove_repeated_passages(documents(spark, []), report=False)
    assert result.columns == ["doc_id", "text"] and result.collect() == []
