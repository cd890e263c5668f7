"""Test the base counts against a pure-Python reference, and the likelihood ratio against unhashed counts."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyvet.llm.quality_rules import SMOOTHING, apply_quality_rules, fit_quality_rules
from skyvet.primitives.joins import DEFAULT_BROADCAST_ROWS, BROADCAST_ROWS_SETTING
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    make_low_quality_text,
    make_prose,
    reference_words,
)

CLEAN_ROWS = [(doc_id, make_prose(doc_id, 120)) for doc_id in range(300)]
LOW_QUALITY_ROWS = [
    (doc_id, make_low_quality_text(doc_id, 120)) for doc_id in range(300, 360)
]


def reference_counts(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def ngrams(text):
    words = reference_words(text)
    return [*words, *zip(words, words[1:])]


def get_passing_ids(spark, rows, rules):
    return sorted(
        row.doc_id
        for row in apply_quality_rules(documents(spark, rows), rules)
        .filter("kept")
        .collect()
    )


def test_base_counts_match_reference_without_trusted_documents(spark):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    rows = [
        *EDGE_CASE_ROWS,
        *LOW_QUALITY_ROWS[:3],
        (1, make_prose(1, 49)),
        (2, make_prose(2, 50)),
        (3, half_repeated),
        (4, half_repeated[:-3]),
        (5, "a a a a <b>"),
    ]
    rows.append((6, make_prose(6, 250_000)))
    docs = documents(spark, rows).withColumns(
        {"kept": F.lit("clash"), "n_words": F.lit(None)}
    )
    result_df = apply_quality_rules(docs, fit_quality_rules(documents(spark, []), docs))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = [
        (*counts, not counts[-1]) for counts in (reference_counts(*row) for row in rows)
    ]
    assert sorted_rows(result_df.select(columns).collect()) == sorted_rows(expected)


def test_log_ratio_matches_unhashed_counts(spark):
    rows = [(1, "a b a c"), (2, "a b b"), (3, "x x x x a"), (4, "c")]
    trusted, raw = (
        Counter(ngram for _, text in corpus for ngram in ngrams(text))
        for corpus in (rows[:2], rows)
    )
    scale = trusted.total() / raw.total()
    log_ratios = {
        ngram: math.log((trusted[ngram] + SMOOTHING) / (raw[ngram] * scale + SMOOTHING))
        for ngram in raw
    }
    rules = fit_quality_rules(documents(spark, rows[:2]), documents(spark, rows))
    for row in apply_quality_rules(documents(spark, rows), rules).collect():
        assert row.log_ratio == pytest.approx(
            sum(map(log_ratios.get, ngrams(row.text))) / len(ngrams(row.text))
        )


@pytest.mark.parametrize(
    "rows", [CLEAN_ROWS + LOW_QUALITY_ROWS, CLEAN_ROWS], ids=["with junk", "all clean"]
)
def test_drops_low_quality_and_keeps_clean_documents(spark, rows):
    docs = documents(spark, rows)
    result_df = apply_quality_rules(
        docs, fit_quality_rules(documents(spark, CLEAN_ROWS[:150]), docs)
    )
    assert sorted(row.doc_id for row in result_df.filter("kept").collect()) == [
        doc_id for doc_id, _ in CLEAN_ROWS
    ]


@pytest.mark.parametrize(
    ("text", "is_clean", "broadcast_rows"),
    [
        (make_low_quality_text(999, 120), False, DEFAULT_BROADCAST_ROWS),
        (make_prose(999, 120), True, 0),
    ],
    ids=["junk", "clean, without a broadcast"],
)
def test_heavy_duplication_does_not_change_fitted_rules(
    spark, configure, text, is_clean, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unique_rows = [*CLEAN_ROWS, *LOW_QUALITY_ROWS, (999, text)]
    duplicates = [(doc_id, text) for doc_id in range(1_000, 1_179)]
    baseline = fit_quality_rules(
        documents(spark, CLEAN_ROWS[:150]), documents(spark, unique_rows)
    )
    rules = fit_quality_rules(
        documents(spark, CLEAN_ROWS[:150] + CLEAN_ROWS[:1] * 75),
        documents(spark, unique_rows + duplicates),
    )
    assert (
        rules.log_ratios == baseline.log_ratios
    ).all() and rules.threshold == baseline.threshold
    assert get_passing_ids(spark, unique_rows, rules) == [
        *range(300),
        *[999] * is_clean,
    ]


def test_clean_near_duplicates_pass_without_affecting_other_documents(spark):
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + [
            (doc_id, f"{make_prose(999, 120)} {doc_id}")
            for doc_id in range(1_000, 1_180)
        ]
    )
    rules = fit_quality_rules(
        documents(spark, CLEAN_ROWS[:150]), documents(spark, rows)
    )
    assert get_passing_ids(spark, rows, rules) == [*range(300), *range(1_000, 1_180)]


def test_threshold_adapts_when_low_quality_documents_inflate_scores(spark):
    noisy_rows = [
        (doc_id, make_low_quality_text(doc_id, 600))
        for doc_id in range(1_002, 1_542, 3)
    ]
    rules = fit_quality_rules(
        documents(spark, CLEAN_ROWS[:150]),
        documents(spark, CLEAN_ROWS + LOW_QUALITY_ROWS + noisy_rows),
    )
    scores = [
        row.log_ratio
        for row in apply_quality_rules(
            documents(spark, CLEAN_ROWS[150:]), rules
        ).collect()
    ]
    assert rules.threshold == pytest.approx(statistics.median(scores) - 0.2, abs=0.02)
    assert get_passing_ids(spark, CLEAN_ROWS + LOW_QUALITY_ROWS, rules) == [*range(300)]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_quality_rules(empty_df, empty_df)).collect()
        == []
    )
