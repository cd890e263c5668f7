"""Quality filtering with count-based heuristics and the likelihood ratio of trusted documents to the raw corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.near_copies import deduplicate_texts
from skyvet.llm.tables import checkpoint_small
from skyvet.llm.text import (
    Texts,
    map_text,
    struct_array,
    text_batches,
    window_hashes,
    with_struct_fields,
)
from skyvet.primitives.joins import broadcast_if_small

BUCKETS = 1 << 16
SMOOTHING = 5.0
# Threshold offset below the median trusted score, in nats per n-gram. Relative, as corpus noise shifts all scores.
MARGIN = 0.2
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_MEDIAN_DECIMALS = 4
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, log_ratio double"
)


def _ngram_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    has_next = texts.words_left >= 2
    hashes = np.append(texts.word_hashes, window_hashes(texts.word_hashes, 2)[has_next])
    return (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32, np.append(
        texts.word_text, texts.word_text[has_next]
    )


def count_hashed_ngrams(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count unigrams and bigrams by hash bucket. Each task emits at most one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for (texts,) in text_batches(batch):
                counts += np.bincount(
                    _ngram_buckets(texts, n_buckets)[0], minlength=n_buckets
                )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
        )

    partial_counts = docs.select(F.col("text").cast("binary")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return the ``text`` column with one row per group of exact or near duplicates.

    Texts without duplicates are not shuffled, provided the duplicate hashes are small enough to broadcast.
    """
    keyed = docs.select("text", F.xxhash64("text").alias("key"))
    canonical_keys = deduplicate_texts(docs).select("key", F.lit(True).alias("chosen"))
    duplicate_keys = (
        keyed.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .filter("count > 1 or chosen is null")
    )
    duplicate_keys = checkpoint_small(duplicate_keys.select("key", "chosen"))
    unique_docs = keyed.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    duplicate_docs = keyed.join(
        broadcast_if_small(duplicate_keys.filter("chosen")), "key", "left_semi"
    )
    return unique_docs.select("text").union(duplicate_docs.select("text").distinct())


def _median_trusted_score(
    trusted: DataFrame, observed: np.ndarray, expected: np.ndarray, smoothing: float
) -> float:
    """Return the median score of non-blank trusted texts from a histogram of rounded scores, or 0 if there are none.

    Scores are leave-one-out, because a text's own n-grams would inflate its score relative to other clean text.
    """
    total = max(observed.sum(), 1)

    def score_batch(texts: Texts) -> pa.Array:
        bucket, text_idx = _ngram_buckets(texts, len(observed))
        pairs, own_counts = np.unique(
            text_idx * len(observed) + bucket, return_counts=True
        )
        (text_idx, bucket), n_ngrams = np.divmod(pairs, len(observed)), np.maximum(
            2 * texts.n_words - 1, 1
        )
        ratios = (observed[bucket] - own_counts + smoothing) / (
            expected[bucket] * (1 - n_ngrams / total)[text_idx] + smoothing
        )
        return pa.array(
            np.bincount(text_idx, own_counts * np.log(ratios), len(texts)) / n_ngrams,
            mask=texts.n_words == 0,
        )

    rounded = F.round(map_text(score_batch, "double", F.col("text")), _MEDIAN_DECIMALS)
    histogram = (
        trusted.select(rounded.alias("score"))
        .groupBy("score")
        .count()
        .toArrow()
        .drop_null()
        .sort_by("score")
    )
    cumulative = np.cumsum(histogram["count"].to_numpy())
    return (
        histogram["score"][np.searchsorted(cumulative, cumulative[-1] / 2)].as_py()
        if len(histogram)
        else 0.0
    )


def _base_counts(texts: Texts) -> dict[str, np.ndarray]:
    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    starts, stops = texts.word_spans
    word_bytes = np.bincount(texts.word_text, stops - starts, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": texts.n_words,
        "word_chars": word_bytes - count_bytes_per_text(texts.data & 0xC0 == 0x80),
        "n_symbols": count_bytes_per_text(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": np.bincount(
            texts.line_text[texts.is_repeated_line()], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            texts.word_text[texts.in_repeated_window(3)], minlength=len(texts)
        ),
    }


@dataclass(frozen=True)
class QualityRules:
    """Per-bucket log-likelihood ratios (trusted over raw) and the minimum mean log ratio required to pass."""

    log_ratios: np.ndarray
    threshold: float

    def verdict(self, text: Column) -> Column:
        """Return the columns added by ``apply_quality_rules`` as a single struct."""

        def evaluate_batch(texts: Texts) -> pa.Array:
            counts = _base_counts(texts)
            failed = (texts.n_words < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * texts.n_words
            )
            bucket, text_idx = _ngram_buckets(texts, len(self.log_ratios))
            mean = np.bincount(
                text_idx, self.log_ratios[bucket], len(texts)
            ) / np.maximum(2 * texts.n_words - 1, 1)
            return struct_array(
                **counts,
                base_failed=failed,
                kept=~failed & (mean >= self.threshold),
                log_ratio=mean
            )

        return map_text(evaluate_batch, _QUALITY_RESULT_SCHEMA, text)


def fit_quality_rules(
    trusted: DataFrame,
    raw: DataFrame,
    threshold: float | None = None,
    n_buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
    margin: float = MARGIN,
) -> QualityRules:
    """Fit the trusted and raw multinomials on the full tables, after dropping exact and near duplicates.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so low-count buckets have a
    ratio near 1 regardless of the relative table sizes. If either table has no words, every ratio is 1.
    ``threshold`` defaults to the median trusted score minus ``margin``.
    """
    trusted = _drop_near_duplicates(trusted)
    observed = count_hashed_ngrams(trusted, n_buckets)
    background = count_hashed_ngrams(_drop_near_duplicates(raw), n_buckets)
    expected = (
        background * (observed.sum() / background.sum())
        if background.any()
        else observed
    )
    if threshold is None:
        threshold = (
            _median_trusted_score(trusted, observed, expected, smoothing) - margin
        )
    return QualityRules(
        np.log((observed + smoothing) / (expected + smoothing)), threshold
    )


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Evaluate each row's text independently, without a shuffle. Adds or replaces these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``base_failed``: fewer than 50 words, or more than half of them in repeated trigrams;
    - ``log_ratio``: the mean log-likelihood ratio over unigrams and bigrams;
    - ``kept``: not ``base_failed``, and ``log_ratio`` at or above the threshold.

    Null or empty texts get zeros and fail. Duplicate texts get identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, rules.verdict(F.col("text")))
