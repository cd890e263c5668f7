"""Exact substring deduplication that finds repeated passages as non-branching repeated paths in a De Bruijn graph.

Each k-word window is an edge from its first k - 1 words to its last k - 1, and each text is a walk in the graph.

1. Exact duplicate texts are processed once, since the entire text is a repeated path.
2. Identical windows have the same minimizer (the sub-window with the smallest hash). There is about one minimizer
   per twelve windows, and only the spans around repeated minimizers are added to the graph.
3. Edges are counted, and a self-join merges each repeated edge with its successor if they always occur together.
   The edges left unmerged mark the starts and ends of the compacted paths.
4. A second join locates those endpoints in the texts. The words between them are read from the source, and a span
   counts as repeated only if another has the same SHA-256, so 64-bit edge hash collisions cause no false removals.

Counts are pre-aggregated before the shuffle and hot keys are salted. The largest group is one document's spans.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.tables import salted_join, scratch_tables, store
from skyvet.llm.text import (
    Texts,
    binary_array,
    interval_mask,
    list_array,
    map_text,
    offsets,
    sliding_reduce,
    struct_array,
    window_hashes,
)

WINDOW_WORDS = 35

_SPAN_SCHEMA = "start int, stop int"
Materializer = Callable[[DataFrame], DataFrame]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _group_spans_by_text(
    texts: Texts, start: np.ndarray, stop: np.ndarray, **fields
) -> pa.Array:
    """Group a batch's word spans by text and convert them to text-relative offsets. Spans must be sorted by text."""
    text_idx = texts.word_text[start]
    start, stop = (
        (word_idx - texts.word_bounds[text_idx]).astype(np.int32)
        for word_idx in (start, stop)
    )
    return list_array(
        struct_array(start=start, stop=stop, **fields),
        np.bincount(text_idx, minlength=len(texts)),
    )


def _to_batch_offsets(
    texts: Texts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert text-relative word spans to batch-relative start and stop offsets."""
    base = np.repeat(texts.word_bounds[:-1], spans.value_lengths().fill_null(0))
    flat = spans.flatten()
    return base + flat.field("start").to_numpy(), base + flat.field("stop").to_numpy()


def _minimizer_spans(text: Column, window: int) -> Column:
    """Return the spans of window start positions that share the same ``minimizer`` occurrence."""
    minimizer_words = window // 3 + 1

    def compute_minimizers(texts: Texts) -> pa.Array:
        hashes = window_hashes(texts.word_hashes, minimizer_words)
        low_mask = np.uint64(2**32 - 1)
        # Pack the position into the low bits so that hash ties resolve to the leftmost occurrence.
        position = sliding_reduce(
            hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64),
            window - minimizer_words + 1,
            np.minimum,
        )
        starts = np.flatnonzero(texts.words_left >= window)
        position = (position[starts] & low_mask).view(np.int64)
        is_first = np.diff(position, prepend=-1) != 0
        is_last = np.diff(position, append=-1) != 0
        return _group_spans_by_text(
            texts,
            starts[is_first],
            starts[is_last] + 1,
            minimizer=hashes[position[is_first]].view(np.int64),
        )

    return map_text(
        compute_minimizers, f"array<struct<{_SPAN_SCHEMA}, minimizer long>>", text
    )


def _window_edges(text: Column, candidate_spans: Column, window: int) -> Column:
    """Return the span, ``edge`` hash and ``next`` edge hash of each window that starts in ``candidate_spans``."""

    def compute_edges(texts: Texts, spans: pa.ListArray) -> pa.Array:
        edges = window_hashes(texts.word_hashes, window).view(np.int64)
        next_edges = np.where(texts.words_left > window, np.roll(edges, -1), ~edges)
        starts = np.flatnonzero(
            interval_mask(*_to_batch_offsets(texts, spans), len(edges))
        )
        return _group_spans_by_text(
            texts, starts, starts + window, edge=edges[starts], next=next_edges[starts]
        )

    return map_text(
        compute_edges,
        f"array<struct<{_SPAN_SCHEMA}, edge long, next long>>",
        text,
        candidate_spans,
    )


def _with_span_digests(text: Column, spans: Column) -> Column:
    """Add a ``wording`` field to each span, holding the SHA-256 of its words."""

    def compute_digests(texts: Texts, spans: pa.ListArray) -> pa.Array:
        data, bounds = texts.single_spaced()
        starts, stops = _to_batch_offsets(texts, spans)
        digests = [
            hashlib.sha256(data[a:b]).digest()
            for a, b in zip(bounds[starts].tolist(), bounds[stops].tolist())
        ]
        return _group_spans_by_text(
            texts, starts, stops, wording=pa.array(digests, pa.binary())
        )

    return map_text(
        compute_digests, f"array<struct<{_SPAN_SCHEMA}, wording binary>>", text, spans
    )


def _find_duplicate_spans(
    key: str, spans: DataFrame, materialize: Materializer
) -> DataFrame:
    """For each ``text_no``, collect the ``spans`` whose ``key`` occurs more than once across all texts."""
    duplicate_keys = materialize(
        spans.groupBy(key).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    duplicates = salted_join(
        spans, duplicate_keys, key, F.struct("text_no", "start"), "left_semi"
    )
    return duplicates.groupBy("text_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _repeated_paths(occurrences: DataFrame, materialize: Materializer) -> DataFrame:
    """For each ``text_no``, return the ``spans`` that cover a compacted path of repeated edges."""
    edge_counts = occurrences.groupBy("edge").agg(
        F.count("*").alias("n_rows"), F.min("next").alias("next"), F.max("next")
    )
    # A branching edge gets a sentinel successor that matches no edge, as does the last edge of a text.
    successor = F.when(F.col("next") == F.col("max(next)"), F.col("next")).otherwise(
        F.bitwise_not("edge")
    )
    edges = materialize(
        edge_counts.filter("n_rows > 1").select(
            "edge", "n_rows", successor.alias("next")
        )
    )
    prev_edges = edges.select(F.col("edge").alias("before"), "next", "n_rows")
    next_edges = edges.select(
        F.col("edge").alias("after"), F.col("edge").alias("next"), "n_rows"
    )
    unmatched = prev_edges.join(next_edges, ["next", "n_rows"], "full").filter(
        "before is null or after is null"
    )
    endpoints = materialize(
        unmatched.groupBy(F.coalesce("before", "after").alias("edge"), "n_rows").agg(
            F.bool_or(F.isnull("before")).alias("begins"),
            F.bool_or(F.isnull("after")).alias("ends"),
        )
    )
    # A compacted path is always traversed in full, so within a text the nth start pairs with the nth stop.
    starts = F.sort_array(
        F.collect_list(F.when(F.col("begins"), F.col("start")))
    ).alias("start")
    stops = F.sort_array(F.collect_list(F.when(F.col("ends"), F.col("stop")))).alias(
        "stop"
    )
    by_text = salted_join(
        occurrences.drop("next"), endpoints, "edge", F.struct("text_no", "start")
    ).groupBy("text_no")
    return by_text.agg(starts, stops).select(
        "text_no", F.arrays_zip("start", "stop").alias("spans")
    )


def _repeated_spans_by_digest(docs: DataFrame, window: int) -> DataFrame:
    """Return the repeated ``spans`` and row count of each distinct text with repeated passages or exact duplicates."""
    if window < 1:
        raise ValueError("A window must have at least one word.")
    rows = docs.select(
        _digest(F.col("text")).alias("digest"),
        F.xxhash64("doc_id").alias("holder"),
        "text",
    )
    with scratch_tables(docs.sparkSession) as materialize:
        distinct = materialize(
            rows.withColumn("stretches", _minimizer_spans(F.col("text"), window))
            .groupBy("digest")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("holder").alias("holder"),
                F.first("stretches").alias("stretches"),
            )
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        candidate_spans = _find_duplicate_spans(
            "minimizer", distinct.select("text_no", F.inline("stretches")), materialize
        )
        candidate_keys = distinct.join(candidate_spans, "text_no").select(
            "digest", "holder", "text_no", "spans"
        )
        candidate_rows = rows.join(candidate_keys, ["digest", "holder"]).dropDuplicates(
            ["digest", "holder"]
        )
        candidates = materialize(candidate_rows.select("text_no", "text", "spans"))

        edges = candidates.select(
            "text_no",
            _window_edges(F.col("text"), F.col("spans"), window).alias("steps"),
        )
        paths = _repeated_paths(
            materialize(edges.select("text_no", F.inline_outer("steps"))), materialize
        )
        with_paths = candidates.drop("spans").join(paths, "text_no")
        with_digests = with_paths.select(
            "text_no", _with_span_digests(F.col("text"), F.col("spans")).alias("spans")
        )
        verified = _find_duplicate_spans(
            "wording",
            materialize(with_digests.select("text_no", F.inline_outer("spans"))),
            materialize,
        )

        last_stop = F.try_element_at("stretches.stop", F.lit(-1)) + (window - 1)
        full_text_span = F.array(
            F.struct(F.lit(0).alias("start"), last_stop.alias("stop"))
        )
        spans = F.when(
            (F.col("n_rows") > 1) & last_stop.isNotNull(), full_text_span
        ).otherwise(F.col("spans"))
        spans_by_digest = distinct.join(verified, "text_no", "left").select(
            "digest", "n_rows", spans.alias("spans")
        )
        return store(spans_by_digest.filter("n_rows > 1 or spans is not null"))


def _remove_spans(text: Column, spans: Column, keep_layout: bool) -> Column:
    """Remove ``spans`` and return a struct of ``text``, ``n_words``, ``n_removed`` and ``removed_spans``."""

    def remove_from_batch(texts: Texts, spans: pa.ListArray) -> pa.Array:
        removed = interval_mask(*_to_batch_offsets(texts, spans), len(texts.word_text))
        span_continues = removed & np.roll(removed, -1) & (texts.words_left > 1)
        starts = np.flatnonzero(removed & ~np.roll(span_continues, 1))
        stops = np.flatnonzero(removed & ~span_continues) + 1
        # Include each span's trailing whitespace, up to the next word or the end of the text.
        word_starts = np.append(texts.word_spans[0], len(texts.data))
        text_idx = texts.word_text[starts]
        byte_starts = word_starts[starts]
        byte_stops = np.minimum(word_starts[stops], texts.bounds[text_idx + 1] - 1)
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[texts.bounds[1:] - 1] = False
        for byte_start, byte_stop in zip(byte_starts.tolist(), byte_stops.tolist()):
            keep_mask[byte_start:byte_stop] = False
        lengths = (
            np.diff(texts.bounds)
            - 1
            - np.bincount(text_idx, byte_stops - byte_starts, len(texts)).astype(
                np.int64
            )
        )
        cleaned = binary_array(texts.data[keep_mask], offsets(lengths))
        if not keep_layout:
            cleaned = pa.array(
                [b" ".join(text.split()) for text in cleaned.to_pylist()], pa.binary()
            )
        return struct_array(
            text=cleaned.view(pa.string()),
            n_words=texts.n_words,
            n_removed=np.bincount(texts.word_text[removed], minlength=len(texts)),
            removed_spans=_group_spans_by_text(texts, starts, stops),
        )

    schema = f"text string, n_words long, n_removed long, removed_spans array<struct<{_SPAN_SCHEMA}>>"
    return map_text(remove_from_batch, schema, text, spans)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_layout: bool = True,
    report: bool = True,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once, within or across documents.

    All occurrences are removed, including the first, so no tie-breaking is needed. Repeats are detected on the
    original input. With ``keep_layout``, only the removed words and their trailing whitespace are dropped; otherwise
    the remaining words are joined by single spaces. ``report`` adds or replaces ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open, zero-based word offsets into the input). All other columns pass through.

    Every row is preserved, even if all of its text is removed. Null texts become empty strings, and texts shorter
    than the window keep all their words. Duplicate rows count as separate occurrences regardless of id, including
    null ids. Empty input returns no rows.
    """
    rows = docs.select(
        _digest(F.col("text")).alias("digest"), F.struct("*").alias("row")
    )
    with_spans = salted_join(
        rows,
        _repeated_spans_by_digest(docs, window),
        "digest",
        F.col("row.doc_id"),
        "left",
    )
    result = _remove_spans(F.col("row.text"), F.col("spans"), keep_layout)
    updated_cols = (
        ["text", "n_words", "n_removed", "removed_spans"] if report else ["text"]
    )
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    return with_spans.select(
        *(columns | {name: result[name].alias(name) for name in updated_cols}).values()
    )
