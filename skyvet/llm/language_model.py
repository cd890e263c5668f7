"""Stupid Backoff scoring (Brants et al., 2007), implemented by joining document n-grams with n-gram count tables.

A word's score is the count of its n-gram divided by the count of its context. For an unseen n-gram, the score is
``backoff`` times the score at the next lower order.

The count tables are hash-partitioned by n-gram. Documents are exploded into n-grams, co-partitioned and joined with
the tables, and the results are aggregated per document. No table is broadcast or collected.

One Spark row per n-gram would be several times the size of the text. Instead, documents are batched into *blocks* of
about a million words, and each row holds the distinct n-grams of one block and partition as packed 64-bit hashes.
This also limits skew from frequent n-grams, since each is emitted only once per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyvet.llm.tables import scratch_tables, store
from skyvet.llm.text import binary_array, list_array, text_batches, window_hashes

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 6 << 20
PARTITION_WORDS = 1 << 20

_JOINED_COUNTS_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("part", pa.int64()),
        ("type", pa.string()),
        ("counts", pa.binary()),
    ]
)


@dataclass(frozen=True)
class NgramCounts:
    """One count table per n-gram order, starting with unigrams.

    Each row holds a partition id (``part``), its sorted ``ngrams`` and their ``counts``.
    """

    tables: tuple[DataFrame, ...]
    parts: int
    n_words: int


def _binary_to_numpy(value: pa.BinaryScalar, dtype: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype)


def _concat_binary_to_numpy(values: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(_binary_to_numpy(value, dtype) for value in values)]
    )


def _run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal consecutive keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, presorting on the high bits (with indices packed into the low bits) for speed."""
    idx_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    presort_idx = (
        np.sort(hashes & ~idx_mask | np.arange(len(hashes), dtype=np.uint64)) & idx_mask
    ).view(np.int64)
    return presort_idx[np.argsort(hashes[presort_idx], kind="stable")]


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Batch documents into one row per block, holding document ids, lengths and dictionary-encoded word hashes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids in text_batches(batch, block_bytes):
                words = pa.array(texts.word_hashes).dictionary_encode()
                yield pa.record_batch(
                    {
                        "doc_ids": list_array(doc_ids, [len(texts)]),
                        "lengths": list_array(texts.n_words, [len(texts)]),
                        "n_words": [len(words)],
                        "vocabulary": [words.dictionary.to_numpy().tobytes()],
                        "words": [words.indices.to_numpy().tobytes()],
                    }
                )

    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
    input_df = docs.select(F.col("text").cast("binary"), F.col("doc_id").cast("long"))
    return input_df.mapInArrow(encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _hash_block_ngrams(
    block: pa.StructScalar, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram in a block and the index of its last word."""
    hashes = _binary_to_numpy(block["vocabulary"], "u8")[
        _binary_to_numpy(block["words"], "i4")
    ]
    lengths = block["lengths"].values.to_numpy()
    starts = np.flatnonzero(
        np.repeat(np.cumsum(lengths), lengths) - np.arange(len(hashes)) >= order
    )
    return window_hashes(hashes, order)[starts], starts + (order - 1)


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Emit distinct ``ngrams`` and their ``counts`` per ``block`` and ``part``, range-partitioned by ascending hash."""
    lower_bounds = np.arange(n_partitions, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_partitions
    )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                ngrams, counts = np.unique(
                    _hash_block_ngrams(block, order)[0], return_counts=True
                )
                offsets = np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams))
                nonempty_partitions = np.flatnonzero(np.diff(offsets))
                offsets = np.append(offsets[nonempty_partitions], len(ngrams))
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"], len(nonempty_partitions)),
                        "part": nonempty_partitions,
                        "ngrams": binary_array(ngrams, offsets),
                        "counts": binary_array(counts.astype("u4"), offsets),
                    }
                )

    return blocks.drop("doc_ids").mapInArrow(
        explode_batches, "block long, part long, ngrams binary, counts binary"
    )


def _count_parts_and_words(blocks: DataFrame, partition_words: int) -> tuple[int, int]:
    """Return the number of partitions needed for the count tables and the total word count of the blocks."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(math.ceil(n_words / partition_words), shuffle_partitions), n_words


def _aggregate_counts(exploded: DataFrame, min_count: int) -> DataFrame:
    """Aggregate exploded n-grams into a count table, dropping those seen fewer than ``min_count`` times."""

    def sum_counts(key: tuple, rows: pa.Table) -> pa.Table:
        ngrams = _concat_binary_to_numpy(rows["ngrams"], "u8")
        sort_idx = _stable_argsort(ngrams)
        ngrams = ngrams[sort_idx]
        starts = _run_bounds(ngrams)[:-1]
        counts = np.add.reduceat(
            _concat_binary_to_numpy(rows["counts"], "u4")[sort_idx].astype("i8"), starts
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "part": key,
                "ngrams": [ngrams[starts[is_frequent]].tobytes()],
                "counts": [counts[is_frequent].tobytes()],
            }
        )

    return exploded.groupBy("part").applyInArrow(
        sum_counts, "part long, ngrams binary, counts binary"
    )


def _merge_join_counts(exploded: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left merge join exploded n-grams with the count table within each partition. Unmatched n-grams get 0."""

    def join_partition(rows: pa.Table, count_table: pa.Table) -> pa.Table:
        ngrams = np.append(
            _concat_binary_to_numpy(count_table["ngrams"], "u8"), np.uint64(2**64 - 1)
        )
        counts = np.append(_concat_binary_to_numpy(count_table["counts"], "i8"), 0)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        matched_counts = []
        for join_keys in (_binary_to_numpy(value, "u8") for value in rows["ngrams"]):
            match_idx = np.searchsorted(ngrams, join_keys)
            matched_counts.append(
                (counts[match_idx] * (ngrams[match_idx] == join_keys)).tobytes()
            )
        return pa.table(
            [
                rows["block"],
                rows["part"],
                [counts.dtype.str] * len(rows),
                matched_counts,
            ],
            _JOINED_COUNTS_SCHEMA,
        )

    cogrouped = (
        exploded.drop("counts").groupBy("part").cogroup(counts_df.groupBy("part"))
    )
    return cogrouped.applyInArrow(
        join_partition, from_arrow_schema(_JOINED_COUNTS_SCHEMA)
    )


def _aggregate_document_scores(
    blocks: DataFrame,
    joined: dict[int, DataFrame],
    total_words: int,
    backoff: float,
    without_own: bool,
) -> DataFrame:
    """Cogroup the ``joined`` counts of each order with their blocks, then compute and store per-document scores."""
    higher_orders = sorted(joined)[1:]

    def get_counts_by_word(
        block: pa.StructScalar, matches: pa.Table, order: int, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or -1 if too few words precede it in its document."""
        ngrams, last_word_idx = _hash_block_ngrams(block, order)
        sort_idx = _stable_argsort(ngrams)
        ngrams = ngrams[sort_idx]
        last_word_idx = last_word_idx[sort_idx]
        rows = matches.filter(matches["order"].to_numpy() == order).sort_by("part")
        matched_counts = [
            _binary_to_numpy(values, dtype.as_py()).astype("i8")
            for values, dtype in zip(rows["counts"], rows["type"])
        ]
        counts = np.repeat(
            np.concatenate([np.empty(0, "i8"), *matched_counts]),
            np.diff(_run_bounds(ngrams)),
        )
        if without_own:
            in_doc_counts = np.diff(_run_bounds(ngrams, doc_idx[last_word_idx]))
            counts = np.maximum(counts - np.repeat(in_doc_counts, in_doc_counts), 0)
        counts_by_word = np.full(len(doc_idx), -1)
        counts_by_word[last_word_idx] = counts
        return counts_by_word

    def score_block(rows: pa.Table, matches: pa.Table) -> pa.Table:
        block = rows.to_struct_array()[0]
        lengths = block["lengths"].values.to_numpy()
        doc_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        counts = get_counts_by_word(block, matches, 1, doc_idx)
        n_unseen = np.bincount(doc_idx[counts == 0], minlength=len(lengths))
        scores = (
            np.maximum(counts, backoff)
            / np.maximum(total_words - without_own * lengths, 1)[doc_idx]
        )
        for order in higher_orders:
            context_counts = np.roll(counts, 1)
            counts = get_counts_by_word(block, matches, order, doc_idx)
            scores[counts == 0] *= backoff
            np.divide(
                counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
            )
        log_scores = np.bincount(doc_idx, np.log(scores), len(lengths)).astype(float)
        return pa.table(
            {
                "doc_id": block["doc_ids"].values,
                "n_words": lengths,
                "n_unseen": n_unseen,
                "log_score": log_scores,
            }
        )

    matches = reduce(
        DataFrame.union, (df.withColumn("order", F.lit(n)) for n, df in joined.items())
    )
    cogrouped = blocks.groupBy("block").cogroup(matches.groupBy("block"))
    scores_df = cogrouped.applyInArrow(
        score_block, "doc_id long, n_words long, n_unseen long, log_score double"
    )
    return store(
        scores_df.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))
    )


def count_ngrams(
    corpus: DataFrame,
    order: int = ORDER,
    min_count: int = 1,
    block_bytes: int = BLOCK_BYTES,
    partition_words: int = PARTITION_WORDS,
) -> NgramCounts:
    """Count the n-grams of up to ``order`` words in the corpus, and store those seen at least ``min_count`` times."""
    with scratch_tables(corpus.sparkSession) as materialize:
        blocks = materialize(_encode_blocks(corpus, block_bytes))
        n_partitions, n_words = _count_parts_and_words(blocks, partition_words)
        tables = (
            store(
                _aggregate_counts(_explode_ngrams(blocks, n, n_partitions), min_count)
            )
            for n in range(1, order + 1)
        )
        return NgramCounts(tuple(tables), n_partitions, n_words)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score the full text of each document against a corpus's n-gram counts.

    Words are not normalized, and n-grams do not cross document boundaries.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words, scored with a
    pseudocount of ``backoff``), ``log_score`` (the sum of natural logs) and ``perplexity``. Null texts and texts with
    no words get zeros and a null perplexity. Duplicate rows and null ids each get their own row, other columns are
    dropped, and empty input produces no rows.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        blocks = materialize(_encode_blocks(docs, block_bytes))
        joined = {
            n: materialize(
                _merge_join_counts(_explode_ngrams(blocks, n, model.parts), table)
            )
            for n, table in enumerate(model.tables, 1)
        }
        return _aggregate_document_scores(
            blocks, joined, model.n_words, backoff, without_own=False
        )


def score_corpus(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Like ``score_documents``, but leave-one-out: score each document against all others, including its duplicates.

    A document's own n-grams are subtracted from the counts; otherwise they would always match and never back off.
    N-grams that occur only once in the corpus then affect no score, so they are safely pruned from the tables.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        blocks = materialize(_encode_blocks(docs, block_bytes))
        n_partitions, n_words = _count_parts_and_words(blocks, partition_words)
        joined = {}
        # To reduce peak disk usage, process the largest count table first and delete each one right after its join.
        for n in range(order, 0, -1):
            exploded = _explode_ngrams(blocks, n, n_partitions)
            with scratch_tables(docs.sparkSession) as materialize_counts:
                joined[n] = materialize(
                    _merge_join_counts(
                        exploded,
                        materialize_counts(_aggregate_counts(exploded, min_count=2)),
                    )
                )
        return _aggregate_document_scores(
            blocks, joined, n_words, backoff, without_own=True
        )
