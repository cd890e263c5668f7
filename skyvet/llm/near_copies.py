"""Remove near-duplicate texts with MinHash LSH, so that a text with many revisions counts once in training.

Each text has 32 bands, each made of two MinHashes of its three-word shingles. Texts that share a band form a bucket
with one representative, and a text that represents fewer than half of its buckets is a near-duplicate. This takes a
shingle overlap of about 70% or more, so a common line or a quotation is not enough to merge texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.text import Texts, list_array, map_text, window_hashes

_SHINGLE_WORDS = 3
_BANDS = 32
_MULTIPLIERS = np.random.PCG64(0).random_raw((_BANDS, 2)) | np.uint64(1)


def _lsh_band_hashes(texts: Texts) -> pa.Array:
    """Return each text's LSH band hashes. Trailing words count as one-word shingles so short texts are covered."""
    is_full_shingle = texts.words_left >= _SHINGLE_WORDS
    shingles = np.where(
        is_full_shingle,
        window_hashes(texts.word_hashes, _SHINGLE_WORDS),
        texts.word_hashes,
    )
    non_empty_idx = np.flatnonzero(texts.n_words)
    bands = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(texts), 1))
    for (band, _), multiplier in np.ndenumerate(_MULTIPLIERS):
        minhashes = np.minimum.reduceat(
            shingles * multiplier, texts.word_bounds[non_empty_idx]
        )
        bands[non_empty_idx, band] = bands[non_empty_idx, band] * multiplier + minhashes
    return list_array(bands.view(np.int64).ravel(), np.full(len(texts), _BANDS))


def deduplicate_texts(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Return the ``key`` (XXH64) and ``label`` of each non-empty text after removing exact and near-duplicates.

    If exact duplicates have conflicting labels, ``label`` is their mean. Labelled texts take precedence over their
    unlabelled near-duplicates. Near-duplicates with opposite labels keep one text per label, since the edit may
    explain the label. Only ids and hashes are shuffled, and large groups are reduced to their representatives
    before the shuffle by band.
    """

    def select_representative(condition: Column) -> Column:
        key = F.when(condition, F.col("key"))
        return F.struct(F.min(key).alias("key"), F.min_by("label", key).alias("label"))

    docs = docs.filter(F.col("text") != "")
    label = F.col("label")
    hash_cols = F.xxhash64("text").alias("key"), map_text(
        _lsh_band_hashes, "array<long>", F.col("text")
    ).alias("bands")
    if labels is None:
        hashed_df = docs.select(*hash_cols, F.lit(None).cast("double").alias("label"))
    else:
        hashed_df = docs.select("doc_id", *hash_cols).join(
            labels.select("doc_id", "label"), "doc_id", "left"
        )
    representatives = F.array(
        select_representative(label >= 0.5),
        select_representative(label < 0.5),
        F.when(F.count(label) == 0, select_representative(label.isNull())),
    )
    return (
        hashed_df.groupBy("key", "bands")
        .agg(F.avg("label").alias("label"))
        .select("key", "label", F.explode_outer("bands").alias("band"))
        .groupBy("band")
        .agg(representatives.alias("leaders"))
        .select(F.inline("leaders"))
        .filter("key is not null")
        .groupBy("key", "label")
        .count()
        .filter(2 * F.col("count") >= _BANDS)
        .select("key", "label")
    )
