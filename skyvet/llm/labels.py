"""Training labels and bounded samples for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for non-holdout rows with a non-null id and 0 or 1 in ``label_col``."""
    is_eligible = (
        F.col("doc_id").isNotNull()
        & ~is_held_out(F.col("doc_id"))
        & F.col(label_col).isin(0, 1)
    )
    return labels.filter(is_eligible).select("doc_id", F.col(label_col).alias("label"))


def sample_texts(
    docs: DataFrame, labels: DataFrame, limit: int, include_unlabelled: bool = False
) -> DataFrame:
    """Sample up to ``limit`` distinct, non-empty texts by hash, returning ``key``, ``text`` and ``label``.

    Texts are deduplicated so that frequent ones cannot dominate the sample, and conflicting labels are averaged.
    Only ids and hashes are shuffled for the full corpus, and only the ``limit`` sampled hashes are broadcast.
    """
    hashed_df = docs.filter(F.col("text") != "").select(
        "doc_id", "text", F.xxhash64("text").alias("key")
    )
    labelled_df = hashed_df.drop("text").join(
        labels.select("doc_id", "label"),
        "doc_id",
        "left" if include_unlabelled else "inner",
    )
    sample_df = (
        labelled_df.groupBy("key")
        .agg(F.avg("label").alias("label"))
        .orderBy("key")
        .limit(limit)
    )
    return (
        hashed_df.join(F.broadcast(sample_df), "key")
        .select("key", "text", "label")
        .dropDuplicates(["key"])
    )
