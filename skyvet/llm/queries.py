"""Queries that run each corpus operator with production settings over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.llm import (
    bpe,
    language_model,
    licences,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    toxicity,
)
from skyvet.llm.labels import is_held_out, training_labels
from skyvet.llm.tokenization import TokenizerFile
from skyvet.primitives.joins import broadcast_if_small
from skyvet.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read the training split of the labels in ``column``."""
    return training_labels(read_table(spark, data_dir, "labels"), column)


def trusted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents with a positive quality label in the training split."""
    trusted_ids = (
        read_labels(spark, data_dir, "quality").filter("label = 1").select("doc_id")
    )
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that contain a licence notice."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licences.scan_licences(docs, licences.fit_licence_model(docs))
    return scanned.select(
        "doc_id", "licence", "licences", "unknown_probability", "notices"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is a multiple of 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), TokenizerFile.load(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, trusted-to-raw log-likelihood ratio and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_quality_rules(
        trusted_documents(spark, docs, data_dir), docs
    )
    return quality_rules.apply_quality_rules(docs, rules).drop("text")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram score and perplexity."""
    return language_model.score_corpus(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (expected fraction of text in good lines) and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_classifier(
        docs, read_labels(spark, data_dir, "quality")
    )
    return _select_predictions(quality_classifier.classify_quality(docs, model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_labels(spark, data_dir, "toxic"))
    return _select_predictions(toxicity.classify_toxicity(docs, model))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load(WORD_TOKENIZER)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return bpe.encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id", "n_tokens", *digests
    )
