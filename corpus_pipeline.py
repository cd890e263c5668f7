"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages, packing.

Each stage takes the Spark session, the previous stage's output and the directory containing the ``labels`` table.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.llm import packing, quality_classifier, quality_rules, simhash, substrings
from skyvet.llm.queries import PACKING_TOKENIZER, read_labels, trusted_documents
from skyvet.llm.stages import StageResult, run_stages
from skyvet.llm.tables import scratch_tables, store
from skyvet.llm.tokenization import TokenizerFile
from skyvet.session import build_session
from skyvet.sources.tables import read_table


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose fraction of high-quality lines meets the threshold.

    Null texts and texts with no words are dropped. Duplicates get the same result.
    """
    classifier = quality_classifier.fit_quality_classifier(
        docs, read_labels(spark, sf_dir, "quality")
    )
    return docs.filter(
        classifier.judge(F.col("text")).score >= quality_classifier.THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to those labelled high quality.

    Duplicates get the same result.
    """
    rules = quality_rules.fit_quality_rules(
        trusted_documents(spark, docs, sf_dir), docs
    )
    return docs.filter(rules.verdict(F.col("text")).kept)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans and recompute ``n_chars``. No rows are dropped; null texts become empty."""
    deduped_df = substrings.remove_repeated_passages(docs, report=False)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document segment.

    A null or empty text contributes only its separator token.
    """
    segments_df = packing.pack_documents(docs, TokenizerFile.load(PACKING_TOKENIZER))
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but in training format: one row per sequence, padded to 1,024 tokens, with its segments."""
    return packing.pad_sequences(
        packing.pack_sequences(docs, TokenizerFile.load(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))


def build_training_set(
    spark: SparkSession, sf_dir: str, output: str
) -> list[StageResult]:
    """Write each stage's documents and the final padded sequences to ``output``. Rerun to resume."""
    return run_stages(
        spark, [*STAGES[:-1], ("sequences", pack_for_training)], sf_dir, output
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a training set, or resume one, and print how many rows each stage leaves."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(arguments)
    for result in build_training_set(
        build_session("skyvet-corpus"), args.tables, args.output
    ):
        print(
            f"{result.name}: {result.rows} rows {'found in' if result.reused else 'written to'} {result.path}"
        )


if __name__ == "__main__":
    main()
