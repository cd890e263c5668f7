"""Readers for the training and scoring logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyvet.sources.files import exists
from skyvet.sources.logs import read_log
from skyvet.sources.tables import table_path


def resolve_log_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the log's Parquet path, falling back to the CSV of the same name if only that exists."""
    parquet_path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled training log."""
    return read_log(spark, resolve_log_path(spark, data_dir, "training_log"))


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scoring log without the label column."""
    return read_log(spark, resolve_log_path(spark, data_dir, "scoring_log")).drop(
        "spoofed"
    )
