"""Read and write prediction CSV files with the header ``receiver_id,time,Spoofed,Confidence``."""

from pyspark.sql import DataFrame, SparkSession

from skyvet.schema import EPOCH_KEYS
from skyvet.sources.files import resolve_output_path, next_run_path

_HEADER = {
    "receiver_id": "receiver_id",
    "epoch_time": "time",
    "spoofed": "Spoofed",
    "confidence": "Confidence",
}


def write_predictions(
    predictions_df: DataFrame, path: str, single_file: bool = False
) -> str:
    """Write predictions, sorted by receiver and time, to a new run under ``path`` and return the run directory.

    ``single_file`` coalesces to one partition, so use it only for small outputs.
    """
    run_dir = next_run_path(predictions_df.sparkSession, path)
    sorted_df = (
        predictions_df.orderBy(*EPOCH_KEYS).select(*_HEADER).toDF(*_HEADER.values())
    )
    (sorted_df.coalesce(1) if single_file else sorted_df).write.csv(
        run_dir, header=True
    )
    return run_dir


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file or the latest run under ``path``, mapping the header to the library's column names."""
    path = resolve_output_path(spark, path, "prediction file")
    schema = "receiver_id BIGINT, time BIGINT, Spoofed INT, Confidence DOUBLE"
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=False).toDF(
        *_HEADER
    )
