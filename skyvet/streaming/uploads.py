"""Streaming ingestion of uploads."""

from pyspark.sql import DataFrame, SparkSession

from skyvet.plans.ingest import UploadStore
from skyvet.streaming.base import StreamJob


class UploadIngest(StreamJob):
    """Ingest an upload stream into an ``UploadStore``, whose ledger filters out duplicate files and replayed batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = UploadStore(spark, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.ingest(batch_df)

    def result(self) -> DataFrame:
        return self.store.accepted()
