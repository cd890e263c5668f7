"""Base classes for streaming jobs that keep a checkpoint and an incrementally updated table in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyvet.sources.batches import BatchTable, newest_versions, without_old_versions

# Use RocksDB because these jobs accept arbitrarily late data, so their state would outgrow the JVM heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query retains the settings it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores all its state in ``folder`` and resumes from that state on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query on ``stream_df`` with the given trigger, defaulting to ``availableNow``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger_options or {"availableNow": True}))
        )
        with _temporary_defaults(stream_df.sparkSession, _ROCKSDB_SETTINGS):
            return writer.start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch by ``keys``."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/table")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self.changes(batch_df, batch_id), batch_id)
        self.table.compact(
            lambda versions_df: without_old_versions(versions_df, self.keys)
        )

    def result(self) -> DataFrame:
        return newest_versions(self.table.read(), self.keys)
