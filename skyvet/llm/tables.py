"""Intermediate tables in shared storage, and a salted join for skewed keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.workspace import materialize, scratch_path

# Small row groups, with a size check after every row, limit reader and writer memory for multi-megabyte rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key is hot if it exceeds both this fraction of all rows and this row count.
_HOT_SHARE, _HOT_ROWS = 1e-4, 100


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, so the result survives executor loss.

    Shuffle cleanup is enabled during the write, since the upstream shuffle files are not needed afterwards.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a table much smaller than the corpus, coalesced so each repeated scan takes one wave of tasks."""
    return materialize(rows).coalesce(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``store`` function that writes to a new temporary directory, which is deleted on exit."""
    scratch_dir = scratch_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: store(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the materialized table ``groups``, which has one row per key with its row count in ``n_rows``.

    Hot keys are salted with a hash of ``salt_by`` to distribute their rows across tasks. Only the hot keys are
    broadcast. Each accounts for a minimum fraction of the rows, so there are at most 10,000 of them.
    """
    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 0
    n_salts = F.ceil(F.col("n_rows") / max(total_rows * _HOT_SHARE, _HOT_ROWS))
    hot_keys = F.broadcast(
        groups.filter(n_salts > 1).select(key, n_salts.alias("ways"))
    )
    salt = F.coalesce(F.pmod(F.xxhash64(salt_by), "ways"), F.lit(0))
    salted_rows = rows.join(hot_keys, key, "left").withColumn("salt", salt).drop("ways")
    replicated_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_groups.hint("merge"), [key, "salt"], how).drop(
        "salt"
    )
