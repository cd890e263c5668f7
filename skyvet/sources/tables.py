"""Helpers for reading Parquet tables and creating small local DataFrames."""

from collections.abc import Iterable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Convert in batches because Python records use far more memory than the same rows in Arrow.
_RECORDS_PER_BATCH = 10_000


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    records = (dict(zip(schema.names, row)) for row in rows)
    arrow_tables = [
        pa.Table.from_pylist(list(batch), arrow_schema)
        for batch in batched(records, _RECORDS_PER_BATCH)
    ]
    return spark.createDataFrame(
        pa.concat_tables(arrow_tables or [arrow_schema.empty_table()]), schema
    )
