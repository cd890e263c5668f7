"""Compare Spark results with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "training_log",
    "scoring_log",
    "log_uploads",
    "validation_scores",
    "detectors",
    "fold_models",
    "tree_nodes",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, comparing floats with ``rtol=1e-9`` and ``atol=1e-7``."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(expected_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])
