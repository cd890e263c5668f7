"""Binary search as a chain of projections, which stays inside whole-stage code generation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_bucket_index(
    df: DataFrame, output_col: str, edge_count: int, predicate: Callable[[str], str]
) -> DataFrame:
    """Add ``output_col`` with each row's bucket index: how many of the ``edge_count`` ascending edges it has passed.

    ``predicate`` maps the SQL expression for a zero-based edge index to an SQL condition. Rows are compared
    directly with the edges, so floating-point division can't put a value in the wrong bucket.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(edge_count.bit_length())):
        probe = f"({output_col} + {2**power - 1})"
        df = df.withColumn(
            output_col,
            F.expr(
                f"IF({probe} < {edge_count} AND {predicate(probe)}, {probe} + 1, {output_col})"
            ),
        )
    return df
