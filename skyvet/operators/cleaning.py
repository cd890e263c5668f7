"""Parse the readings of a raw tracking log and drop corrupt lines.

Cleaning is row by row, so it works on both batch and streaming DataFrames. Readings may be
string or numeric columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyvet.functions.numbers import finite_or_null, parse_number
from skyvet.schema import METADATA_COLUMNS, REQUIRED_READINGS, quoted


def reading_names(log: DataFrame, passthrough_cols: Sequence[str] = ()) -> list[str]:
    """Return the reading column names, including receiver-specific ones and excluding ``passthrough_cols``."""
    return [
        name
        for name in log.columns
        if name not in (*METADATA_COLUMNS, *passthrough_cols)
    ]


def reading_value_sql(log: DataFrame, name: str) -> str:
    """Build SQL that converts a reading to a double. Missing values become null and infinities are preserved."""
    if isinstance(log.schema[name].dataType, StringType):
        return parse_number(quoted(name))
    return f"nanvl(try_cast({quoted(name)} AS DOUBLE), NULL)"


def is_valid_line(log: DataFrame) -> Column:
    """Return a predicate for lines with both a range and a Doppler value. Infinite values count as present."""
    return F.expr(
        " AND ".join(
            f"isnotnull({reading_value_sql(log, name)})" for name in REQUIRED_READINGS
        )
    )


def parse_readings(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named readings as doubles. Infinities are preserved so ``is_valid_line`` still works on the result."""
    return _replace_readings(
        log, {name: reading_value_sql(log, name) for name in names}
    )


def drop_corrupt_lines(log: DataFrame) -> DataFrame:
    """Drop lines that lack a required reading. Duplicate, late and idle lines are kept."""
    return log.filter(is_valid_line(log))


def nullify_infinities(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace infinite values with null in the named readings, which must already be parsed."""
    return _replace_readings(
        lines, {name: finite_or_null(quoted(name)) for name in names}
    )


def clean_log(log: DataFrame) -> DataFrame:
    """Return the valid lines of a log, with every reading converted to a finite double or null."""
    names = reading_names(log)
    return nullify_infinities(parse_readings(drop_corrupt_lines(log), names), names)


def line_counts(log: DataFrame, *keys: str) -> DataFrame:
    """Count total and corrupt lines, optionally grouped by ``keys``. Only the required readings are parsed."""
    corrupt_count = F.count_if(~is_valid_line(log)).alias("corrupt_rows_dropped")
    return log.groupBy(*keys).agg(F.count("*").alias("rows_read"), corrupt_count)


def _replace_readings(log: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return log.selectExpr(
        *(f"{exprs.get(name, quoted(name))} AS {quoted(name)}" for name in log.columns)
    )
