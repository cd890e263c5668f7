"""Read tracking logs from Parquet tables or CSV files with a header."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.schema import LINE_KEYS, MEASUREMENT_COLUMNS
from skyvet.sources.files import first_data_file
from skyvet.sources.reports import Reports


def read_log(
    spark: SparkSession,
    path: str,
    receiver_id: int = 0,
    time_type: str | None = None,
    part: int | None = None,
    reports: Reports | None = None,
) -> DataFrame:
    """Read a tracking log, resolving columns by name and leaving readings unparsed.

    The ``receiver_id`` and ``line_id`` columns are optional in CSV logs. They default to the ``receiver_id``
    argument and a key ordered by file name and row position. When reading a log in several parts, pass an
    increasing ``part`` number to keep line IDs unique. All files must have the same header; use
    ``skyvet.plans.ingest`` for files with different headers.

    CSV keys are validated up front so that no line is silently dropped or merged. Non-integer IDs raise
    an error. Times are parsed as numbers, or as timestamps if none is numeric. They are cast to integers
    unless any has a fractional part or ``time_type`` specifies a SQL type. Unparseable times are reported,
    and a non-empty log with no valid time raises an error.
    """
    file_name = first_data_file(spark, path)
    if file_name is None:
        raise FileNotFoundError(f"There is no tracking log at {path}.")
    if ".csv" not in file_name.lower():
        return conform_log(spark.read.parquet(path))

    raw_df = _normalize_column_names(
        spark.read.csv(path, header=True, enforceSchema=False)
    )
    defaults = {
        "receiver_id": F.lit(receiver_id).cast("bigint"),
        "line_id": _line_order_key(raw_df, part),
    }
    id_cols = {
        name: _parse_integer(name) for name in defaults if name in raw_df.columns
    }
    log_df = conform_log(
        raw_df.withColumns(
            {name: col for name, col in defaults.items() if name not in id_cols}
        )
    )
    typed_cols = {
        **id_cols,
        "epoch_time": _validate_keys(
            log_df, id_cols, time_type, Reports() if reports is None else reports
        ),
        "received_at": F.col("received_at").try_cast("timestamp_ntz"),
        "spoofed": F.col("spoofed").try_cast("double").try_cast("int"),
    }
    return log_df.withColumns(
        {name: col for name, col in typed_cols.items() if name in log_df.columns}
    )


def _line_order_key(raw_df: DataFrame, part: int | None) -> Column:
    """Build a sort key that preserves line order.

    Spark reads larger files first, so the file path must precede the row ID in the key.
    """
    part_cols = [] if part is None else [F.lit(part).cast("bigint").alias("part")]
    row_id = F.monotonically_increasing_id().alias("number")
    if not part_cols and len(raw_df.inputFiles()) == 1:
        return row_id
    return F.struct(
        *part_cols, "_metadata.file_path", "_metadata.file_block_start", row_id
    )


def _parse_integer(col_name: str) -> Column:
    """Parse an integer column, accepting values like 17.0, which many tools write when a column contains nulls."""
    return F.regexp_replace(col_name, r"\.0*\s*\z", "").try_cast("bigint")


def _validate_keys(
    log_df: DataFrame,
    id_cols: dict[str, Column],
    time_type: str | None,
    reports: Reports,
) -> Column:
    """Validate the keys of a CSV log in a single scan and return the expression that parses ``epoch_time``."""
    time_col = F.col("epoch_time")
    numeric_seconds, timestamp_seconds = (
        col.try_cast("decimal(27, 9)")
        for col in (time_col, time_col.try_cast("timestamp"))
    )
    counts = log_df.agg(
        F.count("*").alias("lines"),
        F.count(time_col).alias("times"),
        F.count(time_col.try_cast(time_type) if time_type else numeric_seconds).alias(
            "numbers"
        ),
        F.count(timestamp_seconds).alias("moments"),
        F.count_if(F.coalesce(numeric_seconds, timestamp_seconds) % 1 != 0).alias(
            "fractions"
        ),
        *(F.count_if(col.isNull()).alias(name) for name, col in id_cols.items()),
    ).first()
    for name in id_cols:
        if counts[name]:
            raise ValueError(
                f"The {name} of {counts[name]} lines of the tracking log is not a whole number."
            )
    parsed_count, seconds = (
        (counts.numbers, numeric_seconds)
        if counts.numbers or time_type
        else (counts.moments, timestamp_seconds)
    )
    if counts.lines and not parsed_count:
        raise ValueError(
            f"None of the {counts.lines} lines of the tracking log has a readable time."
        )
    reports.add(
        "csv_times",
        [
            {
                "absent": counts.lines - counts.times,
                "unreadable": counts.times - parsed_count,
            }
        ],
    )
    return (
        time_col.try_cast(time_type)
        if time_type
        else seconds.cast("double" if counts.fractions else "bigint")
    )


def conform_log(log_df: DataFrame) -> DataFrame:
    """Normalize a log's column names and raise an error if any key or measurement column is missing.

    Matching ignores case and surrounding whitespace, and ``time`` is accepted as an alias for ``epoch_time``.
    """
    log_df = _normalize_column_names(log_df)
    missing_cols = [
        name
        for name in (*LINE_KEYS, *MEASUREMENT_COLUMNS)
        if name not in log_df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"The tracking log lacks these columns: {', '.join(missing_cols)}."
        )
    return (
        log_df
        if "prn" in log_df.columns
        else log_df.withColumn("prn", F.lit(None).cast("string"))
    )


def _normalize_column_names(log_df: DataFrame) -> DataFrame:
    names = [name.strip().lower() for name in log_df.columns]
    if "epoch_time" not in names:
        names = ["epoch_time" if name == "time" else name for name in names]
    duplicate_cols = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_cols:
        raise ValueError(
            f"The tracking log has these columns more than once: {', '.join(duplicate_cols)}."
        )
    return log_df if names == log_df.columns else log_df.toDF(*names)
