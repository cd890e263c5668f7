"""Data quality and volume audits for raw logs, run before training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.functions.numbers import finite_or_null, parse_number
from skyvet.functions.times import DAY, arrival_micros, period_start, whole_seconds
from skyvet.operators.cleaning import is_valid_line, reading_names
from skyvet.primitives.scans import with_preceding_aggregates
from skyvet.schema import EPOCH_KEYS, LINE_KEYS, READING_COLUMNS, SERIES_KEYS, quoted

# 2**16 HyperLogLog registers give a standard error of 0.4%, and near-exact estimates at low cardinality.
_SKETCH_BITS = 16


def cleaning_report(log: DataFrame) -> DataFrame:
    """Count the rows and entire epochs that cleaning drops, per receiver."""
    return (
        log.groupBy(*EPOCH_KEYS)
        .agg(
            F.count("*").alias("lines"), F.count_if(is_valid_line(log)).alias("intact")
        )
        .groupBy("receiver_id")
        .agg(
            F.sum("lines").alias("raw_rows"),
            F.sum("intact").alias("clean_rows"),
            F.count("epoch_time").alias("raw_epochs"),
            F.expr("count(IF(intact > 0, epoch_time, NULL)) AS clean_epochs"),
        )
        .selectExpr(
            "receiver_id",
            "raw_rows",
            "clean_rows",
            "raw_rows - clean_rows AS dropped_rows",
            "raw_epochs",
            "clean_epochs",
            "raw_epochs - clean_epochs AS lost_epochs",
            "(raw_rows - clean_rows) / raw_rows AS dropped_share",
        )
    )


def reading_profile(log: DataFrame) -> DataFrame:
    """Profile each reading column: null, unparseable, infinite, finite and zero counts, and the finite min and max."""
    reading_columns = reading_names(log)
    string_casts = ", ".join(f"string({quoted(name)})" for name in reading_columns)
    profile = (
        log.selectExpr(f"posexplode(array({string_casts})) AS (number, text)")
        .withColumn("parsed", F.expr(parse_number("text")))
        .withColumn("value", F.expr(finite_or_null("parsed")))
        .groupBy("number")
        .agg(
            (F.count("*") - F.count("text")).alias("null_values"),
            (F.count("text") - F.count("parsed")).alias("bad_values"),
            (F.count("parsed") - F.count("value")).alias("infinite_values"),
            F.count("value").alias("finite_values"),
            F.count_if(F.col("value") == 0).alias("zero_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    readings = log.sparkSession.tvf.posexplode(F.lit(reading_columns)).toDF(
        "number", "reading"
    )
    count_columns = [name for name in profile.columns if name.endswith("_values")]
    return (
        readings.join(profile, "number", "left").drop("number").fillna(0, count_columns)
    )


def delivery_audit(log: DataFrame) -> DataFrame:
    """Count null keys, duplicates, conflicts and out-of-order rows per receiver. All shift row-based windows."""
    has_key = F.expr("epoch_time IS NOT NULL AND channel IS NOT NULL")
    lines = log.select(
        *LINE_KEYS,
        arrival_micros(log).alias("arrival"),
        _content_hash(log).alias("content"),
    )

    receiver_stats = (
        lines.groupBy(*EPOCH_KEYS, "channel")
        .agg(
            F.count("*").alias("lines"),
            (F.min("content") != F.max("content")).alias("conflicts"),
            F.max("arrival").alias("arrival"),
        )
        .groupBy("receiver_id")
        .agg(
            F.sum("lines").alias("raw_rows"),
            F.sum(F.when(has_key, 0).otherwise(F.col("lines"))).alias("unkeyed_rows"),
            F.sum(F.when(has_key, F.col("lines") - 1).otherwise(0)).alias(
                "surplus_rows"
            ),
            F.count_if(has_key & F.col("conflicts")).alias("conflicting_slots"),
            F.max(
                F.when(has_key, whole_seconds(F.col("arrival")) - F.col("epoch_time"))
            ).alias("max_delay_s"),
        )
    )

    # Scan each series by descending event time, then descending arrival, so rows with the same epoch_time are never
    # out of order relative to each other.
    descending_order = ["-epoch_time", "-arrival", "line_id"]
    out_of_order_counts = (
        with_preceding_aggregates(
            lines.filter(has_key).drop("content"),
            SERIES_KEYS,
            descending_order,
            {"first_later": ("min", "arrival")},
        )
        .groupBy("receiver_id")
        .agg(F.expr("count_if(first_later < arrival) AS out_of_order_rows"))
    )
    return receiver_stats.join(out_of_order_counts, "receiver_id", "left").selectExpr(
        "receiver_id",
        "raw_rows",
        "unkeyed_rows",
        "surplus_rows",
        "conflicting_slots",
        "coalesce(out_of_order_rows, 0) AS out_of_order_rows",
        "max_delay_s",
    )


def approx_daily_coverage(log: DataFrame) -> DataFrame:
    """Return daily row counts and approximate distinct epoch and receiver counts. Only HLL sketches are shuffled."""

    def approx_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    epoch_hash = F.xxhash64(*EPOCH_KEYS)
    return (
        log.filter("epoch_time IS NOT NULL")
        .groupBy(period_start(F.col("epoch_time"), DAY).alias("day_start"))
        .agg(
            F.count("*").alias("raw_rows"),
            approx_distinct(epoch_hash).alias("epochs"),
            approx_distinct(F.when(F.col("spoofed") == 1, epoch_hash)).alias(
                "spoofed_epochs"
            ),
            approx_distinct(F.col("receiver_id")).alias("receivers"),
        )
    )


def _content_hash(log: DataFrame) -> Column:
    """Return a 64-bit hash of a row's readings and label, to avoid shuffling the raw strings.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed too.
    """
    content_columns = [
        name for name in (*READING_COLUMNS, "spoofed") if name in log.columns
    ]
    return F.expr(
        f"xxhash64({', '.join(f'isnull({name}), {name}' for name in content_columns)})"
    )
