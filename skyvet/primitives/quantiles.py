"""Compute exact quantiles in two scans with minimal shuffling.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. Here a mergeable
sketch first finds lower and upper bounds for each quantile. The second scan then only counts the
values outside the bounds, and ranks the few within them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.primitives.joins import join_group_summary
from skyvet.primitives.scans import with_preceding_aggregates
from skyvet.workspace import materialize

_SKETCH_ACCURACY = 1_000

# Twice the sketch's guaranteed rank error.
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null ``value_col``, with a quantile column for each of ``levels``.

    Quantile q is at position q * (n - 1) of the n sorted values, with linear interpolation. Keys must
    not be null. ``df`` is scanned twice, so materialize it if it is expensive to compute.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    buckets_df = materialize(_count_buckets(values_df, keys, list(levels.values())))
    ranked_df = with_preceding_aggregates(
        buckets_df, [*keys, "_level"], ["_least"], {"_before": ("sum", "_count")}
    )

    position = F.col("_level") * (F.col("_size") - 1)
    neighbours_df = ranked_df.groupBy(*keys, "_level").agg(
        F.max(_value_at_rank(F.floor(position))).alias("_lower"),
        F.max(_value_at_rank(F.ceil(position))).alias("_upper"),
        F.max(position - F.floor(position)).alias("_fraction"),
    )
    quantile = F.expr("least(_lower + _fraction * (_upper - _lower), _upper)")
    return neighbours_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_level") == level, quantile)).alias(name)
            for name, level in levels.items()
        )
    )


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Count values per group and level in buckets: one below the bounds, one above, and one per distinct value within."""
    levels = sorted(set(map(float, levels)))
    bound_levels = [
        min(max(level + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    bounds_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.percentile_approx("_value", bound_levels, _SKETCH_ACCURACY).alias("_ends"),
    )
    side_sql = "CASE WHEN _value < _ends[2 * _number] THEN -1 WHEN _value > _ends[2 * _number + 1] THEN 1 ELSE 0 END"
    return (
        join_group_summary(values_df, materialize(bounds_df), keys, "_size")
        .select("*", F.posexplode(F.lit(levels)).alias("_number", "_level"))
        .withColumn("_side", F.expr(side_sql))
        .groupBy(
            *keys,
            "_size",
            "_level",
            "_side",
            F.expr("IF(_side = 0, _value, 0) AS _inner_value"),
        )
        .agg(
            F.count("*").alias("_count"),
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
        )
    )


def _value_at_rank(rank: Column) -> Column:
    """Return the value at the zero-based ``rank`` for the bucket that contains it, and null for all other buckets."""
    first_rank = F.col("_before")
    last_rank = F.col("_before") + F.col("_count") - 1
    return (
        F.when(~rank.between(first_rank, last_rank), None)
        .when(
            (rank == first_rank) | (F.col("_least") == F.col("_greatest")),
            F.col("_least"),
        )
        .when(rank == last_rank, F.col("_greatest"))
        .otherwise(
            F.raise_error(
                "A quantile lies outside the bracket that its sketch guarantees."
            )
        )
    )
