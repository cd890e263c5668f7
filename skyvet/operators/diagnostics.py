"""Distribution statistics for scores ``p``, grouped by ``keys``. They give early warning of collapse on new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.primitives.joins import join_group_summary
from skyvet.primitives.quantiles import exact_quantiles
from skyvet.primitives.search import with_bucket_index

SUMMARY_LEVELS = {"p_median": 0.5, "p_90": 0.9, "p_99": 0.99}
STANDARD_CUTOFFS = (0.1, 0.2, 0.3, 0.4, 0.5)
HISTOGRAM_BINS = 50


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows where ``p`` is in [0, 1]. Spark orders NaN above 1, so NaN is excluded too."""
    return scores.filter(F.col("p").between(0, 1))


def score_summary(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, mean, and exact median, 90th and 99th percentiles per group."""
    quantiles = exact_quantiles(scores, keys, "p", SUMMARY_LEVELS)
    summary = scores.groupBy(*keys).agg(*_totals()).join(quantiles, list(keys))
    return summary.select(*keys, "scores", "p_min", "p_mean", *SUMMARY_LEVELS, "p_max")


def approx_score_summary(
    scores: DataFrame, keys: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``score_summary`` in a single scan, with a relative rank error of at most ``rank_error``."""
    sketch = F.percentile_approx(
        "p", list(SUMMARY_LEVELS.values()), int(2 / rank_error)
    ).alias("quantiles")
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(SUMMARY_LEVELS)
    ]
    summary = scores.groupBy(*keys).agg(*_totals(), sketch)
    return summary.select(*keys, "scores", "p_min", "p_mean", *quantiles, "p_max")


def score_exceedance(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of scores above each standard cutoff and above ``stored_threshold``."""
    cutoffs = [*(f"{cutoff}D" for cutoff in STANDARD_CUTOFFS), "stored_threshold"]
    count_exprs = [
        f"struct({cutoff_no} AS cutoff_no, {cutoff} AS cutoff, count_if(p > {cutoff}) AS scores_above)"
        for cutoff_no, cutoff in enumerate(cutoffs, start=1)
    ]
    return (
        scores.groupBy(*keys, "stored_threshold")
        .agg(
            F.count("*").alias("scores"),
            F.expr(f"array({', '.join(count_exprs)}) AS counts"),
        )
        .select(*keys, "scores", F.inline("counts"))
        .selectExpr(
            *keys,
            "cutoff_no",
            "cutoff",
            "scores_above",
            "100 * scores_above / scores AS percent_above",
        )
    )


def score_ranges(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``score_count``, ``p_min`` and ``p_max`` per group."""
    return scores.groupBy(*keys).agg(
        F.count("*").alias("score_count"),
        F.min("p").alias("p_min"),
        F.max("p").alias("p_max"),
    )


def score_histogram(
    scores: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Expand the materialized ``score_ranges`` to one row per group and bin, with its edges and ``scores`` count.

    Bins are equal-width and left-closed; the last bin also includes the maximum score. A zero-width
    range is widened by 0.5 on each side.
    """
    bounds = ranges.selectExpr(
        "*",
        "IF(p_min = p_max, p_min - 0.5D, p_min) AS low",
        "IF(p_min = p_max, p_max + 0.5D, p_max) AS high",
    )

    def edge_sql(index_expr: str) -> str:
        return f"low + ({index_expr}) * ((high - low) / {num_bins})"

    joined = join_group_summary(scores.select(*keys, "p"), bounds, keys, "score_count")
    binned = with_bucket_index(
        joined, "bin_no", num_bins - 1, lambda index: f"p >= {edge_sql(index + ' + 1')}"
    )
    return (
        bounds.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .join(binned.groupBy(*keys, "bin_no").count(), [*keys, "bin_no"], "left")
        .selectExpr(
            *ranges.columns,
            "bin_no",
            f"{edge_sql('bin_no')} AS left_edge",
            f"IF(bin_no = {num_bins - 1}, high, {edge_sql('bin_no + 1')}) AS right_edge",
            "coalesce(count, 0) AS scores",
        )
    )


def _totals() -> list[Column]:
    return list(
        map(
            F.expr,
            [
                "count(*) AS scores",
                "min(p) AS p_min",
                "avg(p) AS p_mean",
                "max(p) AS p_max",
            ],
        )
    )
