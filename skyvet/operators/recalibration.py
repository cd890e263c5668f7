"""Calibrate raw scores to attack probabilities using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same curve in any merge order. Each slice of
the scores is therefore pooled independently, and only the few remaining blocks are merged across slices.
A curve is a table of knots ``p`` and ``calibrated_p``: linear between knots and constant outside their range.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvet.functions import metrics
from skyvet.operators.evaluation import filter_labelled_scores
from skyvet.primitives.joins import get_broadcast_limit, join_group_summary
from skyvet.primitives.search import with_bucket_index
from skyvet.primitives.slices import SLICE, plan_slices
from skyvet.schema import quoted
from skyvet.workspace import materialize

_SLICES_PER_MERGE = 32


def fit_isotonic_curves(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing curve to each group's labels and return its knots. Keys must not be null."""
    score_counts = materialize(
        filter_labelled_scores(scores)
        .groupBy(*keys, F.col("p").alias("least"))
        .agg(
            F.max("p").alias("greatest"),
            F.count("*").alias("scores"),
            F.sum("spoofed").alias("attacks"),
        )
    )
    slices = plan_slices(score_counts, keys, ["least"])
    blocks = _pool_adjacent_violators(slices.assign(score_counts), keys)
    last_slice = slices.most_cuts
    while last_slice:
        blocks = _pool_adjacent_violators(
            blocks.withColumn(SLICE, F.expr(f"{SLICE} DIV {_SLICES_PER_MERGE}")), keys
        )
        last_slice //= _SLICES_PER_MERGE
    endpoints_sql = "explode(array_distinct(array(least, greatest))) AS p"
    return blocks.selectExpr(*keys, endpoints_sql, "attacks / scores AS calibrated_p")


def apply_isotonic_curves(
    scores: DataFrame, curves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_p`` by interpolating the group's curve at ``p``; null if the curve or score is missing."""
    knots = F.sort_array(
        F.collect_list(F.struct("p", F.col("calibrated_p").alias("value")))
    )
    knots_df = materialize(curves.groupBy(*keys).agg(knots.alias("_knots")))
    total_knots, max_knots = (
        knots_df.selectExpr("sum(size(_knots))", "max(size(_knots))").fillna(0).first()
    )
    if total_knots <= get_broadcast_limit(curves):
        joined = scores.join(F.broadcast(knots_df), list(keys), "left")
    else:
        num_salts = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = scores.withColumn(
            "_salt", F.pmod(F.hash(*map(quoted, scores.columns)), F.lit(num_salts))
        )
        replicated_knots = knots_df.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        joined = salted.join(replicated_knots.hint("merge"), [*keys, "_salt"], "left")

    bucketed = with_bucket_index(
        joined, "_passed", max_knots, lambda index: f"get(_knots, {index}).p <= p"
    )
    lower = F.expr("get(_knots, greatest(_passed - 1, 0))")
    upper = F.expr("get(_knots, _passed)")
    delta = F.try_divide(F.col("p") - lower.p, upper.p - lower.p) * (
        upper.value - lower.value
    )
    calibrated = F.when(
        F.col("p").between(0, 1), lower.value + F.coalesce(delta, F.lit(0.0))
    )
    # explode_outer blocks predicate pushdown into the search, where each step would multiply the predicate's size.
    return bucketed.select(
        *map(quoted, scores.columns),
        F.explode_outer(F.array(calibrated)).alias("calibrated_p"),
    )


def calibrate_out_of_fold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated_p`` using a curve fitted on the group's other folds.

    ``scores`` is scanned three times, so it should be materialized first.
    """
    folds = materialize(
        scores.groupBy(*keys).agg(
            F.collect_set("fold").alias("_folds"), F.count("*").alias("_size")
        )
    )
    train_scores = join_group_summary(scores, folds, keys, "_size").select(
        *keys, F.expr("explode(array_remove(_folds, fold)) AS fold"), "spoofed", "p"
    )
    return apply_isotonic_curves(
        scores, fit_isotonic_curves(train_scores, [*keys, "fold"]), [*keys, "fold"]
    )


def compare_calibration_loss(calibrated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the log loss before and after calibration, over the labelled rows that have both scores."""
    return (
        filter_labelled_scores(calibrated.filter("calibrated_p IS NOT NULL"))
        .withColumn("_before", metrics.log_loss())
        .withColumn("p", F.col("calibrated_p"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scores"),
            F.avg("_before").alias("log_loss_before"),
            F.avg(metrics.log_loss()).alias("log_loss_after"),
        )
    )


def _pool_adjacent_violators(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks within each slice until their attack rates are strictly increasing."""

    def pool_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("least")
        cum_counts, cum_attacks = (
            np.append(0, np.cumsum(table[name].to_numpy()))
            for name in ("scores", "attacks")
        )
        edges = np.arange(len(table) + 1)
        while not (
            is_increasing := np.diff(
                np.diff(cum_attacks[edges]) / np.diff(cum_counts[edges])
            )
            > 0
        ).all():
            edges = edges[np.r_[True, is_increasing, True]]
        return pa.table(
            {
                **{name: table[name].take(edges[:-1]) for name in table.column_names},
                "greatest": table["greatest"].take(edges[1:] - 1),
                "scores": np.diff(cum_counts[edges]),
                "attacks": np.diff(cum_attacks[edges]),
            }
        )

    return blocks.groupBy(*keys, SLICE).applyInArrow(pool_blocks, blocks.schema)
