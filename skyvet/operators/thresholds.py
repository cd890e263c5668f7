"""Select the probability threshold above which an epoch raises an alarm.

The functions expect a score column ``p`` and, where needed, a label column ``spoofed``, and group by ``keys``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvet.functions import metrics
from skyvet.operators.diagnostics import score_histogram, score_ranges
from skyvet.primitives.joins import join_group_summary
from skyvet.primitives.search import with_bucket_index
from skyvet.workspace import materialize

# Candidate thresholds from 0.05 to 0.94. The step's last digit is needed to reproduce previously saved thresholds.
GRID_START = 0.05
GRID_STEP = 0.010000000000000002
GRID_SIZE = 90

# Histogram valley search bounds: the lower is a probability, the upper a fraction of the maximum score.
MIN_VALLEY_THRESHOLD = 0.05
MAX_VALLEY_THRESHOLD = 0.8


def threshold_sweep(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and spoofed-class ``f1`` at every ``step`` of the threshold grid.

    A single scan buckets the scores by how many candidates they exceed; all steps are derived from the bucket counts.
    """
    bucket_counts_df = (
        with_bucket_index(
            scores_df,
            "exceeded",
            GRID_SIZE,
            lambda step: f"p > {_candidate_threshold_sql(step)}",
        )
        .groupBy(*keys, "exceeded")
        .agg(
            F.expr("count_if(spoofed = 0) AS authentic"),
            F.expr("count_if(spoofed = 1) AS attacked"),
        )
    )
    return (
        bucket_counts_df.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1)))
        )
        .groupBy(*keys, "step")
        .agg(
            F.expr("sum(IF(step < exceeded, 0, authentic)) AS tn"),
            F.expr("sum(IF(step < exceeded, authentic, 0)) AS fp"),
            F.expr("sum(IF(step < exceeded, 0, attacked)) AS fn"),
            F.expr("sum(IF(step < exceeded, attacked, 0)) AS tp"),
        )
        .withColumns(
            {
                "threshold": F.expr(_candidate_threshold_sql("step")),
                "f1": metrics.spoofed_f1(),
            }
        )
    )


def select_best_thresholds(
    sweep_df: DataFrame, keys: Sequence[str], metric_col: str = "f1"
) -> DataFrame:
    """Select the sweep row with the highest ``metric_col`` per group, breaking ties by lowest threshold."""
    value_cols = [name for name in sweep_df.columns if name not in keys]
    best_row = F.min_by(F.struct(*value_cols), F.struct(-F.col(metric_col), "step"))
    return sweep_df.groupBy(*keys).agg(best_row.alias("best")).select(*keys, "best.*")


def tune_threshold(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes spoofed-class F1 for each group, with its confusion matrix."""
    return select_best_thresholds(threshold_sweep(scores_df, keys), keys)


def held_out_thresholds(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each fold, tune the threshold on the other folds and evaluate it on the held-out fold."""
    all_folds = Window.partitionBy(*keys, "step")
    tp, fp, fn = (
        F.sum(name).over(all_folds) - F.col(name) for name in ("tp", "fp", "fn")
    )
    sweep_df = threshold_sweep(scores_df, [*keys, "fold"]).withColumn(
        "others_f1", metrics.safe_divide(2 * tp, 2 * tp + fp + fn)
    )
    return select_best_thresholds(sweep_df, [*keys, "fold"], "others_f1").drop(
        "others_f1"
    )


def adaptive_thresholds(
    scores_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``branch`` and ``threshold`` to ``ranges_df``, which holds each group's ``score_ranges`` and ``stored_threshold``.

    The stored threshold is ``unchanged`` if any score reaches it. Otherwise it moves to the lowest-count histogram bin
    within the search bounds (``valley``) or, if there is no such bin, to half the maximum score (``half_max``).
    """
    ranges_df = materialize(ranges_df)
    is_reached = F.col("p_max") >= F.col("stored_threshold")
    valleys_df = (
        score_histogram(scores_df, ranges_df.filter(~is_reached), keys)
        .filter(
            (F.col("left_edge") >= MIN_VALLEY_THRESHOLD)
            & (F.col("right_edge") <= F.col("p_max") * MAX_VALLEY_THRESHOLD)
        )
        .groupBy(*keys)
        .agg(F.min_by("right_edge", F.struct("scores", "bin_no")).alias("valley"))
    )
    branch = (
        F.when(is_reached, "unchanged")
        .when(F.col("valley").isNotNull(), "valley")
        .otherwise("half_max")
    )
    threshold = F.when(is_reached, F.col("stored_threshold")).otherwise(
        F.coalesce("valley", F.col("p_max") / 2)
    )
    return ranges_df.join(valleys_df, list(keys), "left").select(
        *ranges_df.columns, branch.alias("branch"), threshold.alias("threshold")
    )


def flag_scores(
    scores_df: DataFrame, thresholds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join scores to their group's ``adaptive_thresholds`` row and set ``flagged`` to 1 for those above the threshold."""
    joined_df = join_group_summary(
        scores_df, materialize(thresholds_df), keys, "score_count"
    )
    return joined_df.withColumn("flagged", F.expr("int(p > threshold)"))


def effective_threshold(
    scores_df: DataFrame, stored_threshold: float
) -> tuple[float, str]:
    """Return the adaptive threshold and its branch, treating all of ``scores_df`` as one batch."""
    max_score = scores_df.agg(F.max("p")).first()[0]
    if max_score is None or max_score >= stored_threshold:
        return stored_threshold, "unchanged"
    batch_df = materialize(
        scores_df.select(F.lit(stored_threshold).alias("stored_threshold"), "p")
    )
    result = adaptive_thresholds(
        batch_df, score_ranges(batch_df, ["stored_threshold"]), ["stored_threshold"]
    ).first()
    return result.threshold, result.branch


def _candidate_threshold_sql(step: str) -> str:
    return f"{GRID_START!r}D + {step} * {GRID_STEP!r}D"
