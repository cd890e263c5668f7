"""Classification metrics for scores ``p`` against labels ``spoofed``, grouped by ``keys``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.functions import metrics
from skyvet.operators.diagnostics import filter_valid_scores
from skyvet.operators.thresholds import tune_threshold
from skyvet.primitives.scans import with_preceding_aggregates, with_rank
from skyvet.schema import DEFAULT_THRESHOLD
from skyvet.workspace import materialize


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows that have both a valid probability and a binary label."""
    return filter_valid_scores(scores).filter("spoofed IN (0, 1)")


def confusion_counts(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp``, predicting positive where ``p`` is strictly above ``threshold``."""
    return scores.groupBy(*keys).agg(
        *metrics.confusion_count_aggs(F.col("p") > threshold)
    )


def f1_scores(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class support and F1, and the support-weighted F1."""
    return confusion_counts(scores, keys, threshold).select(
        *keys,
        F.expr("tn + fp AS authentic_support"),
        F.expr("fn + tp AS spoofed_support"),
        metrics.authentic_f1().alias("authentic_f1"),
        metrics.spoofed_f1().alias("spoofed_f1"),
        metrics.weighted_f1().alias("weighted_f1"),
    )


def log_losses(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean log loss, overall and per class."""
    return (
        scores.withColumn("loss", metrics.log_loss())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scores"),
            F.avg("loss").alias("log_loss"),
            F.expr("avg(IF(spoofed = 0, loss, NULL)) AS authentic_loss"),
            F.expr("avg(IF(spoofed = 1, loss, NULL)) AS spoofed_loss"),
        )
    )


def confusion_matrices(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a confusion matrix per ``setting``: the ``default`` threshold and one ``tuned`` on these scores."""
    default = confusion_counts(scores, keys).withColumns(
        {"setting": F.lit("default"), "threshold": F.lit(DEFAULT_THRESHOLD)}
    )
    tuned = tune_threshold(scores, keys).withColumn("setting", F.lit("tuned"))
    columns = [*keys, "setting", "threshold", *metrics.OUTCOMES]
    return default.select(*columns).union(tuned.select(*columns))


def classification_report(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support in four rows per matrix: each class, macro and weighted average."""

    def ratio(numerator: str, denominator: str) -> Column:
        return metrics.safe_divide(F.expr(numerator), F.expr(denominator))

    authentic_metrics = (
        ratio("tn", "tn + fn"),
        ratio("tn", "tn + fp"),
        metrics.authentic_f1(),
    )
    spoofed_metrics = (
        ratio("tp", "tp + fp"),
        ratio("tp", "tp + fn"),
        metrics.spoofed_f1(),
    )
    total = "tn + fp + fn + tp"
    report_lines = {
        "authentic": (authentic_metrics, "tn + fp"),
        "spoofed": (spoofed_metrics, "fn + tp"),
        "macro_avg": (
            [(a + b) / 2 for a, b in zip(authentic_metrics, spoofed_metrics)],
            total,
        ),
        "weighted_avg": (
            list(map(metrics.by_support, authentic_metrics, spoofed_metrics)),
            total,
        ),
    }
    row_structs = [
        F.struct(
            F.lit(label).alias("report_line"),
            *(
                value.alias(name)
                for name, value in zip(
                    ("precision_score", "recall_score", "f1"), values
                )
            ),
            F.expr(support).alias("support"),
        )
        for label, (values, support) in report_lines.items()
    ]
    return matrices.select(
        *keys,
        F.inline(F.array(*row_structs)),
        ratio("tn + tp", total).alias("accuracy"),
    )


def ranking_quality(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision.

    Uses cumulative class counts over the distinct scores to avoid pairwise comparisons.
    """
    counts_by_score = scores.groupBy(*keys, "p").agg(
        F.expr("count_if(spoofed = 0) AS authentic"),
        F.expr("count_if(spoofed = 1) AS attacked"),
    )
    cumulative_aggs = {
        "authentic_above": ("sum", "authentic"),
        "attacked_above": ("sum", "attacked"),
    }
    precision = "(attacked_above + attacked) / (attacked_above + attacked + authentic_above + authentic)"
    u_statistic = "sum(authentic * (attacked_above + attacked / 2))"
    return (
        with_preceding_aggregates(
            materialize(counts_by_score), keys, ["-p"], cumulative_aggs
        )
        .groupBy(*keys)
        .agg(
            F.sum("authentic").alias("authentic_support"),
            F.sum("attacked").alias("spoofed_support"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(authentic)) * sum(attacked)) AS roc_area"
            ),
            F.expr(
                f"try_divide(sum(attacked * ({precision})), sum(attacked)) AS average_precision"
            ),
        )
    )


def calibration(
    scores: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and the observed fraction of spoofed epochs per probability bin."""
    bin_index = F.least(F.floor(F.col("p") * num_bins), F.lit(num_bins - 1)).cast("int")
    return scores.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("scores"),
        F.avg("p").alias("mean_p"),
        F.avg("spoofed").alias("spoofed_share"),
    )


def receiver_errors(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each receiver's errors at ``stored_threshold`` and its rank (``place``) by descending error count."""
    errors = confusion_counts(
        scores, [*keys, "receiver_id"], F.col("stored_threshold")
    ).selectExpr(
        "*",
        "try_divide(fp, fp + tn) AS false_alarm_rate",
        "try_divide(fn, fn + tp) AS miss_rate",
    )
    return with_rank(materialize(errors), keys, ["-(fp + fn)", "receiver_id"], "place")
