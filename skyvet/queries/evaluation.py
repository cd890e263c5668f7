"""Queries that evaluate saved detectors using their archived validation scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.operators import diagnostics, episodes, evaluation, thresholds
from skyvet.operators.registry import with_stored_threshold
from skyvet.plans.recalibrate import recalibrate
from skyvet.schema import EPOCH_KEYS
from skyvet.sources.detectors import (
    read_detectors,
    read_thresholds,
    read_validation_scores,
    write_thresholds,
)
from skyvet.workspace import materialize, scratch_path

_DETECTOR_KEYS = ["detector_id"]
_FOLD_KEYS = ["detector_id", "fold"]


def fold_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and weighted F1 at the default threshold for each detector and fold."""
    return evaluation.f1_scores(_read_labelled_scores(spark, data_dir), _FOLD_KEYS)


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-class log loss for each detector and fold."""
    return evaluation.log_losses(_read_labelled_scores(spark, data_dir), _FOLD_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's spoofed-class F1 at all 90 candidate thresholds."""
    sweep = thresholds.threshold_sweep(
        _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )
    return sweep.select(*_DETECTOR_KEYS, "step", "threshold", "tp", "fp", "fn", "f1")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each detector's best threshold to JSON, then read it back and return it."""
    best_thresholds = materialize(
        thresholds.tune_threshold(
            _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
        )
    )
    path = scratch_path(spark, "thresholds")
    write_thresholds(best_thresholds, path)
    stored_thresholds = best_thresholds.drop("threshold").join(
        read_thresholds(spark, path), _DETECTOR_KEYS
    )
    return stored_thresholds.select(*_DETECTOR_KEYS, "step", "threshold", "f1")


def held_out_threshold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for each detector and fold using a threshold tuned on the other folds."""
    results = thresholds.held_out_thresholds(
        _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )
    return results.select(*_FOLD_KEYS, "step", "threshold", "tp", "fp", "fn", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix at the default and tuned thresholds."""
    return evaluation.confusion_matrices(
        _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's per-class precision, recall and F1 at the default and tuned thresholds."""
    return evaluation.classification_report(
        confusion_matrix(spark, data_dir), [*_DETECTOR_KEYS, "setting"]
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC and average precision."""
    return evaluation.ranking_quality(
        _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed spoofing rate in ten equal-width probability bins for each detector."""
    return evaluation.calibration(
        _read_labelled_scores(spark, data_dir), _DETECTOR_KEYS
    )


def recalibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each detector's calibration curve and return its out-of-fold calibrated scores."""
    return recalibrate(spark, data_dir, scratch_path(spark, "curves")).scores


def receiver_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receivers by total false positives and false negatives for each detector."""
    return evaluation.receiver_errors(
        _with_threshold(_read_labelled_scores(spark, data_dir), data_dir),
        _DETECTOR_KEYS,
    )


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection status and delay for each detector and labelled attack."""
    scores = read_validation_scores(spark, data_dir)
    return episodes.attack_detection_delay(_with_threshold(scores, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact percentiles of each detector's scores."""
    return diagnostics.score_summary(
        _read_valid_scores(spark, data_dir), _DETECTOR_KEYS
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and approximate percentiles of each detector's scores in a single scan."""
    return diagnostics.approx_score_summary(
        _read_valid_scores(spark, data_dir), _DETECTOR_KEYS
    )


def score_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's scores above five standard cutoffs and above its stored threshold."""
    return diagnostics.score_exceedance(
        _with_threshold(_read_valid_scores(spark, data_dir), data_dir), _DETECTOR_KEYS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each detector's scores with 50 equal-width bins."""
    scores = _read_valid_scores(spark, data_dir)
    ranges = materialize(diagnostics.score_ranges(scores, _DETECTOR_KEYS))
    histogram = diagnostics.score_histogram(scores, ranges, _DETECTOR_KEYS)
    return histogram.select(
        *_DETECTOR_KEYS, "bin_no", "left_edge", "right_edge", "scores"
    )


def adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each detector's threshold, with a fallback for compressed scores, and count the scores above it."""
    flagged = _flag_adaptively(
        _read_valid_scores(spark, data_dir), data_dir, _DETECTOR_KEYS
    )
    threshold_columns = ("stored_threshold", "p_max", "branch", "threshold")
    return flagged.groupBy(*_DETECTOR_KEYS, *threshold_columns).agg(
        F.sum("flagged").alias("flagged")
    )


def receiver_adaptive_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify scores using per-receiver adaptive thresholds and mark the alarms forced by the fallback."""
    scores = materialize(
        _read_valid_scores(spark, data_dir)
        .select(*_DETECTOR_KEYS, *EPOCH_KEYS, "p")
        .distinct()
    )
    flagged = _flag_adaptively(scores, data_dir, [*_DETECTOR_KEYS, "receiver_id"])
    forced_expr = "flagged = 1 AND branch != 'unchanged' AS forced"
    return flagged.selectExpr(
        *_DETECTOR_KEYS, *EPOCH_KEYS, "branch", "threshold", "flagged", forced_expr
    )


def _flag_adaptively(scores: DataFrame, data_dir: str, keys: list[str]) -> DataFrame:
    ranges = _with_threshold(diagnostics.score_ranges(scores, keys), data_dir)
    return thresholds.flag_scores(
        scores, thresholds.adaptive_thresholds(scores, ranges, keys), keys
    )


def _with_threshold(df: DataFrame, data_dir: str) -> DataFrame:
    return with_stored_threshold(df, read_detectors(df.sparkSession, data_dir))


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.filter_valid_scores(read_validation_scores(spark, data_dir))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_scores(read_validation_scores(spark, data_dir))
