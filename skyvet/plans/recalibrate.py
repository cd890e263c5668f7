"""Fit and persist calibration curves from held-out scores, and apply them to new scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyvet.operators import recalibration
from skyvet.sources.detectors import read_validation_scores
from skyvet.sources.files import require_path
from skyvet.sources.reports import Reports
from skyvet.workspace import materialize

_DETECTOR_KEYS = ["detector_id"]


@dataclass(frozen=True)
class RecalibrationResult:
    """Held-out scores with their out-of-fold calibrated probabilities, plus the run's reports."""

    scores: DataFrame
    reports: Reports


def recalibrate(
    spark: SparkSession, archive_path: str, curves_path: str
) -> RecalibrationResult:
    """Fit a curve per detector on all folds, write the curves to a new table, and cross-validate the calibration.

    Duplicate rows and scores outside [0, 1] are dropped.
    """
    validation_df = read_validation_scores(spark, archive_path).filter(
        "p BETWEEN 0 AND 1"
    )
    scores_df = materialize(validation_df.distinct())
    reports = Reports()
    recalibration.fit_isotonic_curves(scores_df, _DETECTOR_KEYS).write.parquet(
        curves_path
    )
    out_of_fold_df = recalibration.calibrate_out_of_fold(scores_df, _DETECTOR_KEYS)
    reports.add(
        "held_out_loss",
        recalibration.compare_calibration_loss(out_of_fold_df, _DETECTOR_KEYS).orderBy(
            *_DETECTOR_KEYS
        ),
    )
    return RecalibrationResult(out_of_fold_df, reports)


def calibrate_scores(scores_df: DataFrame, curves_path: str) -> DataFrame:
    """Add ``calibrated_p`` to rows with ``detector_id`` and ``p``, using the curves written by ``recalibrate``."""
    require_path(scores_df.sparkSession, curves_path, "table of calibration curves")
    return recalibration.apply_isotonic_curves(
        scores_df, scores_df.sparkSession.read.parquet(curves_path), _DETECTOR_KEYS
    )
