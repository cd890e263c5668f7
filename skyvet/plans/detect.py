"""Batch inference job: score a raw log with a saved detector and write the predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.operators import diagnostics, scoring
from skyvet.plans.prepare import load_and_profile_log
from skyvet.sources.detectors import load_detector
from skyvet.sources.predictions import write_predictions
from skyvet.sources.reports import Reports
from skyvet.workspace import materialize


@dataclass(frozen=True)
class DetectionResult:
    """The per-epoch predictions and reports of a detection run."""

    predictions: DataFrame
    reports: Reports


def detect_spoofing(
    spark: SparkSession,
    log: str | DataFrame,
    detector_path: str,
    predictions_path: str,
    adaptive: bool = True,
    single_file: bool = False,
) -> DetectionResult:
    """Score a log with the current detector at ``detector_path`` and write the predictions as CSV.

    Set ``adaptive`` to False to keep the saved threshold even if no score reaches it.
    """
    reports = Reports()
    detector = load_detector(spark, detector_path)
    profiled_log = load_and_profile_log(spark, log, reports, labelled=False)
    features = profiled_log.features()
    reports.add(
        "feature_alignment", [scoring.feature_mismatch(features.names, detector)]
    )

    scored = scoring.score_epochs(features, detector, adaptive)
    predictions_df = scoring.complete_predictions(
        profiled_log.lines, scored.scores, scored.threshold
    )
    predictions_df = materialize(
        predictions_df.withColumn("detector_id", F.lit(detector.detector_id))
    )
    reports.add(
        "output",
        [{"folder": write_predictions(predictions_df, predictions_path, single_file)}],
    )

    scores_df = predictions_df.filter("scored").select(
        "detector_id",
        F.lit(detector.threshold).alias("stored_threshold"),
        F.col("confidence").alias("p"),
    )
    reports.add("scores", diagnostics.score_summary(scores_df, ["detector_id"]))
    reports.add("exceedance", diagnostics.score_exceedance(scores_df, ["detector_id"]))
    reports.add(
        "threshold",
        [
            {
                "stored": detector.threshold,
                "used": scored.threshold,
                "branch": scored.branch,
            }
        ],
    )
    reports.add("alarms", scoring.alarm_summary(predictions_df))
    return DetectionResult(predictions_df.drop("detector_id"), reports)
