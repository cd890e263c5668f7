"""Queries that apply the saved detectors to the logs."""

from pyspark.sql import DataFrame, SparkSession

from skyvet.operators import episodes, scoring
from skyvet.operators.evaluation import log_losses
from skyvet.operators.features import epoch_features, feature_names
from skyvet.plans import detect
from skyvet.plans.ingest import ingest_uploads
from skyvet.queries.inputs import resolve_log_path, scoring_log, training_log
from skyvet.schema import EPOCH_KEYS
from skyvet.sources.detectors import load_detector, read_registry
from skyvet.sources.reports import Reports
from skyvet.sources.tables import table_path
from skyvet.workspace import scratch_path


def load_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved detector with its load status, its effective threshold and whether it is the current one."""
    return read_registry(spark, data_dir).overview()


def stored_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of each usable detector."""
    return read_registry(spark, data_dir).top_features()


def feature_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring log's missing and extra features per usable detector, and the tree splits that use them."""
    return read_registry(spark, data_dir).alignment_report(
        feature_names(scoring_log(spark, data_dir))
    )


def aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring epochs with exactly the features the current detector expects, in the expected order."""
    detector = load_detector(spark, data_dir)
    features = epoch_features(scoring_log(spark, data_dir))
    Reports().add(
        "feature_alignment", [scoring.feature_mismatch(features.names, detector)]
    )
    return features.aligned(detector.feature_names).rows


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current detector's mean probability and ensemble disagreement for each clean scoring epoch."""
    detector = load_detector(spark, data_dir)
    return scoring.ensemble_scores(
        epoch_features(scoring_log(spark, data_dir)), detector, keep_features=False
    )


def detect_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current detector's prediction for every epoch of the scoring log."""
    log_path = resolve_log_path(spark, data_dir, "scoring_log")
    detection = detect.detect_spoofing(
        spark, log_path, data_dir, scratch_path(spark, "predictions")
    )
    return detection.predictions.select(*EPOCH_KEYS, "spoofed", "confidence")


def detect_in_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files, then write and return a prediction for every epoch of the accepted files.

    A receiver's files are treated as one log, so its windows span file boundaries. An epoch whose
    lines are all corrupt is classified as authentic with confidence 0.
    """
    store = ingest_uploads(
        spark, table_path(data_dir, "log_uploads"), scratch_path(spark, "uploads")
    )
    detection = detect.detect_spoofing(
        spark, store.log(), data_dir, scratch_path(spark, "predictions")
    )
    return detection.predictions.select(*EPOCH_KEYS, "spoofed", "confidence")


def alarm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unscored epochs, alarms and alarm rate for each receiver in the scoring log."""
    log_df = scoring_log(spark, data_dir)
    scored_log = scoring.score_log(log_df, load_detector(spark, data_dir))
    return scoring.alarm_summary(
        scoring.complete_predictions(log_df, scored_log.scores, scored_log.threshold),
        ["receiver_id"],
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the scoring log's alarms into episodes, each with the other receivers that had concurrent alarms."""
    scored_log = scoring.score_log(
        scoring_log(spark, data_dir), load_detector(spark, data_dir)
    )
    return episodes.alarm_episodes(scored_log.alarms())


def explain_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by decision-path contribution for each alarm in the scoring log."""
    return scoring.explain_alarms(
        epoch_features(scoring_log(spark, data_dir)), load_detector(spark, data_dir)
    )


def alarm_channel_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each alarm in the scoring log, excluding one channel at a time, to check if it depends on a single one."""
    return scoring.exclude_channels(
        scoring_log(spark, data_dir), load_detector(spark, data_dir)
    )


def backtest_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each usable detector's prediction errors on the labelled log."""
    return scoring.backtest(
        epoch_features(training_log(spark, data_dir)), read_registry(spark, data_dir)
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current detector's alarms on the scoring log with each other usable detector's, per receiver."""
    return scoring.compare_with_current(
        epoch_features(scoring_log(spark, data_dir)), read_registry(spark, data_dir)
    )


def stored_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the current detector's models on the labelled log, at intervals of 50 trees."""
    forest = load_detector(spark, data_dir).forest
    scores_df = forest.stage_scores(
        epoch_features(training_log(spark, data_dir)), forest.stages()
    )
    losses_df = log_losses(scores_df, ["model_fold", "last_tree"])
    return losses_df.selectExpr(
        "model_fold AS fold", "last_tree AS round_no", "scores AS epochs", "log_loss"
    )
