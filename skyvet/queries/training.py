"""Cross-validation, training and experiment queries on the labelled log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyvet.operators import folds
from skyvet.operators.boosting import (
    BoostingParams,
    TrainingSet,
    fit_forest,
    fold_plans,
    held_out_scores,
)
from skyvet.operators.features import EpochFeatures
from skyvet.operators.sky import epoch_labels
from skyvet.plans import experiments, retrain, train
from skyvet.plans.detect import detect_spoofing
from skyvet.plans.prepare import build_features
from skyvet.queries.inputs import resolve_log_path, training_log
from skyvet.schema import EPOCH_KEYS
from skyvet.sources.detectors import copy_archive
from skyvet.sources.tables import table_path
from skyvet.workspace import scratch_path

_DEFAULT_PARAMS = BoostingParams()

# Start times of weeks 2 to 5 of the training log, in Unix seconds.
WEEKLY_CUTOFFS = tuple(
    int(datetime(2025, 3, day, tzinfo=UTC).timestamp()) for day in (9, 16, 23, 30)
)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of authentic and spoofed training epochs."""
    return folds.class_distribution(epoch_labels(training_log(spark, data_dir)))


def temporal_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean training epoch a chronological rank and a temporal block."""
    return folds.with_temporal_blocks(
        epoch_labels(training_log(spark, data_dir)).select(*EPOCH_KEYS)
    )


def stratified_block_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temporal block with its class counts and assigned fold."""
    return folds.plan_time_folds(epoch_labels(training_log(spark, data_dir))).blocks


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weight that balances each fold's training set."""
    return folds.fold_class_weights(stratified_block_folds(spark, data_dir))


def fold_boundary_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold's training epochs whose feature windows overlap its validation set."""
    return folds.fold_boundary_leakage(training_log(spark, data_dir))


def train_detector(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Train and save a detector from the stored feature table, and return each epoch's out-of-fold score."""
    work_dir = scratch_path(spark, "training")
    build_features(
        spark, resolve_log_path(spark, data_dir, "training_log"), f"{work_dir}/features"
    )
    return train.train_detector(
        spark, f"{work_dir}/features", f"{work_dir}/detector", params
    ).scores


def train_from_logs(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Train and save a detector end to end from the raw log, and return a summary per fold."""
    work_dir = scratch_path(spark, "training")
    log_path = resolve_log_path(spark, data_dir, "training_log")
    return train.train_from_logs(
        spark, log_path, f"{work_dir}/features", f"{work_dir}/detector", params
    ).folds


def train_and_detect(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Train and save a detector, then run inference on the scoring log using only the saved artifacts."""
    work_dir = scratch_path(spark, "training")
    training_path, scoring_path = (
        resolve_log_path(spark, data_dir, name)
        for name in ("training_log", "scoring_log")
    )
    train.train_from_logs(
        spark, training_path, f"{work_dir}/features", f"{work_dir}/detector", params
    )
    return detect_spoofing(
        spark, scoring_path, f"{work_dir}/detector", f"{work_dir}/predictions"
    ).predictions


def retrain_and_publish(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Retrain on the current detector's top features and compare all detectors on the uploads.

    The retrained detector is published to a copy of the archive.
    """
    archive_dir = scratch_path(spark, "archive")
    copy_archive(spark, data_dir, archive_dir)
    log_path = resolve_log_path(spark, data_dir, "training_log")
    uploads_path = table_path(data_dir, "log_uploads")
    return retrain.retrain_and_publish(
        spark, log_path, uploads_path, archive_dir, params=params
    ).comparison


def replay_weekly_retraining(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a model trained only on lines received before that week."""
    return retrain.replay_retraining(
        spark, training_log(spark, data_dir), WEEKLY_CUTOFFS, params
    ).scores


def validation_loss_curve(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Fit the fold models and return each model's validation log loss after every 50 trees."""
    training_set = TrainingSet.by_time(_build_training_features(spark, data_dir))
    forest = fit_forest(training_set, fold_plans(params))
    return train.loss_curve(held_out_scores(training_set, forest, forest.stages()))


def trained_top_features(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Fit the fold models and return the top 20 features by importance."""
    training_set = TrainingSet.by_time(_build_training_features(spark, data_dir))
    return train.forest_top_features(fit_forest(training_set, fold_plans(params)))


def feature_family_ablation(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Measure the performance drop of the first fold's model when each feature family is removed."""
    return experiments.ablate_families(
        _build_training_features(spark, data_dir), params
    )


def unseen_receiver_validation(
    spark: SparkSession, data_dir: str, params: BoostingParams = _DEFAULT_PARAMS
) -> DataFrame:
    """Report alarms per receiver, using a model trained without that receiver's data."""
    return experiments.validate_on_unseen_receivers(
        _build_training_features(spark, data_dir), params
    )


def search_boosting_parameters(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[BoostingParams] = experiments.SEARCH_CANDIDATES,
) -> DataFrame:
    """Rank the default and alternative hyperparameters by validation weighted F1.

    Candidates vary the tree count, depth, learning rate and sampling fractions.
    """
    return experiments.search_parameters(
        _build_training_features(spark, data_dir), candidates
    )


def prune_feature_set(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Report validation F1 for successively smaller feature sets.

    Also identify the smallest set that maintains performance in the full model.
    """
    return experiments.prune_features(
        _build_training_features(spark, data_dir), **kwargs
    )


def _build_training_features(spark: SparkSession, data_dir: str) -> EpochFeatures:
    return build_features(
        spark,
        resolve_log_path(spark, data_dir, "training_log"),
        scratch_path(spark, "features"),
    )
