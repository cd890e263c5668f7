"""Features of lines and epochs, and what they show without a model."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyvet.functions.signal import SIGNAL_QUALITY, with_signal_quality
from skyvet.functions.times import MICROS_PER_SECOND, arrival_micros
from skyvet.operators import episodes, profiles, ranks, sky, windows
from skyvet.operators.cleaning import clean_log
from skyvet.operators.features import epoch_features
from skyvet.operators.series import build_channel_rows
from skyvet.plans.prepare import build_features, load_and_profile_log
from skyvet.plans.refresh import FeatureStore
from skyvet.queries.inputs import resolve_log_path, scoring_log, training_log
from skyvet.schema import EPOCH_KEYS, LINE_KEYS, READING_COLUMNS
from skyvet.streaming.replay import split_by_arrival
from skyvet.workspace import materialize, scratch_path

# When the first load and the first weekly merge of the training log ended.
REFRESH_CUTOFFS = (datetime(2025, 3, 23, tzinfo=UTC), datetime(2025, 3, 30, tzinfo=UTC))


def signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation-peak, phase-leakage and clock-offset measures of every clean line."""
    return with_signal_quality(clean_log(training_log(spark, data_dir))).select(
        *LINE_KEYS, *SIGNAL_QUALITY
    )


def physics_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of change of every clean line, and how far its range and Doppler disagree."""
    return _series_features(spark, data_dir, windows.physics_residuals())


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and deviations of seven signals over each channel's last 5 and 20 lines."""
    return _series_features(spark, data_dir, windows.rolling_statistics())


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences and back-filled lags of seven signals, one and three lines back."""
    return _series_features(spark, data_dir, windows.lag_features())


def wavelet_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disorder of the three correlator outputs over each channel's last 16 lines."""
    return _series_features(spark, data_dir, windows.wavelet_entropy())


def cross_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 statistics across all channels of each epoch."""
    return sky.cross_channel_stats(training_log(spark, data_dir))


def active_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of power and Doppler across the channels of each epoch that track a satellite."""
    return sky.active_channel_stats(training_log(spark, data_dir))


def channel_sky_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each clean line departs from the rest of its epoch."""
    return sky.channel_sky_deviation(training_log(spark, data_dir))


def range_doppler_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean epochs, ordered by how much their ranges and Doppler shifts disagree."""
    return sky.range_doppler_disagreement(training_log(spark, data_dir))


def build_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean training line with all 97 derived values."""
    return sky.packed_channel_features(
        training_log(spark, data_dir).select(*LINE_KEYS, *READING_COLUMNS, "spoofed")
    )


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 428 features and the label of every clean training epoch, and return the stored rows."""
    stored = build_features(
        spark,
        resolve_log_path(spark, data_dir, "training_log"),
        scratch_path(spark, "features"),
    )
    return stored.rows.select(*EPOCH_KEYS, "features", "spoofed")


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every clean epoch of the scoring log, those of its extra readings included."""
    return (
        load_and_profile_log(spark, resolve_log_path(spark, data_dir, "scoring_log"))
        .features()
        .rows.select(*EPOCH_KEYS, "features")
    )


def refresh_epoch_features(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REFRESH_CUTOFFS
) -> DataFrame:
    """Load the training lines received before the first cut-off, merge the rest in batches, and return the table."""
    log = training_log(spark, data_dir)
    store = FeatureStore(spark, scratch_path(spark, "feature-store"))
    bounds = [int(cutoff.timestamp() * MICROS_PER_SECOND) for cutoff in cutoffs]
    for batch_id, lines in enumerate(
        split_by_arrival(log, arrival_micros(log), bounds)
    ):
        store.merge(lines, batch_id)
    return store.read().rows.select(*EPOCH_KEYS, "features", "spoofed", "first_batch")


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how its median differs between authentic and spoofed epochs."""
    return profiles.class_contrast(epoch_features(training_log(spark, data_dir)))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features tell a tree model the same thing: the rank correlation of every pair, within 0.01."""
    epochs = epoch_features(training_log(spark, data_dir))
    return ranks.rank_correlations(epochs.with_rows(materialize(epochs.rows)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, its estimated normal range in authentic epochs."""
    epochs = epoch_features(training_log(spark, data_dir))
    return profiles.approx_feature_ranges(
        epochs.with_rows(epochs.rows.filter("spoofed = 0"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how the scoring log differs from the training log."""
    training = training_log(spark, data_dir)
    scoring = scoring_log(spark, data_dir)
    return profiles.feature_drift(epoch_features(training), epoch_features(scoring))


def satellite_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per satellite, its signal in authentic and in spoofed epochs across the fleet."""
    return profiles.satellite_profile(training_log(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled attacks of the training log, with their extent and signature."""
    return episodes.attack_episodes(training_log(spark, data_dir))


def _series_features(
    spark: SparkSession, data_dir: str, features: windows.SeriesFeatures
) -> DataFrame:
    return build_channel_rows(training_log(spark, data_dir), features).rows.select(
        *LINE_KEYS, *features.columns
    )
