"""Streaming jobs over each channel's time series.

A late line can fall anywhere in a series, so the full history must remain available. It is stored in a
table rather than in per-key state, and each micro-batch runs the batch operators on the slice it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.operators import windows
from skyvet.operators.cleaning import is_valid_line
from skyvet.operators.increments import changed_epochs, changed_lines
from skyvet.operators.registry import Detector
from skyvet.operators.scoring import ensemble_scores
from skyvet.schema import EPOCH_KEYS, LINE_KEYS
from skyvet.sources.history import LogHistory
from skyvet.streaming.base import UpsertJob


class ChannelFeatures(UpsertJob):
    """Compute residuals, rolling statistics and entropy for every cleaned log line."""

    keys = ("line_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.features = (
            windows.physics_residuals()
            + windows.rolling_statistics()
            + windows.wavelet_entropy()
        )
        self.history = LogHistory(spark, f"{folder}/history", self.features)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return changed_lines(
            self.history.add(batch_df, batch_id), self.features
        ).select(*LINE_KEYS, *self.features.columns)


class SpoofingAlarms(UpsertJob):
    """Classify each epoch at the detector's threshold, updating the prediction when late lines change its features."""

    keys = EPOCH_KEYS

    def __init__(self, spark: SparkSession, folder: str, detector: Detector):
        super().__init__(spark, folder)
        self.detector = detector
        self.history = LogHistory(
            spark, f"{folder}/history", windows.all_series_features()
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        slice_df = self.history.add(batch_df.drop("spoofed"), batch_id)
        scores_df = ensemble_scores(
            changed_epochs(slice_df), self.detector, keep_features=False
        ).select(*EPOCH_KEYS, "p")
        is_new_and_corrupt = F.bool_or("fresh") & ~F.bool_or(is_valid_line(slice_df))
        epochs_df = (
            slice_df.filter("epoch_time IS NOT NULL")
            .groupBy(*EPOCH_KEYS)
            .agg(is_new_and_corrupt.alias("unscored"))
        )
        scores_df = scores_df.union(
            epochs_df.filter("unscored").select(*EPOCH_KEYS, F.lit(0.0))
        )
        spoofed = (F.col("p") > self.detector.threshold).cast("int")
        return scores_df.select(
            *EPOCH_KEYS, spoofed.alias("spoofed"), F.col("p").alias("confidence")
        )
