"""Queries that replay a full table through a streaming job in several batches, restarting the job between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.functions.times import arrival_micros
from skyvet.queries.inputs import scoring_log
from skyvet.sources.detectors import (
    load_detector,
    read_detectors,
    read_validation_scores,
)
from skyvet.sources.tables import read_table
from skyvet.streaming.base import StreamJob
from skyvet.streaming.monitors import ReceiverHealth, ScoreMonitor, SkyStatistics
from skyvet.streaming.replay import replay
from skyvet.streaming.series import ChannelFeatures, SpoofingAlarms
from skyvet.streaming.uploads import UploadIngest
from skyvet.workspace import scratch_path


def stream_log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads in arrival order and return the accepted rows."""
    job = UploadIngest(spark, scratch_path(spark, "upload-ingest"))
    return _replay_in_arrival_order(job, read_table(spark, data_dir, "log_uploads"))


def stream_receiver_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt, idle and late scoring lines per receiver and arrival hour."""
    job = ReceiverHealth(spark, scratch_path(spark, "receiver-health"))
    return _replay_in_arrival_order(job, scoring_log(spark, data_dir))


def stream_sky_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-channel statistics per scoring epoch, updating them as lines arrive."""
    job = SkyStatistics(spark, scratch_path(spark, "sky-statistics"))
    return _replay_in_arrival_order(job, scoring_log(spark, data_dir))


def stream_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals, rolling statistics and entropy per clean scoring line, updating them for late data."""
    job = ChannelFeatures(spark, scratch_path(spark, "channel-features"))
    return _replay_in_arrival_order(job, scoring_log(spark, data_dir))


def stream_detect_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current detector on each scoring epoch, updating predictions for late data."""
    job = SpoofingAlarms(
        spark, scratch_path(spark, "spoofing-alarms"), load_detector(spark, data_dir)
    )
    return _replay_in_arrival_order(job, scoring_log(spark, data_dir))


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per detector and hour, flagging hours where all scores are below the detector's threshold."""
    job = ScoreMonitor(
        spark, scratch_path(spark, "score-monitor"), read_detectors(spark, data_dir)
    )
    return replay(job, read_validation_scores(spark, data_dir), F.col("epoch_time"))


def _replay_in_arrival_order(job: StreamJob, df: DataFrame) -> DataFrame:
    return replay(job, df, arrival_micros(df))
