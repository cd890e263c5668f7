"""Mapping from each exact (non-approximate) query to its DuckDB reference SQL."""

from skyvet.queries import (
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    logs,
    logs_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

SQL_BY_QUERY = {
    features.signal_quality: features_sql.SIGNAL_QUALITY,
    features.physics_residuals: features_sql.PHYSICS_RESIDUALS,
    features.rolling_statistics: features_sql.ROLLING_STATISTICS,
    features.lag_features: features_sql.LAG_FEATURES,
    features.wavelet_entropy: features_sql.WAVELET_ENTROPY,
    features.cross_channel_stats: features_sql.CROSS_CHANNEL_STATS,
    features.active_channel_stats: features_sql.ACTIVE_CHANNEL_STATS,
    features.channel_sky_deviation: features_sql.CHANNEL_SKY_DEVIATION,
    features.range_doppler_disagreement: features_sql.RANGE_DOPPLER_DISAGREEMENT,
    features.build_channel_features: features_sql.CHANNEL_FEATURES,
    features.build_training_features: features_sql.TRAINING_FEATURES,
    features.build_scoring_features: features_sql.SCORING_FEATURES,
    features.refresh_epoch_features: features_sql.REFRESHED_FEATURES,
    features.feature_class_contrast: features_sql.FEATURE_CLASS_CONTRAST,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.satellite_signal_profile: features_sql.SATELLITE_SIGNAL_PROFILE,
    features.attack_episodes: features_sql.ATTACK_EPISODES,
    logs.clean_tracking_log: logs_sql.CLEAN_TRACKING_LOG,
    logs.cleaning_report: logs_sql.CLEANING_REPORT,
    logs.column_quality_profile: logs_sql.COLUMN_QUALITY_PROFILE,
    logs.delivery_audit: logs_sql.DELIVERY_AUDIT,
    logs.epoch_labels: logs_sql.EPOCH_LABELS,
    logs.tracking_arcs: logs_sql.TRACKING_ARCS,
    logs.ingest_log_uploads: logs_sql.ACCEPTED_UPLOAD_ROWS,
    logs.upload_validation_report: logs_sql.UPLOAD_VALIDATION_REPORT,
    detection.load_detectors: detection_sql.DETECTOR_OVERVIEW,
    detection.stored_top_features: detection_sql.STORED_TOP_FEATURES,
    detection.feature_alignment_report: detection_sql.FEATURE_ALIGNMENT_REPORT,
    detection.aligned_features: detection_sql.ALIGNED_FEATURES,
    detection.ensemble_scores: detection_sql.ENSEMBLE_SCORES,
    detection.detect_spoofing: detection_sql.PREDICTIONS,
    detection.detect_in_uploads: detection_sql.UPLOAD_PREDICTIONS,
    detection.alarm_summary: detection_sql.ALARM_SUMMARY,
    detection.alarm_episodes: detection_sql.ALARM_EPISODES,
    detection.explain_alarms: detection_sql.ALARM_EXPLANATIONS,
    detection.alarm_channel_exclusion: detection_sql.ALARMS_WITHOUT_EACH_CHANNEL,
    detection.backtest_detectors: detection_sql.DETECTOR_BACKTEST,
    detection.compare_detectors: detection_sql.DETECTOR_COMPARISON,
    detection.stored_loss_curve: detection_sql.STORED_LOSS_CURVE,
    evaluation.fold_weighted_f1: evaluation_sql.FOLD_WEIGHTED_F1,
    evaluation.fold_log_loss: evaluation_sql.FOLD_LOG_LOSS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.tune_threshold: evaluation_sql.TUNED_THRESHOLD,
    evaluation.held_out_threshold_f1: evaluation_sql.HELD_OUT_THRESHOLD_F1,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.receiver_error_report: evaluation_sql.RECEIVER_ERROR_REPORT,
    evaluation.attack_detection_delay: evaluation_sql.ATTACK_DETECTION_DELAY,
    evaluation.score_summary: evaluation_sql.SCORE_SUMMARY,
    evaluation.score_exceedance: evaluation_sql.SCORE_EXCEEDANCE,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.adaptive_threshold: evaluation_sql.ADAPTIVE_THRESHOLD,
    evaluation.receiver_adaptive_alarms: evaluation_sql.RECEIVER_ADAPTIVE_ALARMS,
    streams.stream_log_uploads: logs_sql.ACCEPTED_UPLOAD_ROWS,
    streams.stream_receiver_health: streams_sql.RECEIVER_HEALTH,
    streams.stream_sky_stats: streams_sql.SKY_STATISTICS,
    streams.stream_channel_features: streams_sql.TRAILING_FEATURES,
    streams.stream_detect_spoofing: detection_sql.PREDICTIONS_AT_STORED_THRESHOLD,
    streams.stream_score_monitor: streams_sql.HOURLY_SCORES,
    training.class_distribution: training_sql.CLASS_DISTRIBUTION,
    training.temporal_blocks: training_sql.TEMPORAL_BLOCKS,
    training.stratified_block_folds: training_sql.STRATIFIED_BLOCK_FOLDS,
    training.fold_class_weights: training_sql.FOLD_CLASS_WEIGHTS,
    training.fold_boundary_leakage: training_sql.FOLD_BOUNDARY_LEAKAGE,
}
