"""Tests that every exact query matches its independent SQL reference implementation."""

import pytest

from skyvet.primitives.joins import BROADCAST_ROWS_SETTING
from skyvet.primitives.slices import SLICE_ROWS_SETTING
from skyvet.queries import detection, evaluation, features, logs, training
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.statements import SQL_BY_QUERY


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def check(spark, query, input_dir):
    expected = run_sql(SQL_BY_QUERY[query], input_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, input_dir), expected)


@parametrize_queries(*SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    check(spark, query, awkward_dir)


@parametrize_queries(
    logs.ingest_log_uploads,
    features.build_training_features,
    training.stratified_block_folds,
    evaluation.classification_report,
    detection.detect_spoofing,
    detection.stored_top_features,
)
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    check(spark, query, data_dir)


@parametrize_queries(
    logs.delivery_audit,
    logs.tracking_arcs,
    features.lag_features,
    features.channel_sky_deviation,
    features.build_scoring_features,
    training.fold_boundary_leakage,
    evaluation.ranking_quality,
    detection.alarm_channel_exclusion,
)
def test_matches_sql_with_slices_smaller_than_windows_and_epochs(
    spark, configure, awkward_dir, query
):
    configure(SLICE_ROWS_SETTING, 7)
    check(spark, query, awkward_dir)


@parametrize_queries(
    features.cross_channel_stats,
    features.build_channel_features,
    features.build_scoring_features,
)
def test_matches_sql_with_epoch_aligned_slices(spark, configure, awkward_dir, query):
    configure(SLICE_ROWS_SETTING, 200)
    check(spark, query, awkward_dir)


@parametrize_queries(
    evaluation.score_summary,
    evaluation.adaptive_threshold,
    evaluation.receiver_adaptive_alarms,
)
def test_matches_sql_when_groups_exceed_broadcast_limit(
    spark, configure, awkward_dir, query
):
    configure(BROADCAST_ROWS_SETTING, 6)
    check(spark, query, awkward_dir)


@parametrize_queries(detection.explain_alarms, detection.stored_loss_curve)
def test_matches_sql_when_tree_nodes_exceed_broadcast_limit(
    spark, configure, awkward_dir, query
):
    configure(BROADCAST_ROWS_SETTING, 500)
    check(spark, query, awkward_dir)


@parametrize_queries(
    logs.column_quality_profile,
    logs.ingest_log_uploads,
    features.build_training_features,
    training.fold_boundary_leakage,
    evaluation.adaptive_threshold,
    detection.detect_spoofing,
    detection.backtest_detectors,
    detection.alarm_channel_exclusion,
)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    empty_tables = dict.fromkeys(
        ["training_log", "scoring_log", "log_uploads", "validation_scores"], []
    )
    input_dir = made_up.write_tables(
        tmp_path, **empty_tables, **made_up.make_edge_case_detectors()
    )
    assert_same_rows(query(spark, input_dir), run_sql(SQL_BY_QUERY[query], input_dir))


def test_features_are_independent_of_window_partitioning(spark, configure, awkward_dir):
    configure("spark.sql.requireAllClusterKeysForDistribution", True)
    configure("spark.sql.adaptive.enabled", False)
    check(spark, features.build_scoring_features, awkward_dir)


def test_arrival_times_are_independent_of_session_time_zone(
    spark, configure, awkward_dir
):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    check(spark, logs.delivery_audit, awkward_dir)
