"""Tests for publishing to a detector archive and replaying retraining, using the full pipelines with small models."""

import pyarrow as pa
import pytest
from skyvet.operators.boosting import BoostingParams
from skyvet.queries import logs_sql, training
from skyvet.sources.detectors import load_detector
from tests import made_up
from tests.compare import assert_same_rows, run_sql

SMALL_MODEL_PARAMS = BoostingParams(trees=5, depth=2, learning_rate=0.1)
CUTOFFS = (made_up.START_TIME, made_up.START_TIME + 50, made_up.START_TIME + 300_000)


def make_upload(upload_id, time_label_pairs):
    """Build a synthetic upload record with one CSV line per (time in seconds, label) pair."""
    lines = [
        f"{epoch_time}{made_up.CSV_LINE[3:-1]}{label}"
        for epoch_time, label in time_label_pairs
    ]
    return (
        upload_id,
        upload_id,
        "log.csv",
        made_up.to_naive_datetime(made_up.START_TIME),
        "\n".join([made_up.CSV_HEADER, *lines]),
    )


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    made_up.write_edge_case_tables(archive_dir)
    time_label_pairs = [
        (1, 1),
        (1, 0),
        (2, 0),
        (2, ""),
        (3, ""),
        (4, 0),
        (5, 1),
        (6, 0),
    ]
    return made_up.write_tables(
        archive_dir, log_uploads=[make_upload(1, time_label_pairs)]
    )


def test_retrain_query_uses_top_features_without_modifying_input_dir(
    spark, awkward_dir
):
    (current,) = (
        training.retrain_and_publish(spark, awkward_dir, SMALL_MODEL_PARAMS)
        .filter("is_current")
        .collect()
    )
    assert (current.detector_id, current.feature_count) == (8, 3)
    assert load_detector(spark, awkward_dir).detector_id == 3


def compute_expected_periods(input_dir, cutoffs):
    def build_epochs_sql(condition):
        filtered_log_sql = f"SELECT * FROM main.training_log WHERE {condition}"
        return f"(WITH training_log AS ({filtered_log_sql}) SELECT * FROM ({logs_sql.EPOCH_LABELS}))"

    period_queries = [
        f"""SELECT receiver_id, epoch_time, {start}::BIGINT AS cutoff_time, spoofed, train_epochs, train_spoofed
            FROM {build_epochs_sql(f"epoch_time >= {start} AND epoch_time < {end}")},
                 (SELECT count(*) AS train_epochs, count(*) FILTER (spoofed = 1) AS train_spoofed
                  FROM {build_epochs_sql(f"epoch_time < {start} AND epoch(received_at) < {start}")})"""
        for start, end in zip(cutoffs, [*cutoffs[1:], 2**62])
    ]
    return pa.concat_tables(run_sql(query, input_dir) for query in period_queries)


def test_weekly_retraining_cutoffs_are_at_midnight_utc(spark, configure, data_dir):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    sunday_cutoffs = [1_741_478_400 + 604_800 * week for week in range(4)]
    scores_df = training.replay_weekly_retraining(spark, data_dir, SMALL_MODEL_PARAMS)
    assert_same_rows(
        scores_df.drop("p"), compute_expected_periods(data_dir, sunday_cutoffs)
    )
