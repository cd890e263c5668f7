"""Tests for reading logs and uploads, and for saving and loading detectors."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.csv
import pytest
from pyspark.sql import functions as F

from skyvet.operators import sky
from skyvet.operators.cleaning import clean_log
from skyvet.operators.features import epoch_features, feature_names
from skyvet.operators.registry import NoDetectorError
from skyvet.plans.detect import detect_spoofing
from skyvet.primitives.slices import SLICE_ROWS_SETTING
from skyvet.queries import detection, detection_sql, features_sql, logs, logs_sql
from skyvet.sources.detectors import load_detector, read_registry, save_detector
from skyvet.sources.logs import conform_log, read_log
from skyvet.sources.reports import Reports
from skyvet.sources.tables import read_table
from skyvet.workspace import get_checkpoint_dir
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.made_up import CSV_HEADER, CSV_LINE


def test_csv_log_is_read_by_column_name_in_file_order(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    header, line = (
        ",".join(reversed(text.split(","))) for text in (CSV_HEADER.title(), CSV_LINE)
    )
    lines = [line.replace("40", str(cn0)) for cn0 in range(100)]
    (tmp_path / "log.csv").write_text("\n".join([header, *lines]))
    rows = (
        clean_log(read_log(spark, str(tmp_path / "log.csv"), receiver_id=4))
        .orderBy("line_id")
        .collect()
    )
    assert [row.cn0 for row in rows] == list(range(100))
    assert {
        (r.receiver_id, r.epoch_time, r.carrier_doppler_hz, r.spoofed) for r in rows
    } == {(4, 100, -250.5, 1)}


@pytest.mark.parametrize("slice_rows", [150, 100_000])
def test_single_receiver_csv_features_match_table_features(
    spark, configure, awkward_dir, tmp_path, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    log_sql = "SELECT * EXCLUDE (line_id, receiver_id) FROM training_log WHERE receiver_id = 1 ORDER BY line_id"
    pyarrow.csv.write_csv(run_sql(log_sql, awkward_dir), tmp_path / "log.csv")
    epochs = epoch_features(read_log(spark, f"{tmp_path}/log.csv", receiver_id=1))
    expected = run_sql(
        f"SELECT * FROM ({features_sql.TRAINING_FEATURES}) WHERE receiver_id = 1",
        awkward_dir,
    )
    assert_same_rows(epochs.rows, expected)


def test_data_dir_supports_csv_logs(spark, awkward_dir, tmp_path):
    pyarrow.csv.write_csv(
        run_sql("SELECT * FROM training_log", awkward_dir),
        tmp_path / "training_log.csv",
    )
    assert_same_rows(
        logs.clean_tracking_log(spark, str(tmp_path)),
        run_sql(logs_sql.CLEAN_TRACKING_LOG, awkward_dir),
    )


@pytest.mark.parametrize("time_type", ["double", None])
def test_csv_times_support_fractional_seconds(spark, tmp_path, time_type):
    lines = [CSV_LINE.replace("100", time) for time in ("0.25", "0.5", "0.5")]
    (tmp_path / "log.csv").write_text("\n".join([CSV_HEADER, *lines]))
    epochs = sky.cross_channel_stats(
        read_log(spark, str(tmp_path), time_type=time_type)
    ).collect()
    assert sorted((epoch.epoch_time, epoch.is_active_sum) for epoch in epochs) == [
        (0.25, 1),
        (0.5, 2),
    ]


def write_csv_log(path, times, receivers=None):
    lines = [CSV_HEADER, *(CSV_LINE.replace("100", str(time)) for time in times)]
    if receivers:
        lines = [
            f"{receiver},{line}"
            for receiver, line in zip(["receiver_id", *receivers], lines)
        ]
    path.write_text("\n".join(lines))
    return str(path)


def test_csv_with_decimal_keys_matches_table_predictions(spark, awkward_dir, tmp_path):
    input_dir = made_up.write_tables(tmp_path, **made_up.make_edge_case_detectors())
    key_exprs = ", ".join(
        f"{name} || '.0' AS {name}" for name in ("epoch_time", "receiver_id")
    )
    log_table = run_sql(f"SELECT * REPLACE ({key_exprs}) FROM scoring_log", awkward_dir)
    pyarrow.csv.write_csv(log_table, f"{input_dir}/scoring_log.csv")
    assert_same_rows(
        detection.detect_spoofing(spark, input_dir),
        run_sql(detection_sql.PREDICTIONS, awkward_dir),
    )


def test_csv_timestamps_are_parsed_and_invalid_times_reported(spark, tmp_path):
    path = write_csv_log(tmp_path / "log.csv", ["1970-01-01 00:01:40", "soon", ""])
    reports = Reports()
    assert [
        row.epoch_time for row in read_log(spark, path, reports=reports).collect()
    ] == [100, None, None]
    assert reports["csv_times"] == [{"absent": 1, "unreadable": 1}]


def test_csv_log_with_unparseable_keys_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="readable time"):
        read_log(spark, write_csv_log(tmp_path / "times.csv", ["soon", "later"]))
    with pytest.raises(ValueError, match="receiver_id of 2 lines"):
        read_log(
            spark,
            write_csv_log(tmp_path / "receivers.csv", [1, 2, 3], ["rx1", "2", ""]),
        )


def test_csv_files_are_read_in_filename_order(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    write_csv_log(tmp_path / "a.csv", range(2))
    write_csv_log(tmp_path / "b.csv", range(2, 60))
    assert [
        row.epoch_time
        for row in read_log(spark, str(tmp_path)).orderBy("line_id").collect()
    ] == list(range(60))


@pytest.mark.parametrize("name", ["stale", "batch_id", "first_batch"])
def test_extra_column_adds_four_features(spark, awkward_dir, name):
    log_df = read_table(spark, awkward_dir, "training_log").withColumn(name, F.lit("1"))
    assert len(feature_names(log_df)) == 432 and f"{name}_mean" in feature_names(log_df)


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{CSV_LINE}")
    (tmp_path / "b.csv").write_text(
        f"{CSV_HEADER.replace('EC,LC', 'LC,EC')}\n{CSV_LINE}"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_log(spark, str(tmp_path)).collect()


def test_conform_log_allows_missing_prn_but_rejects_other_missing_or_duplicate_columns(
    spark, awkward_dir
):
    log_df = read_table(spark, awkward_dir, "training_log")
    assert "prn" in conform_log(log_df.drop("prn")).columns
    with pytest.raises(ValueError, match="channel, tcd"):
        conform_log(log_df.drop("channel", "tcd"))
    with pytest.raises(ValueError, match="more than once: spoofed"):
        conform_log(log_df.selectExpr("*", "1 AS Spoofed"))


def test_saved_detector_round_trips_and_replaces_previous_version(
    spark, awkward_dir, tmp_path
):
    current, older, *_ = read_registry(spark, awkward_dir).usable()
    save_detector(older, str(tmp_path))
    version = save_detector(
        replace(current, threshold=0.5200000000000001), str(tmp_path)
    )
    loaded = load_detector(spark, str(tmp_path))
    assert (loaded.detector_id, loaded.threshold) == (3, 0.5200000000000001)
    assert loaded.forest.models == current.forest.models
    assert_same_rows(loaded.forest.nodes, current.forest.nodes)
    threshold_json = "".join(
        path.read_text()
        for path in (tmp_path / version / "threshold.json").glob("run-*/*.json")
    )
    assert json.loads(threshold_json)["threshold"] == 0.5200000000000001


def test_detector_without_first_fold_is_unusable(spark, tmp_path):
    detector_dir = made_up.write_tables(
        tmp_path, fold_models=[(1, 1, 1, 0.0, ["a"])], tree_nodes=[]
    )
    with pytest.raises(NoDetectorError):
        load_detector(spark, detector_dir)


def test_detector_archive_is_never_overwritten(spark, awkward_dir):
    with pytest.raises(ValueError, match="archive"):
        save_detector(load_detector(spark, awkward_dir), awkward_dir)


def test_save_detector_appends_to_archive_atomically(spark, tmp_path):
    archive_dir = made_up.write_tables(tmp_path, **made_up.make_edge_case_detectors())
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    existing = read_registry(spark, archive_dir).usable()
    new = replace(existing[1], detector_id=-5, threshold=0.25)
    failing_forest = replace(
        new.forest,
        nodes=new.forest.nodes.filter("raise_error('stopped on purpose')::BOOLEAN"),
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        save_detector(replace(new, forest=failing_forest), archive_dir)
    assert load_detector(spark, archive_dir).detector_id == existing[0].detector_id

    save_detector(new, archive_dir)
    current, *others = read_registry(spark, archive_dir).usable()
    assert (current.detector_id, current.threshold) == (-5, 0.25)
    assert [detector.forest.models for detector in others] == [
        detector.forest.models for detector in existing
    ]
    loaded, saved = (
        sorted(detector.forest.nodes.drop("model_id").collect())
        for detector in (current, new)
    )
    assert loaded == saved
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
