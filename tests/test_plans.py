"""Tests for the physical plan properties that scalability depends on."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from skyvet.operators import sky, windows
from skyvet.operators.features import epoch_features
from skyvet.operators.series import build_channel_rows
from skyvet.primitives.slices import SLICE_ROWS_SETTING
from skyvet.queries import detection, evaluation, features, logs
from skyvet.sources.tables import read_table
from tests import made_up


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        features.cross_channel_stats,
        features.channel_sky_deviation,
        features.build_channel_features,
        features.build_scoring_features,
        detection.ensemble_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_features_and_scores_use_one_scan_and_one_shuffle(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(receiver_id"]


@pytest.mark.parametrize(
    "receiver", ["receiver_id", "7L"], ids=["fleet", "one_receiver"]
)
def test_sliced_features_do_not_shuffle_wide_rows(
    spark, configure, awkward_dir, receiver
):
    configure(SLICE_ROWS_SETTING, 200)
    log_df = read_table(spark, awkward_dir, "training_log").withColumn(
        "receiver_id", F.expr(receiver)
    )
    plan = get_query_plan(epoch_features(log_df).rows)
    assert "Union" in plan
    assert "Exchange" not in plan[: plan.index("Window")]


def test_only_oversized_epochs_are_reshuffled(spark, configure):
    configure(SLICE_ROWS_SETTING, 16)
    times = [*range(100), *[50] * 99]
    log_df = spark.createDataFrame(
        made_up.table("training_log", made_up.make_series_rows(epoch_time=times))
    )
    channels = build_channel_rows(log_df, windows.physics_residuals())
    assert [
        row.epoch_time for row in channels.parted.select("epoch_time").collect()
    ] == [50] * 100
    stats_df = sky.with_epoch_statistics(channels, sky.CROSS_CHANNEL_AGGREGATES)
    assert sorted(stats_df.select("epoch_time", "is_active_sum").collect()) == sorted(
        (t, times.count(t)) for t in times
    )
    for result_df in (stats_df, epoch_features(log_df).rows):
        regular_epochs_first_shuffle = re.search(
            r"Union.*?Exchange (\w+\(\w+)", get_query_plan(result_df), re.DOTALL
        )
        assert regular_epochs_first_shuffle[1] == "hashpartitioning(_slice"
        assert "Window" in regular_epochs_first_shuffle[0]


def test_native_windows_run_in_jvm_and_share_one_sort(spark, awkward_dir):
    plan = get_query_plan(features.lag_features(spark, awkward_dir))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Sort ") == 1


@pytest.mark.parametrize(
    "query",
    [
        detection.stored_loss_curve,
        detection.backtest_detectors,
        detection.compare_detectors,
    ],
    ids=lambda query: query.__name__,
)
def test_trees_are_traversed_once_without_cross_joins(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert plan.count("walk_trees") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure, awkward_dir):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(logs.epoch_labels(spark, awkward_dir)),
    )
    scanned_columns = {field.partition(":")[0] for field in schema.split(",")}
    assert scanned_columns == {
        "receiver_id",
        "epoch_time",
        "carrier_doppler_hz",
        "pseudorange_m",
        "spoofed",
    }
    assert "LessThanOrEqual(p,1.0)" in get_query_plan(
        evaluation.threshold_sweep(spark, awkward_dir)
    )
