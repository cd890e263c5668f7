"""Tests for leave-one-out group statistics and alarm channel exclusion."""

import numpy as np
import pytest

from skyvet.primitives.moments import summarize_leave_one_out
from skyvet.queries import detection
from tests import made_up


def test_leave_one_out_matches_brute_force_across_partitions_and_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(1)
    rows = [
        (group_size, f"member {member}" if member else None, float(rng.normal(1e7, 3)))
        for group_size in (1, 2, 3, 8, 9, 70)
        for member in range(group_size)
        for _ in range(rng.integers(2, 5))
    ]
    df = spark.createDataFrame(
        rows, "size INT, member STRING, value DOUBLE"
    ).repartition(4)
    statistics = {"found": [(name, "value") for name in ("mean", "std", "max", "min")]}
    summaries = summarize_leave_one_out(df, ["size"], "member", statistics).collect()
    assert len(summaries) == 93
    for size, member, actual in summaries:
        remaining = np.array(
            [value for group, name, value in rows if group == size and name != member]
        )
        expected = (
            [remaining.mean(), remaining.std(ddof=1), remaining.max(), remaining.min()]
            if len(remaining)
            else [0] * 4
        )
        assert actual == pytest.approx(expected, rel=1e-8)


def test_excluding_the_triggering_channel_clears_the_alarm(spark, tmp_path):
    log_rows = made_up.make_series_rows(
        epoch_time=[1, 1, 1, 1, 2, 3],
        channel=["ch0", "ch0", "ch1", None, "ch0", "ch0"],
        cn0=[60, 61, 40, 40, 60, 40],
    )
    alarm_above_50_db = [
        (1, 0, 0, 1, 2, 0, 50, 1),
        (1, 0, 1, -1, -1, -1, -2, 0),
        (1, 0, 2, -1, -1, -1, 2, 0),
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        scoring_log=log_rows,
        detectors=[(1, made_up.to_naive_datetime(0), 0.5)],
        fold_models=[(1, 1, 0, 0.0, ["cn0_max_max"])],
        tree_nodes=alarm_above_50_db,
    )
    result = detection.alarm_channel_exclusion(spark, data_dir)
    actual = sorted(
        result.select(
            "epoch_time", "channel", "remaining_rows", "still_flagged"
        ).collect()
    )
    assert actual == [(1, "ch0", 2, False), (1, "ch1", 3, True), (2, "ch0", 0, None)]
