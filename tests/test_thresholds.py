"""Tests for scores, thresholds and folds on inputs small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest

from skyvet.operators import diagnostics, evaluation, folds, thresholds
from skyvet.sources.tables import create_local_table

LABEL_SCORE_PAIRS = [
    (0, 0.105),
    (0, 0.205),
    (0, 0.355),
    (1, 0.405),
    (0, 0.455),
    (1, 0.485),
    (0, 0.5),
    (1, 0.905),
]


@pytest.fixture
def scores(spark):
    return create_local_table(
        spark,
        [(1, *pair) for pair in LABEL_SCORE_PAIRS],
        "detector_id BIGINT, spoofed INT, p DOUBLE",
    )


def test_score_equal_to_threshold_raises_no_alarm(scores):
    assert tuple(evaluation.confusion_counts(scores, []).first()) == (5, 0, 2, 1)
    assert tuple(evaluation.f1_scores(scores, []).first()) == pytest.approx(
        (5, 3, 5 / 6, 0.5, 17 / 24)
    )


def test_tuning_breaks_ties_by_lowest_threshold(scores):
    best = thresholds.tune_threshold(scores, ["detector_id"]).first()
    assert (best.step, best.f1) == (31, 0.75)


def test_threshold_grid_is_not_rounded(scores):
    grid = sorted(
        row.threshold for row in thresholds.threshold_sweep(scores, []).collect()
    )
    assert len(grid) == 90 and grid[0] == 0.05 and grid[47] == 0.5200000000000001


@pytest.mark.parametrize(
    "values, threshold, branch",
    [
        ([0.1, 0.9], 0.52, "unchanged"),
        ([0.1, 0.52], 0.52, "unchanged"),
        ([], 0.52, "unchanged"),
        ([0.0, 0.06, 0.068, 0.3, 0.4], 0.08, "valley"),
        ([0.305, 0.305], 0.085, "valley"),
        ([0.01, 0.02, 0.04], 0.02, "half_max"),
    ],
)
def test_threshold_is_lowered_when_above_max_score(spark, values, threshold, branch):
    actual = thresholds.effective_threshold(
        create_local_table(spark, [(value,) for value in values], "p DOUBLE"), 0.52
    )
    assert actual == (pytest.approx(threshold), branch)


def test_histogram_matches_numpy_at_bin_edges(spark):
    values = [0.07 + step * 0.005 for step in range(101)]
    scores_df = create_local_table(
        spark, [(1, value) for value in values], "batch INT, p DOUBLE"
    )
    histogram_df = diagnostics.score_histogram(
        scores_df, diagnostics.score_ranges(scores_df, ["batch"]), ["batch"]
    )
    assert [row.scores for row in histogram_df.orderBy("bin_no").collect()] == list(
        np.histogram(values, bins=50)[0]
    )


@pytest.mark.parametrize("count", [3, 21, 165])
def test_temporal_blocks_are_equal_width_rank_bins(spark, count):
    epochs_df = spark.range(count).selectExpr(
        "id % 2 AS receiver_id", "id DIV 2 AS epoch_time"
    )
    rows = (
        folds.with_temporal_blocks(epochs_df)
        .orderBy("epoch_time", "receiver_id")
        .collect()
    )
    ranks = np.arange(1, count + 1)
    assert [row.time_rank for row in rows] == list(ranks)
    assert [row.block_no for row in rows] == list(pd.cut(ranks, 20).codes)


def test_identical_blocks_are_assigned_round_robin():
    assert folds.assign_blocks_to_folds({block: (4, 1) for block in range(20)}) == {
        block: block % 5 for block in range(20)
    }


def test_rare_attacks_are_stratified_across_all_folds():
    fold_by_block = folds.assign_blocks_to_folds(
        {block: (6, 4) if block < 5 else (10, 0) for block in range(20)}
    )
    assert sorted(fold_by_block[block] for block in range(5)) == [0, 1, 2, 3, 4]


def test_fold_assignment_handles_missing_class_and_empty_input():
    assert folds.assign_blocks_to_folds({0: (3, 0), 19: (5, 0)}) == {19: 0, 0: 1}
    assert folds.assign_blocks_to_folds({}) == {}
