"""Tests for the full training pipeline, using small models on a synthetic log with detectable attacks."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from skyvet.operators.boosting import BoostingParams
from skyvet.plans.detect import detect_spoofing
from skyvet.queries import training

SMALL_MODEL_PARAMS = BoostingParams(trees=5, depth=2, learning_rate=0.1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


def f1(labels, predictions):
    return 2 * np.sum(labels & predictions) / (np.sum(labels) + np.sum(predictions))


def test_default_boosting_params():
    assert BoostingParams() == BoostingParams(300, 5, 0.02, 0.8, 0.8, 42)


def test_hyperparameter_search_scores_each_candidate_up_to_its_tree_count(
    spark, awkward_dir
):
    rows = training.search_boosting_parameters(
        spark, awkward_dir, [replace(SMALL_MODEL_PARAMS, trees=16, depth=1)]
    ).collect()
    assert sorted(row.trees for row in rows) == [15, 16]


def test_pruning_selects_smallest_feature_set_within_full_model_f1_tolerance(
    spark, awkward_dir
):
    prune_kwargs = {
        "params": SMALL_MODEL_PARAMS,
        "screening": replace(SMALL_MODEL_PARAMS, trees=2),
        "keep_share": 0.02,
    }
    rows = sorted(
        training.prune_feature_set(spark, awkward_dir, **prune_kwargs).collect()
    )
    screened, confirmed = (
        [row for row in rows if row.phase == phase] for phase in ("screen", "confirm")
    )
    (selected,) = [row for row in rows if row.selected]
    assert (
        screened[0].feature_count == confirmed[0].feature_count == 428
        and selected.feature_count <= 8
    )
    assert (
        selected.trees == SMALL_MODEL_PARAMS.trees
        and selected.spoofed_f1 >= confirmed[0].spoofed_f1 - 0.02
    )
    min_passing = min(row.feature_count for row in screened if row.holds)
    assert min_passing - max(
        (row.feature_count for row in screened if not row.holds), default=0
    ) <= max(min_passing // 3, 1)
    by_size = sorted(screened, key=lambda row: row.feature_count)
    assert all(
        set(smaller.features) < set(larger.features)
        for smaller, larger in zip(by_size, by_size[1:])
    )
