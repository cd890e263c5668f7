"""Tests for boosting with pairwise feature counts, using synthetic data."""

import numpy as np
import pytest

from skyvet.operators import boosting
from skyvet.operators.boosting import (
    BoostingParams,
    TrainingSet,
    fit_forest,
    fold_plans,
)
from skyvet.operators.features import EpochFeatures
from skyvet.sources.tables import create_local_table


def test_separate_and_joint_fold_training_produce_identical_trees_on_wide_table(
    spark, monkeypatch
):
    rng = np.random.default_rng(11)
    values = rng.normal(size=(4_000, 131))
    values[:, 3], values[:, 4], values[:, 5] = values[:, 3] > 1.5, 0, values[:, 0]
    spoofed = values[:, :4].sum(axis=1) + rng.normal(size=len(values)) > 1.5
    rows = [(i % 10, i, int(spoofed[i]), row) for i, row in enumerate(values.tolist())]
    df = create_local_table(
        spark,
        rows,
        "receiver_id LONG, epoch_time LONG, spoofed INT, features ARRAY<DOUBLE>",
    )
    training_set = TrainingSet.by_receiver(
        EpochFeatures(df, tuple(f"f{i}" for i in range(131)))
    )
    plans = fold_plans(BoostingParams(trees=4, depth=3))
    original_grow_models = boosting.grow_models
    folds_per_call = []

    def grow_models_spy(blocks, models):
        folds_per_call.append([model.fold for model in models])
        return original_grow_models(blocks, models)

    monkeypatch.setattr(boosting, "grow_models", grow_models_spy)
    separate_fit_nodes = sorted(fit_forest(training_set, plans).nodes.collect())
    assert sorted(folds_per_call) == [[0], [1], [2], [3], [4]]
    monkeypatch.setattr(boosting, "_MOST_CODES_APART_PER_CORE", 0)
    assert sorted(fit_forest(training_set, plans).nodes.collect()) == separate_fit_nodes
    assert folds_per_call[5:] == [[0, 1, 2, 3, 4]]
