"""Tests that scoring does not hold a second copy of an epoch batch in memory."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from skyvet.functions.arrays import from_matrix, to_matrix
from skyvet.operators import forest


@pytest.mark.parametrize("tree_count", [0, 1, 1_500])
def test_blockwise_scoring_bounds_peak_memory(monkeypatch, tree_count):
    features = np.random.default_rng(0).random((5_003, 400))
    vectors = from_matrix(features)
    broadcast_trees = SimpleNamespace(value=SimpleNamespace(roots=range(tree_count)))
    monkeypatch.setattr(
        forest.F, "arrow_udf", lambda _: lambda func: lambda _: func(vectors)
    )
    tracemalloc.start()
    try:
        totals = forest._apply_evaluator(
            lambda _: lambda block: block[:, [0, -1]],
            broadcast_trees,
            features.shape[1],
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert to_matrix(totals, 2).tolist() == [
        [first_feature, 0.0] for first_feature in features[:, 0]
    ]
    assert peak_bytes < features.nbytes / 4
