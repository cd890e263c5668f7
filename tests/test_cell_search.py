"""Tests that bin assignment is exact and its output uses a fraction of the input's memory."""

import numpy as np
import pytest

from skyvet.operators import ranks


@pytest.mark.parametrize("edge_count", [1, 2, 7, 127, 128, 1_024])
def test_bin_assignment_matches_brute_force(edge_count):
    rng = np.random.default_rng(edge_count)
    edges = np.sort(rng.integers(0, 900, (40, edge_count))) / 1
    values = rng.integers(-9, 909, (40, 500)) / 1
    bins = ranks._assign_bins(values, edges)
    below = edges[:, None] < values[..., None]
    equal = edges[:, None] == values[..., None]
    np.testing.assert_array_equal(bins, 2 * below.sum(axis=2) + equal.any(axis=2))
    assert bins.nbytes <= values.nbytes / 4
