"""Tests for bin bounds, which select the values near a quantile with two comparisons instead of a second bin search."""

import numpy as np

from skyvet.operators import ranks


def test_bin_bounds_select_values_strictly_between_edges():
    edges = np.array([[1.0, 3.0, 3.0, 6.0]])
    values = np.arange(-1, 8, 0.5)[None]
    for bin_index in range(ranks._num_bins(edges)):
        lower, upper = ranks._bin_bounds(edges, np.array([bin_index]))
        expected = (ranks._assign_bins(values, edges) == bin_index) & (
            bin_index % 2 == 0
        )
        np.testing.assert_array_equal((values > lower) & (values < upper), expected)
