"""Tests that bitmask-based scoring reaches the same leaves as per-epoch traversal of synthetic trees."""

from types import SimpleNamespace

import numpy as np
import pytest

from skyvet.operators import tree_walks


def make_random_trees(rng, split_counts):
    children, roots = [], []
    for split_count in split_counts:
        roots.append(len(children))
        leaves = [len(children)]
        children.append([len(children)] * 2)
        for _ in range(split_count):
            child_ids = [len(children), len(children) + 1]
            children[leaves.pop(rng.integers(len(leaves)))] = child_ids
            children += [[node] * 2 for node in child_ids]
            leaves += child_ids
    column, value = rng.integers(0, 5, (2, len(children)))
    return SimpleNamespace(
        roots=np.array(roots),
        children=np.ravel(children),
        column=column,
        value=value / 1,
        depth=63,
    )


def get_leaf_value(trees, node, features):
    while trees.children[2 * node] != node:
        node = trees.children[
            2 * node + (features[trees.column[node]] >= trees.value[node])
        ]
    return trees.value[node]


@pytest.mark.parametrize("shares_a_child", [False, True])
def test_stage_sums_match_naive_traversal(monkeypatch, shares_a_child):
    rng = np.random.default_rng(1)
    trees = make_random_trees(rng, [300, 0, *rng.integers(0, 20, 60)])
    if shares_a_child:
        trees.children[1] = trees.children[0]
    else:
        monkeypatch.delattr(tree_walks, "_descend")
    features = rng.integers(0, 5, (43, 5)) / 1
    stage_mask = np.arange(62)[:, None] <= [0, 30, 61]
    leaf_values = [
        [get_leaf_value(trees, root, row) for root in trees.roots] for row in features
    ]
    np.testing.assert_array_equal(
        tree_walks.build_leaf_sum_scorer(trees, stage_mask)(features),
        np.array(leaf_values) @ stage_mask,
    )
