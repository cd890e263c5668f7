"""Traverse all trees of a broadcast forest for a batch of epochs, within a task.

``trees`` holds per-node arrays, concatenated across trees: two ``children``, a ``column``, a ``value`` and a ``gain``. A leaf is
its own child. Each builder does its setup once and returns a scorer that maps each feature vector to a row of totals.
"""

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np

# Roughly this many (epoch, tree) positions fit in the CPU cache.
_POSITIONS_PER_BATCH = 16_384
_TREES_PER_BATCH = 25

_BatchScorer = Callable[[np.ndarray], np.ndarray]


def build_leaf_sum_scorer(
    trees: SimpleNamespace, stage_mask: np.ndarray
) -> _BatchScorer:
    """Build a scorer that sums each epoch's leaf values over the trees selected by each column of ``stage_mask``.

    Each split is evaluated on the whole batch at once, and the epochs that reach a node are tracked in a bitset.
    """
    left, right = trees.children.reshape(-1, 2).T
    is_split, stage_mask = left != np.arange(len(left)), stage_mask.astype(float)
    referenced_nodes = np.concatenate([trees.roots, left[is_split], right[is_split]])
    if not trees.depth or len(np.unique(referenced_nodes)) < len(referenced_nodes):
        # Fall back to path traversal: bitsets require at least one split and a unique path to each node.
        return _build_path_scorer(
            trees, lambda _, path: trees.value.take(path[-1]) @ stage_mask
        )

    levels = []
    nodes = trees.roots
    tree_ids = np.full(len(left), -1)
    tree_ids[nodes] = np.arange(len(nodes))
    while len(splits := nodes[is_split[nodes]]):
        levels.append(splits)
        nodes = np.append(left[splits], right[splits])
        tree_ids[nodes] = np.tile(tree_ids[splits], 2)
    splits = np.concatenate(levels)
    split_groups = [
        (column, ids, trees.value[ids, None])
        for column, ids in _group_nodes_by_key(splits, trees.column[splits])
    ]

    leaves = np.flatnonzero(~is_split & (tree_ids >= 0))
    leaf_offsets = tree_ids[leaves].searchsorted(np.arange(len(trees.roots)))
    leaf_values = trees.value[leaves]
    leaves_by_index = _group_nodes_by_key(
        leaves, np.arange(len(leaves)) - leaf_offsets[tree_ids[leaves]]
    )
    max_leaf_index = leaves_by_index[-1][0]
    stage_ends = np.flatnonzero((stage_mask[1:] != stage_mask[:-1]).any(axis=1)) + 1
    chunk_starts = np.union1d(
        stage_ends, np.arange(0, len(trees.roots), _TREES_PER_BATCH)
    )

    def score_batch(features: np.ndarray) -> np.ndarray:
        goes_right, reached = np.empty(
            (2, len(left), (len(features) + 7) // 8), np.uint8
        )
        for column, node_ids, thresholds in split_groups:
            goes_right[node_ids] = np.packbits(
                features[:, column] >= thresholds, axis=1
            )
        reached[trees.roots] = 255
        for level in levels:
            parent_mask = reached.take(level, axis=0)
            right_mask = goes_right.take(level, axis=0)
            reached[left[level]], reached[right[level]] = (
                parent_mask & ~right_mask,
                parent_mask & right_mask,
            )

        # Encode the index of the leaf reached in each tree as bit planes, one bitset per bit of the index.
        bit_planes = np.zeros(
            (max_leaf_index.bit_length(), len(trees.roots), reached.shape[1]), np.uint8
        )
        for leaf_index, node_ids in leaves_by_index:
            for bit in range(leaf_index.bit_length()):
                if leaf_index >> bit & 1:
                    bit_planes[bit, tree_ids[node_ids]] |= reached.take(
                        node_ids, axis=0
                    )
        chunk_sums = np.empty((len(chunk_starts), len(features)))
        for total, start, end in zip(
            chunk_sums, chunk_starts, [*chunk_starts[1:], len(trees.roots)]
        ):
            leaf_indices = np.zeros(
                (end - start, len(features)), np.min_scalar_type(max_leaf_index)
            )
            for plane in np.unpackbits(
                bit_planes[::-1, start:end], axis=2, count=len(features)
            ):
                leaf_indices += leaf_indices + plane
            leaf_values.take(
                leaf_offsets[start:end, None] + leaf_indices.astype(np.intp),
                mode="wrap",
            ).sum(axis=0, out=total)
        return chunk_sums.T @ stage_mask[chunk_starts]

    return score_batch


def path_totals(trees: SimpleNamespace, width: int) -> _BatchScorer:
    """Build a scorer returning total gains, then split counts, for the first ``width`` features on each epoch's paths."""

    def aggregate_paths(features: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        path = np.hstack(levels)
        flat_indices = (
            trees.column.take(path)
            + np.arange(len(features))[:, None] * features.shape[1]
        ).ravel()
        sums = [
            np.bincount(flat_indices, weights, features.size)
            for weights in (trees.gain.take(path).ravel(), None)
        ]
        return np.hstack(
            [values.reshape(features.shape)[:, :width] for values in sums], dtype=float
        )

    return _build_path_scorer(trees, aggregate_paths)


def _build_path_scorer(
    trees: SimpleNamespace,
    path_fn: Callable[[np.ndarray, list[np.ndarray]], np.ndarray],
) -> _BatchScorer:
    """Build a scorer that applies ``path_fn`` to small chunks of epochs and their decision paths."""
    chunk_size = max(_POSITIONS_PER_BATCH // max(len(trees.roots), 1), 1)

    def score_batch(features: np.ndarray) -> np.ndarray:
        chunks = np.split(
            np.ascontiguousarray(features), range(chunk_size, len(features), chunk_size)
        )
        return np.vstack(
            [path_fn(chunk, list(_descend(trees, chunk))) for chunk in chunks]
        )

    return score_batch


def _descend(trees: SimpleNamespace, features: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the current node of each epoch in each tree, one level at a time."""
    row_offsets = np.arange(len(features))[:, None] * features.shape[1]
    nodes = np.tile(trees.roots, (len(features), 1))
    yield nodes
    for _ in range(trees.depth):
        goes_right = features.take(
            row_offsets + trees.column.take(nodes)
        ) >= trees.value.take(nodes)
        nodes = trees.children.take(2 * nodes + goes_right)
        yield nodes


def _group_nodes_by_key(
    nodes: np.ndarray, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group nodes into ``(key, nodes)`` pairs in ascending key order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return list(zip(unique_keys.tolist(), np.split(nodes[order], group_starts[1:])))
