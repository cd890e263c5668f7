"""Score epochs with boosted trees that are stored as a table of nodes.

Joining epochs to nodes would shuffle a row per epoch, tree and level. Instead the nodes are counted
and broadcast, and each Arrow batch of epochs traverses all trees at once, with no shuffle. Results
are additive over trees, so a forest too large for one broadcast is evaluated in several chunks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from skyvet.functions.arrays import from_matrix, slice_batches, literal_array, to_matrix
from skyvet.operators.features import EpochFeatures
from skyvet.operators.tree_walks import build_leaf_sum_scorer, path_totals
from skyvet.primitives.joins import get_broadcast_limit
from skyvet.workspace import materialize

ALL_TREES = 2**31 - 1

_MAX_DEPTH = 64

_BLOCK_EPOCHS = 1_024

# Takes the trees as arrays and returns an evaluator that maps each feature vector in a block to a row of totals.
_EvaluatorFactory = Callable[[SimpleNamespace], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class FoldModel:
    """A boosted-tree model trained with ``fold`` held out."""

    model_id: int
    fold: int
    base_margin: float
    feature_names: tuple[str, ...]


@dataclass(frozen=True)
class ModelSnapshot:
    """A model truncated to the trees up to and including ``last_tree``."""

    model: FoldModel
    last_tree: int = ALL_TREES


@dataclass(frozen=True)
class Forest:
    """Models and their node table. Smaller values go left, and leaf values add to the log-odds."""

    models: tuple[FoldModel, ...]
    nodes: DataFrame

    def of_fold(self, fold: int) -> "Forest":
        """Return the forest of models trained with ``fold`` held out."""
        models = tuple(model for model in self.models if model.fold == fold)
        return Forest(
            models,
            self.nodes.where(
                F.col("model_id").isin([model.model_id for model in models])
            ),
        )

    def stages(self, every: int = 50) -> list[ModelSnapshot]:
        """Return snapshots of each model at its first tree, at intervals of ``every`` trees and at its last tree."""
        checkpoints = self.nodes.groupBy("model_id").agg(
            F.collect_set(F.when(F.col("tree_no") % every == 0, F.col("tree_no"))),
            F.max("tree_no"),
        )
        tree_nos = {
            model_id: sorted({*periodic, last})
            for model_id, periodic, last in checkpoints.collect()
        }
        return [
            ModelSnapshot(model, tree_no)
            for model in self.models
            for tree_no in tree_nos.get(model.model_id, [])
        ]

    def with_probabilities(
        self,
        epochs: EpochFeatures,
        stages: Sequence[ModelSnapshot] | None = None,
        keep_features: bool = True,
    ) -> DataFrame:
        """Add ``probabilities``: the spoofing probability from each stage, or from each full model by default.

        Features are matched by name, and missing ones default to 0. ``keep_features=False`` reduces data transfer.
        """
        stages = (
            [ModelSnapshot(model) for model in self.models]
            if stages is None
            else stages
        )
        model_ids = np.array([stage.model.model_id for stage in stages])
        last_trees = np.array([stage.last_tree for stage in stages])

        def build_scorer(trees: SimpleNamespace) -> Callable[[np.ndarray], np.ndarray]:
            return build_leaf_sum_scorer(
                trees,
                (trees.model_id[:, None] == model_ids)
                & (trees.tree_no[:, None] <= last_trees),
            )

        base_margins = literal_array(
            [stage.model.base_margin for stage in stages], "double"
        )
        probabilities = F.zip_with(
            "_totals",
            base_margins,
            lambda leaf_sum, base: 1 / (1 + F.exp(-(base + leaf_sum))),
        )
        totals_df = self._sum_over_trees(
            epochs,
            build_scorer,
            keep_features,
            in_batches=epochs.map_at_source is not None,
        )
        return totals_df.withColumn("probabilities", probabilities).drop("_totals")

    def stage_scores(
        self, epochs: EpochFeatures, stages: Sequence[ModelSnapshot]
    ) -> DataFrame:
        """Return a row per epoch and stage, with ``model_id``, ``model_fold``, ``last_tree`` and probability ``p``."""
        stage_metadata = literal_array(
            [
                {
                    "model_id": s.model.model_id,
                    "model_fold": s.model.fold,
                    "last_tree": s.last_tree,
                }
                for s in stages
            ],
            "struct<model_id: bigint, model_fold: int, last_tree: int>",
        )
        return (
            self.with_probabilities(epochs, stages, keep_features=False)
            # posexplode_outer stops Spark from inferring a filter that would evaluate the trees a second time.
            .select(
                *epochs.other_columns,
                F.posexplode_outer("probabilities").alias("number", "p"),
            )
            .where("number IS NOT NULL")
            .withColumn("stage", F.get(stage_metadata, "number"))
            .select(*epochs.other_columns, "stage.*", "p")
        )

    def own_fold_scores(
        self, epochs: EpochFeatures, stages: Sequence[ModelSnapshot]
    ) -> DataFrame:
        """Return ``model_id``, ``last_tree`` and ``p`` per epoch and stage of the epoch's ``fold``, in one scan."""
        folds = range(max(stage.model.fold for stage in stages) + 1)
        by_fold = [
            [stage for stage in stages if stage.model.fold == fold] for fold in folds
        ]
        stage_keys = {
            fold: [(s.model.model_id, s.last_tree) for s in group]
            for fold, group in enumerate(by_fold)
            if group
        }
        df = epochs.rows.where(F.col("fold").isin(list(stage_keys)))
        df = df.withColumn("features", F.expr("concat(features, array(double(fold)))"))
        with_fold = EpochFeatures(df, (*epochs.names, "_fold"))
        entries = [
            [
                {
                    "id": s.model.model_id,
                    "last": s.last_tree,
                    "base": s.model.base_margin,
                }
                for s in group
            ]
            for group in by_fold
        ]
        stage_metadata = literal_array(
            entries, "array<struct<id: bigint, last: int, base: double>>"
        )
        probability_sql = "1 / (1 + exp(-(stage.base + leaves))) AS p"
        return (
            self._sum_over_trees(
                with_fold,
                partial(_leaf_sums_by_fold, stage_keys),
                keep_features=False,
                in_batches=True,
            )
            .select(
                *epochs.other_columns, F.posexplode("_totals").alias("number", "leaves")
            )
            .withColumn("stage", F.get(F.get(stage_metadata, "fold"), "number"))
            .where("stage IS NOT NULL")
            .select(
                *epochs.other_columns,
                *map(
                    F.expr,
                    (
                        "stage.id AS model_id",
                        "stage.last AS last_tree",
                        probability_sql,
                    ),
                ),
            )
        )

    def with_path_gains(self, epochs: EpochFeatures) -> DataFrame:
        """Add per-feature arrays of split counts (``path_splits``) and gains (``path_gains``) on the decision paths."""
        width = len(epochs.names)
        path_cols = {
            "path_gains": F.slice("_totals", 1, width),
            "path_splits": F.slice("_totals", width + 1, width),
        }
        totals_df = self._sum_over_trees(
            epochs,
            partial(path_totals, width=width),
            keep_features=True,
            in_batches=True,
        )
        return totals_df.withColumns(path_cols).drop("_totals")

    def _sum_over_trees(
        self,
        epochs: EpochFeatures,
        make_evaluator: _EvaluatorFactory,
        keep_features: bool,
        in_batches: bool,
    ) -> DataFrame:
        """Add ``_totals``: the evaluator output summed over chunks of the forest sized by the broadcast limit.

        With ``in_batches``, the first chunk passes whole rows through Python and returns them in small batches.
        """
        sc = self.nodes.sparkSession.sparkContext
        num_chunks = max(
            math.ceil(self.nodes.count() / get_broadcast_limit(self.nodes)), 1
        )
        tree_chunk = F.pmod(F.xxhash64("model_id", "tree_no"), F.lit(num_chunks))
        df = epochs.rows
        for chunk in range(num_chunks):
            trees = sc.broadcast(
                self._as_arrays(self.nodes.where(tree_chunk == chunk), epochs.names)
            )
            if in_batches and not chunk:
                df = _with_totals(
                    epochs, make_evaluator, trees, keep_features or num_chunks > 1
                )
            else:
                totals = _apply_evaluator(make_evaluator, trees, len(epochs.names))
                df = df.withColumn(
                    "_totals",
                    (
                        F.zip_with("_totals", totals, lambda a, b: a + b)
                        if chunk
                        else totals
                    ),
                )
            if chunk < num_chunks - 1:
                df = materialize(df)
                trees.unpersist()
        return df if keep_features else df.drop("features")

    def _as_arrays(self, nodes: DataFrame, names: Sequence[str]) -> SimpleNamespace:
        """Flatten the nodes into arrays, mapping each split to its feature's index in ``names``.

        A leaf is its own child. Leaves and missing features read a zero column after the last feature.
        """
        pdf = (
            nodes.toArrow()
            .to_pandas()
            .sort_values(["model_id", "tree_no", "node_no"], ignore_index=True)
        )
        is_leaf = pdf.left_node == -1

        def build_keys(node_no: pd.Series) -> pd.MultiIndex:
            return pd.MultiIndex.from_arrays(
                [pdf.model_id, pdf.tree_no, node_no.mask(is_leaf, pdf.node_no)]
            )

        lookup = build_keys(pdf.node_no).get_indexer
        children = np.column_stack(
            [lookup(build_keys(pdf.left_node)), lookup(build_keys(pdf.right_node))]
        )
        index_by_name = {name: index for index, name in enumerate(names)}
        node_columns = np.full(len(pdf), len(names))
        for model in self.models:
            split_mask = ~is_leaf & (pdf.model_id == model.model_id)
            feature_columns = np.array(
                [index_by_name.get(name, len(names)) for name in model.feature_names]
            )
            node_columns[split_mask] = feature_columns[pdf.feature_index[split_mask]]
        roots = pdf[pdf.node_no == 0]
        return SimpleNamespace(
            roots=roots.index.to_numpy(),
            model_id=roots.model_id.to_numpy(),
            tree_no=roots.tree_no.to_numpy(),
            depth=_checked_max_depth(
                roots.index.to_numpy(), children, is_leaf.to_numpy()
            ),
            children=children.ravel(),
            column=node_columns,
            value=pdf.node_value.to_numpy(),
            gain=pdf.gain.to_numpy(),
        )


def _checked_max_depth(
    roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray
) -> int:
    """Return the maximum tree depth. Raise on malformed trees, which would silently produce wrong scores."""
    if (children < 0).any():
        raise ValueError("A saved tree points at a node that does not exist.")
    level = roots
    for depth in range(_MAX_DEPTH):
        level = np.unique(children[level[~is_leaf[level]]])
        if not len(level):
            return depth
    raise ValueError(f"A saved tree has a cycle or more than {_MAX_DEPTH} levels.")


def _leaf_sums_by_fold(
    marks: dict[int, list[tuple]], trees: SimpleNamespace
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a scorer that sums leaf values for each stage of an epoch's fold.

    ``marks`` maps each fold to its ``(model_id, last_tree)`` pairs. The fold is the epoch's last feature.
    """
    children = trees.children.reshape(-1, 2)
    scorers = {}
    for fold, stage_keys in marks.items():
        model_ids, last_trees = np.transpose(stage_keys)
        in_stage = (trees.model_id[:, None] == model_ids) & (
            trees.tree_no[:, None] <= last_trees
        )
        is_used = in_stage.any(axis=1)
        depth = _checked_max_depth(
            trees.roots[is_used], children, children[:, 0] == np.arange(len(children))
        )
        fold_trees = SimpleNamespace(
            **vars(trees) | {"roots": trees.roots[is_used], "depth": depth}
        )
        scorers[fold] = build_leaf_sum_scorer(fold_trees, in_stage[is_used])

    def sum_leaves(features: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(features), max(map(len, marks.values()))))
        for fold, stage_keys in marks.items():
            if len(row_indices := np.flatnonzero(features[:, -2] == fold)):
                sums[row_indices, : len(stage_keys)] = scorers[fold](
                    features.T.take(row_indices, axis=1).T
                )
        return sums

    return sum_leaves


def _evaluate_in_blocks(
    evaluator: Callable[[np.ndarray], np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Apply ``evaluator`` to the features plus a trailing zero column, copying one block of epochs at a time."""
    blocks = np.array_split(features, max(math.ceil(len(features) / _BLOCK_EPOCHS), 1))
    padded = np.zeros((max(len(blocks[0]), 1), features.shape[1] + 1), order="F")
    totals = []
    for block in blocks:
        padded[: len(block), :-1] = block
        totals.append(evaluator(padded)[: len(block)].copy())
    return np.concatenate(totals)


def _apply_evaluator(
    make_evaluator: _EvaluatorFactory, trees: Broadcast, width: int
) -> Column:
    """Apply the evaluator to the ``features`` column, returning an array of doubles."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def walk_trees(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            _evaluate_in_blocks(make_evaluator(trees.value), to_matrix(vectors, width))
        )

    return walk_trees("features")


def _with_totals(
    epochs: EpochFeatures,
    make_evaluator: _EvaluatorFactory,
    trees: Broadcast,
    keep_features: bool,
) -> DataFrame:
    """Add the evaluator output as the array ``_totals``. Each task holds one block's totals in memory at a time."""
    output_cols = epochs.rows.columns if keep_features else epochs.other_columns
    width = len(epochs.names)

    def walk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evaluator = make_evaluator(trees.value)
        for batch in slice_batches(batches, _BLOCK_EPOCHS):
            totals = from_matrix(
                _evaluate_in_blocks(evaluator, to_matrix(batch["features"], width))
            )
            yield batch.select(output_cols).append_column("_totals", totals)

    schema = StructType([epochs.rows.schema[name] for name in output_cols]).add(
        "_totals", ArrayType(DoubleType())
    )
    return epochs.map_batches(walk_trees, schema)
