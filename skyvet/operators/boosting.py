"""Fit class-weighted gradient-boosted trees and convert them to the node table used to persist detectors."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyvet.operators.binning import (
    binned_blocks,
    candidate_splits,
    narrowed,
    sample_outside_folds,
)
from skyvet.operators.features import EpochFeatures
from skyvet.operators.folds import (
    fold_class_weights,
    plan_time_folds,
    assign_receiver_folds,
)
from skyvet.operators.forest import FoldModel, Forest, ModelSnapshot
from skyvet.operators.tree_growth import grow_models
from skyvet.primitives.joins import join_group_summary
from skyvet.schema import EPOCH_KEYS, FOLD_COUNT
from skyvet.sources.tables import create_local_table
from skyvet.workspace import materialize

# A fit is a long chain of short jobs, so running several concurrently improves cluster utilization.
CONCURRENT_FITS = 10

# Session config key for the number of tasks per fit. It does not affect the fitted models.
TRAINING_TASKS_SETTING = "spark.skyvet.trainingTasks"

_MAX_EPOCHS_PER_TASK = 2_000_000
_HISTOGRAM_COST_IN_EPOCHS = 4_000

# In this range of epochs per core, folds are split across a few job chains, each with its own copy of the bin codes,
# so cores build histograms for one chain while another selects splits. Below the range, the job overhead outweighs
# the gain; above it, no core is idle anyway.
_EPOCHS_PER_CORE_IN_CHAINS = range(5_000, 100_000)
_NUM_CHAINS = 3
_TASKS_PER_CORE_IN_CHAINS = 1.5

# A fold in its own chain builds histograms for two features at a time. That is worth the extra jobs from this many
# bin codes (epochs times features), provided the copies for all folds stay within the per-core byte limit below.
_MIN_CODES_FOR_SEPARATE_FITS = 500_000
_MOST_CODES_APART_PER_CORE = 500_000_000

# Feature pairs have more histogram cells to sum per block, so they use larger blocks.
_SEPARATE_FIT_BLOCK_SCALE = 1.5

_NODE_SCHEMA = (
    "model_id BIGINT, tree_no INT, node_no INT, left_node INT, right_node INT, feature_index INT, "
    "node_value DOUBLE, gain DOUBLE"
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a gradient-boosted tree model."""

    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.02
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    bins: int = 32
    min_leaf_epochs: int = 10

    def check(self) -> None:
        """Raise ``ValueError`` if any hyperparameter is out of range."""
        fractions = (self.learning_rate, self.row_share, self.feature_share)
        counts_valid = (
            self.trees >= 1
            and self.depth >= 0
            and self.bins >= 2
            and self.min_leaf_epochs >= 1
        )
        if not (counts_valid and all(0 < fraction <= 1 for fraction in fractions)):
            raise ValueError(f"A setting is out of range in {self}.")


@dataclass(frozen=True)
class ModelPlan:
    """Specification of a model trained on all folds except ``fold``, using ``feature_names`` (default: all)."""

    fold: int
    params: BoostingParams = BoostingParams()
    feature_names: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TrainingSet:
    """Materialized epochs with ``spoofed`` and ``fold`` columns, plus each fold's ``fold_class_weights`` row."""

    epochs: EpochFeatures
    folds: tuple[Row, ...]

    @classmethod
    def by_time(cls, epochs: EpochFeatures) -> "TrainingSet":
        """Split into folds by time block. ``epochs`` is read several times, so it should be materialized."""
        folds = plan_time_folds(epochs.rows)
        return cls._prepare(
            epochs.with_rows(epochs.rows.withColumn("fold", folds.fold)), folds.blocks
        )

    @classmethod
    def by_receiver(cls, epochs: EpochFeatures) -> "TrainingSet":
        """Split into folds by receiver. ``epochs`` is read several times, so it should be materialized."""
        receiver_folds = materialize(assign_receiver_folds(epochs.rows))
        rows = join_group_summary(
            epochs.rows, receiver_folds, ["receiver_id"], "epochs"
        )
        return cls._prepare(epochs.with_rows(rows), receiver_folds)

    @classmethod
    def undivided(cls, epochs: EpochFeatures) -> "TrainingSet":
        """Use no holdout: fold 0 is empty, so its model trains on all epochs. ``epochs`` should be materialized."""
        rows = epochs.rows.withColumn("fold", F.lit(1))
        class_counts = rows.selectExpr(
            "fold", "1 - spoofed AS authentic_epochs", "spoofed AS spoofed_epochs"
        )
        return cls._prepare(epochs.with_rows(rows), class_counts)

    @classmethod
    def _prepare(cls, epochs: EpochFeatures, groups: DataFrame) -> "TrainingSet":
        rows = epochs.rows.select(*EPOCH_KEYS, "fold", "spoofed", "features")
        return cls(
            epochs.with_rows(rows), tuple(sorted(fold_class_weights(groups).collect()))
        )

    def epoch_count(self) -> int:
        """Return the total number of epochs across all folds."""
        return sum(
            fold.validation_authentic + fold.validation_spoofed for fold in self.folds
        )

    def chains(self, plans: Sequence[ModelPlan]) -> list[list[int]]:
        """Group the folds of ``plans`` into chains whose models are trained in the same Spark jobs."""
        cores = self.epochs.rows.sparkSession.sparkContext.defaultParallelism
        folds = sorted({plan.fold for plan in plans})
        num_codes = self.epoch_count() * len(
            {name for plan in plans for name in plan.feature_names or self.epochs.names}
        )
        same_bins = len({plan.params.bins for plan in plans}) == 1
        if (
            same_bins
            and _MIN_CODES_FOR_SEPARATE_FITS
            <= num_codes
            <= _MOST_CODES_APART_PER_CORE * cores / len(folds)
        ):
            return [[fold] for fold in folds]
        num_chains = (
            min(_NUM_CHAINS, len(folds))
            if self.epoch_count() // cores in _EPOCHS_PER_CORE_IN_CHAINS
            else 1
        )
        return [folds[offset::num_chains] for offset in range(num_chains)]

    def task_count(self, num_chains: int = 1) -> int:
        """Return the task count per chain. Each task sends a full set of histograms per level, so fewer is better."""
        spark = self.epochs.rows.sparkSession
        num_epochs = self.epoch_count()
        chain_parallelism = spark.sparkContext.defaultParallelism * min(
            _TASKS_PER_CORE_IN_CHAINS / num_chains, 1
        )
        target_tasks = min(
            math.sqrt(num_epochs / _HISTOGRAM_COST_IN_EPOCHS), chain_parallelism
        )
        num_tasks = math.ceil(max(num_epochs / _MAX_EPOCHS_PER_TASK, target_tasks, 2))
        return int(spark.conf.get(TRAINING_TASKS_SETTING, str(num_tasks)))

    def positive_weight(self, fold: int) -> float:
        """Return the positive class weight that balances spoofed and authentic epochs outside ``fold``."""
        if not self.folds[fold].positive_weight:
            raise ValueError(
                f"The epochs outside fold {fold} must include both authentic and spoofed ones."
            )
        return self.folds[fold].positive_weight


def fold_plans(
    params: BoostingParams, feature_names: tuple[str, ...] | None = None
) -> list[ModelPlan]:
    """Return one model plan per fold."""
    return [ModelPlan(fold, params, feature_names) for fold in range(FOLD_COUNT)]


def run_concurrently(spark: SparkSession, job: Callable, inputs: Iterable) -> list:
    """Run ``job`` on each of ``inputs`` in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), value)
            for value in inputs
        ]
        return [future.result() for future in futures]


class FittedClassifier(Transformer):
    """MLlib transformer for a single model. Adds a two-class ``probability`` to rows with a ``features`` vector."""

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.withColumn("features", vector_to_array("features"))
        scored = self.forest.with_probabilities(
            EpochFeatures(rows, self.forest.models[0].feature_names)
        )
        p = F.get("probabilities", 0)
        vectors = {
            "features": array_to_vector("features"),
            "probability": array_to_vector(F.array(1 - p, p)),
        }
        return scored.withColumns(vectors).drop("probabilities")


def fit_classifier(training: TrainingSet, plan: ModelPlan) -> FittedClassifier:
    """Fit a single model and wrap it as an MLlib transformer."""
    return FittedClassifier(fit_forest(training, [plan]))


def fit_forest(training: TrainingSet, plans: Sequence[ModelPlan]) -> Forest:
    """Fit all plans in shared passes, failing fast if a training split lacks a class. Model IDs are plan indices."""
    for plan in plans:
        plan.params.check()
        training.positive_weight(plan.fold)
    models = [
        FoldModel(model_id, plan.fold, 0.0, plan.feature_names or training.epochs.names)
        for model_id, plan in enumerate(plans)
    ]
    epochs = training.epochs.aligned(
        list(dict.fromkeys(name for model in models for name in model.feature_names))
    )
    candidates = _find_candidate_splits(training, epochs, plans)
    # Release the sample's memory, which the allocators would otherwise hold throughout the fit.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    folds = sorted({plan.fold for plan in plans})
    chains = training.chains(plans)

    def merge_bin_edges(fold_ids: list[int]) -> list[np.ndarray]:
        thresholds = np.hstack(
            [splits for (fold, _), splits in candidates.items() if fold in fold_ids]
        )
        return [np.unique(feature_thresholds) for feature_thresholds in thresholds]

    def build_model_spec(model: FoldModel, edges: list[np.ndarray]) -> SimpleNamespace:
        params = plans[model.model_id].params
        columns = np.array([epochs.names.index(name) for name in model.feature_names])
        cuts = np.array(
            [
                edges[column].searchsorted(candidates[model.fold, params.bins][column])
                for column in columns
            ]
        )
        cuts = cuts.astype(np.min_scalar_type(cuts.max()))
        weight = training.positive_weight(model.fold)
        return SimpleNamespace(
            fold=model.fold,
            positive_weight=weight,
            params=params,
            columns=columns,
            cuts=cuts,
        )

    spark = epochs.rows.sparkSession
    all_edges = merge_bin_edges(folds)
    block_scale = _SEPARATE_FIT_BLOCK_SCALE if len(chains) == len(folds) > 1 else 1
    blocks = binned_blocks(
        epochs, all_edges, training.task_count(len(chains)), block_scale
    )

    def fit_chain(chain_folds: list[int]) -> list[tuple]:
        edges = merge_bin_edges(chain_folds)
        specs = {
            model.model_id: build_model_spec(model, edges)
            for model in models
            if model.fold in chain_folds
        }
        chain_blocks = (
            blocks
            if chain_folds == folds
            else narrowed(blocks, chain_folds, all_edges, edges)
        )
        return [
            (model_id, *node)
            for model_id, trees in zip(
                specs, grow_models(chain_blocks, list(specs.values()))
            )
            for node in _tree_nodes(trees, specs[model_id].columns.tolist(), edges)
        ]

    nodes = sorted(
        node
        for chain_nodes in run_concurrently(spark, fit_chain, chains)
        for node in chain_nodes
    )
    return Forest(
        tuple(models), materialize(create_local_table(spark, nodes, _NODE_SCHEMA))
    )


def held_out_scores(
    training: TrainingSet,
    forest: Forest,
    snapshots: Sequence[ModelSnapshot] | None = None,
) -> DataFrame:
    """Return each epoch's out-of-fold scores from ``snapshots``, which default to the full models."""
    snapshots = (
        [ModelSnapshot(model) for model in forest.models]
        if snapshots is None
        else snapshots
    )
    used_names = {
        name for snapshot in snapshots for name in snapshot.model.feature_names
    }
    return forest.own_fold_scores(
        training.epochs.aligned([n for n in training.epochs.names if n in used_names]),
        snapshots,
    )


def _find_candidate_splits(
    training: TrainingSet, epochs: EpochFeatures, plans: Sequence[ModelPlan]
) -> dict[tuple, np.ndarray]:
    """Return each feature's candidate splits plus infinity, keyed by fold and bin count. The sample is read once."""
    train_counts = [
        fold.train_authentic + fold.train_spoofed for fold in training.folds
    ]
    candidates = {(plan.fold, plan.params.bins): [] for plan in plans}
    for fold, sample in sample_outside_folds(
        epochs, {plan.fold: train_counts[plan.fold] for plan in plans}
    ):
        for values in sample:
            for num_bins in {plan.params.bins for plan in plans if plan.fold == fold}:
                candidates[fold, num_bins].append(
                    np.append(candidate_splits(values, num_bins), np.inf)
                )
    return {key: np.array(splits) for key, splits in candidates.items()}


def _tree_nodes(
    trees: Sequence[SimpleNamespace], columns: list[int], edges: list[np.ndarray]
) -> Iterator[tuple]:
    """Yield a model's tree nodes, mapping cut indices to thresholds and columns to the model's feature indices."""
    feature_index = {column: i for i, column in enumerate(columns)}
    for tree_no, tree in enumerate(trees):
        for node_no, (left, column, cut) in enumerate(
            zip(tree.left, tree.column, tree.cut)
        ):
            if left < 0:
                yield tree_no, node_no, -1, -1, -1, tree.value[node_no], 0.0
            else:
                yield tree_no, node_no, left, left + 1, feature_index[column], float(
                    edges[column][cut]
                ), tree.gain[node_no]
