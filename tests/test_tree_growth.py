"""Tests for boosting fold models in shared passes, on synthetic epochs whose label depends on two of four features."""

from dataclasses import replace

import numpy as np
import pytest
from skyvet.operators.boosting import (
    BoostingParams,
    TrainingSet,
    fit_forest,
    fold_plans,
)
from skyvet.operators.features import EpochFeatures
from skyvet.sources.tables import create_local_table

PARAMS = BoostingParams(trees=24, depth=3, row_share=1.0, feature_share=1.0)


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 20, (1_500, 4)).astype(float)
    spoofed = features[:, 0] + features[:, 2] + rng.normal(0, 3, len(features)) > 26
    rows = [
        (index % 10, index, int(spoofed[index]), row)
        for index, row in enumerate(features.tolist())
    ]
    df = create_local_table(
        spark,
        rows,
        "receiver_id LONG, epoch_time LONG, spoofed INT, features ARRAY<DOUBLE>",
    )
    return TrainingSet.by_receiver(EpochFeatures(df, tuple("abcd")))


@pytest.fixture(scope="module")
def fitted(spark, training):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("spark.jobGroup.id", "five-models")
    try:
        forest = fit_forest(training, fold_plans(PARAMS))
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    return forest, len(spark_context.statusTracker().getJobIdsForGroup("five-models"))


def test_fold_models_share_about_one_job_per_boosting_round(fitted):
    forest, job_count = fitted
    assert PARAMS.trees <= job_count < 2 * PARAMS.trees
    assert forest.nodes.where("node_no = 0").count() == 5 * PARAMS.trees


def test_leaves_fit_residuals_and_first_tree_splits_maximize_gain(training, fitted):
    train_pdf = training.epochs.rows.where("fold != 1").toPandas()
    features = np.stack(train_pdf.features)
    sign = 2.0 * train_pdf.spoofed.to_numpy() - 1
    weight = np.where(sign > 0, training.positive_weight(1), 1)
    margin = np.zeros(len(sign))
    nodes = {
        (node.tree_no, node.node_no): node
        for node in fitted[0].of_fold(1).nodes.collect()
    }

    def compute_gain(in_node, goes_left):
        left = in_node & goes_left
        right = in_node & ~goes_left
        if min(left.sum(), right.sum()) < PARAMS.min_leaf_epochs:
            return 0
        node_scores = [
            (weight * sign)[mask].sum() ** 2 / weight[mask].sum()
            for mask in (left, right, in_node)
        ]
        return node_scores[0] + node_scores[1] - node_scores[2]

    for tree_no in range(PARAMS.trees):
        targets = (
            2 * PARAMS.learning_rate * 4 * sign / (1 + np.exp(sign * margin))
            if tree_no
            else 2 * sign
        )
        stack = [(0, np.full(len(sign), True))]
        while stack:
            node_no, in_node = stack.pop()
            node = nodes[tree_no, node_no]
            if node.left_node == -1:
                assert in_node.sum() >= PARAMS.min_leaf_epochs
                assert node.node_value == pytest.approx(
                    np.average(targets[in_node], weights=weight[in_node]), abs=1e-6
                )
                margin[in_node] += node.node_value
                continue
            goes_left = features[:, node.feature_index] < node.node_value
            stack += [
                (node.left_node, in_node & goes_left),
                (node.right_node, in_node & ~goes_left),
            ]
            if tree_no == 0:
                best_gain = max(
                    compute_gain(in_node, column < edge)
                    for column in features.T
                    for edge in range(1, 20)
                )
                assert [node.gain, compute_gain(in_node, goes_left)] == pytest.approx(
                    [best_gain, best_gain], rel=1e-5
                )
