"""Test graph-based nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyvet.llm.neighbours import (
    GraphParams,
    build_graph,
    build_index,
    robust_prune,
    search,
)
from skyvet.sources.tables import create_local_table


def make_vectors(spark, rows):
    return create_local_table(spark, rows, "vec_id long, embedding array<float>")


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    points = np.array([[0], [1], [2], [-3], [10]], np.float32)

    def prune_edges(alpha):
        return robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, 2, 1, 0, -1]]),
            GraphParams(4, alpha=alpha),
        )[0]

    assert prune_edges(1.0).tolist() == [1, 3, -1, -1]
    assert prune_edges(1.2).tolist() == [1, 3, 4, -1]


def test_all_nodes_are_reachable_with_bounded_degree():
    points = np.random.default_rng(2).normal(size=(400, 8)).astype(np.float32)
    edges, entry_points = build_graph(points, GraphParams(degree=4, width=8))
    reachable = set(entry_points.tolist())
    for _ in points:
        reachable |= set(edges[list(reachable - {-1})].ravel().tolist())
    assert (
        edges.shape == (400, 4)
        and reachable - {-1} == set(range(400))
        and len(entry_points) < 100
    )


def test_recall_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(4_500, 32)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    embeddings[1::9] = embeddings[1] + 0.01 * rng.normal(size=(500, 32))
    vectors_df = make_vectors(spark, enumerate(embeddings.tolist()))
    index_df = build_index(vectors_df, shard_size=2_500)
    assert sorted(
        row[0] for row in index_df.select(F.explode("vec_ids")).collect()
    ) == list(range(4_500))

    results = (
        search(index_df, vectors_df.where("vec_id % 20 = 0"), query_block=100)
        .toPandas()
        .sort_values("rank")
    )
    hits = 0
    for query_id, neighbours in results.groupby("query_id"):
        distances = np.linalg.norm(
            embeddings.astype(float) - embeddings[query_id], axis=1
        )
        distances[query_id] = np.inf
        hits += len(
            set(np.argsort(distances, kind="stable")[:10]) & set(neighbours.vec_id)
        )
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            distances[neighbours.vec_id].tolist(), rel=1e-12
        )
    assert hits / (225 * 10) >= 0.95


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (4, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (3, [9.0, 9.0]),
        (5, [2.0**120, 1.0]),
    ]
    rows += [(None, [1.0, 1.0]), (6, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_vectors(spark, rows).withColumns(
        {"shard": F.lit("clash"), "vector": F.lit(1)}
    )
    actual = search(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (3, 4, 5)")
    ).collect()
    assert sorted(actual) == [(0, 1, 3, 1.0), (0, 2, 4, 1.0), (0, 3, 5, 2.0**120)]


def test_empty_index(spark):
    assert (
        search(
            build_index(make_vectors(spark, [])), make_vectors(spark, [(1, [1.0])])
        ).collect()
        == []
    )
