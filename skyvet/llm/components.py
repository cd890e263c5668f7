"""Connected components of a graph stored as an edge list."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvet.llm.tables import checkpoint_small


def spanning_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to a star forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, the representative node of its component.

    Each iteration contracts the graph by mapping every node to the lowest-hash node among itself and its neighbours.
    The hash is reseeded every iteration, so even long chains shrink by a constant factor, and fully contracted
    components drop out. Skew from high-degree nodes is handled by map-side aggregation and AQE skew-join splitting.
    """
    edges = checkpoint_small(edges.select("a", "b"))
    mappings = []
    for seed in count():
        min_node = F.when(
            F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
        ).otherwise(F.col("b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_node.alias("root")
        )
        min_root = F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
        mapping = checkpoint_small(candidates.groupBy("node").agg(min_root))
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        edges = checkpoint_small(
            contracted.select(
                F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots
