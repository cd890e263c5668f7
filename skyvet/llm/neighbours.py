"""Approximate nearest neighbour search using a robust-pruned directed graph per shard (Subramanya et al., 2019).

Vectors are hash-partitioned into shards of bounded size, so clusters of identical or similar vectors cause no skew.
Within a shard, each vector is inserted by searching the current graph for it. The visited nodes become its candidate
neighbours, and a candidate is pruned if an already selected neighbour is closer to it by a factor of ``alpha``. A
query runs a beam search in every shard, and the top results from all shards are merged by exact distance.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyvet.functions.arrays import from_matrix
from skyvet.llm.tables import store
from skyvet.llm.text import list_array, offsets
from skyvet.primitives.joins import broadcast_if_small

SHARD_SIZE = 8_192
SEARCH_WIDTH = 256
QUERY_BLOCK = 16_384

# Number of searches or pruning operations per vectorized batch.
_BATCH_SIZE = 256
_NO_NODE = -1
_EMPTY_SLOT = np.iinfo(np.int64).max
_SEARCH_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters: maximum out-degree, beam width and pruning relaxation factor."""

    degree: int = 32
    width: int = 48
    alpha: float = 1.2


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found and all expanded nodes for each query, both padded with -1."""
    # Each beam slot bit-packs a distance, a node and an expanded flag, so a single sort orders all three.
    beam = np.full((len(queries), width), _EMPTY_SLOT)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, _NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], candidates])
        query_idx = active[row]
        node = candidates[row, column]
        seen[query_idx, node] = True
        slots = np.full(candidates.shape, _EMPTY_SLOT)
        distance_bits = _squared_norms(points[node] - queries[query_idx]).view(np.int32)
        slots[row, column] = distance_bits.astype(np.int64) << 32 | node << 1
        beam[active] = np.sort(np.hstack([beam[active], slots]), axis=1)[:, :width]
        unexpanded = beam[active] & 1 == 0
        active = active[unexpanded.any(axis=1)]
        next_slot = unexpanded.argmax(axis=1)[unexpanded.any(axis=1)]
        beam[active, next_slot] |= 1
        expanded.append(np.full(len(queries), _NO_NODE))
        expanded[-1][active] = (beam[active, next_slot] & 0xFFFFFFFF) >> 1
        candidates = edges[expanded[-1][active]]
    return np.where(beam == _EMPTY_SLOT, _NO_NODE, (beam & 0xFFFFFFFF) >> 1), np.stack(
        expanded, axis=1
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, skipping candidates made redundant by an earlier selection.

    The nearest candidates in new directions are selected first. The rule relaxed by ``alpha`` fills remaining slots.
    """
    differences = points[candidates] - points[nodes, None]
    dist_to_node = _squared_norms(differences)
    pairwise_dist = (
        dist_to_node[:, :, None]
        + dist_to_node[:, None]
        - 2 * (differences @ differences.transpose(0, 2, 1))
    )
    relaxed_dist = np.where(
        (candidates == _NO_NODE) | (candidates == nodes[:, None]), np.inf, dist_to_node
    )
    selected = np.full((len(nodes), params.degree), _NO_NODE)
    rows = np.arange(len(nodes))
    strict_dist = relaxed_dist.copy()
    for slot in range(params.degree):
        best = strict_dist.argmin(axis=1)
        best = np.where(
            strict_dist[rows, best] < np.inf, best, relaxed_dist.argmin(axis=1)
        )
        selected[:, slot] = np.where(
            relaxed_dist[rows, best] < np.inf, candidates[rows, best], _NO_NODE
        )
        dist_to_selected = np.where(
            candidates == selected[:, slot, None], 0, pairwise_dist[rows, best]
        )
        strict_dist[dist_to_selected <= dist_to_node] = np.inf
        relaxed_dist[params.alpha**2 * dist_to_selected <= dist_to_node] = np.inf
    return selected


def build_graph(
    points: np.ndarray, params: GraphParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency lists, padded with -1, and a set of entry points from which every point is reachable."""
    order = np.random.default_rng(0).permutation(len(points))
    medoid = _squared_norms(points - points.mean(axis=0)).argmin()
    order = np.append(medoid, order[order != medoid])
    # With the medoid as the only entry point, a search could fill its beam inside a dense cluster and get stuck.
    entry_points = order[: 2 * math.isqrt(len(points))]
    # Reserve spare capacity for reverse edges to new nodes, so a node is only re-pruned when it overflows.
    edges = np.full((len(points), params.degree + params.degree // 2), _NO_NODE)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = _NO_NODE
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            max_candidates = (
                np.flatnonzero((candidates[batch] != _NO_NODE).any(axis=0)).max(
                    initial=0
                )
                + 1
            )
            edges[nodes[batch], : params.degree] = robust_prune(
                points, nodes[batch], candidates[batch, :max_candidates], params
            )

    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = order[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)
        ]
        prune(
            new_nodes,
            beam_search(
                points,
                edges,
                entry_points[:n_inserted],
                points[new_nodes],
                params.width,
            )[1],
        )
        row, slot = np.nonzero(edges[new_nodes] != _NO_NODE)
        neighbours, inverse, counts = np.unique(
            edges[new_nodes[row], slot], return_inverse=True, return_counts=True
        )
        degree = (edges[neighbours] != _NO_NODE).sum(axis=1)
        extended_edges = np.hstack(
            [edges[neighbours], np.full((len(neighbours), counts.max()), _NO_NODE)]
        )
        extended_edges[
            inverse,
            degree[inverse]
            + np.argsort(np.argsort(inverse))
            - offsets(counts)[inverse],
        ] = new_nodes[row]
        edges[neighbours] = extended_edges[:, : edges.shape[1]]
        to_prune = np.flatnonzero(degree + counts > edges.shape[1])
        to_prune = to_prune[np.argsort((degree + counts)[to_prune], kind="stable")]
        prune(neighbours[to_prune], extended_edges[to_prune])
        n_inserted += len(new_nodes)
    to_prune = np.flatnonzero((edges != _NO_NODE).sum(axis=1) > params.degree)
    prune(to_prune, edges[to_prune])
    return edges[:, : params.degree], _add_entries_for_unreachable(edges, entry_points)


def _add_entries_for_unreachable(
    edges: np.ndarray, entry_points: np.ndarray
) -> np.ndarray:
    """Extend ``entry_points`` to cover nodes that pruning left unreachable, lowest in-degree first."""
    reached = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    in_degree = np.bincount(edges[edges != _NO_NODE], minlength=len(reached))
    while True:
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(edges[frontier][~reached[edges[frontier]]])
        if reached.all():
            return entry_points
        frontier = np.where(reached, np.inf, in_degree).argmin(keepdims=True)
        entry_points = np.append(entry_points, frontier)


def _vector_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _standardize_vectors(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors by the shard's medians and cast to float32, clipping so squares cannot overflow."""
    scale = np.median(np.abs(shard_vectors).max(axis=1))
    return np.clip(
        (vectors - np.median(shard_vectors, axis=0)) / scale, -1e15, 1e15
    ).astype(np.float32)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct ``vec_id`` and ``vector`` (doubles) of rows with an id and a finite, non-zero embedding."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dims"),
    ).distinct()


def build_index(
    vectors: DataFrame,
    shard_size: int = SHARD_SIZE,
    params: GraphParams = GraphParams(),
) -> DataFrame:
    """Index all valid rows (``vec_id``, ``embedding``) and materialize the graphs, one row per node.

    Null, empty and zero vectors, vectors with a null or non-finite component and rows with a null id are dropped.
    Rows are deduplicated, identical vectors in a shard share a node, and each dimensionality is sharded separately.
    Other columns are dropped. The result is a plain DataFrame that can be saved and searched later.
    """

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unique_vectors, node_idx, counts = np.unique(
            _vector_matrix(table), axis=0, return_inverse=True, return_counts=True
        )
        edges, entry_points = build_graph(
            _standardize_vectors(unique_vectors, unique_vectors), params
        )
        nodes = np.arange(len(unique_vectors))
        return pa.table(
            {
                "dims": pa.repeat(key[0], len(nodes)),
                "shard": pa.repeat(key[1], len(nodes)),
                "node": nodes,
                "vec_ids": list_array(
                    table["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")],
                    counts,
                ),
                "vector": from_matrix(unique_vectors),
                "edges": from_matrix(edges),
                "is_entry": np.isin(nodes, entry_points),
            }
        )

    valid_df = select_valid_vectors(vectors)
    shard_counts_df = valid_df.groupBy("dims").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    shard = F.pmod(F.xxhash64("vec_id", "vector"), "shards")
    sharded_df = valid_df.join(
        broadcast_if_small(store(shard_counts_df)), "dims"
    ).withColumn("shard", shard)
    schema = "dims int, shard long, node long, vec_ids array<long>, vector array<double>, edges array<long>"
    return store(
        _repartition_and_group(sharded_df, "dims", "shard").applyInArrow(
            build_shard, f"{schema}, is_entry boolean"
        )
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys`` across all shuffle partitions. AQE would otherwise coalesce them, ignoring compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    width: int = SEARCH_WIDTH,
    exclude_self: bool = True,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Find the approximate ``k`` nearest indexed vectors for each valid row (``vec_id``, ``embedding``) of ``queries``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. Ties go to the smaller id, and ``exclude_self`` drops matches with the query's own id. Only vectors of
    the query's dimensionality are candidates, and an id with several vectors appears once, at its minimum distance.
    Empty queries or an empty index return no rows. A task holds one shard and a block of about ``query_block`` queries.
    """

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        vectors = _vector_matrix(nodes)
        query_vectors = _vector_matrix(block)
        results = []
        points = _standardize_vectors(vectors, vectors)
        query_points = _standardize_vectors(query_vectors, vectors)
        edges = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(nodes), -1)
        entry_points = np.flatnonzero(nodes["is_entry"])
        first_ids = pc.list_slice(nodes["vec_ids"], 0, k + 1)
        for start in range(0, len(block), _BATCH_SIZE):
            beams = beam_search(
                points,
                edges,
                entry_points,
                query_points[start : start + _BATCH_SIZE],
                max(width, k + 1),
            )[0]
            row, slot = np.nonzero(beams != _NO_NODE)
            distance = np.sqrt(
                _squared_norms(vectors[beams[row, slot]] - query_vectors[start + row])
            )
            ids = first_ids.take(beams[row, slot]).combine_chunks()
            match_idx = pc.list_parent_indices(ids).to_numpy()
            pairs = pa.table(
                [
                    block["vec_id"].take(start + row[match_idx]),
                    ids.flatten(),
                    distance[match_idx],
                ],
                _SEARCH_RESULT_SCHEMA,
            ).to_pandas()
            pairs = pairs[pairs.query_id != pairs.vec_id] if exclude_self else pairs
            closest = pairs.sort_values(["score", "vec_id"]).drop_duplicates(
                ["query_id", "vec_id"]
            )
            results.append(
                pa.Table.from_pandas(
                    closest.groupby("query_id").head(k),
                    _SEARCH_RESULT_SCHEMA,
                    preserve_index=False,
                )
            )
        return pa.concat_tables(results)

    valid_df = store(select_valid_vectors(queries))
    n_blocks = max(math.ceil(valid_df.count() / query_block), 1)
    shard_counts_df = broadcast_if_small(
        index.groupBy("dims").agg(F.max("shard").alias("last_shard"))
    )
    replicated_queries_df = (
        valid_df.join(shard_counts_df, "dims")
        .withColumn("block", F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), "last_shard")))
    )
    replicated_index_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    keys = ("dims", "shard", "block")
    candidates_df = (
        _repartition_and_group(replicated_index_df, *keys)
        .cogroup(_repartition_and_group(replicated_queries_df, *keys))
        .applyInArrow(search_shard, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    merged_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return merged_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
