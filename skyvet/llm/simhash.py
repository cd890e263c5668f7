"""Near-duplicate detection with SimHash and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The bound also holds
per bit field, and the per-field differences add up. Fingerprints with equal popcounts are grouped into a *cell*,
cells are split into *tiles*, and a tile pair is pruned when its popcounts differ by more than the radius. Small
corpora treat the whole fingerprint as one field. Larger ones use more fields to keep cells small and the cost near
linear.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyvet.functions.arrays import literal_array
from skyvet.llm.components import connected_components, spanning_star_edges
from skyvet.llm.tables import checkpoint_small, salted_join
from skyvet.llm.text import Texts, map_text

SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 512

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Approximate join and setup overhead per tile pair, measured in fingerprint comparisons.
_PAIR_COST = 20_000
_MAX_PENDING_EDGES = 1 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Shingles are space-joined word n-grams, with ASCII letters lowercased and duplicates included. A text shorter than
    ``shingle_words`` forms a single shingle. Null or blank texts have fingerprint 0.
    """

    def compute_simhash(texts: Texts) -> pa.Array:
        data, bounds = texts.single_spaced()
        normalized = data.tobytes().lower()
        hash_fn = xxhash.xxh64_intdigest
        width = np.minimum(texts.n_words, shingle_words)[texts.word_text]
        starts = np.flatnonzero(texts.words_left >= width)
        spans = zip(
            bounds[starts].tolist(), (bounds[starts + width[starts]] - 1).tolist()
        )
        hashes = np.array(
            [hash_fn(normalized[start:stop], _SEED) for start, stop in spans], "<u8"
        )
        text_idx = texts.word_text[starts]
        bit_counts = [
            np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_idx, minlength=len(texts))[:, None]
        )
        return pa.array(
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )

    return map_text(compute_simhash, "long", text)


def _choose_field_count(n_fingerprints: int, radius: int) -> int:
    """Choose the number of bit fields with the lowest expected cost per fingerprint. Only affects performance."""

    def estimate_cost(n_fields: int) -> float:
        cell_size = max(n_fingerprints, 1) / (math.pi * 64 / n_fields) ** (n_fields / 2)
        n_neighbour_cells = sum(
            2**k * math.comb(n_fields, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        return n_neighbour_cells * (cell_size + _PAIR_COST / cell_size)

    return min(
        (
            n_fields
            for n_fields in range(1, 17)
            if _cell_base(n_fields, radius) ** n_fields < 2**62
        ),
        key=estimate_cost,
    )


def _cell_base(n_fields: int, radius: int) -> int:
    """Return the radix for cell ids (one digit per field), large enough that offsets within the radius never alias."""
    return math.ceil(64 / n_fields) + 2 * radius + 1


def _neighbour_cell_offsets(n_fields: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to each higher-numbered cell within the radius."""
    offsets = {0: radius}
    for field in range(n_fields):
        stride = _cell_base(n_fields, radius) ** field
        offsets = {
            offset + delta * stride: budget - abs(delta)
            for offset, budget in offsets.items()
            for delta in range(-budget, budget + 1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    n_fields: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of matching ``fingerprint`` values.

    Two values match if their Hamming distance is at most ``radius``. Large cells are split into tiles of about
    ``tile_size``, and each task reduces its pairs to star graphs, so neither a task nor the result holds all pairs.
    """
    n_fields = n_fields or _choose_field_count(fingerprints.count(), radius)
    masks = [
        np.uint64(sum(1 << bit for bit in range(field, 64, n_fields))).astype(np.int64)
        for field in range(n_fields)
    ]
    popcounts = [
        F.bit_count(F.col("fingerprint").bitwiseAND(int(mask))).cast("long")
        for mask in masks
    ]
    cell = sum(
        count * _cell_base(n_fields, radius) ** field
        for field, count in enumerate(popcounts)
    )
    with_cell = fingerprints.select("fingerprint", cell.alias("cell"))
    cell_counts = checkpoint_small(
        with_cell.groupBy("cell").agg(F.count("*").alias("n_rows"))
    )
    n_tiles = F.ceil(F.col("n_rows") / tile_size)
    tiles = checkpoint_small(
        salted_join(with_cell, cell_counts, "cell", F.col("fingerprint"))
        .groupBy("cell", F.pmod(F.hash("fingerprint"), n_tiles).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    offsets = F.explode(
        literal_array(_neighbour_cell_offsets(n_fields, radius), "long")
    )
    probe_tiles = (
        tiles.select(
            "cell",
            F.col("tile").alias("home"),
            F.col("members").alias("visitors"),
            offsets.alias("step"),
        )
        .withColumn("cell", F.col("cell") + F.col("step"))
        .join(cell_counts, "cell")
        .withColumn(
            "tile",
            F.explode(
                F.sequence(
                    F.when(F.col("step") == 0, F.col("home")).otherwise(0), n_tiles - 1
                )
            ),
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending_edges, n_pending = [], 0
            for row_number, pair in enumerate(zip(*batch.columns), 1):
                left, right = (tile.values.to_numpy() for tile in pair)
                distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                i, j = np.divmod(np.flatnonzero(distance <= radius), len(right))
                pending_edges.append(np.stack([left[i], right[j]]))
                n_pending += len(i)
                if n_pending >= _MAX_PENDING_EDGES or row_number == len(batch):
                    yield pa.record_batch(
                        list(spanning_star_edges(*np.hstack(pending_edges))), ["a", "b"]
                    )
                    pending_edges, n_pending = [], 0

    return (
        probe_tiles.join(tiles, ["cell", "tile"])
        .select("visitors", "members")
        .mapInArrow(compare_tiles, "a long, b long")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document fingerprints, each fingerprint's ``root``, and each root's canonical document (``leader``)."""
    simhash = fingerprint(F.col("text"), shingle_words)
    fingerprints = checkpoint_small(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            simhash.alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    n_rows = F.count("*").alias("n_rows")
    distinct = checkpoint_small(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"), n_rows)
    )
    roots = connected_components(
        find_fingerprint_edges(distinct, radius, tile_size)
    ).toDF("fingerprint", "root")
    with_root = checkpoint_small(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    return (
        fingerprints,
        with_root,
        with_root.groupBy("root").agg(F.min("leader").alias("leader"), n_rows),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Null and blank texts share fingerprint 0 and are matched like any other text. Duplicate rows are preserved. Rows
    with a null id are clustered too, but ``component_id`` is null only if every id in the component is null. Other
    columns are dropped, and empty input returns no rows.
    """
    fingerprints, with_root, groups = _cluster_documents(
        docs, shingle_words, radius, tile_size
    )
    groups = checkpoint_small(
        groups.select("root", "n_rows", F.col("leader.doc_id").alias("component_id"))
    )
    members = with_root.select("fingerprint", "root", F.col("n_rows").alias("copies"))
    components = salted_join(members, groups, "root", F.col("fingerprint"))
    components = checkpoint_small(
        components.select(
            "fingerprint", "component_id", F.col("copies").alias("n_rows")
        )
    )
    return salted_join(fingerprints, components, "fingerprint", F.col("doc_id")).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all columns unchanged.

    Keeps the row with the lowest id (nulls last), breaking ties by text hash.
    """
    groups = _cluster_documents(docs, shingle_words, radius, tile_size)[2]
    canonical_keys = groups.select(
        F.struct("leader.doc_id", "leader.text_hash").alias("key")
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    deduplicated = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")
