"""Quantiles and rank correlations of all features at once, without exploding, sorting or shuffling the epochs.

A hash-based sample is used only to choose each feature's bin edges. All epochs are then counted in
a histogram, with one bin per edge value, so that ties are exact, and one per interval between edges.
The counts identify the bin that contains a given rank, and the range of ranks in each bin.

The epochs are scanned several times, so they should be materialized first.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.functions.arrays import from_matrix, slice_batches, literal_array, to_matrix
from skyvet.operators.features import EpochFeatures
from skyvet.primitives.scans import with_preceding_aggregates
from skyvet.schema import EPOCH_KEYS
from skyvet.sources.tables import create_local_table
from skyvet.workspace import materialize

# Correlation inputs are rounded to this many decimals so that floating-point noise does not break ties.
DECIMALS = 6

_EPOCH_SAMPLE_SIZE = 8_192
_MAX_BIN_EDGES = 1_024

_EPOCHS_PER_BATCH = 4_096

# Sized to fit in the CPU cache.
_VALUES_PER_BATCH = 16_384


def feature_quantiles(
    epochs: EpochFeatures, quantile_specs: Mapping[str, tuple[float, str]]
) -> DataFrame:
    """Return exact quantiles per ``feature_no``. ``quantile_specs`` maps output names to a level and a SQL filter.

    Level q lies at position q * (n - 1) of the n sorted values, interpolated linearly, and is null if no
    epoch matches the filter. Only the bin containing each position, about 0.1% of the values, is ranked.
    """
    spark = epochs.rows.sparkSession
    width = len(epochs.names)
    conditions = list(
        dict.fromkeys(condition for _, condition in quantile_specs.values())
    )
    flags = (
        f"coalesce({condition}, false) AS _{group}"
        for group, condition in enumerate(conditions)
    )
    df = epochs.rows.selectExpr(*flags, "features")
    edges = spark.sparkContext.broadcast(_sample_bin_edges(epochs, epochs.rows.count()))

    def get_group_masks(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [flag.to_numpy(zero_copy_only=False) for flag in batch.columns[:-1]]

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bins = _assign_bins(_to_feature_major(batch["features"], width), edges.value)
        return np.vstack(
            [
                _count_per_bin(bins.compress(mask, axis=1), edges.value)
                for mask in get_group_masks(batch)
            ]
        )

    counts = _collect_sum(
        df, build_histograms, (len(conditions) * width, _num_bins(edges.value))
    )
    counts = counts.reshape(len(conditions), width, -1).astype(np.int64)
    positions = {}
    for name, (level, condition) in quantile_specs.items():
        if group_size := int(counts[conditions.index(condition), 0].sum()):
            positions[name] = conditions.index(condition), level * (group_size - 1)
    # A probe is a (group, rank) pair whose value is looked up for every feature.
    probes = sorted(
        {
            (group, round_fn(rank))
            for group, rank in positions.values()
            for round_fn in (math.floor, math.ceil)
        }
    )
    target_bins = [
        (counts[group].cumsum(axis=1) <= rank).sum(axis=1) for group, rank in probes
    ]

    def extract_bin_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounds = [_bin_bounds(edges.value, bins) for bins in target_bins]
        for batch in slice_batches(batches, _EPOCHS_PER_BATCH):
            values = to_matrix(batch["features"], width)
            group_masks = get_group_masks(batch)
            for probe, ((group, _), (lower, upper)) in enumerate(zip(probes, bounds)):
                indices = np.flatnonzero(
                    (values > lower) & (values < upper) & group_masks[group][:, None]
                )
                columns = [
                    np.full(len(indices), probe),
                    indices % width,
                    values.take(indices),
                ]
                yield pa.record_batch(columns, names=["probe", "feature_no", "value"])

    keys = ["probe", "feature_no"]
    value_counts = (
        df.mapInArrow(extract_bin_values, "probe LONG, feature_no LONG, value DOUBLE")
        .groupBy(*keys, "value")
        .count()
    )
    ranked = with_preceding_aggregates(
        materialize(value_counts), keys, ["value"], {"before": ("sum", "count")}
    )
    probe_rows = [
        (
            probe,
            feature_no,
            rank - counts[group, feature_no, :bin_no].sum(),
            edges.value[feature_no, bin_no // 2] if bin_no % 2 else None,
        )
        for probe, (group, rank) in enumerate(probes)
        for feature_no, bin_no in enumerate(target_bins[probe])
    ]
    value_at_rank = F.expr(
        "coalesce(edge, IF(rank >= before AND rank < before + count, value, NULL))"
    )

    def interpolate_quantile(name: str) -> Column:
        if name not in positions:
            return F.lit(None).cast("double")
        group, rank = positions[name]
        lower, upper = (
            F.max(
                F.when(
                    F.col("probe") == probes.index((group, round_fn(rank))),
                    value_at_rank,
                )
            )
            for round_fn in (math.floor, math.ceil)
        )
        return F.least(lower + rank % 1 * (upper - lower), upper)

    return (
        create_local_table(
            spark, probe_rows, "probe INT, feature_no INT, rank LONG, edge DOUBLE"
        )
        .join(ranked, keys, "left")
        .groupBy("feature_no")
        .agg(*(interpolate_quantile(name).alias(name) for name in quantile_specs))
    )


def rank_correlations(epochs: EpochFeatures, tolerance: float = 0.01) -> DataFrame:
    """Compute Spearman's correlation for every feature pair; null if either has fewer than two distinct values.

    Each value gets the mean rank of its bin, and each task sums the rank products in one matrix. The bin
    counts give a guaranteed error bound, typically 0.003. Raises ``ValueError`` if it exceeds ``tolerance``.
    """
    epochs = epochs.aligned(sorted(epochs.names))
    spark = epochs.rows.sparkSession
    df = epochs.rows.select("features")
    width = len(epochs.names)
    epoch_count = df.count()
    edges = spark.sparkContext.broadcast(
        _safe_round(_sample_bin_edges(epochs, epoch_count))
    )

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _assign_bins(
            _safe_round(_to_feature_major(batch["features"], width)), edges.value
        )

    counts = _collect_sum(
        df,
        lambda batch: _count_per_bin(bin_batch(batch), edges.value),
        (width, _num_bins(edges.value)),
    )
    bin_ranks = spark.sparkContext.broadcast(_normalized_ranks(counts, tolerance))

    def multiply_ranks(batch: pa.RecordBatch) -> np.ndarray:
        ranks = np.take_along_axis(bin_ranks.value, bin_batch(batch), axis=1)
        return ranks @ ranks.T

    has_variance = literal_array(
        (np.count_nonzero(counts, axis=1) > 1).tolist(), "boolean"
    )
    names = literal_array(epochs.names, "string")
    correlation = F.when(
        has_variance[F.col("number")] & has_variance[F.col("other")],
        F.expr("totals[other]"),
    )
    return (
        spark.range(width)
        .selectExpr("int(id) AS number")
        .join(_sum_matrices(df, multiply_ranks, (width, width)), "number", "left")
        .select("*", F.posexplode(names).alias("other", "feature_b"))
        .filter("number < other")
        .select(
            F.get(names, "number").alias("feature_a"),
            "feature_b",
            F.lit(epoch_count).cast("long").alias("epochs"),
            (correlation / F.greatest(F.abs(correlation), F.lit(1.0))).alias(
                "correlation"
            ),
        )
    )


def _to_feature_major(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert feature vectors to a contiguous matrix with one row per feature."""
    return np.ascontiguousarray(to_matrix(vectors, width).T)


def _safe_round(values: np.ndarray) -> np.ndarray:
    """Round to ``DECIMALS`` places, leaving values too large for that precision unchanged."""
    with np.errstate(over="ignore"):
        return np.where(
            np.abs(values) < 2**53 / 10**DECIMALS, values.round(DECIMALS), values
        )


def _sample_bin_edges(epochs: EpochFeatures, epoch_count: int) -> np.ndarray:
    """Return each feature's sorted bin edges, taken at evenly spaced ranks in a sample of the epochs."""
    sample = epochs.rows.filter(
        F.pmod(F.xxhash64(*EPOCH_KEYS), F.lit(max(epoch_count, 1))) < _EPOCH_SAMPLE_SIZE
    )
    values = np.sort(
        _to_feature_major(
            sample.select("features").toArrow()[0].combine_chunks(), len(epochs.names)
        )
    )
    edge_ranks = np.linspace(
        0, values.shape[1] - 1, min(values.shape[1], _MAX_BIN_EDGES)
    )
    return values.take(edge_ranks.round().astype(int), axis=1)


def _num_bins(edges: np.ndarray) -> int:
    return 2 * edges.shape[1] + 1


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index. Odd bins hold values equal to an edge; even bins hold values between edges."""
    # Vectorize the binary search over many values to avoid branch mispredictions.
    stride = 2 ** edges.shape[1].bit_length()
    padded = np.pad(
        edges, ((0, 0), (0, stride - edges.shape[1])), constant_values=np.inf
    ).ravel()
    bins = np.empty(values.shape, np.min_scalar_type(_num_bins(edges)))
    chunk_size = max(_VALUES_PER_BATCH // values.shape[1], 1)
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size]
        offsets = (start + np.arange(len(chunk))[:, None]) * stride
        low = np.repeat(offsets, chunk.shape[1], axis=1)
        for power in reversed(range(edges.shape[1].bit_length())):
            low += (
                padded[2**power - 1 :].take(low, mode="wrap") < chunk
            ) * np.uint16(2**power)
        bins[start : start + chunk_size] = 2 * (low - offsets) + (
            padded.take(low, mode="wrap") == chunk
        )
    return bins


def _bin_bounds(edges: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive bounds of each feature's bin. An edge-value bin has equal bounds, an empty interval."""
    padded = np.pad(edges, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))
    feature_nos = np.arange(len(edges))
    return padded[feature_nos, (bins + 1) // 2], padded[feature_nos, bins // 2 + 1]


def _count_per_bin(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(row, minlength=_num_bins(edges)) for row in bins])


def _normalized_ranks(counts: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the mean rank of each bin, centred and scaled so that a feature's ranks form a unit vector.

    A correlation is the cosine between two such vectors. Ignoring the order within bins rotates each by a
    small angle, which bounds the error because a cosine changes by no more than its angle does.
    """
    centred = counts.cumsum(axis=1) - (counts + counts.sum(axis=1, keepdims=True)) / 2
    norm = np.sqrt((counts * centred**2).sum(axis=1, keepdims=True))
    interval_counts = counts[:, ::2]
    residual_norm = np.sqrt(
        (interval_counts**3 - interval_counts).sum(axis=1, keepdims=True) / 12
    )
    if (error_bound := 2 * np.arctan2(residual_norm, norm).max()) > tolerance:
        raise ValueError(
            f"The correlations can only be guaranteed within {error_bound:.2g}, not {tolerance}."
        )
    return centred / np.where(norm > 0, norm, np.inf)


def _sum_matrices(
    df: DataFrame, batch_fn: Callable, shape: tuple[int, int]
) -> DataFrame:
    """Sum ``batch_fn`` over all batches, returning ``totals`` per matrix row ``number``. Each task holds one matrix."""
    schema = "number INT, totals ARRAY<DOUBLE>"

    def emit_nonzero_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        row_indices = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        if len(row_indices):
            yield pa.record_batch(
                [row_indices, from_matrix(total[row_indices])],
                names=["number", "totals"],
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, _EPOCHS_PER_BATCH):
            total += batch_fn(batch)
        return emit_nonzero_rows(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["number"].to_numpy(), to_matrix(batch["totals"], shape[1])
            )
        return emit_nonzero_rows(total)

    return (
        df.mapInArrow(compute_partial_sums, schema)
        .repartition("number")
        .mapInArrow(merge_partial_sums, schema)
    )


def _collect_sum(
    df: DataFrame, batch_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Collect ``_sum_matrices`` to the driver as one matrix, whose size is independent of the input row count."""
    total = np.zeros(shape)
    table = _sum_matrices(df, batch_fn, shape).toArrow()
    total[table["number"].to_numpy()] = to_matrix(
        table["totals"].combine_chunks(), shape[1]
    )
    return total
