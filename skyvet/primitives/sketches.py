"""Approximate quantiles for each position of an array column, without exploding the arrays.

Each task keeps one buffer per power-of-two weight. Two buffers of equal weight are merged into one of twice the weight
by sorting and keeping every other value (Munro and Paterson, 1980), so the error bound is deterministic.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyvet.functions.arrays import from_matrix, to_matrix

# Each merge level can shift a rank by one buffer position. After this many levels, a task starts a new sketch.
_LEVELS = 8


def approx_array_quantiles(
    df: DataFrame, width: int, levels: Sequence[float], rank_error: float
) -> DataFrame:
    """Return ``count``, exact ``least`` and ``greatest``, and ``quantiles`` at ``levels`` per array index (``place``).

    ``df`` must have a single column of arrays with ``width`` finite doubles each. The relative rank error is at most
    ``rank_error``: merging contributes up to half of that, and compressing a task's buffers up to a quarter.
    """
    buffer_size = math.ceil(_LEVELS / rank_error)
    sketch_size = math.ceil(2 / rank_error)
    output_cols = ["place", "count", "least", "greatest", "quantiles"]
    schema = (
        "place INT, count LONG, least DOUBLE, greatest DOUBLE, quantiles ARRAY<DOUBLE>"
    )

    def compress_buffers(
        buffers: list[tuple[int, np.ndarray]], minima: np.ndarray, maxima: np.ndarray
    ) -> pa.RecordBatch:
        weights = np.concatenate(
            [np.full(values.shape[1], weight) for weight, values in buffers]
        )
        sketch_levels = (np.arange(sketch_size) + 0.5) / sketch_size
        rows = (
            np.concatenate([values[position] for _, values in buffers])
            for position in range(width)
        )
        sketch = from_matrix(
            np.array([_weighted_quantiles(row, weights, sketch_levels) for row in rows])
        )
        positions = np.arange(width, dtype=np.int32)
        return pa.record_batch(
            [positions, np.full(width, weights.sum()), minima, maxima, sketch],
            names=output_cols,
        )

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, pending = {}, np.empty((width, 0))
        minima = np.full(width, np.inf)
        maxima = np.full(width, -np.inf)
        for chunk in (
            batch[0].slice(offset, buffer_size)
            for batch in batches
            for offset in range(0, len(batch), buffer_size)
        ):
            if 2**_LEVELS in buffers:
                yield compress_buffers([buffers.popitem()], minima, maxima)
            values = to_matrix(chunk, width)
            minima = np.minimum(minima, values.min(axis=0))
            maxima = np.maximum(maxima, values.max(axis=0))
            pending = np.hstack([pending, values.T])
            if pending.shape[1] >= buffer_size:
                weight = 1
                full_buffer = np.ascontiguousarray(pending[:, :buffer_size])
                pending = pending[:, buffer_size:]
                while weight in buffers:
                    merged = np.sort(np.hstack([buffers.pop(weight), full_buffer]))
                    weight, full_buffer = (
                        2 * weight,
                        merged[:, weight.bit_length() % 2 :: 2].copy(),
                    )
                buffers[weight] = full_buffer
        if buffers or pending.shape[1]:
            yield compress_buffers([*buffers.items(), (1, pending)], minima, maxima)

    def merge_sketches(sketches: pa.Table) -> pa.Table:
        positions, counts, minima, maxima = (
            sketches[name].to_numpy() for name in output_cols[:-1]
        )
        values = to_matrix(sketches["quantiles"].combine_chunks(), sketch_size).ravel()
        quantiles = from_matrix(
            _weighted_quantiles(values, counts.repeat(sketch_size), np.array(levels))[
                None
            ]
        )
        return pa.table(
            [positions[:1], [counts.sum()], [minima.min()], [maxima.max()], quantiles],
            names=output_cols,
        )

    return (
        df.mapInArrow(build_sketches, schema)
        .groupBy("place")
        .applyInArrow(merge_sketches, schema)
    )


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """For each of ``levels``, return the smallest value whose cumulative weight reaches that fraction of the total."""
    sort_indices = values.argsort()
    cumulative_weights = weights[sort_indices].cumsum()
    return values[
        sort_indices[cumulative_weights.searchsorted(levels * cumulative_weights[-1])]
    ]
