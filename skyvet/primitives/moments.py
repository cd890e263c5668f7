"""Compute hundreds of statistics per group and return them as arrays.

A ``groupBy`` this wide falls out of whole-stage code generation and spends most of its time in
generated code that the JVM barely JIT-compiles. Instead, Spark partitions and sorts the rows, and each
Arrow batch is reduced with a few vectorized operations. Partial aggregates are mergeable, so a task
holds one batch in memory at a time regardless of group size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skyvet.functions.arrays import from_matrix, slice_batches, to_matrix

# Index of each statistic in the output of _statistics. Boolean inputs count as 1 or 0.
_STATISTIC_INDEX = {
    "mean": 0,
    "std": 1,
    "max": 2,
    "any": 2,
    "min": 3,
    "range": 4,
    "sum": 5,
    "count": 5,
    "zero": 6,
}

# Moments have the shape (5, columns, groups): count, sum, sum of squared deviations, maximum and minimum.
_MOMENT_COUNT = 5
_KeyedBatch = tuple[pa.RecordBatch, np.ndarray]

# Merging holds a dozen copies of the moments in memory, so batches are split into chunks of about this many values.
_VALUES_PER_CHUNK = 65_536

_ArraySpecs = Mapping[str, Sequence[tuple[str, str]]]
_Reducers = Mapping[str, Callable[[pa.Array], pa.Array]]


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    arrays: _ArraySpecs,
    colocated: bool = False,
    reducers: _Reducers | None = None,
) -> DataFrame:
    """Aggregate to one row per group, with an array of doubles for each entry of ``arrays``.

    Each entry lists (statistic, input SQL expression) pairs. Null and non-finite values are skipped,
    ``std`` is the sample standard deviation, and undefined statistics are 0. Keys must not be null.
    Set ``colocated`` to skip the shuffle if ``df`` was just repartitioned so that no group spans partitions.
    Inputs listed in ``reducers`` are first converted to numbers by the given function, in the same pass.
    """
    aggregator = _MomentAggregator(list(keys), arrays, reducers or {})
    if colocated:
        return aggregator.reduce(
            aggregator.inputs(df),
            aggregator.read_values,
            aggregator.write_statistics,
            list(arrays),
        )
    partial_df = aggregator.partial_moments(df).repartition(*keys)
    return aggregator.reduce(
        partial_df, aggregator.read_moments, aggregator.write_statistics, list(arrays)
    )


def summarize_leave_one_out(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    arrays: _ArraySpecs,
    reducers: _Reducers | None = None,
) -> DataFrame:
    """Compute ``summarize_groups`` leaving out each value of the string column ``member_col``, including null.

    Rows are pre-aggregated to per-member moments before the shuffle, and a task holds one group's moments at a time.
    Merging prefix and suffix scans then excludes each member in turn, without a self-join.
    """
    aggregator = _MomentAggregator([*keys, member_col], arrays, reducers or {})
    partial_df = aggregator.partial_moments(df).repartition(*keys)

    def merge_leave_one_out(parts: Iterable[_KeyedBatch]) -> Iterator[_KeyedBatch]:
        for member_keys, moments in _align_batches_to_groups(
            _merge_sorted(parts), keys
        ):
            group_ids = np.searchsorted(
                find_run_starts(member_keys.select(keys)),
                np.arange(len(member_keys)),
                side="right",
            )
            suffix_moments = _exclusive_prefix_moments(
                moments[..., ::-1], group_ids[::-1]
            )[..., ::-1]
            yield member_keys, _merge_pairs(
                _exclusive_prefix_moments(moments, group_ids), suffix_moments
            )

    return aggregator.reduce(
        partial_df,
        aggregator.read_moments,
        aggregator.write_statistics,
        list(arrays),
        merge_leave_one_out,
    )


def summarize_runs(
    read: Callable[[str], np.ndarray], starts: np.ndarray, arrays: _ArraySpecs
) -> list[np.ndarray]:
    """Within a task, compute a matrix for each entry of ``arrays``, with one column per run delimited by ``starts``.

    ``read`` returns the values of an input. Only one input is held in memory at a time.
    """
    results = [np.empty((len(specs), len(starts))) for specs in arrays.values()]
    outputs_by_column = {}
    for result, specs in zip(results, arrays.values()):
        for row, (statistic, column) in zip(result, specs):
            outputs_by_column.setdefault(column, []).append(
                (row, _STATISTIC_INDEX[statistic])
            )
    for column, outputs in outputs_by_column.items():
        statistics = _statistics(_moments_from_runs(read(column), starts))
        for row, statistic_index in outputs:
            row[:] = statistics[statistic_index]
    return results


def column_moments(
    matrices: Iterable[np.ndarray],
) -> tuple[int, np.ndarray, np.ndarray]:
    """Within a task, return the total row count of ``matrices`` and each column's mean and sum of squared deviations."""
    count, mean, m2 = 0, np.zeros(1), np.zeros(1)
    for values in filter(len, matrices):
        with np.errstate(all="ignore"):
            batch_mean = np.clip(
                values.mean(axis=0), values.min(axis=0), values.max(axis=0)
            )
            delta, batch_weight = batch_mean - mean, len(values) / (count + len(values))
            m2 = (
                m2
                + ((values - batch_mean) ** 2).sum(axis=0)
                + count * batch_weight * delta * delta
            )
            count, mean = count + len(values), mean + batch_weight * delta
    return count, mean, m2


class _MomentAggregator:
    """Aggregates rows into moments, and moments into the statistics specified by ``arrays``."""

    def __init__(self, keys: list[str], arrays: _ArraySpecs, reducers: _Reducers):
        self.keys, self.reducers = keys, reducers
        self.columns = list(
            dict.fromkeys(column for specs in arrays.values() for _, column in specs)
        )
        self.picks = [
            (
                [_STATISTIC_INDEX[statistic] for statistic, _ in specs],
                [self.columns.index(column) for _, column in specs],
            )
            for specs in arrays.values()
        ]

    def inputs(self, df: DataFrame) -> DataFrame:
        input_exprs = [
            column if column in self.reducers else f"double({column})"
            for column in self.columns
        ]
        return df.selectExpr(
            *self.keys,
            *(f"{expr} AS _{index}" for index, expr in enumerate(input_exprs)),
        )

    def partial_moments(self, df: DataFrame) -> DataFrame:
        return self.reduce(
            self.inputs(df), self.read_values, self.write_moments, ["moments"]
        )

    def read_values(self, batch: pa.RecordBatch) -> np.ndarray:
        inputs = zip(self.columns, batch.columns[len(self.keys) :])
        numeric_arrays = [
            self.reducers[column](values) if column in self.reducers else values
            for column, values in inputs
        ]
        return _moments_from_values(
            np.stack(
                [values.to_numpy(zero_copy_only=False) for values in numeric_arrays]
            )
        )

    def read_moments(self, batch: pa.RecordBatch) -> np.ndarray:
        width = len(self.columns)
        return to_matrix(batch["moments"], _MOMENT_COUNT * width).T.reshape(
            _MOMENT_COUNT, width, -1
        )

    def write_moments(self, moments: np.ndarray) -> list[np.ndarray]:
        return [moments.reshape(_MOMENT_COUNT * len(self.columns), -1)]

    def write_statistics(self, moments: np.ndarray) -> list[np.ndarray]:
        statistics = _statistics(moments)
        return [statistics[indices] for indices in self.picks]

    def reduce(
        self,
        df: DataFrame,
        read: Callable,
        write: Callable,
        output_cols: list[str],
        merge: Callable | None = None,
    ) -> DataFrame:
        """Sort each partition by key, ``read`` and ``merge`` its moments, and ``write`` the arrays ``output_cols``."""
        keys, merge = self.keys, merge or _merge_sorted
        rows_per_chunk = max(_VALUES_PER_CHUNK // len(self.columns), 1)

        def reduce_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                (batch.select(keys), read(batch))
                for batch in slice_batches(batches, rows_per_chunk)
            )
            for key_batch, moments in merge(parts):
                results = [from_matrix(matrix.T) for matrix in write(moments)]
                yield pa.record_batch(
                    [*key_batch.columns, *results], names=[*keys, *output_cols]
                )

        fields = [
            *(df.schema[key] for key in keys),
            *(StructField(name, ArrayType(DoubleType())) for name in output_cols),
        ]
        return df.sortWithinPartitions(*keys).mapInArrow(
            reduce_groups, StructType(fields)
        )


def find_run_starts(key_batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_arrays = [column.to_numpy(zero_copy_only=False) for column in key_batch.columns]
    return np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in key_arrays], axis=0))
    )


def _merge_sorted(parts: Iterable[_KeyedBatch]) -> Iterator[_KeyedBatch]:
    """Merge adjacent entries with equal keys. Each batch's last group is buffered, as it may continue in the next."""
    pending = None
    for key_batch, moments in parts:
        if pending is not None:
            key_batch = pa.concat_batches([pending[0], key_batch])
            moments = np.concatenate([pending[1], moments], axis=-1)
        starts = find_run_starts(key_batch)
        key_batch = key_batch.take(starts)
        moments = _merge(moments, starts)
        pending = key_batch[-1:], moments[..., -1:]
        if len(starts) > 1:
            yield key_batch[:-1], moments[..., :-1]
    if pending is not None:
        yield pending


def _align_batches_to_groups(
    parts: Iterable[_KeyedBatch], keys: Sequence[str]
) -> Iterator[_KeyedBatch]:
    """Rebatch sorted input so that rows with equal ``keys`` are in the same batch."""
    pending = None
    for key_batch, moments in parts:
        if pending is not None:
            key_batch = pa.concat_batches([pending[0], key_batch])
            moments = np.concatenate([pending[1], moments], axis=-1)
        last_start = int(find_run_starts(key_batch.select(keys))[-1])
        pending = key_batch[last_start:], moments[..., last_start:]
        if last_start:
            yield key_batch[:last_start], moments[..., :last_start]
    if pending is not None:
        yield pending


def _exclusive_prefix_moments(moments: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """For each entry, merge the moments of all preceding entries in its group. The scan offset doubles at each step."""
    empty_moments = _moments_from_values(np.full((1, 1), np.nan))
    indices = np.arange(len(group_ids))

    def shift_within_group(values: np.ndarray, offset: int) -> np.ndarray:
        in_group = (indices >= offset) & (np.roll(group_ids, offset) == group_ids)
        return np.where(in_group, np.roll(values, offset, axis=-1), empty_moments)

    prefix_moments = shift_within_group(moments, 1)
    for power in range(int(np.bincount(group_ids).max() - 1).bit_length()):
        prefix_moments = _merge_pairs(
            shift_within_group(prefix_moments, 2**power), prefix_moments
        )
    return prefix_moments


def _merge_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of moments element-wise."""
    interleaved = np.stack([left, right], axis=-1).reshape(*left.shape[:2], -1)
    return _merge(interleaved, np.arange(0, interleaved.shape[-1], 2))


def _moments_from_values(values: np.ndarray) -> np.ndarray:
    """Return the moments of each individual value, treating non-finite values as missing."""
    is_finite = np.isfinite(values)
    extrema = np.where(is_finite, values, np.nan)
    return np.stack(
        [
            is_finite,
            np.where(is_finite, values, 0.0),
            np.zeros_like(values),
            extrema,
            extrema,
        ]
    )


def _moments_from_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the moments of each run delimited by ``starts``, without allocating per-value moments."""
    moments = np.empty((_MOMENT_COUNT, len(starts)))
    run_lengths = np.diff(starts, append=len(values))
    missing_indices = np.flatnonzero(~np.isfinite(values))
    values = values.astype(float)
    with np.errstate(all="ignore"):
        moments[0] = run_lengths - np.bincount(
            starts.searchsorted(missing_indices, "right") - 1, minlength=len(starts)
        )
        values[missing_indices] = 0
        moments[1] = np.add.reduceat(values, starts)
        values[missing_indices] = np.nan
        moments[3], moments[4] = np.fmax.reduceat(values, starts), np.fmin.reduceat(
            values, starts
        )
        values -= np.repeat(_mean(moments), run_lengths)
        values[missing_indices] = 0
        moments[2] = np.add.reduceat(values**2, starts)
    return moments


def _mean(moments: np.ndarray) -> np.ndarray:
    """Return the mean, clipped to [min, max] so that identical values have zero deviation at any magnitude."""
    count, total, _, maximum, minimum = moments
    return np.clip(total / count, minimum, maximum)


def _merge(moments: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge the moments within each run delimited by ``starts`` (Chan, Golub and LeVeque, 1979)."""
    count, total, m2, maximum, minimum = moments
    merged = np.empty((*moments.shape[:2], len(starts)))
    with np.errstate(all="ignore"):
        merged[0] = np.add.reduceat(count, starts, axis=1)
        merged[1] = np.add.reduceat(total, starts, axis=1)
        merged[3] = np.fmax.reduceat(maximum, starts, axis=1)
        merged[4] = np.fmin.reduceat(minimum, starts, axis=1)
        delta = _mean(moments) - np.repeat(
            _mean(merged), np.diff(starts, append=count.shape[1]), axis=1
        )
        merged[2] = np.add.reduceat(
            np.where(count > 0, m2 + count * delta**2, 0.0), starts, axis=1
        )
    return merged


def _statistics(moments: np.ndarray) -> np.ndarray:
    """Compute all statistics for each column and group, replacing non-finite results with 0."""
    count, total, m2, maximum, minimum = moments
    with np.errstate(all="ignore"):
        stddev = np.sqrt(m2 / np.maximum(count - 1, 1))
        results = np.stack(
            [
                _mean(moments),
                stddev,
                maximum,
                minimum,
                maximum - minimum,
                total,
                np.zeros_like(total),
            ]
        )
    return np.where(np.isfinite(results), results, 0.0)
