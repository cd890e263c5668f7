"""Compute the costly series features on sorted slices of a log, inside the tasks that hold them.

Spark cuts, shuffles, sorts and numbers the narrow lines. A task then takes a few whole slices at a time as arrays,
so the wide rows are never sorted, and its memory follows the size of a slice rather than that of the log.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyvet.functions import frames
from skyvet.functions.arrays import from_matrix
from skyvet.operators.series import IN_UNSPLIT_COL, POSITION_COL, ChannelRows
from skyvet.operators.windows import SeriesFeatures
from skyvet.primitives.moments import find_run_starts, summarize_runs
from skyvet.primitives.slices import SLICE
from skyvet.schema import EPOCH_KEYS

_SLICE_KEYS = ["receiver_id", SLICE]
_ROWS_PER_RESULT = 2_048
_LARGE_SLICE_LINES = 25_000

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def summarize_epochs(
    channels: ChannelRows,
    arrays: Mapping[str, Sequence[tuple[str, str]]],
    then: BatchTransform,
    schema: StructType | str,
) -> DataFrame:
    """``moments.summarize_groups`` of ``channels.whole`` by epoch, without a shuffle.

    The batches of epochs go straight to ``then``, in the same Python worker, which returns rows of ``schema``.
    """
    kernels = channels.features.kernels
    lookback = channels.features.lookback
    wanted = [value for pairs in arrays.values() for _, value in pairs]
    sent = dict.fromkeys(
        kernels[value][1] if value in kernels else value for value in wanted
    )
    aliases = {value: f"_{number}" for number, value in enumerate(sent)}

    def summarize(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = np.flatnonzero(
            _to_numpy(lines[IN_UNSPLIT_COL]) & _to_numpy(lines["epoch_time"].is_valid())
        )
        if not len(own):
            return
        slices = np.searchsorted(
            find_run_starts(lines.select(_SLICE_KEYS)), own, side="right"
        )
        by_epoch = own[np.lexsort((_to_numpy(lines["epoch_time"].take(own)), slices))]
        keys = lines.select(list(EPOCH_KEYS)).take(by_epoch)
        starts = find_run_starts(keys)

        # A gap may be filled from any distance. All other values need only the lines just before their own.
        filled = {
            name: _apply_kernel(lines, kernel, aliases[signal], size)
            for name, (kernel, signal, size) in kernels.items()
            if kernel is frames.back_filled and name in wanted
        }
        bounds = np.append(starts, len(by_epoch))
        for first in range(0, len(starts), _ROWS_PER_RESULT):
            part = bounds[first : first + _ROWS_PER_RESULT + 1]
            read = reader(lines, by_epoch[part[0] : part[-1]], filled)
            vectors = [
                from_matrix(matrix.T)
                for matrix in summarize_runs(read, part[:-1] - part[0], arrays)
            ]
            yield pa.record_batch(
                [*keys.take(part[:-1]).columns, *vectors], names=[*EPOCH_KEYS, *arrays]
            )

    def reader(
        lines: pa.RecordBatch, rows: np.ndarray, known: Mapping[str, np.ndarray]
    ) -> Callable[[str], np.ndarray]:
        needed = _indices_with_lookback(rows, lookback)
        nearby = lines.take(needed)
        places = needed.searchsorted(rows)

        def read(value: str) -> np.ndarray:
            if value in known:
                return known[value].take(rows)
            if value not in kernels:
                return _to_numpy(nearby[aliases[value]]).take(places)
            kernel, signal, size = kernels[value]
            return _apply_kernel(nearby, kernel, aliases[signal], size).take(places)

        return read

    inputs = [f"double({value}) AS {alias}" for value, alias in aliases.items()]
    # This is the order of the windows, so Spark does not sort again.
    order = (*_SLICE_KEYS, "channel", F.asc_nulls_last("epoch_time"), "line_id")
    in_order = channels.partition(channels.context).sortWithinPartitions(*order)
    source = in_order.selectExpr(
        *EPOCH_KEYS, SLICE, POSITION_COL, IN_UNSPLIT_COL, *inputs
    )
    return _map_slices(source, summarize, schema, then)


def with_kernel_features(context: DataFrame, features: SeriesFeatures) -> DataFrame:
    """The lines ``IN_WHOLE`` of a ``ChannelRows.context``, with every feature that has a kernel computed by it."""
    kernels = features.kernels
    kept = context.drop(SLICE, POSITION_COL, IN_UNSPLIT_COL).schema
    schema = StructType(
        [
            StructField(field.name, DoubleType()) if field.name in kernels else field
            for field in kept
        ]
    )
    names = schema.names

    def extend(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        computed = {
            name: pa.array(_apply_kernel(lines, *kernel), from_pandas=True)
            for name, kernel in kernels.items()
        }
        wide = pa.record_batch(
            [computed[name] if name in computed else lines[name] for name in names],
            names=names,
        )
        for first in range(0, len(wide), _ROWS_PER_RESULT):
            yield wide.slice(first, _ROWS_PER_RESULT).filter(
                lines[IN_UNSPLIT_COL].slice(first, _ROWS_PER_RESULT)
            )

    return _map_slices(
        context.drop(*kernels).sortWithinPartitions(
            *_SLICE_KEYS, "channel", POSITION_COL
        ),
        extend,
        schema,
    )


def _map_slices(
    lines: DataFrame,
    step: Callable,
    schema: StructType | str,
    then: BatchTransform | None = None,
) -> DataFrame:
    """Apply ``step`` to batches of sorted lines that end only where a slice does, and ``then`` to its results."""

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in filter(len, batches):
            last = int(find_run_starts(batch.select(_SLICE_KEYS))[-1])
            if last or (
                held and any(held[-1][key][-1] != batch[key][0] for key in _SLICE_KEYS)
            ):
                held.append(batch[:last])
                yield from _flush_buffer(held, step)
            held.append(batch[last:])
        if held:
            yield from _flush_buffer(held, step)

    return lines.mapInArrow(
        compose_transforms(map_slices, then) if then else map_slices, schema
    )


def _flush_buffer(
    held: list[pa.RecordBatch], step: Callable
) -> Iterator[pa.RecordBatch]:
    """Empty ``held`` into one batch and apply ``step`` to it. No copy of the lines outlives its use."""
    lines = pa.concat_batches(held)
    held.clear()
    # Workers are reused, and their allocators would each keep the memory of the largest slice that they ever met.
    pools = (
        (pa.default_memory_pool(), pa.system_memory_pool())
        if len(lines) > _LARGE_SLICE_LINES
        else ()
    )
    for pool in pools:
        pool.release_unused()
    yield from step(lines)
    del lines
    for pool in pools:
        pool.release_unused()


def compose_transforms(first: BatchTransform, second: BatchTransform) -> BatchTransform:
    """Both steps as one, which plans show under the name of the second."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return second(first(batches))

    both.__name__ = getattr(second, "__name__", both.__name__)
    return both


def _indices_with_lookback(rows: np.ndarray, lookback: int) -> np.ndarray:
    """In ascending order, the row numbers ``rows`` and the ``lookback`` numbers before each."""
    wanted = np.zeros(rows.max() + 1, bool)
    wanted[rows] = True
    for _ in range(lookback):
        wanted[:-1] |= wanted[1:]
    return np.flatnonzero(wanted)


def _apply_kernel(
    lines: pa.RecordBatch, kernel: Callable, signal: str, size: int
) -> np.ndarray:
    """A kernel's feature of every line: NaN on lines without a channel and where it overflows."""
    place = _to_numpy(lines[POSITION_COL])
    with np.errstate(all="ignore"):
        values = kernel(_to_numpy(lines[signal]), place, size)
    return np.where((place >= 0) & np.isfinite(values), values, np.nan)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
