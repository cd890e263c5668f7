"""Vectorized trailing-window functions over multiple series.

Spark recomputes a sliding window aggregate for every row, which dominates the runtime with dozens of windows.
Here ``values`` holds complete series concatenated, with NaN for null, and ``place`` is each row's zero-based index
within its series. Values are summed in the same order as in Spark, so floating-point rounding matches.
"""

from collections.abc import Callable

import numpy as np

from skyvet.functions.wavelet import entropy_bits


def lag_values(values: np.ndarray, place: np.ndarray, lines: int) -> np.ndarray:
    """Lag the values by ``lines`` rows within each series."""
    return np.where(place >= lines, np.roll(values, lines), np.nan)


def change(values: np.ndarray, place: np.ndarray, lines: int) -> np.ndarray:
    """Return the difference from the value ``lines`` rows earlier, or 0 if either is null."""
    difference = values - lag_values(values, place, lines)
    return np.where(np.isnan(difference), 0.0, difference)


def back_filled(values: np.ndarray, place: np.ndarray, lines: int) -> np.ndarray:
    """Apply ``lag_values``, then backfill nulls with the next non-null lagged value in the same series."""
    lagged = lag_values(values, place, lines)
    row_idx = np.arange(len(values))
    fill_idx = np.minimum.accumulate(
        np.where(np.isnan(lagged), len(values) - 1, row_idx)[::-1]
    )[::-1]
    return np.where(
        place[fill_idx] - place == fill_idx - row_idx, lagged[fill_idx], np.nan
    )


def mean(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling mean over the last ``size`` rows."""
    return _reduce_window_frames(
        values, place, size, _mean_without_nulls, _mean_with_gaps
    )


def offset_from_mean(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Subtract the rolling mean over the last ``size`` rows from each value."""
    return values - mean(values, place, size)


def deviation(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling sample standard deviation over the last ``size`` rows (Welford, 1962).

    Windows with fewer than two values return 0.
    """
    return _reduce_window_frames(
        values, place, size, _stddev_without_nulls, _deviation_with_gaps
    )


def entropy(values: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Return the wavelet entropy of the last ``size`` values, or 0 if the window is incomplete or contains nulls."""
    samples = np.lib.stride_tricks.sliding_window_view(
        np.append(np.zeros(size - 1), values), size
    )
    is_full = (place >= size - 1) & ~np.isnan(samples).any(axis=1)
    entropies = np.zeros(len(values))
    entropies[is_full] = entropy_bits(samples[is_full])
    return entropies


def _reduce_window_frames(
    values: np.ndarray,
    place: np.ndarray,
    size: int,
    fast_agg: Callable,
    null_safe_agg: Callable,
) -> np.ndarray:
    """Aggregate each row's window frame, passed to the aggregators as a matrix column with the oldest value first.

    Most frames are full and use ``fast_agg``, which skips null checks. The rest fall back to ``null_safe_agg``.
    """
    frames = np.lib.stride_tricks.sliding_window_view(
        np.append(np.zeros(size - 1), values), size
    )
    result = fast_agg(frames.T)
    partial_idx = np.flatnonzero(np.isnan(result) | (place < size - 1))
    in_series = place[partial_idx] >= np.arange(size)[::-1, None]
    result[partial_idx] = null_safe_agg(
        np.ascontiguousarray(np.where(in_series, frames[partial_idx].T, np.nan))
    )
    return result


def _total(frames: np.ndarray) -> np.ndarray:
    total = np.zeros(frames.shape[1])
    for value in frames:
        total += value
    return total


def _mean_without_nulls(frames: np.ndarray) -> np.ndarray:
    return _total(frames) / len(frames)


def _mean_with_gaps(frames: np.ndarray) -> np.ndarray:
    not_null = ~np.isnan(frames)
    return _total(np.where(not_null, frames, 0.0)) / not_null.sum(axis=0)


def _stddev_without_nulls(frames: np.ndarray) -> np.ndarray:
    running_mean, m2 = np.zeros((2, frames.shape[1]))
    for count, value in enumerate(frames, 1):
        delta = value - running_mean
        delta_n = delta / count
        running_mean += delta_n
        m2 += delta * (delta - delta_n)
    return np.sqrt(m2 / (len(frames) - 1))


def _deviation_with_gaps(frames: np.ndarray) -> np.ndarray:
    count, running_mean, m2 = np.zeros((3, frames.shape[1]))
    for value, not_null in zip(frames, ~np.isnan(frames)):
        count += not_null
        delta = np.where(not_null, value - running_mean, 0.0)
        delta_n = delta / np.maximum(count, 1)
        running_mean += delta_n
        m2 += delta * (delta - delta_n)
    return np.where(count > 1, np.sqrt(m2 / np.maximum(count - 1, 1)), 0.0)
