"""Per-channel time series features defined as window expressions.

Window frames are measured in clean rows rather than seconds, and span time gaps and satellite changes.
Each feature group declares its lookback and lookahead, so a series can be computed in slices or incrementally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa

from skyvet.functions import frames
from skyvet.functions.wavelet import detail_entropy
from skyvet.primitives.slices import SLICE

# Input signals for the rolling, difference and lag features.
TRACKED_SIGNALS = (
    "cn0",
    "carrier_doppler_hz",
    "carrier_phase",
    "pc",
    "delta_metric",
    "ratio_metric",
    "qsqm",
)

# Prompt, early and late correlator outputs.
CORRELATORS = ("pc", "ec", "lc")

L1_WAVELENGTH_M = 0.1903

_SERIES_WINDOW_SPEC = f"PARTITION BY receiver_id, {SLICE}, channel ORDER BY epoch_time NULLS LAST, line_id"


@dataclass(frozen=True)
class SeriesFeatures:
    """SQL window expressions keyed by column name, and the surrounding rows they require.

    ``lookback`` is the number of preceding rows. Each ``back_filled`` signal also requires the next non-null row,
    at any distance, and whether up to ``lookahead`` rows follow it.
    A column listed in ``reducers`` only collects window frames, which its Arrow function reduces to numeric values.
    A column listed in ``kernels`` can also be computed on whole series as arrays, using the given ``frames``
    function, signal and row count. This is much faster when the rows already pass through Python.
    """

    columns: dict[str, str]
    lookback: int
    back_filled: tuple[str, ...] = ()
    lookahead: int = 0
    reducers: dict[str, Callable[[pa.Array], pa.Array]] = field(default_factory=dict)
    kernels: dict[str, tuple[Callable, str, int]] = field(default_factory=dict)

    def __add__(self, other: "SeriesFeatures") -> "SeriesFeatures":
        return SeriesFeatures(
            self.columns | other.columns,
            max(self.lookback, other.lookback),
            tuple(dict.fromkeys(self.back_filled + other.back_filled)),
            max(self.lookahead, other.lookahead),
            self.reducers | other.reducers,
            self.kernels | other.kernels,
        )


def series_index_sql() -> str:
    """Return SQL for a row's zero-based index in its series, or -1 if its channel is null."""
    return f"IF(channel IS NULL, -1, row_number() OVER ({_SERIES_WINDOW_SPEC}) - 1)"


def lag_sql(expr: str, offset: int) -> str:
    """Return SQL for ``expr`` lagged by ``offset`` rows within the series."""
    return f"lag({expr}, {offset}) OVER ({_SERIES_WINDOW_SPEC})"


def rolling_sql(agg_expr: str, size: int) -> str:
    """Return SQL for ``agg_expr`` over the current row and the ``size - 1`` preceding rows."""
    return f"{agg_expr} OVER ({_SERIES_WINDOW_SPEC} ROWS {size - 1} PRECEDING)"


def physics_residuals(
    wavelength_m: float = L1_WAVELENGTH_M, clock_window_size: int = 10
) -> SeriesFeatures:
    """Define the rate-of-change features and the range-Doppler residual.

    An authentic signal's range decreases by one wavelength per Doppler cycle, so its residual is near 0.
    """
    phase_diff = f"carrier_phase - {lag_sql('carrier_phase', 1)}"
    previous_phase_diff = (
        f"{lag_sql('carrier_phase', 1)} - {lag_sql('carrier_phase', 2)}"
    )
    exprs = {
        "doppler_rate": _diff_sql("carrier_doppler_hz", 1),
        "pseudorange_rate": _diff_sql("pseudorange_m", 1),
        "carrier_phase_acc": f"coalesce(({phase_diff}) - ({previous_phase_diff}), 0)",
        "tcd_deviation": f"tcd - {rolling_sql('avg(tcd)', clock_window_size)}",
        "doppler_pseudo_residual": f"{_diff_sql('pseudorange_m', 1)} + carrier_doppler_hz * {wavelength_m!r}D",
    }
    kernels = {"tcd_deviation": (frames.offset_from_mean, "tcd", clock_window_size)}
    return SeriesFeatures(
        exprs, lookback=max(clock_window_size - 1, 2), kernels=kernels
    )


def rolling_statistics(
    signals: Sequence[str] = TRACKED_SIGNALS, window_sizes: Sequence[int] = (5, 20)
) -> SeriesFeatures:
    """Define trailing means and sample standard deviations. Nulls are ignored; the stddev of fewer than two values is 0."""
    pairs = [(signal, size) for signal in signals for size in window_sizes]
    mean_exprs = {
        f"{signal}_rollmean{size}": rolling_sql(f"avg({signal})", size)
        for signal, size in pairs
    }
    stddev_exprs = {
        f"{signal}_rollstd{size}": f"coalesce({rolling_sql(f'stddev_samp({signal})', size)}, 0)"
        for signal, size in pairs
    }
    kernels = {
        f"{signal}_roll{name}{size}": (kernel, signal, size)
        for name, kernel in (("mean", frames.mean), ("std", frames.deviation))
        for signal, size in pairs
    }
    return SeriesFeatures(
        mean_exprs | stddev_exprs, lookback=max(window_sizes) - 1, kernels=kernels
    )


def lag_features(
    signals: Sequence[str] = TRACKED_SIGNALS, offsets: Sequence[int] = (1, 3)
) -> SeriesFeatures:
    """Define difference and lag features. Null lag values are backfilled from the next non-null one."""
    pairs = [(signal, offset) for offset in offsets for signal in signals]
    exprs = {
        f"{signal}_diff{offset}": _diff_sql(signal, offset) for signal, offset in pairs
    }
    for signal, offset in pairs:
        lag_expr = lag_sql(signal, offset)
        exprs[f"{signal}_lag{offset}"] = (
            f"coalesce({lag_expr}, lead({lag_expr}) IGNORE NULLS OVER ({_SERIES_WINDOW_SPEC}))"
        )
    kernels = {
        f"{signal}_{name}{offset}": (kernel, signal, offset)
        for name, kernel in (("diff", frames.change), ("lag", frames.back_filled))
        for signal, offset in pairs
    }
    return SeriesFeatures(
        exprs,
        max(offsets),
        back_filled=tuple(signals),
        lookahead=max(offsets),
        kernels=kernels,
    )


def wavelet_entropy(
    signals: Sequence[str] = CORRELATORS, size: int = 16
) -> SeriesFeatures:
    """Define the wavelet entropy of the last ``size`` values, which is 0 if any are missing or all are zero."""
    frame_exprs = {
        f"{signal}_spectral_entropy": rolling_sql(f"collect_list({signal})", size)
        for signal in signals
    }
    reducers = dict.fromkeys(frame_exprs, partial(detail_entropy, size=size))
    kernels = {
        f"{signal}_spectral_entropy": (frames.entropy, signal, size)
        for signal in signals
    }
    return SeriesFeatures(
        frame_exprs, lookback=size - 1, reducers=reducers, kernels=kernels
    )


def all_series_features() -> SeriesFeatures:
    """Return the 64 series features that detectors are trained on."""
    return (
        wavelet_entropy() + physics_residuals() + rolling_statistics() + lag_features()
    )


def _diff_sql(signal: str, offset: int) -> str:
    return f"coalesce({signal} - {lag_sql(signal, offset)}, 0)"
