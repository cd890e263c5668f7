"""Cross-channel statistics per epoch.

Authentic signals come from satellites all over the sky and differ in power and Doppler. Spoofed
signals come from a single antenna, so they are similar and their disturbances are correlated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.functions.numbers import finite_or_null
from skyvet.functions.signal import SIGNAL_QUALITY
from skyvet.operators import windows
from skyvet.operators.cleaning import clean_log, drop_corrupt_lines
from skyvet.operators.series import ChannelRows, build_channel_rows
from skyvet.operators.series_arrays import with_kernel_features
from skyvet.primitives.slices import SLICE
from skyvet.schema import EPOCH_KEYS, LINE_KEYS, quoted
from skyvet.workspace import materialize

# Statistics computed across the channels of an epoch, keyed by input column.
_STATISTICS_BY_INPUT = {
    "cn0": ("std", "mean", "max", "min", "range"),
    "carrier_doppler_hz": ("std", "mean", "range"),
    "delta_metric": ("max", "std", "mean"),
    "ratio_metric": ("max", "std"),
    "qsqm": ("max", "mean"),
    "tow_rx_diff": ("std", "mean"),
    "pc_residual": ("std", "mean"),
    "doppler_pseudo_residual": ("std", "mean", "range"),
    "pc": ("max", "sum"),
}

# Output column -> (statistic, input SQL). The mean absolute residual is named "range" because saved detectors expect it.
CROSS_CHANNEL_AGGREGATES = {
    "is_active_sum": ("count", "is_active = 1"),
    **{
        f"{col_name}_{stat}": (stat, col_name)
        for col_name, stats in _STATISTICS_BY_INPUT.items()
        for stat in stats
    },
    "doppler_pseudo_residual_range": ("mean", "abs(doppler_pseudo_residual)"),
}

# An attack affects the whole receiver, so an epoch is labelled spoofed if any of its rows is.
EPOCH_LABEL_AGGREGATES = {"spoofed": ("any", "spoofed = 1")}

# Standard deviations below this are numerical noise and are never used as divisors.
MIN_STDDEV = 1e-6

# "count" and "any" take a predicate; the others take a numeric expression and return null on overflow.
_AGGREGATE_TEMPLATES = {
    "count": "count_if({value}) {over}",
    "any": "max(IF({value}, 1, 0)) {over}",
    "sum": finite_or_null("coalesce(sum({value}) {over}, 0)"),
    "mean": finite_or_null("avg({value}) {over}"),
    "std": finite_or_null("stddev_samp({value}) {over}"),
    "max": "max({value}) {over}",
    "min": "min({value}) {over}",
    "range": finite_or_null("max({value}) {over} - min({value}) {over}"),
}

Statistics = Mapping[str, tuple[str, str]]


def aggregate_epochs(
    df: DataFrame, statistics: Statistics, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame to one row per epoch. ``extra_keys`` must be constant within an epoch."""
    return (
        df.filter("epoch_time IS NOT NULL")
        .groupBy(*EPOCH_KEYS, *extra_keys)
        .agg(*_aggregate_exprs(statistics))
        .drop(*extra_keys)
    )


def epoch_statistics(channels: ChannelRows, statistics: Statistics) -> DataFrame:
    """Aggregate to one row per epoch, reusing the existing partitioning."""
    epochs_df = aggregate_epochs(channels.whole, statistics, (SLICE,))
    return (
        epochs_df
        if channels.parted is None
        else epochs_df.union(aggregate_epochs(channels.parted, statistics))
    )


def with_epoch_statistics(channels: ChannelRows, statistics: Statistics) -> DataFrame:
    """Add per-epoch statistics to every row. Rows with a null ``epoch_time`` get nulls."""
    base_cols = [
        quoted(name)
        for name in channels.whole.columns
        if name != SLICE and name not in statistics
    ]
    result_df = channels.whole.selectExpr(*base_cols, *_epoch_window_exprs(statistics))
    if channels.parted is not None:
        # Salt the join with the slice ID: an oversized epoch's statistics are replicated to each of its slices.
        salted_stats_df = (
            channels.parted.filter("epoch_time IS NOT NULL")
            .groupBy(*EPOCH_KEYS)
            .agg(F.collect_set(SLICE).alias(SLICE), *_aggregate_exprs(statistics))
            .withColumn(SLICE, F.explode(SLICE))
        )
        joined_df = channels.parted.select(*base_cols, SLICE).join(
            salted_stats_df, [*EPOCH_KEYS, SLICE], "left"
        )
        result_df = result_df.union(joined_df.select(*base_cols, *statistics))
    return channels.reduce_frames(result_df)


def cross_channel_stats(log: DataFrame, labelled: bool = False) -> DataFrame:
    """Compute the 25 cross-channel statistics for every clean epoch, plus its label if ``labelled`` is set."""
    statistics = (
        CROSS_CHANNEL_AGGREGATES | EPOCH_LABEL_AGGREGATES
        if labelled
        else CROSS_CHANNEL_AGGREGATES
    )
    return epoch_statistics(
        build_channel_rows(log, windows.physics_residuals()), statistics
    )


def channel_features(log: DataFrame) -> DataFrame:
    """Return every clean row with all 97 derived features as named columns."""
    channels = build_channel_rows(log, windows.all_series_features())
    if channels.parted is not None:
        return with_epoch_statistics(channels, CROSS_CHANNEL_AGGREGATES)
    # Compute the epoch statistics first so that every sort runs on narrow rows.
    context_df = channels.context.drop(*CROSS_CHANNEL_AGGREGATES).selectExpr(
        "*", *_epoch_window_exprs(CROSS_CHANNEL_AGGREGATES)
    )
    return with_kernel_features(channels.partition(context_df), channels.features)


def packed_channel_features(log: DataFrame) -> DataFrame:
    """Return ``channel_features`` with its three large feature groups packed into arrays, each sorted by feature name."""
    feature_groups = {
        "rolling_values": windows.rolling_statistics().columns,
        "lag_values": windows.lag_features().columns,
        "cross_channel_values": CROSS_CHANNEL_AGGREGATES,
    }
    return channel_features(log).selectExpr(
        *map(quoted, log.columns),
        *windows.wavelet_entropy().columns,
        *SIGNAL_QUALITY,
        *windows.physics_residuals().columns,
        *(
            f"array({', '.join(sorted(feature_cols))}) AS {name}"
            for name, feature_cols in feature_groups.items()
        ),
    )


def epoch_labels(log: DataFrame) -> DataFrame:
    """Compute the training label of every clean epoch and report missing or conflicting row labels."""
    return (
        drop_corrupt_lines(log.filter("epoch_time IS NOT NULL"))
        .groupBy(*EPOCH_KEYS)
        .agg(
            F.count("*").alias("channel_rows"),
            F.expr("count_if(spoofed = 1) AS spoofed_rows"),
            F.expr("count_if(spoofed IS NULL) AS unlabelled_rows"),
            F.expr("int(count_if(spoofed = 1) > 0) AS spoofed"),
            F.expr("count_if(spoofed = 1) > 0 AND count_if(spoofed = 0) > 0 AS mixed"),
        )
    )


def raw_epochs(log: DataFrame) -> DataFrame:
    """Return the distinct epochs in the log, including those whose rows are all corrupt."""
    return log.select(*EPOCH_KEYS).filter("epoch_time IS NOT NULL").distinct()


def active_channel_stats(log: DataFrame) -> DataFrame:
    """Compute the power and Doppler spread of channels tracking a satellite. Idle channels' zeros would mask their similarity."""
    active_exprs = [
        f"IF(pc > 0, {name}, NULL) AS {name}"
        for name in ("prn", "cn0", "carrier_doppler_hz")
    ]
    stat_cols = (
        "cn0_mean",
        "cn0_std",
        "cn0_range",
        "carrier_doppler_hz_std",
        "carrier_doppler_hz_range",
    )
    return (
        clean_log(log.filter("epoch_time IS NOT NULL"))
        .selectExpr(*EPOCH_KEYS, "coalesce(pc > 0, false) AS active", *active_exprs)
        .groupBy(*EPOCH_KEYS)
        .agg(
            F.expr("count_if(active) AS active_rows"),
            F.expr("count_if(NOT active) AS idle_rows"),
            _count_distinct_satellites().alias("satellites"),
            *_aggregate_exprs(
                {name: CROSS_CHANNEL_AGGREGATES[name] for name in stat_cols}
            ),
        )
    )


def channel_sky_deviation(log: DataFrame) -> DataFrame:
    """Compute each row's deviation from its epoch mean, as a raw offset and as a z-score."""
    deviation_exprs = []
    for signal in ("cn0", "delta_metric", "doppler_pseudo_residual"):
        offset = f"({signal} - {signal}_mean)"
        deviation_exprs.append(f"{offset} AS {signal}_offset")
        deviation_exprs.append(
            f"IF({signal}_std >= {MIN_STDDEV}, {offset} / {signal}_std, NULL) AS {signal}_z"
        )
    with_stats_df = with_epoch_statistics(
        build_channel_rows(log, windows.physics_residuals()), CROSS_CHANNEL_AGGREGATES
    )
    return with_stats_df.selectExpr(*LINE_KEYS, "is_active_sum", *deviation_exprs)


def range_doppler_disagreement(log: DataFrame) -> DataFrame:
    """Return all clean epochs sorted by mean absolute range-Doppler residual, descending."""
    epochs_df = cross_channel_stats(log, labelled=True).select(
        *EPOCH_KEYS,
        "is_active_sum",
        "cn0_std",
        "doppler_pseudo_residual_range",
        "spoofed",
    )
    # Materialize because a global sort reads its input twice, the first time to sample it.
    return materialize(epochs_df).orderBy(
        F.col("doppler_pseudo_residual_range").desc_nulls_last(), *EPOCH_KEYS
    )


def _count_distinct_satellites() -> Column:
    """Return the exact distinct count of ``prn``.

    Integers from 0 to 63 are collected in a bitmask, so an epoch's rows are combined map-side. A plain
    distinct count would shuffle each of them.
    """
    fits_bitmask = "prn BETWEEN 0 AND 63 AND prn = rint(prn)"
    bitmask_count = (
        f"bit_count(bit_or(IF({fits_bitmask}, shiftleft(1L, try_cast(prn AS INT)), 0)))"
    )
    return F.expr(f"{bitmask_count} + count(DISTINCT IF({fits_bitmask}, NULL, prn))")


def _epoch_window_exprs(statistics: Statistics) -> list[str]:
    over_clause = f"OVER (PARTITION BY receiver_id, {SLICE}, epoch_time)"
    return [
        f"IF(epoch_time IS NULL, NULL, {_AGGREGATE_TEMPLATES[stat].format(value=expr, over=over_clause)}) AS {name}"
        for name, (stat, expr) in statistics.items()
    ]


def _aggregate_exprs(statistics: Statistics) -> list[Column]:
    return [
        F.expr(f"{_AGGREGATE_TEMPLATES[stat].format(value=expr, over='')} AS {name}")
        for name, (stat, expr) in statistics.items()
    ]
