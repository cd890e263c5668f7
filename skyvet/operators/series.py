"""Compute time series features over a log with a single shuffle.

Rows are shuffled by receiver before any feature columns are added. Both the per-channel windows and
the per-epoch aggregations reuse that partitioning, so the roughly 100 derived columns are never
shuffled. A receiver too large for one task is split into time slices, and each slice is padded
with the few overlap rows that its windows need from other slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyvet.functions.numbers import finite_or_null
from skyvet.functions.signal import with_signal_quality
from skyvet.operators.cleaning import (
    drop_corrupt_lines,
    nullify_infinities,
    parse_readings,
    reading_names,
)
from skyvet.operators.windows import SeriesFeatures, series_index_sql
from skyvet.primitives.slices import (
    ADJACENT_TO_SPLIT,
    IS_SPLIT,
    SLICE,
    SlicePlan,
    plan_slices,
)
from skyvet.schema import SERIES_KEYS, quoted
from skyvet.workspace import materialize

POSITION_COL = "_place"
IN_UNSPLIT_COL = "_in_whole"

# A task loads one slice at a time into arrays, so a receiver above this row count is always split.
MAX_UNSPLIT_LINES = 200_000

_MIN_LINES_PER_TASK = 5_000
_MAX_LINES_PER_TASK = 2_000_000

# Above this, tracking shuffle blocks costs more than letting larger tasks spill.
_MAX_TASKS = 200_000

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChannelRows:
    """Cleaned rows with their features, partitioned by slice.

    ``partition`` reapplies that partitioning, which adds no shuffle if it is still in effect.
    In the rare case that an oversized epoch is split across slices, ``parted`` holds the rows of those epochs, computed
    from their own slices only. ``whole`` holds the rows of all other epochs. ``context`` holds every row of a slice,
    including overlap rows, with its series index in that slice (``POSITION_COL``) and a flag for
    membership in ``whole`` (``IN_UNSPLIT_COL``).

    Spark loses partitioning information once rows pass through Python, so apply any further windows
    to ``windowed``, where frames are not yet reduced, and call ``reduce_frames`` last.
    """

    windowed: DataFrame
    features: SeriesFeatures
    partition: _Transform
    context: DataFrame
    whole: DataFrame
    parted: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with every feature reduced to a numeric column."""
        return self.reduce_frames(self.windowed).drop(SLICE)

    def reduce_frames(self, df: DataFrame) -> DataFrame:
        """Reduce the collected window frames in ``df`` to their feature values."""
        return df.withColumns(
            {
                name: _apply_frame_reducer(name, reducer)
                for name, reducer in self.features.reducers.items()
            }
        )


def plan_receiver_slices(
    log: DataFrame, sizes: tuple[int, int] | None = None
) -> SlicePlan:
    """Plan slice boundaries for large receivers, splitting between seconds unless a single second is too large."""
    return plan_slices(
        log,
        ["receiver_id"],
        ["isnull(epoch_time)", "epoch_time"],
        "line_id",
        sizes,
        MAX_UNSPLIT_LINES,
    )


def build_channel_rows(
    log: DataFrame,
    features: SeriesFeatures,
    passthrough_cols: Sequence[str] = (),
    slices: SlicePlan | None = None,
) -> ChannelRows:
    """Clean a raw log and add the signal quality metrics and ``features`` to every row.

    ``passthrough_cols`` are left unchanged instead of being parsed as readings. ``slices`` is planned here if omitted.
    """
    reading_cols = reading_names(log, passthrough_cols)

    def derive_inputs(df: DataFrame) -> DataFrame:
        return with_signal_quality(
            nullify_infinities(parse_readings(df, reading_cols), reading_cols)
        )

    return with_series_features(
        drop_corrupt_lines(log),
        features,
        slices or plan_receiver_slices(log),
        derive_inputs,
    )


def with_series_features(
    valid_df: DataFrame,
    features: SeriesFeatures,
    slices: SlicePlan,
    derive_inputs: _Transform = lambda df: df,
) -> ChannelRows:
    """Add ``features`` to non-corrupt rows as doubles, with null for rows without a channel and on overflow.

    ``derive_inputs`` computes the feature inputs row by row. It runs after the shuffle, where the load is balanced.
    """
    sliced_df = slices.assign(valid_df).withColumn("_borrowed", F.lit(False))
    if slices.is_split:
        split_series_df = slices.assign(
            slices.in_split_groups(valid_df.filter("channel IS NOT NULL"))
        )
        overlap_df = _replicate_overlap_lines(split_series_df, features, derive_inputs)
        sliced_df = sliced_df.unionByName(
            materialize(overlap_df).withColumn("_borrowed", F.lit(True))
        )
        if slices.splits_ties:
            sliced_df = slices.mark_parted_ties(sliced_df)
        # Combine the receiver hash with the slice ID. In a single-receiver log the receiver is a constant, which Spark
        # removes from the window partition keys, so the windows could not reuse a shuffle keyed on it.
        sliced_df = sliced_df.withColumn(
            SLICE, F.hash("receiver_id").cast("long") + F.col(SLICE)
        )

    def partition(df: DataFrame) -> DataFrame:
        return df.repartition(
            _task_count(df, slices), SLICE if slices.is_split else "receiver_id"
        )

    feature_exprs = [
        f"IF(channel IS NULL, NULL, {window_expr if name in features.reducers else finite_or_null(window_expr)}) AS {name}"
        for name, window_expr in features.columns.items()
    ]

    def compute_features(df: DataFrame) -> DataFrame:
        inputs_df = derive_inputs(partition(df.drop(ADJACENT_TO_SPLIT))).drop(
            *features.columns
        )
        return inputs_df.selectExpr(
            "*", *feature_exprs, f"{series_index_sql()} AS {POSITION_COL}"
        )

    def drop_overlap(df: DataFrame) -> DataFrame:
        return df.filter("NOT _borrowed").drop("_borrowed", POSITION_COL)

    features_df = compute_features(sliced_df)
    excluded = (
        F.col("_borrowed") | F.col(IS_SPLIT)
        if slices.splits_ties
        else F.col("_borrowed")
    )
    windowed = drop_overlap(features_df)
    context = features_df.withColumn(IN_UNSPLIT_COL, ~excluded).drop(
        "_borrowed", IS_SPLIT
    )
    if not slices.splits_ties:
        return ChannelRows(windowed, features, partition, context, whole=windowed)
    unsplit = windowed.filter(~F.col(IS_SPLIT))
    split = drop_overlap(compute_features(sliced_df.filter(ADJACENT_TO_SPLIT))).filter(
        IS_SPLIT
    )
    return ChannelRows(
        windowed.drop(IS_SPLIT),
        features,
        partition,
        context,
        unsplit.drop(IS_SPLIT),
        split.drop(IS_SPLIT),
    )


def _apply_frame_reducer(
    col_name: str, reducer: Callable[[pa.Array], pa.Array]
) -> Column:
    @F.arrow_udf(DoubleType())
    def reduce_frames(frames: pa.Array) -> pa.Array:
        return reducer(frames)

    return reduce_frames(col_name)


def _task_count(df: DataFrame, slices: SlicePlan) -> int:
    """Size the shuffle by row count. AQE sizes partitions by bytes and cannot see the downstream cost per row."""
    configured_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    preferred_partitions = min(
        configured_partitions, slices.total_rows / _MIN_LINES_PER_TASK
    )
    required_partitions = min(slices.total_rows / _MAX_LINES_PER_TASK, _MAX_TASKS)
    return math.ceil(max(preferred_partitions, required_partitions, 2))


def _replicate_overlap_lines(
    df: DataFrame, features: SeriesFeatures, derive_inputs: _Transform
) -> DataFrame:
    """Replicate the rows that each slice of a series needs from other slices, tagged with the target slice.

    Each slice receives the rows immediately before it, the next non-null value of each backfilled signal, and the
    last rows of the series, which determine whether enough rows follow that value for it to be shifted.
    """
    series_window = (
        "PARTITION BY receiver_id, channel ORDER BY epoch_time NULLS LAST, line_id"
    )
    row_struct = F.struct(*(quoted(name) for name in df.columns if name != SLICE))
    boundary_df = derive_inputs(
        _select_boundary_lines(
            derive_inputs(df.withColumn("_line", row_struct)), features
        ).select("*", "_line.*")
    )
    following_count_sql = f"count(*) OVER (PARTITION BY receiver_id, channel) - row_number() OVER ({series_window})"
    boundary_df = boundary_df.withColumn("_followers", F.expr(following_count_sql))
    conditions = [f"{signal} IS NOT NULL" for signal in features.back_filled]
    conditions += [f"_followers = {count}" for count in range(features.lookahead)]
    lookahead_sql = ", ".join(
        f"lead(IF({cond}, _line, NULL)) IGNORE NULLS OVER ({series_window})"
        for cond in conditions
    )
    lookback_frame = (
        f"ROWS BETWEEN {max(features.lookback, 1)} PRECEDING AND 1 PRECEDING"
    )
    lookback_sql = f"collect_list(_line) OVER ({series_window} {lookback_frame})"
    return boundary_df.selectExpr(
        SLICE,
        f"IF(lag({SLICE}) OVER ({series_window}) != {SLICE}, {lookback_sql}, array()) AS _earlier",
        f"IF(lead({SLICE}) OVER ({series_window}) != {SLICE}, array({lookahead_sql}), array()) AS _later",
    ).selectExpr(
        SLICE, "inline(array_distinct(array_compact(concat(_earlier, _later))))"
    )


def _select_boundary_lines(df: DataFrame, features: SeriesFeatures) -> DataFrame:
    """Select each ``_line`` other slices may need: a slice's last rows and its first non-null row per backfilled signal.

    Both are filtered map-side, so only a few rows per slice and task are shuffled.
    """
    latest_first = Window.partitionBy(*SERIES_KEYS, SLICE).orderBy(
        F.desc_nulls_first("epoch_time"), F.desc("line_id")
    )
    ranked_df = df.withColumn("_from_end", F.row_number().over(latest_first))
    tail_df = ranked_df.filter(
        F.col("_from_end") <= max(features.lookback, features.lookahead, 1)
    ).select(SLICE, "_line")
    if not features.back_filled:
        return tail_df
    # Only the first row of each null pattern can hold a signal's first value, which leaves few full rows to compare.
    not_null_flags = {
        f"_has_{i}": F.isnotnull(signal)
        for i, signal in enumerate(features.back_filled)
    }
    pattern_window = Window.partitionBy(*SERIES_KEYS, SLICE, *not_null_flags).orderBy(
        F.asc_nulls_last("epoch_time"), "line_id"
    )
    head_df = (
        df.withColumns(not_null_flags)
        .withColumn("_from_start", F.row_number().over(pattern_window))
        .filter("_from_start = 1")
    )
    sort_key = F.struct(F.isnull("epoch_time"), "epoch_time", "line_id")
    first_row_exprs = [
        F.min_by("_line", F.when(F.col(flag), sort_key)) for flag in not_null_flags
    ]
    first_values_df = head_df.groupBy(*SERIES_KEYS, SLICE).agg(
        F.array_compact(F.array(*first_row_exprs)).alias("_firsts")
    )
    return tail_df.union(first_values_df.select(SLICE, F.explode("_firsts"))).distinct()
