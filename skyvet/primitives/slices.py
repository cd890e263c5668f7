"""Range-partition oversized groups into ordered slices, so that no window has to sort an entire skewed group.

Split points follow the data distribution rather than fixed time intervals. This handles a receiver that
logs continuously, a timestamp duplicated a billion times and large numbers of null timestamps alike.
Hash sampling is only used to choose the split points; every row is assigned to exactly one slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvet.primitives.search import with_bucket_index
from skyvet.workspace import materialize

SLICE = "_slice"
IS_SPLIT = "_parted"
ADJACENT_TO_SPLIT = "_beside_parted"

# Session config key that splits every group into slices of this many rows, regardless of input size.
SLICE_ROWS_SETTING = "spark.skyvet.sliceRows"

# A group is oversized if it exceeds half the average rows per shuffle partition, clamped to these bounds.
NEVER_SPLIT_ROWS = 100_000
ALWAYS_SPLIT_ROWS = 4_000_000

# Slices are much smaller than an oversized group, so that hash partitioning distributes them evenly.
_SLICES_PER_OVERSIZED_GROUP = 16

# The slice size grows to stay within this limit, which keeps the split points to tens of megabytes.
MAX_SPLIT_POINTS = 500_000

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicePlan:
    """Split points for the groups of a table. If ``cuts`` is None, every group is a single slice."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    total_rows: int
    cuts: DataFrame | None = None
    most_cuts: int = 0
    splits_ties: bool = False

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one slice."""
        return self.cuts is not None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, which is non-decreasing in the sort order of its group."""
        if not self.is_split:
            return df.withColumn(SLICE, F.lit(0))
        joined_df = df.join(self.cuts, list(self.keys), "left").withColumn(
            "_position", F.expr(_sort_key_sql(self.order))
        )
        sliced_df = with_bucket_index(
            joined_df,
            SLICE,
            self.most_cuts,
            lambda index: f"get(_cuts, {index}) <= _position",
        )
        return sliced_df.drop("_cuts", "_position")

    def in_split_groups(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of groups that were split."""
        return df.join(self.cuts, list(self.keys), "left_semi")

    def mark_parted_ties(self, sliced_df: DataFrame) -> DataFrame:
        """Flag whether a split point separates a row from its ties, and whether its slice borders such a split point."""
        sort_fields = [f"term{index}" for index in range(len(self.order))]
        split_conditions, adjacent_conditions = [], []
        for split_point in (f"get(_cuts, {SLICE} - 1)", f"get(_cuts, {SLICE})"):
            adjacent_conditions.append(f"{split_point}.{sort_fields[-1]} IS NOT NULL")
            tie_conditions = (
                f"{split_point}.{field} <=> ({expr})"
                for field, expr in zip(sort_fields[:-1], self.order)
            )
            split_conditions.append(
                " AND ".join([adjacent_conditions[-1], *tie_conditions])
            )
        flags = {
            IS_SPLIT: F.expr(" OR ".join(split_conditions)),
            ADJACENT_TO_SPLIT: F.expr(" OR ".join(adjacent_conditions)),
        }
        return (
            sliced_df.join(self.cuts, list(self.keys), "left")
            .withColumns(flags)
            .drop("_cuts")
        )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: str | None = None,
    row_counts: tuple[int, int] | None = None,
    always_split_rows: int = ALWAYS_SPLIT_ROWS,
) -> SlicePlan:
    """Count the rows per group in ``df`` and choose split points for groups that are too large for one task.

    ``order_by`` lists ascending SQL expressions that, with ``tie_break``, uniquely identify a row in its group.
    Rows that differ only in ``tie_break`` stay in one slice unless they exceed the slice size, in which case
    ``splits_ties`` is set. At least one key is required, and keys must not be null. Only the referenced
    columns are read. Pass ``row_counts`` as (total rows, rows in the largest group) to skip the counting scan.
    """
    full_order = (*order_by, tie_break) if tie_break else tuple(order_by)
    total_rows, max_group_rows = (
        row_counts
        or df.groupBy(*keys)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    unsplit_plan = SlicePlan(tuple(keys), full_order, total_rows)
    split_threshold, slice_rows = _get_slice_limits(df, total_rows, always_split_rows)
    if max_group_rows <= split_threshold:
        return unsplit_plan

    sort_keys_df = df.selectExpr(*keys, f"{_sort_key_sql(full_order)} AS _position")
    splits_df = materialize(
        _aggregate_split_points(
            _sample_split_points(sort_keys_df, keys, split_threshold, slice_rows),
            keys,
            tie_break is not None,
        )
    )
    split_count, max_splits_per_group, splits_ties = splits_df.selectExpr(
        "sum(size(_cuts))", "max(size(_cuts))", "bool_or(_splits_ties)"
    ).first()
    if not split_count:
        return unsplit_plan
    splits_df = splits_df.drop("_splits_ties")
    if split_count <= 2 * MAX_SPLIT_POINTS:
        splits_df = F.broadcast(splits_df)
    return SlicePlan(
        tuple(keys),
        full_order,
        total_rows,
        splits_df,
        max_splits_per_group,
        splits_ties,
    )


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS term{index}" for index, expr in enumerate(order_by))
        + ")"
    )


def _get_slice_limits(
    df: DataFrame, total_rows: int, always_split_rows: int
) -> tuple[int, int]:
    """Return the row count above which a group is split, and the target rows per slice."""
    conf = df.sparkSession.conf
    if configured_rows := conf.get(SLICE_ROWS_SETTING, None):
        split_threshold = slice_rows = int(configured_rows)
    else:
        half_partition_rows = total_rows // (
            2 * int(conf.get("spark.sql.shuffle.partitions"))
        )
        split_threshold = min(
            max(half_partition_rows, NEVER_SPLIT_ROWS), always_split_rows
        )
        slice_rows = split_threshold // _SLICES_PER_OVERSIZED_GROUP
    min_slice_rows = math.ceil(total_rows / MAX_SPLIT_POINTS)
    return max(split_threshold, min_slice_rows), max(slice_rows, min_slice_rows)


def _sample_split_points(
    sort_keys_df: DataFrame, keys: Sequence[str], split_threshold: int, slice_rows: int
) -> DataFrame:
    """Select evenly spaced split points from a hash sample, for groups estimated to exceed ``split_threshold`` rows."""
    stride = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    group_window = Window.partitionBy(*keys)
    return (
        sort_keys_df.filter(F.pmod(F.xxhash64(*keys, "_position"), F.lit(stride)) == 0)
        .withColumn(
            "_earlier", F.row_number().over(group_window.orderBy("_position")) - 1
        )
        .withColumn("_group_rows", F.count("*").over(group_window) * stride)
        .filter(
            f"_group_rows > {split_threshold} AND _earlier > 0 AND _earlier % {slice_rows // stride} = 0"
        )
    )


def _aggregate_split_points(
    splits_df: DataFrame, keys: Sequence[str], has_tie_break: bool
) -> DataFrame:
    """Return one row per split group, with its split points as a sorted array."""
    split_point = F.col("_position")
    splits_ties = F.lit(False)
    if has_tie_break:
        # Nulls sort first, so setting the tie-breaker to null moves a split point before all rows that tie with it.
        tie_field = splits_df.schema["_position"].dataType[-1]
        before_ties = split_point.withField(
            tie_field.name, F.lit(None).cast(tie_field.dataType)
        )
        splits_ties = before_ties.eqNullSafe(
            F.lag(before_ties).over(Window.partitionBy(*keys).orderBy("_position"))
        )
        split_point = F.when(splits_ties, split_point).otherwise(before_ties)
    return (
        splits_df.select(
            *keys, split_point.alias("_cut"), splits_ties.alias("_splits_ties")
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts"),
            F.bool_or("_splits_ties").alias("_splits_ties"),
        )
    )
