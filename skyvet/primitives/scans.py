"""Running sums, minima, maxima and ranks over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvet.primitives.slices import SLICE, plan_slices
from skyvet.workspace import materialize

# SQL templates that combine a running aggregate within a slice with the carry-over from preceding slices.
_COMBINE = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates over all preceding rows in each group, excluding the current row.

    ``measures`` maps each new column to ``sum``, ``min`` or ``max`` and its input SQL expression. With no
    preceding rows, a sum is 0 and a min or max is null. ``order_by`` lists ascending SQL expressions that
    uniquely identify a row in its group. ``df`` is scanned more than once, so materialize it if it is expensive.
    If ``keys`` is empty, all rows form a single group, which is sliced like any other.
    """
    if not keys:
        # Materialize the literal key so that Spark can't constant-fold it out of the windows and joins.
        single_group_df = materialize(df.withColumn("_whole", F.lit(0)))
        return with_preceding_aggregates(
            single_group_df, ["_whole"], order_by, measures
        ).drop("_whole")
    slice_plan = plan_slices(df, keys, order_by)
    sliced_df = slice_plan.assign(df)
    aggregates = {
        name: F.expr(f"{agg_func}({expr})")
        for name, (agg_func, expr) in measures.items()
    }

    if slice_plan.is_split:
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over_cols = [
            F.expr(f"{agg_func}({name})")
            .over(preceding_slices)
            .alias(f"_carried_{name}")
            for name, (agg_func, _) in measures.items()
        ]
        slice_totals_df = (
            slice_plan.assign(slice_plan.in_split_groups(df))
            .groupBy(*keys, SLICE)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        sliced_df = sliced_df.join(
            slice_totals_df.select(*keys, SLICE, *carry_over_cols),
            [*keys, SLICE],
            "left",
        )
    else:
        sliced_df = sliced_df.withColumns(
            {f"_carried_{name}": F.lit(None) for name in measures}
        )

    preceding_rows = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*map(F.expr, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_df = sliced_df.withColumns(
        {name: aggregate.over(preceding_rows) for name, aggregate in aggregates.items()}
    )
    result_cols = [
        F.expr(_COMBINE[agg_func].format(name, f"_carried_{name}")).alias(name)
        for name, (agg_func, _) in measures.items()
    ]
    return running_df.select(*df.columns, *result_cols)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a one-based row number within each group, as a 64-bit column."""
    return with_preceding_aggregates(
        df, keys, order_by, {rank_col: ("sum", "1")}
    ).withColumn(rank_col, F.col(rank_col) + 1)
