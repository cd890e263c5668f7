"""Find runs of consecutive seconds (gaps and islands) per slice, then merge them across slice boundaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyvet.functions.times import DAY, period_start
from skyvet.primitives.slices import SLICE


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
    constant: Sequence[str] = (),
    tie_break: str | None = None,
) -> DataFrame:
    """Return one row per maximal run within a group where ``epoch_time`` increases by at most 1 between rows.

    A run also ends when any of the ``constant`` columns changes. The output contains the keys, those
    columns, ``start_time``, ``end_time``, the first row's ``tie_break`` and the ``measures``, which
    map each output column to an aggregate (``sum``, ``min`` or ``max``) and its input SQL expression.

    If timestamps can repeat, pass a ``tie_break`` and assign the rows to slices first. With one row
    per second, calendar days serve as bounded slices, so no prior assignment is needed.
    """
    if tie_break is None:
        df = df.withColumn(SLICE, period_start(F.col("epoch_time"), DAY))
    tie_break_cols = [tie_break] if tie_break else []
    measures = {
        "start_time": ("min", "epoch_time"),
        "end_time": ("max", "epoch_time"),
        **measures,
    }

    def merge_intervals(
        intervals_df: DataFrame,
        group_cols: list[str],
        window: WindowSpec,
        force_break: Column,
    ) -> DataFrame:
        is_run_start = force_break | (
            F.col("start_time") - 1 > F.lag("end_time").over(window)
        )
        for name in constant:
            is_run_start = is_run_start | (F.col(name) != F.lag(name).over(window))
        is_boundary = (
            F.lag("end_time").over(window).isNull()
            | F.lead("end_time").over(window).isNull()
        )
        return (
            intervals_df.withColumns(
                {
                    "_opens": F.coalesce(is_run_start, F.lit(True)),
                    "_at_edge": is_boundary,
                }
            )
            .withColumn(
                "_run",
                F.count_if("_opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*group_cols, "_run", *constant)
            .agg(
                F.bool_or("_at_edge").alias("_at_edge"),
                *(
                    F.max(F.when(F.col("_opens"), F.col(name))).alias(name)
                    for name in tie_break_cols
                ),
                *(
                    F.expr(f"{agg_func}({name}) AS {name}")
                    for name, (agg_func, _) in measures.items()
                ),
            )
        )

    seconds_df = df.selectExpr(
        *keys,
        SLICE,
        *constant,
        *tie_break_cols,
        *(f"{expr} AS {name}" for name, (_, expr) in measures.items()),
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(
        "start_time", *tie_break_cols
    )
    slice_runs_df = merge_intervals(
        seconds_df, [*keys, SLICE], slice_window, F.lit(False)
    ).withColumnRenamed("_run", "_piece")

    # Only a slice's first and last runs can extend into another slice. Every other run gets its own window partition.
    slice_runs_df = slice_runs_df.withColumn(
        "_inner", F.when(~F.col("_at_edge"), F.struct(SLICE, "_piece"))
    )
    cross_slice_window = Window.partitionBy(*keys, "_inner").orderBy(SLICE, "_piece")
    is_same_slice = F.lag(SLICE).over(cross_slice_window) == F.col(SLICE)
    return merge_intervals(
        slice_runs_df, [*keys, "_inner"], cross_slice_window, is_same_slice
    ).select(*keys, *constant, *tie_break_cols, *measures)
