"""Cross-validation folds grouped by time block or by receiver.

The windows of neighbouring epochs mostly overlap, so a random split would leak training data into
validation. Epochs are ranked by time and split into blocks, and each block is assigned to one fold.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.functions.metrics import safe_divide
from skyvet.operators.cleaning import drop_corrupt_lines
from skyvet.operators.series import plan_receiver_slices, with_series_features
from skyvet.operators.sky import epoch_labels
from skyvet.operators.windows import SeriesFeatures, rolling_statistics, rolling_sql
from skyvet.primitives.scans import with_rank
from skyvet.primitives.search import with_bucket_index
from skyvet.schema import EPOCH_KEYS, FOLD_COUNT, LINE_KEYS
from skyvet.workspace import materialize

BLOCK_COUNT = 20


@dataclass(frozen=True)
class TimeFolds:
    """A training set's time blocks with their fold assignments, and an expression for each epoch's fold.

    ``fold`` compares an epoch with each block's first epoch, so it can be added to a wide table without a join.
    """

    blocks: DataFrame
    fold: Column


def class_distribution(epochs: DataFrame) -> DataFrame:
    """Compute the count and fraction of epochs for each class present."""
    totals = epochs.selectExpr("count(*) AS total", "count_if(spoofed = 1) AS attacked")
    return (
        totals.selectExpr(
            "total",
            "posexplode(array(total - attacked, attacked)) AS (spoofed, epochs)",
        )
        .filter("epochs > 0")
        .selectExpr("spoofed", "epochs", "epochs / total AS epoch_share")
    )


def with_temporal_blocks(
    epochs: DataFrame, block_count: int = BLOCK_COUNT
) -> DataFrame:
    """Add ``time_rank`` (1-based, across all receivers) and ``block_no`` (equal-width, right-closed rank buckets)."""
    epochs = materialize(epochs)
    width = (epochs.count() - 1) / block_count
    ranked = with_rank(epochs, [], ["epoch_time", "receiver_id"], "time_rank")
    return with_bucket_index(
        ranked,
        "block_no",
        block_count - 1,
        lambda index: f"time_rank > ({index} + 1) * {width!r}D + 1",
    )


def assign_blocks_to_folds(
    class_counts: Mapping[int, tuple[int, int]], fold_count: int = FOLD_COUNT
) -> dict[int, int]:
    """Greedily assign blocks to folds, stratifying by their (authentic, spoofed) counts.

    The most imbalanced blocks are assigned first, so that later blocks can offset them. Near-ties
    in cost go to the smallest fold.
    """
    totals = np.sum(list(class_counts.values()), axis=0)
    counts_by_fold = np.zeros((fold_count, 2))
    assignments = {}
    for block in sorted(
        class_counts, key=lambda block: (-abs(np.subtract(*class_counts[block])), block)
    ):
        candidate_counts = (
            counts_by_fold + np.eye(fold_count)[:, :, None] * class_counts[block]
        )
        costs = (
            (candidate_counts[:, :, totals > 0] / totals[totals > 0])
            .std(axis=1)
            .mean(axis=1)
        )
        assignments[block] = int(
            np.where(
                np.isclose(costs, costs.min()), counts_by_fold.sum(axis=1), np.inf
            ).argmin()
        )
        counts_by_fold = candidate_counts[assignments[block]]
    return assignments


def plan_time_folds(
    epochs: DataFrame, block_count: int = BLOCK_COUNT, fold_count: int = FOLD_COUNT
) -> TimeFolds:
    """Split labelled epochs into time blocks and assign folds. Collects one row per block, regardless of data size."""
    summary = materialize(
        with_temporal_blocks(epochs.select(*EPOCH_KEYS, "spoofed"), block_count)
        .groupBy("block_no")
        .agg(
            F.min("epoch_time").alias("start_time"),
            F.max("epoch_time").alias("end_time"),
            F.expr("count_if(spoofed = 0) AS authentic_epochs"),
            F.expr("count_if(spoofed = 1) AS spoofed_epochs"),
            F.min_by("receiver_id", "time_rank").alias("first_receiver"),
        )
    )
    blocks_desc = sorted(summary.collect(), reverse=True)
    class_counts = {
        block.block_no: (block.authentic_epochs, block.spoofed_epochs)
        for block in blocks_desc
    }
    assignments = assign_blocks_to_folds(class_counts, fold_count)

    def build_fold_column(time: Column, receiver: Column) -> Column:
        fold = F.when(F.lit(False), 0)
        for block in blocks_desc:
            at_start = (time == block.start_time) & (receiver >= block.first_receiver)
            fold = fold.when(
                (time > block.start_time) | at_start, assignments[block.block_no]
            )
        return fold.alias("fold")

    blocks = summary.withColumn(
        "fold", build_fold_column(F.col("start_time"), F.col("first_receiver"))
    ).drop("first_receiver")
    return TimeFolds(
        blocks, build_fold_column(F.col("epoch_time"), F.col("receiver_id"))
    )


def fold_class_weights(groups: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Compute each fold's validation and training class counts, and the positive weight that balances training.

    ``groups`` holds blocks or receivers with ``fold``, ``authentic_epochs`` and ``spoofed_epochs`` columns.
    """
    split_operators = {"validation": "=", "train": "!="}

    def class_counts_sql(fold: int) -> str:
        sum_exprs = [
            f"coalesce(sum(IF(fold {operator} {fold}, {label}_epochs, 0)), 0) AS {split}_{label}"
            for split, operator in split_operators.items()
            for label in ("authentic", "spoofed")
        ]
        return f"struct({fold} AS fold, {', '.join(sum_exprs)})"

    return (
        groups.selectExpr(
            f"array({', '.join(map(class_counts_sql, range(fold_count)))}) AS folds"
        )
        .select(F.inline("folds"))
        .withColumn("positive_weight", F.try_divide("train_authentic", "train_spoofed"))
    )


def assign_receiver_folds(epochs: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Assign receivers to folds round-robin, in descending order of epoch count."""
    receivers = epochs.groupBy("receiver_id").agg(
        F.count("*").alias("epochs"),
        F.expr("count_if(spoofed = 0) AS authentic_epochs"),
        F.expr("count_if(spoofed = 1) AS spoofed_epochs"),
    )
    ranked = with_rank(receivers, [], ["-epochs", "receiver_id"], "turn")
    return ranked.withColumn(
        "fold", ((F.col("turn") - 1) % fold_count).cast("int")
    ).drop("turn")


def fold_boundary_leakage(log: DataFrame) -> DataFrame:
    """Count, per fold, the training epochs whose longest rolling window includes a line from a validation epoch.

    Sets of folds are encoded as bitmasks, so a single integer aggregate merges them per window and then per epoch.
    """
    timestamped_log = log.filter("epoch_time IS NOT NULL")
    lines = drop_corrupt_lines(timestamped_log).select(
        *LINE_KEYS, plan_time_folds(epoch_labels(log)).fold
    )
    lookback = rolling_statistics().lookback
    fold_mask = SeriesFeatures(
        {"folds_seen": rolling_sql("bit_or(shiftleft(1, fold))", lookback + 1)},
        lookback,
    )
    count_exprs = [
        f"struct({fold} AS fold, count_if(fold != {fold}) AS train_epochs, "
        f"count_if(fold != {fold} AND getbit(folds_seen, {fold}) = 1) AS exposed_epochs)"
        for fold in range(FOLD_COUNT)
    ]
    return (
        with_series_features(lines, fold_mask, plan_receiver_slices(timestamped_log))
        .rows.groupBy(*EPOCH_KEYS, "fold")
        .agg(F.expr("bit_or(int(folds_seen)) AS folds_seen"))
        .selectExpr(f"array({', '.join(count_exprs)}) AS folds")
        .select(F.inline("folds"))
        .withColumn(
            "exposed_share", safe_divide(F.col("exposed_epochs"), F.col("train_epochs"))
        )
    )
