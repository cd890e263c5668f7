"""Join helpers that check row counts before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config key for the maximum row count at which a narrow table is broadcast.
BROADCAST_ROWS_SETTING = "spark.skyvet.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast row limit configured for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is within the row limit; otherwise return it unchanged."""
    return F.broadcast(df) if df.count() <= get_broadcast_limit(df) else df


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], size: str
) -> DataFrame:
    """Join each group's one-row summary to its rows without shuffling a hot key to a single task.

    ``summary_df`` should be materialized, with each group's row count in column ``size``. If there are
    too many groups to broadcast, only those with more than ``total_rows / limit`` rows are broadcast.
    There can be at most ``limit`` of these, and the rest are too small to skew the sort-merge join.
    """
    join_keys = list(join_keys)
    limit = get_broadcast_limit(summary_df)
    group_count, total_rows = summary_df.agg(F.count("*"), F.sum(size)).first()
    if group_count <= limit:
        return df.join(F.broadcast(summary_df), join_keys)
    hot_keys_df = F.broadcast(summary_df.filter(F.col(size) > total_rows / limit))
    non_skewed_df = df.join(hot_keys_df, join_keys, "left_anti").join(
        summary_df.hint("merge"), join_keys
    )
    return df.join(hot_keys_df, join_keys).unionByName(non_skewed_df)
