"""Sessionize per-second rows into intervals: attack episodes, alarm episodes and satellite tracking arcs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvet.functions.times import HOUR
from skyvet.operators.cleaning import clean_log
from skyvet.operators.sky import cross_channel_stats
from skyvet.primitives.runs import consecutive_runs
from skyvet.primitives.scans import with_preceding_aggregates
from skyvet.primitives.slices import plan_slices
from skyvet.schema import EPOCH_KEYS, SERIES_KEYS
from skyvet.workspace import materialize

_SPAN_EXPRS = ("start_time", "end_time", "end_time - start_time + 1 AS epochs")


def tracking_arcs(log: DataFrame) -> DataFrame:
    """Find each channel's continuous arcs on one satellite. Windows that cross arc boundaries mix unrelated signals."""
    keyed_log = log.filter("epoch_time IS NOT NULL AND channel IS NOT NULL")
    slices = plan_slices(keyed_log, SERIES_KEYS, ["epoch_time"], tie_break="line_id")
    lines = slices.assign(clean_log(keyed_log).filter("prn IS NOT NULL"))
    aggs = {"arc_rows": ("sum", "1"), **_partial_mean_aggs("cn0")}
    return consecutive_runs(
        lines, SERIES_KEYS, aggs, constant=["prn"], tie_break="line_id"
    ).selectExpr(
        "line_id AS first_line_id",
        *SERIES_KEYS,
        "prn",
        "start_time",
        "end_time",
        "arc_rows",
        f"{_mean('cn0')} AS cn0_mean",
    )


def attack_episodes(log: DataFrame) -> DataFrame:
    """Return one row per labelled attack, with its time range and signal statistics."""
    aggs = {
        **_partial_mean_aggs("cn0_std"),
        "peak_ratio_metric": ("max", "ratio_metric_max"),
        "peak_residual": ("max", "doppler_pseudo_residual_range"),
    }
    spoofed_epochs = cross_channel_stats(log, labelled=True).filter("spoofed = 1")
    return consecutive_runs(spoofed_epochs, ["receiver_id"], aggs).selectExpr(
        "receiver_id",
        *_SPAN_EXPRS,
        f"{_mean('cn0_std')} AS mean_cn0_std",
        "peak_ratio_metric",
        "peak_residual",
    )


def attack_detection_delay(scores: DataFrame) -> DataFrame:
    """Compute alarm count at ``stored_threshold`` and seconds to first alarm, per detector and labelled attack."""
    is_alarm = "coalesce(p BETWEEN 0 AND 1 AND p > stored_threshold, false) AS is_alarm"
    spoofed_epochs = (
        scores.filter("spoofed = 1")
        .selectExpr("detector_id", *EPOCH_KEYS, is_alarm)
        .distinct()
    )
    aggs = {
        "alarms": ("sum", "int(is_alarm)"),
        "first_alarm": ("min", "IF(is_alarm, epoch_time, NULL)"),
    }
    keys = ["detector_id", "receiver_id"]
    return consecutive_runs(spoofed_epochs, keys, aggs).selectExpr(
        *keys,
        "start_time",
        "end_time",
        "alarms",
        "alarms > 0 AS caught",
        "first_alarm - start_time AS delay_s",
    )


def alarm_episodes(alarms: DataFrame) -> DataFrame:
    """Merge consecutive alarmed epochs into episodes and count the other receivers alarmed during each."""
    aggs = {"total_confidence": ("sum", "p"), "max_confidence": ("max", "p")}
    episodes = materialize(consecutive_runs(alarms, ["receiver_id"], aggs))
    return episodes.join(
        _count_alarmed_receivers(episodes), ["receiver_id", "start_time"]
    ).selectExpr(
        "receiver_id",
        *_SPAN_EXPRS,
        "total_confidence / (end_time - start_time + 1) AS mean_confidence",
        "max_confidence",
        "receivers - 1 AS other_receivers",
    )


def _count_alarmed_receivers(episodes: DataFrame) -> DataFrame:
    """Count the distinct receivers alarmed during each episode, without a self-join.

    A receiver is counted at its first alarm within the episode, i.e. the one whose previous alarm precedes
    the episode's start. Within each second, alarms are ordered by previous alarm time and episodes by
    start time, so a running count gives the number of receivers new to each episode. This takes two rows
    per alarm, even when all receivers are alarmed at once.
    """
    alarm_epochs = (
        with_preceding_aggregates(
            episodes,
            ["receiver_id"],
            ["start_time"],
            {"previous_end": ("max", "end_time")},
        )
        # Explode by hour first to bound the array size for very long episodes.
        .withColumn(
            "hour_start", F.expr(f"explode(sequence(start_time, end_time, {HOUR}))")
        ).withColumn(
            "epoch_time",
            F.expr(
                f"explode(sequence(hour_start, least(hour_start + {HOUR - 1}, end_time)))"
            ),
        )
    )
    previous_alarm = "IF(epoch_time = start_time, previous_end, epoch_time - 1)"
    events = alarm_epochs.selectExpr(
        *EPOCH_KEYS,
        f"stack(2, start_time, 0, {previous_alarm}, 1) AS (since, is_alarm)",
    )
    order_by = ["since", "is_alarm", "receiver_id"]
    return (
        with_preceding_aggregates(
            materialize(events),
            ["epoch_time"],
            order_by,
            {"newcomers": ("sum", "is_alarm")},
        )
        .filter("is_alarm = 0")
        .groupBy("receiver_id", F.col("since").alias("start_time"))
        .agg(F.sum("newcomers").alias("receivers"))
    )


def _partial_mean_aggs(column: str) -> dict[str, tuple[str, str]]:
    return {
        f"{column}_total": ("sum", column),
        f"{column}_count": ("sum", f"int({column} IS NOT NULL)"),
    }


def _mean(column: str) -> str:
    return f"try_divide({column}_total, {column}_count)"
