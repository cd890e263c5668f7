"""Tests for the skew-handling primitives against brute-force reference results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyvet.operators.episodes import alarm_episodes
from skyvet.operators.folds import assign_receiver_folds
from skyvet.primitives.joins import BROADCAST_ROWS_SETTING, join_group_summary
from skyvet.primitives.moments import summarize_groups
from skyvet.primitives.quantiles import exact_quantiles
from skyvet.primitives.runs import consecutive_runs
from skyvet.primitives.scans import with_preceding_aggregates
from skyvet.primitives.search import with_bucket_index
from skyvet.primitives.slices import SLICE, SLICE_ROWS_SETTING, plan_slices
from skyvet.sources.tables import create_local_table


@pytest.mark.parametrize("edge_count", [0, 1, 7, 8, 49])
def test_bucket_index_counts_edges_at_or_below_value(spark, edge_count):
    rows = with_bucket_index(
        spark.range(-2, 60), "passed", edge_count, lambda edge: f"id >= {edge}"
    ).collect()
    assert all(
        row.passed == sum(row.id >= edge for edge in range(edge_count)) for row in rows
    )


@pytest.mark.parametrize(
    "hot_time", ["id DIV 8", "5", "bigint(NULL)"], ids=["long", "one_second", "untimed"]
)
def test_hot_key_is_sliced_for_any_time_distribution(spark, hot_time):
    df = spark.range(450_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000 + 1) AS owner", f"{hot_time} AS at"
    )
    slice_plan = plan_slices(df, ["owner"], ["at"], tie_break="id")
    slice_stats = (
        slice_plan.assign(df)
        .groupBy("owner", SLICE)
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .collect()
    )
    hot_slices = sorted(tuple(row)[1:] for row in slice_stats if row.owner == 0)
    assert sum(row[2] for row in slice_stats) == 450_000
    assert max(row[2] for row in slice_stats) < 15_000
    assert all(
        previous[3] < current[2]
        for previous, current in zip(hot_slices, hot_slices[1:])
    )
    assert {row[SLICE] for row in slice_stats if row.owner != 0} == {0}
    assert slice_plan.splits_ties == (hot_time != "id DIV 8")


@pytest.mark.parametrize("slice_rows", [9, 10_000])
def test_running_aggregates(spark, configure, slice_rows):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), time, rng.randint(-50, 50)) for time in range(300)
    ] + [("d", 0, 7)]
    df = create_local_table(spark, rows, "owner STRING, at INT, value INT")
    aggregates = {"total": ("sum", "value"), "least": ("min", "value")}
    for row in with_preceding_aggregates(df, ["owner"], ["at"], aggregates).collect():
        preceding_values = [
            value for owner, time, value in rows if owner == row.owner and time < row.at
        ]
        assert (row.total, row.least) == (
            sum(preceding_values),
            min(preceding_values, default=None),
        )


def test_receiver_folds_are_round_robin_by_size_when_too_large_for_one_window(spark):
    epochs_df = spark.range(160_000).selectExpr(
        "129999 - id % 130000 AS receiver_id", "0 AS spoofed"
    )
    folds = (
        assign_receiver_folds(epochs_df)
        .toArrow()
        .sort_by([("epochs", "descending"), ("receiver_id", "ascending")])
    )
    assert folds["fold"].to_pylist() == [rank % 5 for rank in range(130_000)]


def test_exact_quantiles(spark):
    rng = np.random.default_rng(8)
    groups = {
        size: rng.normal(size=size) for size in (1, 2, 3, 4, 10, 101, 499, 30_000)
    }
    groups[-1] = np.full(5_000, 0.25)
    groups[-2] = np.concatenate(
        [np.zeros(6_000), -np.zeros(500), rng.integers(-3, 4, 4_000), [1e12]]
    )
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [(1, None), (-3, None)]
    levels = {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "q100": 1.0}
    df = create_local_table(spark, rows, "name INT, value DOUBLE").repartition(5)
    actual = {
        row.name: tuple(row)[1:]
        for row in exact_quantiles(df, ["name"], "value", levels).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            tuple(np.quantile(values, list(levels.values()))), rel=1e-12
        ), name


@pytest.mark.parametrize("colocated", [True, False])
def test_group_statistics_across_arrow_batches(spark, configure, colocated):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(4)
    groups = {
        name: [rng.gauss(2e7, 3) for _ in range(size)]
        for name, size in enumerate([1, 2, 7, 100, 3])
    }
    groups[5] = [1e12 / 3] * 11
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, float("inf")]
    ] + [(6, None)]
    df = create_local_table(spark, rows, "name INT, value DOUBLE")
    df = df.repartition(3, "name") if colocated else df.repartition(3)
    aggregates = {
        "results": [
            (statistic, "value")
            for statistic in ("mean", "std", "max", "min", "range", "sum")
        ]
    }
    actual = dict(summarize_groups(df, ["name"], aggregates, colocated).collect())
    assert actual.pop(6) == [0] * 6
    assert actual[5][1] == 0
    for name, values in groups.items():
        stddev = (
            np.std(np.subtract(values, values[0]), ddof=1) if len(values) > 1 else 0
        )
        assert actual[name] == pytest.approx(
            [
                np.mean(values),
                stddev,
                max(values),
                min(values),
                np.ptp(values),
                sum(values),
            ],
            rel=1e-8,
        )


def test_runs_continue_across_midnight(spark):
    times = [5, 6, 86_398, 86_399, 86_400, 86_402, 172_799, 259_200]
    multi_day_df = spark.range(400_000, 700_000).selectExpr(
        "2 AS owner", "id AS epoch_time"
    )
    df = create_local_table(
        spark, [(1, time) for time in times], "owner INT, epoch_time BIGINT"
    ).union(multi_day_df)
    runs_df = consecutive_runs(df, ["owner"], {"seconds": ("sum", "1")})
    assert sorted(map(tuple, runs_df.collect())) == [
        (1, 5, 6, 2),
        (1, 86_398, 86_400, 3),
        (1, 86_402, 86_402, 1),
        (1, 172_799, 172_799, 1),
        (1, 259_200, 259_200, 1),
        (2, 400_000, 699_999, 300_000),
    ]


def test_alarm_episodes_count_distinct_other_receivers(spark, configure):
    configure(SLICE_ROWS_SETTING, 10)
    rng = random.Random(6)
    alarms = [
        (receiver, time, 0.9)
        for receiver in range(12)
        for time in accumulate(rng.choice([1] * receiver + [2, 9]) for _ in range(40))
    ]
    alarms += [(12, time, 0.9) for time in range(50, 8_000)]
    episodes = alarm_episodes(
        create_local_table(
            spark, alarms, "receiver_id BIGINT, epoch_time BIGINT, p DOUBLE"
        )
    ).collect()
    assert sum(episode.epochs for episode in episodes) == len(alarms)
    for episode in episodes:
        alarmed_receivers = {
            receiver
            for receiver, time, _ in alarms
            if episode.start_time <= time <= episode.end_time
        }
        assert episode.other_receivers == len(alarmed_receivers) - 1


def test_summary_above_broadcast_limit_joins_to_every_row(spark, configure):
    configure(BROADCAST_ROWS_SETTING, 10)
    df = spark.range(900).selectExpr("IF(id % 3 = 0, 0, id % 50 + 1) AS owner")
    joined_rows = join_group_summary(
        df, df.groupBy("owner").count(), ["owner"], "count"
    ).collect()
    assert len(joined_rows) == 900
    assert Counter(owner for owner, _ in joined_rows) == dict(joined_rows)
