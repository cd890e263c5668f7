"""Tests that series features match a single unsliced window regardless of slicing or arrival order."""

import random

import pytest

from skyvet.operators import windows
from skyvet.operators.series import build_channel_rows
from skyvet.primitives.slices import SLICE_ROWS_SETTING
from skyvet.queries import features_sql
from skyvet.schema import LINE_KEYS
from skyvet.sources.tables import read_table
from tests import made_up
from tests.compare import assert_same_rows, run_sql

FEATURES = windows.lag_features(["cn0", "pc"]) + windows.rolling_statistics(["cn0"])
COLUMNS = [*LINE_KEYS, *FEATURES.columns]
NUM_BATCHES = 3


@pytest.fixture(params=[1, 2])
def random_dir(request, tmp_path):
    """Write a synthetic log of 300 receivers with varying row counts, intervals, late-arrival rates and null rates."""
    rng = random.Random(request.param)
    rows = []
    for receiver in range(300):
        interval = rng.choice([0, 1, 40, 300, 90_000])
        late_rate = rng.choice([0.02, 0.1, 0.7])
        fill_rates = {
            name: rng.choice([0.0, 0.03, 0.3, 1.0]) for name in ("cn0", "pc")
        } | {"pseudorange_m": 0.9}
        row_count = rng.choice([1, 3, 8, 30, 120])
        for _ in range(row_count):
            row = {
                name: rng.randint(1, 99) if rng.random() < rate else None
                for name, rate in fill_rates.items()
            }
            row["receiver_id"] = receiver
            row["channel"] = rng.choice(["ch0"] * 12 + ["ch1"] * 3 + [None])
            row["epoch_time"] = rng.choice(
                [interval * rng.randint(-5, row_count)] * 30 + [None]
            )
            row["received_at"] = made_up.to_naive_datetime(
                rng.randrange(1, NUM_BATCHES) if rng.random() < late_rate else 0
            )
            rows.append(row)
    rng.shuffle(rows)
    columns = {name: [row[name] for row in rows] for name in rows[0]}
    return made_up.write_tables(
        tmp_path, training_log=made_up.make_series_rows(**columns)
    )


def compute_reference_windows(input_dir):
    from_clause = f"({features_sql.LAG_FEATURES}) JOIN ({features_sql.ROLLING_STATISTICS}) AS r USING (line_id)"
    return run_sql(
        f"SELECT {', '.join([*('r.' + key for key in LINE_KEYS), *FEATURES.columns])} FROM {from_clause}",
        input_dir,
    )


@pytest.mark.parametrize("slice_rows", [1, 45])
def test_sliced_features_match_reference_windows(
    spark, configure, random_dir, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    features_df = build_channel_rows(
        read_table(spark, random_dir, "training_log"), FEATURES
    ).rows
    assert_same_rows(
        features_df.select(*COLUMNS), compute_reference_windows(random_dir)
    )
