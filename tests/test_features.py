"""Tests for log cleaning and feature engineering on inputs small enough to verify by hand."""

import math

import pytest

from skyvet.functions.signal import SIGNAL_QUALITY, with_signal_quality
from skyvet.operators import sky, windows
from skyvet.operators.cleaning import clean_log, line_counts
from skyvet.operators.features import EpochFeatures, epoch_features, feature_names
from skyvet.operators.series import build_channel_rows
from skyvet.sources.tables import create_local_table
from tests import made_up


def make_log_df(spark, **columns):
    return spark.createDataFrame(
        made_up.table("training_log", made_up.make_series_rows(**columns))
    )


def compute_series_features(spark, features, **columns):
    """Return the input and feature columns of one series as a dict of lists, ordered by ``line_id``."""
    return (
        build_channel_rows(make_log_df(spark, **columns), features)
        .rows.toArrow()
        .sort_by("line_id")
        .to_pydict()
    )


def test_parses_only_decimal_and_scientific_notation(spark):
    valid_values = {
        "5.": 5.0,
        ".5": 0.5,
        "1E-3": 0.001,
        "+2": 2.0,
        " \t-7.25 ": -7.25,
        "1e-999": 0.0,
    }
    # Synthetic, intentionally malformed values.
    invalid_values = [
        "",
        " ",
        "NaN",
        "1d",
        "2f",
        "0x1p3",
        "12,5",
        "1 2",
        "1e",
        ".",
        "--1",
        "1_000",
    ]
    invalid_values += ["5\n", "\r5", "４１", "9" * 400]
    parsed = (
        clean_log(make_log_df(spark, cn0=[*valid_values, *invalid_values]))
        .orderBy("line_id")
        .toArrow()["cn0"]
        .to_pylist()
    )
    assert parsed == [*valid_values.values(), *[None] * len(invalid_values)]


def test_drops_rows_with_missing_required_readings_but_keeps_infinite_ones(spark):
    log_df = make_log_df(
        spark,
        pseudorange_m=["2e7", "", "2e7", "-INF", "1e999", " Infinity\t", "infinite"],
        carrier_doppler_hz=["1", "1", "NaN", "1", "1", "1", "1"],
    )
    assert {row.line_id: row.pseudorange_m for row in clean_log(log_df).collect()} == {
        0: 2e7,
        3: None,
        4: None,
        5: None,
    }
    assert line_counts(log_df).first().asDict() == {
        "rows_read": 7,
        "corrupt_rows_dropped": 3,
    }


def test_numeric_columns_are_cleaned_like_string_columns(spark):
    schema = "line_id BIGINT, pseudorange_m DOUBLE, carrier_doppler_hz INT"
    log_df = create_local_table(
        spark, [(0, 2e7, 5), (1, math.nan, 5), (2, math.inf, 5)], schema
    )
    assert sorted(map(tuple, clean_log(log_df).collect())) == [
        (0, 2e7, 5.0),
        (2, None, 5.0),
    ]


def test_signal_quality(spark):
    log_df = make_log_df(
        spark,
        ec=[6, 0, 1, 1],
        lc=[4, 0, 1, 1],
        pc=[5, 0, None, 1],
        pip=[3, 0, 0, -1e-9],
        pqp=[4, 0, 2, 1],
    )
    rows = (
        with_signal_quality(clean_log(log_df))
        .orderBy("line_id")
        .select(*SIGNAL_QUALITY)
        .drop("tow_rx_diff")
        .collect()
    )
    assert tuple(rows[0]) == pytest.approx((0.2, 1, 4 / 3, 0.75, 1, 5, 0))
    assert tuple(rows[1]) == (0, 0, 0, 0, 0, 0, 0)
    assert tuple(rows[2]) == pytest.approx((None, None, 2e9, 0, 0, 2, None))
    assert tuple(rows[3]) == pytest.approx((0, 1, None, -1e-9, 1, 1, 0))


def test_window_features_on_single_series(spark):
    values = [1, 2, 4, 8, 16, 32]
    features = (
        windows.rolling_statistics(["cn0"])
        + windows.lag_features(["cn0"])
        + windows.physics_residuals()
    )
    series = compute_series_features(
        spark, features, cn0=values, carrier_phase=values, tcd=values
    )
    assert series["cn0_rollmean5"] == pytest.approx([1, 1.5, 7 / 3, 3.75, 6.2, 12.4])
    assert series["cn0_rollstd5"] == pytest.approx(
        [0, 0.707107, 1.527525, 3.095696, 6.099180, 12.198361]
    )
    assert series["cn0_diff3"] == [0, 0, 0, 7, 14, 28]
    assert series["cn0_lag3"] == [1, 1, 1, 1, 2, 4]
    assert series["carrier_phase_acc"] == [0, 0, 1, 2, 4, 8]
    assert series["tcd_deviation"] == pytest.approx([0, 0.5, 5 / 3, 4.25, 9.8, 21.5])


def test_null_lag_values_are_backfilled(spark):
    series = compute_series_features(
        spark, windows.lag_features(["cn0"]), cn0=[10, None, None, 40, 50]
    )
    assert series["cn0_lag1"] == [10, 10, 40, 40, 40]
    assert series["cn0_lag3"] == [10, 10, 10, 10, None]


def test_residual_is_zero_when_doppler_and_pseudorange_agree(spark):
    columns = {
        "carrier_doppler_hz": [1000, 1000],
        "pseudorange_m": [20_000_000, 19_999_809.7],
    }
    residuals = compute_series_features(spark, windows.physics_residuals(), **columns)[
        "doppler_pseudo_residual"
    ]
    assert residuals == pytest.approx([190.3, 0], abs=1e-6)


def test_outlier_outside_window_frame_does_not_affect_rolling_statistics(spark):
    series = compute_series_features(
        spark, windows.rolling_statistics(["cn0"]), cn0=[1e18, 1, 2, 3, 4, 5]
    )
    assert (series["cn0_rollmean5"][-1], series["cn0_rollstd5"][-1]) == pytest.approx(
        (3, math.sqrt(2.5))
    )


def test_wavelet_entropy(spark):
    cases = {
        "pc": ([5] * 16, math.log2(15)),
        "ec": (list(range(1, 17)), 3.091580),
        "lc": ([0] * 15 + [1], 2.219221),
        "pip": ([1, -1] * 8, 3.864231),
        "pqp": ([0] * 16, 0),
        "tcd": ([3, None] + [4] * 14, 0),
    }
    series = compute_series_features(
        spark,
        windows.wavelet_entropy(list(cases)),
        **{name: values for name, (values, _) in cases.items()},
    )
    for name, (_, expected_entropy) in cases.items():
        assert series[f"{name}_spectral_entropy"] == pytest.approx(
            [0] * 15 + [expected_entropy]
        )


def test_cross_channel_stats_include_idle_channels(spark):
    keys = {"epoch_time": [9, 9, 9], "channel": ["ch0", "ch1", None]}
    log_df = make_log_df(
        spark, **keys, cn0=[40, 44, 0], pc=[5, 7, 0], spoofed=[0, 1, None]
    )
    epoch = sky.cross_channel_stats(log_df, labelled=True).first()
    actual = (
        epoch.is_active_sum,
        epoch.cn0_mean,
        epoch.cn0_std,
        epoch.cn0_range,
        epoch.pc_sum,
        epoch.spoofed,
    )
    assert actual == pytest.approx((2, 28, 24.331050, 44, 12, 1))


def test_satellite_count_includes_nonstandard_prns(spark):
    prns = [
        "7",
        "7.0",
        "0",
        "-0",
        "63",
        "64",
        "71",
        "7.5",
        "7.5",
        "-1",
        "1e300",
        None,
        "inf",
        "9",
    ]
    log_df = make_log_df(spark, epoch_time=[1] * 14, prn=prns, pc=[1] * 13 + [0])
    epoch = sky.active_channel_stats(log_df).first()
    assert (epoch.active_rows, epoch.idle_rows, epoch.satellites) == (13, 1, 8)


def test_features_stay_finite_on_overflow(spark):
    extremes = [1.7e308, -1.7e308, 1.7e308, 1.6e308] * 5
    log_df = make_log_df(
        spark,
        epoch_time=[n // 2 for n in range(20)],
        cn0=extremes,
        pc=extremes,
        ec=extremes,
        pip=extremes,
    )
    for row in sky.channel_features(log_df).collect():
        assert all(math.isfinite(value) for value in row if isinstance(value, float))
    for epoch in epoch_features(log_df).rows.collect():
        assert all(map(math.isfinite, epoch.features))


def test_feature_names_exclude_time_columns_and_include_extra_readings(spark):
    log_df = make_log_df(spark, cn0=[40])
    names = feature_names(log_df)
    assert len(names) == 428 and list(names) == sorted(names)
    assert {"tow_rx_diff_mean", "cn0_std_mean"} <= set(names)
    assert not {"tow_mean", "rx_time_mean", "prn_mean", "spoofed_max"} & set(names)

    epochs = epoch_features(log_df.selectExpr("*", "'3.5' AS `gain (d.b)`"))
    round_tripped = EpochFeatures.from_columns(epochs.to_columns())
    assert len(round_tripped.names) == 432
    assert (
        dict(zip(round_tripped.names, round_tripped.rows.first().features))[
            "gain (d.b)_max"
        ]
        == 3.5
    )


def test_alignment_zero_fills_missing_features_and_drops_extras(spark):
    epochs = EpochFeatures.from_columns(
        create_local_table(spark, [(3, 1, 9)], "c INT, a INT, z INT")
    )
    assert epochs.aligned(["a", "b", "c"]).rows.first().features == [1, 0, 3]


def test_range_doppler_disagreement_is_sorted_descending(spark, awkward_dir):
    rows = sky.range_doppler_disagreement(
        spark.read.parquet(f"{awkward_dir}/training_log.parquet")
    ).collect()
    sort_keys = [
        (-(row[4] if row[4] is not None else -1), row.receiver_id, row.epoch_time)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
