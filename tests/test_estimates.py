"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest

from skyvet.operators import audits, diagnostics
from skyvet.operators.profiles import RANGE_LEVELS
from skyvet.queries import evaluation, features, features_sql, logs
from skyvet.sources.tables import create_local_table
from tests.compare import run_sql


def assert_rank_error(values, level, estimate, max_rank_error, tolerance=0.0):
    assert (
        np.sum(values < estimate - tolerance)
        <= (level + max_rank_error) * len(values) + 1
    )
    assert (
        np.sum(values <= estimate + tolerance)
        >= (level - max_rank_error) * len(values) - 1
    )


def test_approx_score_quantiles(spark, awkward_dir):
    scores_pdf = (
        run_sql("SELECT * FROM validation_scores", awkward_dir)
        .to_pandas()
        .query("0 <= p <= 1")
    )
    rows = evaluation.approx_score_quantiles(spark, awkward_dir).collect()
    assert len(rows) == scores_pdf.detector_id.nunique()
    for row in rows:
        values = scores_pdf.p[scores_pdf.detector_id == row.detector_id].to_numpy()
        assert (row.scores, row.p_min, row.p_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.p_mean == pytest.approx(values.mean())
        for name, level in diagnostics.SUMMARY_LEVELS.items():
            assert_rank_error(values, level, row[name], 0.001)


def test_approx_score_quantiles_on_large_input(spark):
    values = np.random.default_rng(2).beta(0.3, 2, 120_000)
    scores_df = create_local_table(
        spark, [(value,) for value in values], "p DOUBLE"
    ).repartition(6)
    row = diagnostics.approx_score_summary(scores_df, []).first()
    for name, level in diagnostics.SUMMARY_LEVELS.items():
        assert_rank_error(values, level, row[name], 0.001)


def test_approx_feature_quantiles(spark, awkward_dir):
    authentic_epochs = run_sql(
        f"SELECT * FROM ({features_sql.TRAINING_FEATURES}) WHERE spoofed = 0",
        awkward_dir,
    )
    columns = dict(
        zip(
            features_sql.TRAINING_FEATURE_NAMES,
            np.array(authentic_epochs["features"].to_pylist()).T,
        )
    )
    rows = features.approx_feature_quantiles(spark, awkward_dir).collect()
    assert sorted(row.feature for row in rows) == list(columns)
    for row in rows:
        values = columns[row.feature]
        expected = (len(values), values.min(), values.max())
        assert (row.epochs, row.min_value, row.max_value) == pytest.approx(
            expected, rel=1e-9, abs=1e-7
        )
        for name, level in RANGE_LEVELS.items():
            assert_rank_error(values, level, row[name], 0.005, tolerance=1e-7)


def test_approx_daily_coverage(spark, awkward_dir):
    expected_table = run_sql(
        """SELECT epoch_time // 86400 * 86400, count(*), count(DISTINCT (receiver_id, epoch_time)),
                  count(DISTINCT (receiver_id, epoch_time)) FILTER (spoofed = 1), count(DISTINCT receiver_id)
           FROM training_log WHERE epoch_time IS NOT NULL GROUP BY 1 ORDER BY 1""",
        awkward_dir,
    )
    rows = sorted(logs.approx_daily_coverage(spark, awkward_dir).collect())
    for row, expected_row in zip(rows, expected_table.to_pylist(), strict=True):
        expected = tuple(expected_row.values())
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
        assert (row.spoofed_epochs == 0) == (expected[3] == 0)


def test_approx_daily_coverage_with_many_receivers(spark):
    log_df = spark.range(900_000).selectExpr(
        "id % 5000 AS receiver_id", "id DIV 15000 AS epoch_time", "0 AS spoofed"
    )
    row = audits.approx_daily_coverage(log_df).first()
    assert (row.epochs, row.spoofed_epochs, row.receivers) == pytest.approx(
        (300_000, 0, 5_000), rel=0.02
    )
