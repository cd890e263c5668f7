"""Tests that feature drift is computed by merging per-task moments."""

import numpy as np
import pytest

from skyvet.operators.features import EpochFeatures
from skyvet.operators.profiles import feature_drift
from tests.test_plans import get_query_plan


def test_merges_moments_across_batches_and_tasks_without_explode(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(0, 100, 1, 3).selectExpr(
        "array(1e9 + id * id, 1e15 / 7) AS features"
    )
    drift_df = feature_drift(
        EpochFeatures(df, ("far", "flat")), EpochFeatures(df.limit(1), ("far", "extra"))
    )
    assert "Generate" not in get_query_plan(drift_df)
    actual = {row.feature: tuple(row)[1:] for row in drift_df.collect()}
    squares = np.arange(100.0) ** 2
    mean, stddev = squares.mean(), squares.std(ddof=1)
    expected = [
        pytest.approx(value, rel=1e-9) for value in (1e9 + mean, stddev, -mean / stddev)
    ]
    assert actual["far"] == (*expected[:2], 1e9, None, expected[2])
    assert actual["flat"] == (1e15 / 7, 0.0, None, None, None)
    assert actual["extra"] == (None, None, 1e15 / 7, None, None)
