"""Tests that features are computed and scored in one Python worker, in bounded batches of epochs."""

import re

import pyarrow as pa
import pytest

from skyvet.operators import series_arrays
from skyvet.operators.features import epoch_features
from skyvet.queries import detection
from skyvet.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        detection.ensemble_scores,
        detection.stored_loss_curve,
        detection.backtest_detectors,
    ],
    ids=lambda query: query.__name__,
)
def test_scoring_uses_one_python_worker_per_task(spark, awkward_dir, query):
    assert re.findall(
        "MapInArrow|EvalPython", get_query_plan(query(spark, awkward_dir))
    ) == ["MapInArrow"]


def test_batched_slice_aggregation_matches_unbatched_result(
    spark, monkeypatch, awkward_dir
):
    log_df = read_table(spark, awkward_dir, "training_log")
    batch_sizes = []
    real_summarize = series_arrays.summarize_runs
    expected = epoch_features(log_df).rows.toArrow()

    def spy_summarize_runs(read, starts, arrays):
        batch_sizes.append(len(starts))
        return real_summarize(read, starts, arrays)

    def map_in_arrow_locally(df, func, schema):
        return pa.Table.from_batches(func(df.toArrow().to_batches()))

    monkeypatch.setattr(series_arrays, "_ROWS_PER_RESULT", 17)
    monkeypatch.setattr(series_arrays, "summarize_runs", spy_summarize_runs)
    monkeypatch.setattr(type(log_df), "mapInArrow", map_in_arrow_locally)
    assert_same_rows(epoch_features(log_df).rows, expected)
    assert max(batch_sizes) == 17
