"""Tests that leave-one-out aggregation has low memory overhead relative to the input batch."""

import tracemalloc

import numpy as np
import pyarrow as pa

from skyvet.functions.arrays import from_matrix
from skyvet.primitives.moments import summarize_leave_one_out

ROWS, WIDTH = 10_000, 90


def test_full_batch_of_moments_is_merged_in_chunks(spark, monkeypatch):
    df = spark.range(1).selectExpr("id", "'ch0' AS channel")
    captured_funcs = []

    def fake_map_in_arrow(_, func, schema):
        captured_funcs.append(func)
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(type(df), "mapInArrow", fake_map_in_arrow)
    summarize_leave_one_out(
        df, ["id"], "channel", {"sums": [("sum", f"id + {n}") for n in range(WIDTH)]}
    )
    moments = np.tile(np.repeat([1.0, 1.0, 0.0, 1.0, 1.0], WIDTH), (ROWS, 1))
    keys = {
        "id": np.arange(ROWS) // 10,
        "channel": [f"ch{i % 10}" for i in range(ROWS)],
    }
    batch = pa.record_batch(keys | {"moments": from_matrix(moments)})
    tracemalloc.start()
    try:
        match_count = sum(
            (chunk["sums"].flatten().to_numpy() == 9).sum()
            for chunk in captured_funcs[-1]([batch])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert match_count == ROWS * WIDTH
    assert peak_bytes < 1.5 * moments.nbytes
