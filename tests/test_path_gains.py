"""Tests that per-epoch path gains are returned from Python in small Arrow batches."""

import numpy as np
import pyarrow as pa

from skyvet.functions.arrays import from_matrix
from skyvet.operators.features import EpochFeatures
from skyvet.sources.detectors import load_detector
from tests import made_up


def test_path_gains_are_emitted_in_bounded_batches(spark, monkeypatch, tmp_path):
    nodes = [
        (0, 0, 0, 1, 2, 0, 2.0, 10.0),
        (0, 0, 1, -1, -1, -1, -1.0, 0.0),
        (0, 0, 2, -1, -1, -1, 1.0, 0.0),
    ]
    input_dir = made_up.write_tables(
        tmp_path, fold_models=[(0, 1, 0, 0.0, ["a"])], tree_nodes=nodes
    )
    features_df = spark.range(1).selectExpr("array(1D) AS features")
    captured_funcs = []

    def fake_map_in_arrow(_, func, schema):
        captured_funcs.append(func)
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(type(features_df), "mapInArrow", fake_map_in_arrow)
    load_detector(spark, input_dir).forest.with_path_gains(
        EpochFeatures(features_df, ("a",))
    )
    output_batches = list(
        captured_funcs[0](
            [pa.record_batch({"features": from_matrix(np.ones((10_000, 1)))})]
        )
    )
    assert max(map(len, output_batches)) <= 1_024
    assert (
        pa.Table.from_batches(output_batches)["_totals"].to_pylist()
        == [[10.0, 1.0]] * 10_000
    )
