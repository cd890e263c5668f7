"""Tests for driver memory usage in model fitting, using synthetic data."""

import tracemalloc

import numpy as np
from skyvet.sources.tables import create_local_table


def measure_peak_bytes(func):
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_create_local_table_does_not_materialize_all_records_at_once(spark):
    nodes = [(node_no, node_no / 2) for node_no in range(60_001)]
    schema = "node_no INT, gain DOUBLE"
    assert measure_peak_bytes(
        lambda: create_local_table(spark, nodes, schema)
    ) < 100 * len(nodes)
    assert create_local_table(spark, nodes, schema).collect() == nodes
