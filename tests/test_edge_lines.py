"""Tests that the boundary lines shared between slices are selected from a small candidate set."""

from pyspark.sql import functions as F

from skyvet.operators import series, windows
from skyvet.primitives.slices import SLICE
from tests.test_plans import get_query_plan


def test_window_group_limit_prunes_rows_before_min_by(spark):
    keys = (
        "id AS line_id",
        "id DIV 100 AS receiver_id",
        "id AS epoch_time",
        "'ch0' AS channel",
        f"0 AS {SLICE}",
    )
    df = spark.range(100).selectExpr(
        *keys, "IF(id >= 40, 1, NULL) AS cn0", "IF(id % 9 = 7, 1, NULL) AS pc"
    )
    boundary_df = series._select_boundary_lines(
        df.withColumn("_line", F.struct("line_id")), windows.lag_features(["cn0", "pc"])
    )
    assert (
        "WindowGroupLimit" in get_query_plan(boundary_df).partition("partial_min_by")[2]
    )
    assert sorted(row["_line"].line_id for row in boundary_df.collect()) == [
        7,
        40,
        97,
        98,
        99,
    ]
