"""Tests that array column quantiles stay within the rank error bound across buffer merges, without exploding rows."""

import numpy as np

from skyvet.operators.features import EpochFeatures
from skyvet.operators.profiles import RANGE_LEVELS, approx_feature_ranges
from tests.test_estimates import assert_rank_error
from tests.test_plans import get_query_plan


def test_feature_ranges_stay_within_rank_error_beyond_buffer_capacity(spark):
    count = 900_000
    df = spark.range(0, count, 1, 2).selectExpr(
        "array(double(id), id * 7919 % 10007, id % 3 DIV 2) AS features"
    )
    ids = np.arange(count)
    columns = {"ascending": ids, "scattered": ids * 7919 % 10007, "tied": ids % 3 // 2}
    ranges_df = approx_feature_ranges(EpochFeatures(df, tuple(columns)))
    assert "Generate" not in get_query_plan(ranges_df)
    for row, (name, values) in zip(
        sorted(ranges_df.collect()), columns.items(), strict=True
    ):
        assert (row.feature, row.epochs, row.min_value, row.max_value) == (
            name,
            count,
            values.min(),
            values.max(),
        )
        for column, level in RANGE_LEVELS.items():
            assert_rank_error(values, level, row[column], 0.005)
