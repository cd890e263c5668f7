"""Tests for feature rank correlations and quantiles against exact pandas results."""

import numpy as np
import pandas as pd
import pytest

from skyvet.operators.features import EpochFeatures
from skyvet.operators.ranks import feature_quantiles, rank_correlations
from skyvet.queries import features, features_sql
from tests import made_up
from tests.compare import run_sql


def make_epoch_features(spark, features_pdf):
    keyed_pdf = features_pdf.assign(
        receiver_id=1, epoch_time=np.arange(len(features_pdf))
    )
    return EpochFeatures.from_columns(spark.createDataFrame(keyed_pdf).repartition(5))


def assert_close_to_spearman(result, features_pdf, tolerance):
    actual = result.toPandas()
    exact_corr = features_pdf.round(6).rank().corr()
    expected = exact_corr.to_numpy()[
        exact_corr.index.get_indexer(actual.feature_a),
        exact_corr.index.get_indexer(actual.feature_b),
    ]
    assert (
        len(actual.drop_duplicates(["feature_a", "feature_b"]))
        == len(actual)
        == len(exact_corr) * (len(exact_corr) - 1) // 2
    )
    assert (actual.feature_a < actual.feature_b).all() and set(actual.epochs) == {
        len(features_pdf)
    }
    assert result.where("isnan(correlation) OR abs(correlation) > 1").isEmpty()
    np.testing.assert_allclose(actual.correlation, expected, atol=tolerance)


@pytest.fixture(scope="module")
def many_values():
    """Return more rows than the sample size, with outliers, heavy ties, sparse columns and near-constant noise."""
    rng, row_count = np.random.default_rng(3), 60_000
    base = rng.normal(size=row_count)
    rare_mask = rng.random(row_count) < 0.0001
    columns = {
        "base": base,
        "blurred": base + rng.normal(size=row_count),
        "outliers": -np.exp(12 * base),
        "steps": base.round(),
        "rare": rare_mask * rng.normal(size=row_count),
        "rare_too": rare_mask * rng.normal(size=row_count),
        "noise": 1 + 1e-9 * base,
    }
    return pd.DataFrame(columns)


def test_correlations_stay_within_error_bound_on_large_input(spark, many_values):
    assert_close_to_spearman(
        rank_correlations(make_epoch_features(spark, many_values), 0.003),
        many_values,
        0.003,
    )


def test_raises_when_tolerance_cannot_be_guaranteed(spark, many_values):
    with pytest.raises(ValueError, match="only be guaranteed"):
        rank_correlations(make_epoch_features(spark, many_values), 1e-5)


def test_quantiles_are_exact_on_large_input(spark, many_values):
    cases = {
        "least": (0.0, 1),
        "lower": (0.25, 1),
        "greatest": (1.0, 1),
        "of_some": (0.5, 7),
        "of_few": (0.3, 9_000),
    }
    quantile_specs = {
        name: (level, f"epoch_time % {step} = 0")
        for name, (level, step) in cases.items()
    }
    actual = feature_quantiles(
        make_epoch_features(spark, many_values),
        quantile_specs | {"of_none": (0.5, "false")},
    )
    actual = actual.orderBy("feature_no").toPandas()
    assert actual.of_none.isna().all()
    for name, (level, step) in cases.items():
        np.testing.assert_allclose(
            actual[name], many_values[::step].quantile(level).sort_index(), rtol=1e-12
        )


def test_correlations_match_spearman_for_all_training_feature_pairs(spark, awkward_dir):
    vectors = run_sql(features_sql.TRAINING_FEATURES, awkward_dir)[
        "features"
    ].to_pylist()
    features_pdf = pd.DataFrame(vectors, columns=features_sql.TRAINING_FEATURE_NAMES)
    assert_close_to_spearman(
        features.feature_rank_correlations(spark, awkward_dir), features_pdf, 0.01
    )


@pytest.mark.parametrize("count", [0, 1])
def test_all_correlations_are_null_with_too_few_epochs(spark, tmp_path, count):
    data_dir = made_up.write_tables(
        tmp_path, training_log=made_up.make_series_rows(cn0=[40] * count)
    )
    pair_counts_df = (
        features.feature_rank_correlations(spark, data_dir)
        .groupBy("epochs", "correlation")
        .count()
    )
    assert list(map(tuple, pair_counts_df.collect())) == [(count, None, 91_378)]
