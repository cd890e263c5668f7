"""Tests for calibration curves against hand-computed values and the max-min formula for isotonic regression."""

import numpy as np
import pyarrow as pa
import pytest
from skyvet.plans.recalibrate import recalibrate
from skyvet.primitives.joins import BROADCAST_ROWS_SETTING
from skyvet.primitives.slices import SLICE_ROWS_SETTING
from skyvet.queries import evaluation
from tests import made_up
from tests.compare import assert_same_rows, run_sql


def brute_force_curve(scores_pdf):
    """Fit an isotonic curve: at each score i, take the max over j <= i of the min over k >= i of mean(labels[j..k])."""
    label_stats = (
        scores_pdf[scores_pdf.spoofed.isin([0, 1])]
        .groupby("p")
        .spoofed.agg(["sum", "count"])
    )
    cum_positives, cum_counts = (
        np.append(0, label_stats[name].cumsum()) for name in ("sum", "count")
    )
    fitted_values = [
        (
            (cum_positives[i:] - cum_positives[:i, None])
            / (cum_counts[i:] - cum_counts[:i, None])
        )
        .min(axis=1)
        .max()
        for i in range(1, len(cum_counts))
    ]
    return label_stats.index, fitted_values


@pytest.fixture(scope="module")
def expected(awkward_dir):
    valid_scores = run_sql(
        "SELECT DISTINCT * FROM validation_scores WHERE p BETWEEN 0 AND 1", awkward_dir
    )
    pdf = valid_scores.to_pandas()
    calibrated = np.full(len(valid_scores), np.nan)
    for (detector_id, fold), held_out in pdf.groupby(["detector_id", "fold"]):
        knots, fitted_values = brute_force_curve(
            pdf[(pdf.detector_id == detector_id) & (pdf.fold != fold)]
        )
        if fitted_values:
            calibrated[held_out.index] = np.interp(held_out.p, knots, fitted_values)
    return valid_scores.append_column(
        "calibrated_p", pa.array(calibrated, from_pandas=True)
    )


def test_each_fold_is_calibrated_on_other_folds(spark, awkward_dir, expected):
    assert 0 < expected["calibrated_p"].null_count < len(expected)
    assert_same_rows(evaluation.recalibrate_confidence(spark, awkward_dir), expected)


def test_recalibrates_with_many_slices_and_curves_above_broadcast_limit(
    spark, configure, awkward_dir, expected, tmp_path
):
    configure(SLICE_ROWS_SETTING, 5)
    configure(BROADCAST_ROWS_SETTING, 6)
    result = recalibrate(spark, awkward_dir, f"{tmp_path}/curves")
    assert_same_rows(result.scores, expected)
    for report_row in result.reports["held_out_loss"]:
        pdf = (
            expected.to_pandas()
            .dropna()
            .query(f"detector_id == {report_row['detector_id']}")
        )
        for metric, p in {
            "log_loss_before": pdf.p,
            "log_loss_after": pdf.calibrated_p,
        }.items():
            assert report_row[metric] == pytest.approx(
                -np.log(np.where(pdf.spoofed, p, 1 - p).clip(1e-15)).mean()
            )


def test_empty_scores_return_no_rows(spark, tmp_path):
    assert (
        evaluation.recalibrate_confidence(
            spark, made_up.write_tables(tmp_path, validation_scores=[])
        ).count()
        == 0
    )
