"""Model-independent feature profiling by class, log and satellite."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyvet.functions.arrays import to_matrix
from skyvet.operators.features import EpochFeatures
from skyvet.operators.ranks import feature_quantiles
from skyvet.operators.series import build_channel_rows
from skyvet.operators.sky import (
    EPOCH_LABEL_AGGREGATES,
    MIN_STDDEV,
    with_epoch_statistics,
)
from skyvet.operators.windows import physics_residuals
from skyvet.primitives.moments import column_moments
from skyvet.primitives.quantiles import exact_quantiles
from skyvet.primitives.sketches import approx_array_quantiles
from skyvet.workspace import materialize

RANGE_LEVELS = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
SATELLITE_COUNT = 32


def class_contrast(epochs: EpochFeatures) -> DataFrame:
    """Compute each feature's difference in class medians, divided by its interquartile range over all epochs."""
    quantile_specs = {
        "authentic_median": (0.5, "spoofed = 0"),
        "spoofed_median": (0.5, "spoofed = 1"),
        "lower": (0.25, "true"),
        "upper": (0.75, "true"),
    }
    quantiles = feature_quantiles(
        epochs.with_rows(materialize(epochs.rows)), quantile_specs
    )
    return quantiles.withColumn("spread", F.expr("upper - lower")).select(
        epochs.feature_name(),
        "authentic_median",
        "spoofed_median",
        "spread",
        F.expr(
            f"IF(spread >= {MIN_STDDEV}, (spoofed_median - authentic_median) / spread, NULL) AS contrast"
        ),
    )


def approx_feature_ranges(
    epochs: EpochFeatures, rank_error: float = 0.005
) -> DataFrame:
    """Compute each feature's min, max and five quantiles with a relative rank error of at most ``rank_error``."""
    levels = list(RANGE_LEVELS.values())
    ranges = approx_array_quantiles(
        epochs.rows.select("features"), len(epochs.names), levels, rank_error
    )
    return ranges.withColumnRenamed("place", "feature_no").select(
        epochs.feature_name(),
        F.col("count").alias("epochs"),
        F.col("least").alias("min_value"),
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(RANGE_LEVELS)
        ),
        F.col("greatest").alias("max_value"),
    )


def feature_drift(training: EpochFeatures, scoring: EpochFeatures) -> DataFrame:
    """Compute the mean shift since training, in training standard deviations, for each feature in either dataset."""
    moments = _feature_moments(training, "train").join(
        _feature_moments(scoring, "scoring"), "feature", "full"
    )
    shift_sql = (
        f"IF(train_std >= {MIN_STDDEV}, (scoring_mean - train_mean) / train_std, NULL)"
    )
    return moments.withColumn("mean_shift", F.expr(shift_sql))


def satellite_profile(log: DataFrame) -> DataFrame:
    """Aggregate C/N0, ratio metric and Doppler-pseudorange residual by satellite and epoch label over all receivers."""
    keys = ["prn", "spoofed"]
    tracked = materialize(
        with_epoch_statistics(
            build_channel_rows(log, physics_residuals()), EPOCH_LABEL_AGGREGATES
        )
        .filter(
            f"pc > 0 AND epoch_time IS NOT NULL AND prn BETWEEN 1 AND {SATELLITE_COUNT} AND prn = rint(prn)"
        )
        .selectExpr(
            "int(prn) AS prn",
            "spoofed",
            "receiver_id",
            "cn0",
            "ratio_metric",
            "doppler_pseudo_residual",
        )
    )
    summary = tracked.groupBy(*keys).agg(
        F.count("*").alias("channel_rows"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.avg("cn0").alias("cn0_mean"),
    )
    unpivot_sql = "posexplode(array(ratio_metric, abs(doppler_pseudo_residual))) AS (measure, value)"
    medians = (
        exact_quantiles(
            tracked.selectExpr(*keys, unpivot_sql),
            [*keys, "measure"],
            "value",
            {"median": 0.5},
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(IF(measure = 0, median, NULL)) AS ratio_median"),
            F.expr("max(IF(measure = 1, median, NULL)) AS abs_residual_median"),
        )
    )
    return summary.join(medians, keys, "left")


def _feature_moments(epochs: EpochFeatures, prefix: str) -> DataFrame:
    """Compute each feature's mean and sample standard deviation. Each task pre-aggregates to one row per feature."""
    width = len(epochs.names)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, mean, sum_sq_dev = column_moments(
            to_matrix(batch["features"], width) for batch in batches
        )
        if count:
            columns = {
                "feature_no": np.arange(width, dtype=np.int32),
                "epochs": np.full(width, count),
            }
            yield pa.record_batch(columns | {"mean": mean, "squares": sum_sq_dev})

    partial_moments = epochs.map_batches(
        compute_moments, "feature_no INT, epochs LONG, mean DOUBLE, squares DOUBLE"
    )
    total, count, min_mean, max_mean = (
        F.expr(aggregate).over(Window.partitionBy("feature_no"))
        for aggregate in ("sum(epochs * mean)", "sum(epochs)", "min(mean)", "max(mean)")
    )
    variance_sql = (
        "try_divide(sum(squares + epochs * pow(mean - pooled, 2)), sum(epochs) - 1)"
    )
    return (
        partial_moments.withColumn(
            "pooled", F.least(F.greatest(total / count, min_mean), max_mean)
        )
        .groupBy("feature_no")
        .agg(
            F.max("pooled").alias(f"{prefix}_mean"),
            F.sqrt(F.expr(variance_sql)).alias(f"{prefix}_std"),
        )
        .select(epochs.feature_name(), f"{prefix}_mean", f"{prefix}_std")
    )
