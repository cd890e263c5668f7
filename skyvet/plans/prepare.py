"""Feature preparation job: build and write the feature table from a raw log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyvet.operators.cleaning import line_counts
from skyvet.operators.features import EpochFeatures, epoch_features
from skyvet.operators.series import plan_receiver_slices
from skyvet.sources.features import read_features, write_features
from skyvet.sources.logs import conform_log, read_log
from skyvet.sources.reports import Reports


@dataclass(frozen=True)
class ProfiledLog:
    """A raw log with its total row count and the row count of its largest receiver."""

    lines: DataFrame
    sizes: tuple[int, int]

    def features(self) -> EpochFeatures:
        """Compute ``epoch_features`` for the log, reusing the profiled row counts."""
        return epoch_features(self.lines, plan_receiver_slices(self.lines, self.sizes))


def load_log(
    spark: SparkSession, log: str | DataFrame, reports: Reports | None = None
) -> DataFrame:
    """Load a log from a path or DataFrame and normalize it to the library's column names."""
    return (
        conform_log(log)
        if isinstance(log, DataFrame)
        else read_log(spark, log, reports=reports)
    )


def load_and_profile_log(
    spark: SparkSession,
    log: str | DataFrame,
    reports: Reports | None = None,
    labelled: bool = True,
) -> ProfiledLog:
    """Load a log from a path or DataFrame. A single scan counts its rows and reports how many cleaning will drop."""
    reports = Reports() if reports is None else reports
    log = load_log(spark, log, reports)
    totals_df = line_counts(log, "receiver_id").selectExpr(
        "sum(rows_read)", "max(rows_read)", "sum(corrupt_rows_dropped)"
    )
    total_rows, max_receiver_rows, corrupt_rows = (
        count or 0 for count in totals_df.first()
    )
    reports.add(
        "cleaning", [{"rows_read": total_rows, "corrupt_rows_dropped": corrupt_rows}]
    )
    return ProfiledLog(
        log if labelled else log.drop("spoofed"), (total_rows, max_receiver_rows)
    )


def build_features(
    spark: SparkSession,
    log: str | DataFrame,
    features_path: str,
    reports: Reports | None = None,
) -> EpochFeatures:
    """Write a log's epoch features, overwriting any existing table, and return them as read back from storage."""
    write_features(load_and_profile_log(spark, log, reports).features(), features_path)
    return read_features(spark, features_path)
