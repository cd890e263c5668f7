"""Queries that clean, audit and ingest raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.operators import audits, episodes, sky, uploads
from skyvet.operators.cleaning import clean_log
from skyvet.plans.ingest import ingest_uploads
from skyvet.plans.prepare import load_and_profile_log
from skyvet.queries.inputs import resolve_log_path, scoring_log, training_log
from skyvet.schema import LINE_KEYS, READING_COLUMNS
from skyvet.sources.tables import read_table, table_path
from skyvet.workspace import materialize, scratch_path


def clean_tracking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training lines that have pseudorange and Doppler values, with readings parsed as numbers."""
    log = load_and_profile_log(
        spark, resolve_log_path(spark, data_dir, "training_log")
    ).lines
    return clean_log(log).select(*LINE_KEYS, *READING_COLUMNS, "spoofed")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training lines and entire epochs dropped by cleaning for each receiver."""
    return audits.cleaning_report(training_log(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parse outcomes and the range of valid values for each log and reading column."""
    logs = {
        "training_log": training_log(spark, data_dir),
        "scoring_log": scoring_log(spark, data_dir),
    }
    training_profile, scoring_profile = (
        audits.reading_profile(log).select(F.lit(name).alias("log_name"), "*")
        for name, log in logs.items()
    )
    return training_profile.union(scoring_profile)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, conflicting and out-of-order training lines for each receiver."""
    return audits.delivery_audit(training_log(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of epochs, spoofed epochs and receivers in the raw training log."""
    return audits.approx_daily_coverage(training_log(spark, data_dir))


def epoch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned training epoch's label and whether its lines are labelled consistently."""
    return sky.epoch_labels(training_log(spark, data_dir))


def tracking_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each channel continuously tracks one satellite."""
    return episodes.tracking_arcs(training_log(spark, data_dir))


def ingest_log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files into a new store and return the accepted rows."""
    return ingest_uploads(
        spark, table_path(data_dir, "log_uploads"), scratch_path(spark, "uploads")
    ).accepted()


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header and line validation results for each uploaded file."""
    files = materialize(
        uploads.check_headers(
            uploads.distinct_files(read_table(spark, data_dir, "log_uploads"))
        )
    )
    return uploads.validation_report(files, uploads.data_lines(files))
