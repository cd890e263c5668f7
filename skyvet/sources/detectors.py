"""Save and load detectors.

An archive is a directory containing the ``detectors``, ``fold_models`` and ``tree_nodes`` tables, and optionally
``validation_scores``. Archives are append-only: saving a detector adds a numbered subdirectory under
``versions`` with the same tables plus ``threshold.json``. Readers union the top-level tables with
those of all committed versions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.operators.registry import Detector, DetectorRegistry
from skyvet.sources.files import resolve_output_path, exists, glob_paths, next_run_path
from skyvet.sources.reports import Reports
from skyvet.sources.tables import read_table, create_local_table, table_path

_SCHEMAS = {
    "fold_models": "model_id BIGINT, detector_id BIGINT, fold INT, base_margin DOUBLE, feature_names ARRAY<STRING>",
    "tree_nodes": (
        "model_id BIGINT, tree_no INT, node_no INT, left_node INT, right_node INT, feature_index INT, "
        "node_value DOUBLE, gain DOUBLE"
    ),
}
_THRESHOLD_SCHEMA = "detector_id BIGINT, threshold DOUBLE"


def read_registry(spark: SparkSession, archive_dir: str) -> DetectorRegistry:
    """Read the detector registry from ``archive_dir``."""
    base_dirs = _find_table_folders(spark, archive_dir, "fold_models")
    models_df, nodes_df = (
        spark.read.schema(schema).parquet(
            *(table_path(path, name) for path in base_dirs)
        )
        for name, schema in _SCHEMAS.items()
    )
    return DetectorRegistry(
        _read_and_union(base_dirs, lambda path: _list_detectors(spark, path)),
        models_df,
        nodes_df,
    )


def read_detectors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ID, save timestamp and threshold of each detector registered in ``archive_dir``."""
    return _read_and_union(
        _find_table_folders(spark, archive_dir, "detectors"),
        lambda path: _list_detectors(spark, path),
    )


def read_validation_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the validation scores saved with the detectors in ``archive_dir``."""
    base_dirs = _find_table_folders(spark, archive_dir, "validation_scores")
    return _read_and_union(
        base_dirs, lambda path: read_table(spark, path, "validation_scores")
    )


def count_validation_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count validation scores per detector, including duplicates. Detectors without scores are omitted."""
    if not any(
        exists(spark, table_path(path, "validation_scores"))
        for path in (archive_dir, *_list_versions(spark, archive_dir))
    ):
        return create_local_table(
            spark, [], "detector_id BIGINT, held_out_scores BIGINT"
        )
    return (
        read_validation_scores(spark, archive_dir)
        .groupBy("detector_id")
        .agg(F.count("*").alias("held_out_scores"))
    )


def copy_archive(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy the detectors and validation scores from ``source_dir`` and all its versions into a single new archive."""
    registry = read_registry(spark, source_dir)
    tables = {
        "validation_scores": read_validation_scores(spark, source_dir),
        "tree_nodes": registry.tree_nodes,
        "detectors": registry.detectors,
        "fold_models": registry.fold_models,
    }
    for name, df in tables.items():
        df.write.parquet(table_path(target_dir, name))


def load_detector(spark: SparkSession, archive_dir: str) -> Detector:
    """Load the current detector from ``archive_dir``, raising an error if no usable detector exists."""
    return read_registry(spark, archive_dir).current()


def save_detector(
    detector: Detector,
    archive_dir: str,
    scores_df: DataFrame | None = None,
    reports: Reports | None = None,
) -> str:
    """Save a detector as the current version of a new or existing archive, and return the version directory.

    The ``detectors`` table is written last and commits the version, so an interrupted save leaves
    the archive's detectors unchanged. Model IDs are offset if they collide with existing ones.
    Concurrent writers are not supported.
    """
    spark = detector.forest.nodes.sparkSession
    models = detector.forest.models
    saved_at, id_offset = F.expr("convert_timezone('UTC', localtimestamp())"), 0
    if _list_versions(spark, archive_dir) or exists(
        spark, table_path(archive_dir, "fold_models")
    ):
        registry = read_registry(spark, archive_dir)
        if not registry.detectors.filter(
            F.col("detector_id") == detector.detector_id
        ).isEmpty():
            raise ValueError(
                f"The archive {archive_dir} already has a detector {detector.detector_id}."
            )
        if not registry.fold_models.filter(
            F.col("model_id").isin([model.model_id for model in models])
        ).isEmpty():
            id_offset = (
                registry.fold_models.agg(F.max("model_id")).first()[0]
                + 1
                - min(m.model_id for m in models)
            )
        next_saved_at = registry.detectors.selectExpr(
            "max(saved_at) + INTERVAL 1 MICROSECOND"
        ).scalar()
        saved_at = F.greatest(saved_at, next_saved_at)

    existing_versions = [
        int(path.rpartition("/")[2])
        for path in glob_paths(spark, f"{archive_dir}/versions/[0-9]*")
    ]
    version_dir = f"{archive_dir}/versions/{max(existing_versions, default=0) + 1}"
    rows = [
        (
            m.model_id + id_offset,
            detector.detector_id,
            m.fold,
            m.base_margin,
            list(m.feature_names),
        )
        for m in models
    ]
    create_local_table(spark, rows, _SCHEMAS["fold_models"]).coalesce(1).write.parquet(
        table_path(version_dir, "fold_models")
    )
    nodes_df = detector.forest.nodes.withColumn(
        "model_id", F.col("model_id") + id_offset
    )
    nodes_df.write.parquet(table_path(version_dir, "tree_nodes"))
    threshold_df = create_local_table(
        spark, [(detector.detector_id, detector.threshold)], _THRESHOLD_SCHEMA
    )
    write_thresholds(threshold_df, _threshold_path(version_dir))
    if scores_df is not None:
        detector_id_col = F.lit(detector.detector_id).cast("long").alias("detector_id")
        scores_df.select(detector_id_col, "*").write.parquet(
            table_path(version_dir, "validation_scores")
        )
    if reports:
        reports.save(spark, f"{version_dir}/reports.json")
    threshold_df.select("detector_id", saved_at.alias("saved_at")).write.parquet(
        table_path(version_dir, "detectors")
    )
    return version_dir


def write_thresholds(thresholds_df: DataFrame, path: str) -> None:
    """Write one JSON object per detector to a new run under ``path``. Values round-trip without precision loss."""
    thresholds_df.select("detector_id", "threshold").write.json(
        next_run_path(thresholds_df.sparkSession, path)
    )


def read_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest thresholds written by ``write_thresholds``."""
    return spark.read.json(
        resolve_output_path(spark, path, "threshold"),
        schema=_THRESHOLD_SCHEMA,
        mode="FAILFAST",
    )


def _threshold_path(base_dir: str) -> str:
    return f"{base_dir}/threshold.json"


def _list_versions(spark: SparkSession, archive_dir: str) -> list[str]:
    marker = f"{table_path('', 'detectors')}/_SUCCESS"
    return [
        path.removesuffix(marker)
        for path in glob_paths(spark, f"{archive_dir}/versions/*{marker}")
    ]


def _find_table_folders(spark: SparkSession, archive_dir: str, table: str) -> list[str]:
    """Return the directories containing ``table``, searching the archive root and its committed versions."""
    base_dirs = [
        path
        for path in (archive_dir, *_list_versions(spark, archive_dir))
        if exists(spark, table_path(path, table))
    ]
    if not base_dirs:
        raise FileNotFoundError(f"There is no saved table {table} in {archive_dir}.")
    return base_dirs


def _read_and_union(paths: list[str], read_fn: Callable[[str], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(read_fn, paths))


def _list_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read detector metadata from a single directory.

    Without a ``detectors`` table, IDs come from ``fold_models`` and get a null ``saved_at``, which ranks as oldest.
    """
    if exists(spark, table_path(base_dir, "detectors")):
        detectors_df = read_table(spark, base_dir, "detectors")
    else:
        detectors_df = (
            read_table(spark, base_dir, "fold_models")
            .selectExpr("detector_id", "NULL AS saved_at")
            .distinct()
        )
    if exists(spark, _threshold_path(base_dir)):
        detectors_df = detectors_df.join(
            read_thresholds(spark, _threshold_path(base_dir)), "detector_id", "left"
        )
    threshold_expr = (
        "threshold"
        if "threshold" in detectors_df.columns
        else "double(NULL) AS threshold"
    )
    return detectors_df.selectExpr(
        "detector_id", "CAST(saved_at AS TIMESTAMP_NTZ) AS saved_at", threshold_expr
    )
