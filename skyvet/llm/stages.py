"""Run the stages of a corpus job, checkpointing each to durable storage so that an interrupted job can resume."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyvet.llm.tables import store
from skyvet.sources.files import find_latest_run, next_run_path
from skyvet.sources.tables import read_table, create_local_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """A stage's output path and row count, and whether the output was reused from a previous run."""

    name: str
    path: str
    rows: int
    reused: bool


def _check_or_write_manifest(
    docs: DataFrame, stage_names: list[str], output_dir: str
) -> None:
    """Write a manifest of input files and stages to ``output_dir``, or raise if an existing one does not match."""
    spark = docs.sparkSession
    manifest_dir = f"{output_dir}/job"
    manifest = (
        hashlib.sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest(),
        stage_names,
    )
    if not (existing_path := find_latest_run(spark, manifest_dir)):
        store(
            create_local_table(
                spark, [manifest], "input_files string, stages array<string>"
            ),
            next_run_path(spark, manifest_dir),
        )
    elif tuple(spark.read.parquet(existing_path).first()) != manifest:
        raise ValueError(
            f"{output_dir} was begun with other input files or stages, and is left untouched."
        )


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[StageResult]:
    """Apply ``stages`` in order to the ``documents`` table in ``data_dir``, writing each result under ``output_dir``.

    Execution resumes after the last completed stage, so earlier outputs can be deleted; those stages are then
    omitted from the results. Partially written outputs are ignored and left in place. Input files and stages are
    identified by name only, so use a new ``output_dir`` after any other change, such as new labels.
    """
    docs = read_table(spark, data_dir, "documents")
    _check_or_write_manifest(docs, [name for name, _ in stages], output_dir)
    stage_dirs = [
        f"{output_dir}/{index}-{name}" for index, (name, _) in enumerate(stages, 1)
    ]
    completed_paths = [find_latest_run(spark, stage_dir) for stage_dir in stage_dirs]
    results = []
    for index, (name, stage) in enumerate(stages):
        if path := completed_paths[index]:
            docs = spark.read.parquet(path)
        elif any(completed_paths[index:]):
            continue
        else:
            path = next_run_path(spark, stage_dirs[index])
            docs = store(stage(spark, docs, data_dir), path)
        results.append(
            StageResult(name, path, docs.count(), reused=bool(completed_paths[index]))
        )
    return results
