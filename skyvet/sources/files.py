"""File utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from pyspark.sql import SparkSession

_RUN_DIGITS = 6
_RUN_GLOB = "run-" + "[0-9]" * _RUN_DIGITS


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)[1]]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob_status(spark, pattern)[1]) > 0


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}.")


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` or any of its runs has a ``_SUCCESS`` marker."""
    return (
        exists(spark, f"{output_dir}/_SUCCESS")
        or find_latest_run(spark, output_dir) is not None
    )


def next_run_path(spark: SparkSession, output_dir: str) -> str:
    """Return the next unused run directory (``run-000001``, ``run-000002``, ...) under ``output_dir``.

    Earlier output is never overwritten, so a failed write leaves the last successful run intact. A path containing
    anything other than runs is rejected as a likely typo. Concurrent writers are not supported.
    """
    run_dirs = glob_paths(spark, f"{output_dir}/{_RUN_GLOB}")
    is_file = any(status.isFile() for status in _glob_status(spark, output_dir)[1])
    if is_file or len(_glob_status(spark, f"{output_dir}/[^_.]*")[1]) > len(run_dirs):
        raise ValueError(
            f"{output_dir} holds something other than earlier runs, and is left untouched."
        )
    last_run_number = max(
        (int(run_dir[-_RUN_DIGITS:]) for run_dir in run_dirs), default=0
    )
    return f"{output_dir.rstrip('/')}/run-{last_run_number + 1:0{_RUN_DIGITS}}"


def find_latest_run(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest successful run in ``output_dir``, or None if there is none."""
    markers = glob_paths(spark, f"{output_dir}/{_RUN_GLOB}/_SUCCESS")
    return max(markers).removesuffix("/_SUCCESS") if markers else None


def resolve_output_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the latest successful run under ``path``, or ``path`` itself if it has no runs."""
    require_path(spark, path, description)
    latest_run = find_latest_run(spark, path)
    if latest_run is None and exists(spark, f"{path}/{_RUN_GLOB}"):
        raise FileNotFoundError(f"No {description} at {path} was written to its end.")
    return latest_run or path


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Search ``pattern`` recursively and return the first file name, skipping markers and hidden files."""
    file_system, statuses = _glob_status(spark, pattern)
    for status in statuses:
        files = file_system.listFiles(status.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def _glob_status(spark: SparkSession, pattern: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.globStatus(path) or []
