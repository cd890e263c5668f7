"""SparkSession builder with recommended defaults. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A feature job generates about 100 classes. With the default cache size, every batch recompiles them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "skyvet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master, memory and directories via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
