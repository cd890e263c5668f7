"""Job reports: small summaries that are written to the ``skyvet`` logger and can be saved as JSON."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from skyvet.sources.tables import create_local_table

logger = logging.getLogger("skyvet")


class Reports(dict[str, list[dict]]):
    """Mapping of report name to summary rows for a job."""

    def add(self, name: str, summary: DataFrame | list[dict]) -> list[dict]:
        """Log, store and return a summary's rows. They are held on the driver, so must not grow with the input size."""
        self[name] = (
            [row.asDict() for row in summary.collect()]
            if isinstance(summary, DataFrame)
            else summary
        )
        for row in self[name]:
            logger.info("%s: %s", name, json.dumps(row))
        return self[name]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one JSON line per report to the directory ``path``, which must not already exist."""
        lines = [
            (json.dumps({"report": name, "rows": rows}),) for name, rows in self.items()
        ]
        create_local_table(spark, lines, "value STRING").coalesce(1).write.text(path)
