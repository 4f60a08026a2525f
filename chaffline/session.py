"""SparkSession setup for the CLI. Library functions use the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Grid search runs the same few query plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("chaffline")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
