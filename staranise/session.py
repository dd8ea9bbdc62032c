"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing a few dozen partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Builds and iterative jobs generate more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resources are configured through ``spark-submit``."""
    builder = SparkSession.builder.appName("staranise")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
