"""Spark session configuration for the CLI. The library also works with any other session."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Training scans and micro-batches reuse a few hundred plans, which should be compiled once.
    # With artifact isolation, each streaming query would recompile them under its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with ``SESSION_SETTINGS``; the caller sets master, memory and folders."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
