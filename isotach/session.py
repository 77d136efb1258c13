"""Build a Spark session tuned for the library's jobs.

The settings only affect performance: every job returns the same results without them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The default 4 MB open cost limits a task to 32 files, however small, and leaves small files
# unsplit although packed grids grow tenfold when flattened. Staging sets this in any session.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# Each task keeps one writer open per variable instead of sorting its rows by variable. This
# must not change while the session runs: a write planned under one value fails under another.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "12"}

SPARK_CONF = {
    **SMALL_FILES_CONF,
    **CONCURRENT_WRITERS_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Every month and every batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes building a wide plan slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("isotach").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
