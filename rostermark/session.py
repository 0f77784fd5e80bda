"""Spark session tuning for the jobs. None of these settings affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # When a join side is too large to broadcast, let AQE split skewed partitions,
    # even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and post-shuffle work is expensive, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A refresh compiles more stages than the default cache size of 100, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Sketches and skill lists are small, so keep more groups in memory before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Streaming state is kept per advert and never expires, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "rostermark") -> SparkSession.Builder:
    """Return a session builder configured with ``SETTINGS``; the master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
