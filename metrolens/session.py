"""Spark session builder with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # A feed can be skewed toward one metro, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many jobs parse the same feeds, so reuse the generated code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of metros, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each core already runs a task, so keep NumPy single-threaded to avoid oversubscription.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("metrolens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
