"""Spark tuning configuration for the jobs. These settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also coalesce small partitions of cached DataFrames to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Pipeline steps generate mostly the same code, so cache more compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and the class lookups slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state grows with the number of stations, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`SETTINGS`. The launcher sets the master and resources."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("forecourt").config(map=settings).getOrCreate()


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
