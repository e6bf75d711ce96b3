"""SparkSession builders with the configuration that the jobs are tuned for."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# JSON objects may have duplicate keys (the last value is used), which Spark rejects by default.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let streaming queries share compiled code and Python workers with their parent session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds of overhead per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    # In local mode, list directories without a Spark job and spread small shuffles over all cores.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid the checksum file that Hadoop's default local file system writes for every file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Spark regenerates the full plan description after every AQE stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

# The jobs benefit more from throughput than from short GC pauses, and they generate many classes.
_JVM_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
]
# Without its native library, Hadoop spawns a process to set permissions on every local file.
_LINUX_JVM_OPTIONS = [
    "-XX:+UseTransparentHugePages",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, leaving master and resource settings to ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("lakeshore").config(map=options).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    jvm_options = _JVM_OPTIONS + (_LINUX_JVM_OPTIONS if sys.platform == "linux" else [])
    resources = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**resources, **LOCAL_SETTINGS, **(settings or {})})


def prepare_for_json(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys on an externally created session, as required for JSON parsing."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
