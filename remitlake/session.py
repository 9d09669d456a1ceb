"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SETTINGS_LOCK = RLock()

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid sorting with a shuffled hash join when the smaller side is too large to broadcast but small per partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # These two settings let micro-batches and restarted streams reuse Spark's codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark's defaults suit remote storage. A local filesystem is faster to list without a job per directory,
# supports atomic renames, and already has checksums.
_SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the lake. If `master` is omitted, `spark-submit` determines it.

    In local mode, local filesystem defaults are also applied unless the user has overridden them.
    """
    builder = SparkSession.builder.appName("remitlake").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        for key, value in _SINGLE_MACHINE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC for all timestamps and date partitions. Results depend on no other setting."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block, one thread at a time."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
