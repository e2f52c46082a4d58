"""Spark session builders and helpers for temporary settings and concurrent actions."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_settings_lock = threading.RLock()
# Number of active `defaulted` contexts that use each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()

# Performance tuning only: these settings don't affect results and apply only if the deployment leaves them unset.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Avoids a shuffle when both inputs are partitioned by the same subset of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}
RECOMMENDED_SETTINGS = SKEW_JOIN_SETTINGS | {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ui.explainMode": "simple",
}
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("deskmart").config(
        map=_STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core and a heap tuned for throughput."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(os.cpu_count() if cores == "*" else cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions "
        "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
    }
    return build_session(f"local[{cores}]", local_settings | dict(settings or {}))


@contextmanager
def defaulted(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings where the session has no value set.

    Settings are reference-counted: when contexts overlap across threads, the last one to exit unsets the value.
    """
    with _settings_lock:
        acquired_keys = [
            (spark, name) for name in settings if _setting_ref_counts[spark, name]
        ]
        acquired_keys += [
            (spark, name) for name in _apply_default_settings(spark, settings)
        ]
        _setting_ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(acquired_keys)
            for _, name in acquired_keys:
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set in the session, and return their names."""
    with _settings_lock:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_names:
            spark.conf.set(name, settings[name])
    return unset_names


def run_together(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
