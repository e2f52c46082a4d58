"""Intermediate results, materialized to the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from deskmart.session import (
    COMPRESSION_SETTINGS,
    SKEW_JOIN_SETTINGS,
    defaulted,
    run_together,
)
from deskmart.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# This application's scratch folders, keyed by the shared folder that contains each one.
_app_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], bool]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="deskmart-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the application or the enclosing scope exits."""
    return _get_scratch_folder(spark).new_part()[0]


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _app_folders:
        _app_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return _scoped_folder.get() or _app_folders[shared_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's intermediate results on exit. DataFrames backed by them must not be used afterwards."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once, truncate its lineage, and return it in `spark` (by default, its own session).

    The rows are written as Parquet rather than checkpointed, which allows column pruning and gives
    Spark accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    path, cleanup = _get_scratch_folder(spark).new_part()
    with defaulted(spark, SKEW_JOIN_SETTINGS | COMPRESSION_SETTINGS):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized] = cleanup
    return materialized


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. DataFrames derived from it must not be evaluated afterwards."""
    _cleanup_callbacks.pop(df)()


class LoopState:
    """Materializes the state of each loop iteration and deletes the previous one once the new one is written."""

    def __init__(self):
        self._latest: DataFrame | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state, which may be derived from the previous one."""
        previous, self._latest = self._latest, materialize(rows)
        if previous is not None:
            delete_materialized(previous)
        return self._latest


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_together(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
