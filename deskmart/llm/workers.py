"""Helpers for code that runs inside Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast `args` and return a getter that builds `factory(*args)` once per worker and reuses it across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def expand_udf_struct(struct: Column) -> Column:
    """Expand a UDF's struct result into columns. Unlike with a projection, a later filter does not rerun the UDF."""
    return F.inline(F.array(struct))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is less than `target_size` plus the size of one element."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))
