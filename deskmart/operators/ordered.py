"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in a single task, and adaptive query execution cannot split it. That works for
most investors or tickets, but not for a hot key like the shared mailbox that accounts for a third of all rows.
`OrderedGroups` computes group sizes first. Small groups use a regular window. Oversized ones are
range-partitioned into consecutive slices; the same window runs on each slice, and the results are adjusted
using one summary row per slice. Both code paths give the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column
from deskmart.functions.numbers import coalesce_zero
from deskmart.operators.joins import lookup, sort_key
from deskmart.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.deskmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Select up to this many oversized groups with an IN filter; use a join beyond that.
_MAX_LISTED_GROUPS = 1000
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the value over the ordered rows of one slice or an entire small group."""
    summary: Callable[[Column], Column]
    """Given the sort key, computes the per-slice aggregate that other slices depend on."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the ordered slice summaries of its group."""
    combined: Callable[[Column, Column], Column] = F.coalesce
    """Merges the slice-local and carry-over values into the value over the whole group."""
    finished: Callable[[Column], Column] = column
    """Finalizes the result on both code paths."""


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value within the group, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=lambda _: F.sum(value),
        carried=lambda slice_sum, window: F.sum(slice_sum).over(_earlier(window)),
        combined=lambda local_sum, offset: local_sum + coalesce_zero(offset),
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum a value over all rows in the group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_whole(window)),
        summary=lambda _: F.sum(value),
        carried=lambda slice_sum, window: F.sum(slice_sum).over(_whole(window)),
        combined=lambda _, total: total,
    )


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    """Count the rows in the group."""
    return group_sum(F.lit(1))


def forward_fill(value: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window)
        ),
        summary=lambda order_key: F.max_by(
            value, F.when(column(value).isNotNull(), order_key)
        ),
        carried=lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _earlier(window)
        ),
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the previous row in the group."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the next row in the group."""
    return _offset_measure(value, F.lead, F.min_by)


def _offset_measure(
    value: ColumnOrName,
    offset_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from the slice boundary.
    wrapped = F.struct(column(value).alias("value"))
    return WindowMeasure(
        within=lambda window: offset_func(wrapped).over(window),
        summary=lambda order_key: boundary_agg(wrapped, order_key),
        carried=lambda boundary_value, window: offset_func(boundary_value).over(window),
        finished=lambda result: result["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending with nulls first. The sort key must be unique within each group."""

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[ColumnOrName],
        *,
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group the rows. They are counted eagerly, so they should be materialized or cheap to compute.

        If `group_cols` is empty, all rows form one group. With `drop_copies`, identical rows are deduplicated.
        """
        small, large = (
            _split_by_group_size(rows, group_cols) if group_cols else (None, rows)
        )
        if drop_copies and small is not None:
            small = small.repartition(*group_cols).distinct()
        if large is not None:
            partitioned = (
                large.distinct() if drop_copies else large
            ).repartitionByRange(*group_cols, *order_by)
            large = partitioned.withColumn(_SLICE, F.spark_partition_id())
        return cls(group_cols, order_by, small, large)

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure. Chained calls shuffle the small groups only once."""
        return self._map(
            lambda rows: self._measure_whole(rows, measures),
            lambda rows: self._measure_sliced(rows, measures),
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by a condition; subsequent measures use only the remaining rows."""
        return self._map(
            lambda rows: rows.where(condition), lambda rows: rows.where(condition)
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.sliced is None:
            return self.whole
        large = self.sliced.drop(_SLICE)
        return large if self.whole is None else self.whole.unionByName(large)

    def _map(
        self,
        transform_whole: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )

    def _measure_whole(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.by).orderBy(*self.order)
        return rows.withColumns(
            {name: m.finished(m.within(group_window)) for name, m in measures.items()}
        )

    def _measure_sliced(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        # Range boundaries are non-deterministic. Materialize the slices so rows and summaries use the same ones.
        rows = materialize(rows)
        slice_key = [*self.by, _SLICE]
        summaries = rows.groupBy(*slice_key).agg(
            *(
                m.summary(sort_key(self.order)).alias(f"_summary_{name}")
                for name, m in measures.items()
            )
        )
        # A group has at most one summary per shuffle partition, so this window stays small.
        summary_window = Window.partitionBy(*self.by).orderBy(_SLICE)
        carryover_cols = (
            m.carried(F.col(f"_summary_{name}"), summary_window).alias(name)
            for name, m in measures.items()
        )
        carryovers = summaries.select(
            *slice_key, F.struct(*carryover_cols).alias("_carried")
        )

        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        measure_cols = {
            name: m.finished(
                m.combined(m.within(slice_window), F.col("_carried")[name])
            )
            for name, m in measures.items()
        }
        return (
            lookup(rows, carryovers, slice_key, nulls_match=True)
            .withColumns(measure_cols)
            .drop("_carried")
        )


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the session's maximum group size for processing in a single task."""
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _split_by_group_size(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the rows of oversized groups (None if there are none)."""
    group_hash = F.xxhash64(*group_cols)
    group_sizes = rows.groupBy(group_hash.alias("group")).count()
    oversized = group_sizes.where(F.col("count") > get_max_group_rows(rows))
    oversized_hashes = [
        row.group for row in oversized.orderBy("group").take(_MAX_LISTED_GROUPS + 1)
    ]
    if not oversized_hashes:
        return rows, None
    if len(oversized_hashes) <= _MAX_LISTED_GROUPS:
        return rows.where(~group_hash.isin(oversized_hashes)), rows.where(
            group_hash.isin(oversized_hashes)
        )
    table = materialize(oversized.select("group"))
    return lookup(rows, table, {"group": group_hash}, "left_anti"), lookup(
        rows, table, {"group": group_hash}, "left_semi"
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    value_col: str,
    probe_key: Sequence[str],
) -> DataFrame:
    """Add `value_col` from the latest matching event at or before each probe's time, or null if there is none.

    Both DataFrames must have non-null `join_keys` and `time_col`. Events must be unique on those columns, and probes
    on those columns plus `probe_key`. The inputs are unioned into one timeline per key, avoiding a range join.
    """
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        events.select(*join_keys, time_col, value_col, F.lit(False).alias("_is_probe")),
        allowMissingColumns=True,
    )
    groups = OrderedGroups.of(
        materialize(timeline), join_keys, [time_col, "_is_probe", *probe_key]
    )
    filled_probes = (
        groups.with_columns(_found=forward_fill(value_col)).rows().where("_is_probe")
    )
    return filled_probes.select(*probes.columns, F.col("_found").alias(value_col))
