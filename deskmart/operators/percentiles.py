"""Exact percentiles for groups of any size. Spark's built-in ones hold an entire group in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.numbers import ratio
from deskmart.operators.ordered import OrderedGroups, group_sum, running_sum
from deskmart.storage.scratch import materialize


def summarize_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute summary statistics for a numeric column per group.

    Returns `rows`, `valued_rows` (the non-null count), `mean` and one column per entry of
    `quantiles`. Percentiles are interpolated linearly between the two nearest values.
    """
    value_counts = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    )
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("_rows")).otherwise(0)
    ranked = OrderedGroups.of(value_counts, group_cols, [value_col]).with_columns(
        _upto=running_sum(non_null_count), _all=group_sum(non_null_count)
    )
    return (
        ranked.rows()
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("rows"),
            F.sum(non_null_count).alias("valued_rows"),
            ratio(
                F.sum(F.col(value_col) * F.col("_rows")), F.sum(non_null_count)
            ).alias("mean"),
            *(
                _percentile(F.col(value_col), quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def _percentile(value: Column, quantile: float) -> Column:
    """Interpolate one percentile from distinct values and their cumulative counts in `_upto`."""
    target_index = (F.col("_all") - 1) * quantile
    lower = F.min(F.when(F.col("_upto") > F.floor(target_index), value))
    upper = F.min(F.when(F.col("_upto") > F.ceil(target_index), value))
    return lower + (upper - lower) * F.max(target_index - F.floor(target_index))
