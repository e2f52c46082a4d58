"""Date-range operators that avoid range joins.

Windows run over one row per key and day, so the date range bounds their partition size regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero


def build_date_spine(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per distinct key and date, from the global minimum to the global maximum of `date_col`."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    distinct_keys = df.select(*keys).distinct().withColumn("_period", date_range)
    return distinct_keys.select(*keys, F.explode("_period").alias(date_col))


def sum_spans_by_day(
    days: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """For each distinct key and date in `days`, sum the amounts of that key's spans that cover the date.

    A span covers the half-open interval [`from_day`, `until_day`) and is open-ended if `until_day` is null.
    Each span emits a positive delta on `from_day` and a negative delta on `until_day`; a running sum of
    the deltas gives the totals.
    """
    start_event = F.struct(F.col("from_day").alias(date_col), F.lit(1).alias("_sign"))
    end_event = F.struct(F.col("until_day").alias(date_col), F.lit(-1).alias("_sign"))
    deltas = spans.select(
        *keys, *amount_cols, F.inline(F.array(start_event, end_event))
    ).where(F.col(date_col).isNotNull())
    requested_days = days.select(*keys, date_col, F.lit(True).alias("_asked"))
    daily_deltas = (
        deltas.unionByName(requested_days, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(F.col(c) * F.col("_sign")).alias(c) for c in amount_cols),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = daily_deltas.withColumns(
        {c: coalesce_zero(F.sum(c).over(running_window)) for c in amount_cols}
    )
    return totals.where("_asked").drop("_asked")
