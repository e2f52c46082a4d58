"""Ratios and counts that behave the same whether or not ANSI mode is enabled."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole` as a double, or null if `whole` is 0 or null."""
    return F.try_divide(column(part).cast("double"), whole)


def rounded_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute a percentage from two counts, rounded half up to one decimal place.

    Rounding uses integer arithmetic so that 89.95 never rounds down to 89.9.
    """
    part, whole = column(part), column(whole)
    return F.when(
        whole > 0, F.call_function("div", part * 2000 + whole, whole * 2) / 10
    )


def one_if(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def added(terms: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of several columns."""
    return reduce(operator.add, map(column, terms))


def digest(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash to shuffle instead of a wide row. Includes null flags because xxhash64 skips nulls."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
