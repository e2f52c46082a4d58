"""Cross-tabulation helpers for comparing the distribution of a ticket attribute across groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.numbers import ratio
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.storage.scratch import materialize


def ticket_counts(tickets: DataFrame, *group_cols: str) -> DataFrame:
    """Count `tickets` per group and materialize the result so that it is cheap to reuse."""
    return materialize(tickets.groupBy(*group_cols).agg(F.count("*").alias("tickets")))


def with_lift(
    counts: DataFrame, group_col: str, category_col: str, share_col: str
) -> DataFrame:
    """Add each category's within-group share as `share_col`, its `overall_share`, and their ratio as `lift`."""
    group_totals = counts.groupBy(group_col).agg(F.sum("tickets").alias("in_group"))
    category_totals = with_group_aggregates(
        counts.groupBy(category_col).agg(F.sum("tickets").alias("of_kind")),
        overall=F.sum("of_kind"),
    )
    return (
        lookup(
            lookup(counts, group_totals, group_col, nulls_match=True),
            category_totals,
            category_col,
            nulls_match=True,
        )
        .select(
            *counts.columns,
            ratio("tickets", "in_group").alias(share_col),
            ratio("of_kind", "overall").alias("overall_share"),
        )
        .withColumn("lift", ratio(share_col, "overall_share"))
    )
