"""Unresolved ticket backlog per day and at each fund close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, start_of_day
from deskmart.functions.numbers import one_if
from deskmart.lifecycle.transitions import transitions
from deskmart.models.catalog import ModelCatalog
from deskmart.models.closes import filter_scheduled_closes
from deskmart.operators.calendar import build_date_spine, sum_spans_by_day
from deskmart.operators.joins import lookup
from deskmart.sources.schemas import ACTIVE_STATUSES
from deskmart.storage.scratch import materialize

# Categories whose unresolved tickets can block a close.
BLOCKING_CATEGORIES = ("compliance", "close_critical")


def daily_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tickets opened, resolved and still unresolved at end of day, by day and priority."""
    tickets = ModelCatalog(spark, source_dir).tickets
    valid_tickets = tickets.where(
        F.coalesce("resolved_at", "created_at") >= F.col("created_at")
    )
    lifetimes = materialize(
        valid_tickets.groupBy(
            "priority",
            to_calendar_date("created_at").alias("opened"),
            to_calendar_date("resolved_at").alias("resolved"),
        ).count()
    )
    daily = build_date_spine(lifetimes, ["priority"], "opened").select(
        F.col("opened").alias("backlog_date"), "priority"
    )
    for event in ("opened", "resolved"):
        counts = lifetimes.groupBy("priority", F.col(event).alias("backlog_date")).agg(
            F.sum("count").alias(event)
        )
        daily = lookup(daily, counts, ["priority", "backlog_date"], nulls_match=True)
    cumulative_window = Window.partitionBy("priority").orderBy("backlog_date")
    return daily.fillna(0).withColumn(
        "backlog", F.sum(F.col("opened") - F.col("resolved")).over(cumulative_window)
    )


def backlog_at_close(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each close, count the partner's open, pending and blocking tickets at the start of the close date."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    tickets = (
        models.fact()
        .dropna(subset="partner_id")
        .select("ticket_id", "partner_id", "topic_category")
    )
    status = F.col("to_status")
    conditions = {
        "open_tickets": status == "open",
        "pending_tickets": status == "pending",
        "blocking_tickets": F.col("topic_category").isin(*BLOCKING_CATEGORIES),
    }
    active_periods = (
        transitions(models.status_changes)
        .where(status.isin(*ACTIVE_STATUSES))
        .join(tickets, "ticket_id")
        .select(
            "partner_id",
            _ceil_to_date("changed_at").alias("from_day"),
            _ceil_to_date("left_at").alias("until_day"),
            *(one_if(condition).alias(name) for name, condition in conditions.items()),
        )
    )
    closes = filter_scheduled_closes(models.closes)
    backlog = sum_spans_by_day(
        closes, active_periods, ["partner_id"], "scheduled_close_date", list(conditions)
    )
    return lookup(closes, backlog, ["partner_id", "scheduled_close_date"]).select(
        "close_id", *conditions
    )


def _ceil_to_date(column: str) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    return to_calendar_date(column) + one_if(
        F.col(column) > start_of_day(to_calendar_date(column))
    )
