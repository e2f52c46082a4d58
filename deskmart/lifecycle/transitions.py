"""Derive ticket status transitions from change events that may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between
from deskmart.operators.ordered import OrderedGroups, lead_value, position, lag_value
from deskmart.sources.schemas import ACTIVE_STATUSES, SOLVED_STATUSES

# SLA target for a ticket's first response.
FIRST_RESPONSE_HOURS = 4


def build_ticket_timelines(changes: DataFrame) -> OrderedGroups:
    """Deduplicate cleaned status changes and order them chronologically within each ticket."""
    events = changes.select(
        "ticket_id", "change_id", "status", "changed_at", "changed_by"
    )
    return OrderedGroups.of(
        events, ["ticket_id"], ["changed_at", "change_id"], drop_copies=True
    )


def transitions(changes: DataFrame) -> DataFrame:
    """Return one row per status transition, with `left_at` set to the time of the ticket's next transition.

    Reassignments log the ticket's existing status; these no-op changes are dropped.
    """
    steps = (
        build_ticket_timelines(changes)
        .with_columns(from_status=lag_value("status"))
        .where(~F.col("status").eqNullSafe(F.col("from_status")))
        .with_columns(
            step=position(),
            entered_at=lag_value("changed_at"),
            left_at=lead_value("changed_at"),
        )
    )
    is_reopen = F.col("from_status").isin(*SOLVED_STATUSES) & F.col("status").isin(
        *ACTIVE_STATUSES
    )
    return steps.rows().select(
        "ticket_id",
        F.col("step").cast("int"),
        "change_id",
        "from_status",
        F.col("status").alias("to_status"),
        "changed_at",
        "changed_by",
        hours_between("entered_at", "changed_at").alias("hours_in_previous"),
        F.coalesce(is_reopen, F.lit(False)).alias("is_reopen"),
        "left_at",
    )


def get_ticket_states(changes: DataFrame) -> DataFrame:
    """Return one row per ticket with its current status, when it was set and a summary of its transitions."""
    return (
        transitions(changes)
        .groupBy("ticket_id")
        .agg(
            F.max_by("to_status", "step").alias("current_status"),
            F.max("changed_at").alias("status_since"),
            F.count("*").alias("transitions"),
            F.count_if("is_reopen").alias("reopens"),
            F.min(F.when(F.col("to_status") == "resolved", F.col("changed_at"))).alias(
                "first_resolved_at"
            ),
            F.bool_or(F.col("to_status").isin(*SOLVED_STATUSES)).alias("was_solved"),
        )
    )
