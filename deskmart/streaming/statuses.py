"""Streaming jobs that consume the status change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, hours
from deskmart.lifecycle.history import ChangeLog
from deskmart.lifecycle.transitions import (
    FIRST_RESPONSE_HOURS,
    get_ticket_states,
    transitions,
)
from deskmart.models import staging
from deskmart.models.catalog import ModelCatalog
from deskmart.session import run_together
from deskmart.sources.schemas import STATUSES
from deskmart.storage.scratch import materialize
from deskmart.storage.warehouse import PAGE
from deskmart.streaming.feeds import read_feed, run_stream

# Changes received more than this many hours after their event time are flagged as late.
LATE_AFTER_HOURS = 24


def read_changes(models: ModelCatalog) -> DataFrame:
    """Return a streaming DataFrame of cleaned status changes."""
    return staging.status_changes(read_feed(models, "ticket_status_history"))


def stream_status_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each status change exactly once, flagging late arrivals and quarantining unknown statuses.

    A duplicate has the same date as its original, so deduplication only scans the date partitions
    in the batch, no matter how late the duplicate arrives.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    accepted_table = models.warehouse.table("live", "status_changes", "changed_date")
    quarantine_table = models.warehouse.table(
        "quarantine", "status_changes", "changed_date"
    )
    is_known_status = F.col("status").isin(*STATUSES)
    flagged_df = read_changes(models).withColumns(
        {
            "destination": F.when(is_known_status, "accepted").otherwise("quarantine"),
            "is_late": F.col("received_at")
            > F.col("changed_at") + hours(LATE_AFTER_HOURS),
            "changed_date": to_calendar_date("changed_at"),
        }
    )

    def process_batch(batch_df: DataFrame) -> None:
        run_together(
            spark,
            lambda: accepted_table.append_new(
                batch_df.where(is_known_status), ["change_id"]
            ),
            lambda: quarantine_table.append_new(
                batch_df.where(~is_known_status), ["change_id"]
            ),
        )

    run_stream(models, "status_ingest", flagged_df.drop("received_at"), process_batch)
    return (
        accepted_table.read().unionByName(quarantine_table.read()).drop("changed_date")
    )


def stream_ticket_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each ticket's current status and reopen count, correcting both when a change arrives late."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    change_log = ChangeLog(models.warehouse, "ticket_state")
    state_table = models.warehouse.table("live", "ticket_state", "status_date")

    def process_batch(batch_df: DataFrame) -> None:
        change_log.add(batch_df)
        states_df = get_ticket_states(change_log.history_of(batch_df)).drop(
            "was_solved"
        )
        state_table.upsert(
            states_df.withColumn("status_date", to_calendar_date("status_since")),
            ["ticket_id"],
        )

    run_stream(models, "ticket_state", read_changes(models), process_batch)
    return state_table.read().drop("status_date")


def stream_sla_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise a paging alert for each ticket open for over four hours without a first response.

    Deadlines are evaluated against the latest event time seen. Each batch checks its own tickets and those
    still within their deadline, so tickets with no further activity also trigger alerts. A late-arriving
    response that met the SLA retracts the alert.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    change_log = ChangeLog(models.warehouse, "first_response")
    pending_table = models.warehouse.table("state", "awaiting_first_response")
    alerts_table = models.warehouse.table("alerts", "first_response", "due_date")

    def process_batch(batch_df: DataFrame) -> None:
        change_log.add(batch_df)
        ticket_ids_df = batch_df.select("ticket_id")
        if pending_table.exists():
            ticket_ids_df = ticket_ids_df.unionByName(pending_table.read())
        deadlines_df = materialize(
            _build_deadline_alerts(change_log.history_of(ticket_ids_df))
        )
        max_event_time = (
            change_log.table.read(change_log.table.dates()[-1:])
            .agg(F.max("changed_at"))
            .scalar()
        )
        is_breached = F.coalesce("responded_at", max_event_time) > F.col("due_at")
        alerts_table.upsert(deadlines_df, ["ticket_id"], keep=is_breached)
        pending_table.replace(
            deadlines_df.where(F.col("responded_at").isNull() & ~is_breached).select(
                "ticket_id"
            )
        )

    run_stream(models, "sla_alerts", read_changes(models), process_batch)
    return alerts_table.read().drop("tier", "due_date")


def _build_deadline_alerts(history_df: DataFrame) -> DataFrame:
    """Build one candidate alert per ticket. Tickets whose first status is not open have no deadline."""
    step = F.col("step")
    changed_at = F.col("changed_at")
    opened_at = F.max(F.when((step == 1) & (F.col("to_status") == "open"), changed_at))
    return (
        transitions(history_df)
        .groupBy("ticket_id")
        .agg(
            opened_at.alias("opened_at"),
            (opened_at + hours(FIRST_RESPONSE_HOURS)).alias("due_at"),
            F.max(F.when(step == 2, changed_at)).alias("responded_at"),
        )
        .withColumns({"tier": F.lit(PAGE), "due_date": to_calendar_date("due_at")})
    )
