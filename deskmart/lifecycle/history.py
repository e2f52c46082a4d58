"""Persisted status history: the transition fact table and an SCD Type 2 table of status periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.lifecycle.transitions import transitions
from deskmart.models.catalog import ModelCatalog
from deskmart.storage.scratch import materialize
from deskmart.storage.table import StoredTable
from deskmart.storage.warehouse import Warehouse

# The initial load of the status periods covers changes received before this date.
INITIAL_LOAD_UNTIL = date(2025, 6, 15)


class ChangeLog:
    """Deduplicated log of the status changes a job has processed, partitioned by change date.

    A late-arriving change can turn an apparent no-op into a real transition. Derived tables are therefore
    recomputed per ticket from this log rather than from their own rows.
    """

    def __init__(self, warehouse: Warehouse, job_name: str):
        self.table = warehouse.table("state", f"{job_name}_changes", "changed_date")

    def add(self, changes: DataFrame) -> None:
        """Append cleaned changes that are not already in the log."""
        self.table.append_new(
            changes.withColumn("changed_date", to_calendar_date("changed_at")),
            ["change_id"],
        )

    def history_of(self, tickets: DataFrame) -> DataFrame:
        """Return all logged changes for the given tickets."""
        return materialize(self.table.read_matching(tickets, ["ticket_id"]))


def status_transitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store the transition fact table, with one row per ticket status transition."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    table = models.warehouse.table("analytics", "status_transitions")
    return table.replace(transitions(models.status_changes).drop("left_at"))


def merge_status_periods(warehouse: Warehouse, changes: DataFrame) -> StoredTable:
    """Upsert the status periods of tickets with cleaned changes, handling late arrivals and duplicates."""
    change_log = ChangeLog(warehouse, "status_periods")
    change_log.add(changes)
    periods = transitions(change_log.history_of(changes)).select(
        "ticket_id",
        "change_id",
        F.col("to_status").alias("status"),
        F.col("changed_at").alias("valid_from"),
        F.col("left_at").alias("valid_to"),
        F.col("left_at").isNull().alias("is_current"),
        to_calendar_date("changed_at").alias("valid_from_date"),
    )
    table = _get_periods_table(warehouse)
    table.upsert(periods, ["ticket_id"])
    return table


def status_periods(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    initial_until: date = INITIAL_LOAD_UNTIL,
) -> DataFrame:
    """Incrementally update the SCD Type 2 status history with unprocessed changes.

    A ticket's status at time `t` is given by its row with `valid_from <= t < valid_to`. A checksum of each day's
    deliveries is stored after merging, and each run merges only days whose checksum is new or has changed. If
    `warehouse_dir` is None, an initial load of the changes received before `initial_until` runs first.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        _merge_new_deliveries(
            models.warehouse,
            models.status_changes.where(
                to_calendar_date("received_at") < initial_until
            ),
        )
    _merge_new_deliveries(models.warehouse, models.status_changes)
    return _get_periods_table(models.warehouse).read().drop("valid_from_date")


def _get_periods_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("analytics", "status_periods", "valid_from_date")


def _merge_new_deliveries(warehouse: Warehouse, changes: DataFrame) -> None:
    checksum_table = warehouse.table("operations", "status_period_deliveries")
    received_on = to_calendar_date("received_at")
    deliveries = materialize(
        changes.groupBy(received_on.alias("received_on")).agg(
            F.count("*").alias("changes"),
            F.bit_xor(F.xxhash64("change_id")).alias("digest"),
        )
    )
    new_deliveries = (
        deliveries.subtract(checksum_table.read())
        if checksum_table.exists()
        else deliveries
    )
    pending_dates = [delivery.received_on for delivery in new_deliveries.collect()]
    if pending_dates or not checksum_table.exists():
        merge_status_periods(warehouse, changes.where(received_on.isin(pending_dates)))
        checksum_table.replace(deliveries)
