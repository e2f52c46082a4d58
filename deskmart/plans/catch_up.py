"""Scheduled job that backfills pending daily loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.models.catalog import ModelCatalog
from deskmart.models.versions import build_daily_batches
from deskmart.operators.joins import last_per_key
from deskmart.plans.incremental import ensure_fact
from deskmart.storage.scratch import materialize
from deskmart.storage.table import StoredTable
from deskmart.storage.warehouse import Warehouse

_OUTPUT_COLUMNS = (
    "ticket_id",
    "created_date_key",
    "investor_id",
    "partner_id",
    "resolution_method",
    "status",
    "priority",
    "resolved_at",
)


def run_log(warehouse: Warehouse) -> StoredTable:
    """Return the table of completed run dates and the ticket count of each batch."""
    return warehouse.table("operations", "fact_runs")


def batch_log(warehouse: Warehouse) -> StoredTable:
    """Return the table of tickets loaded for each run date."""
    return warehouse.table("operations", "fact_run_tickets", "run_date")


def catch_up_daily_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Backfill the fact table for all pending run dates, and return each ticket with its latest load date.

    Each day on which ticket updates were received is a run date, up to and including `through` if given.
    The result matches running the daily loads in date order, but the fact table is rewritten only once.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    warehouse = models.warehouse
    ensure_fact(models)

    completed_runs = run_log(warehouse)
    run_dates = (
        models.sources["ticket_updates"]
        .select(to_calendar_date("received_at").alias("run_date"))
        .distinct()
    )
    if through is not None:
        run_dates = run_dates.where(F.col("run_date") <= through)
    if completed_runs.exists():
        run_dates = run_dates.join(completed_runs.read(), "run_date", "left_anti")
    pending_dates = materialize(run_dates)
    if not (completed_runs.exists() and pending_dates.isEmpty()):
        _load_run_dates(models, pending_dates)

    latest_loads = (
        batch_log(warehouse)
        .read()
        .groupBy("ticket_id")
        .agg(F.max("run_date").alias("loaded_on"))
    )
    return (
        warehouse.fact.read()
        .select(*_OUTPUT_COLUMNS)
        .join(latest_loads, "ticket_id", "left")
    )


def _load_run_dates(models: ModelCatalog, run_dates: DataFrame) -> None:
    """Load the run dates and mark them complete as the last step; all earlier steps are idempotent."""
    warehouse = models.warehouse
    sources = models.sources
    batches = materialize(
        build_daily_batches(sources["tickets"], sources["ticket_updates"], run_dates)
    )
    latest_versions = last_per_key(batches, ["ticket_id"], ["run_date"]).drop(
        "run_date"
    )
    warehouse.fact.upsert(models.sharded_fact_of_batch(latest_versions), ["ticket_id"])

    batch_log_table = batch_log(warehouse)
    batch_log_table.replace_dates(
        batches.select("ticket_id", "run_date"), batch_log_table.dates_in(run_dates)
    )
    batch_sizes = batches.groupBy("run_date").agg(F.count("*").alias("batch_rows"))
    run_log(warehouse).append(run_dates.join(batch_sizes, "run_date", "left").fillna(0))
