"""Sync the marts with the help desk: daily loads, backfills, reconciliation and full refreshes.

Every load reads the ticket snapshot with the change feed applied. Given a warehouse directory, a job runs only the
requested operation. Without one, it first creates a new warehouse and bootstraps it from the snapshot, which is
the change feed's initial state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.functions.numbers import digest
from deskmart.models import staging
from deskmart.models.analysis import ANALYSIS_COLUMNS
from deskmart.models.catalog import ModelCatalog
from deskmart.models.versions import get_current_tickets_for_day, upsert_into_snapshot
from deskmart.plans.marts import load_fact, load_marts, refresh_marts, store_fact
from deskmart.sources.schemas import TICKET_COLUMNS

# The snapshot date, and therefore the first date to load.
FIRST_RUN_DATE = date(2025, 6, 15)
DEFAULT_BACKFILL_DATE = date(2025, 3, 1)


def ensure_fact(models: ModelCatalog) -> None:
    """Build the fact table from the snapshot if it does not exist yet."""
    if not models.warehouse.fact.exists():
        models.pin_lookups()
        store_fact(models, models.sources["tickets"])


def tickets_to_load(models: ModelCatalog, run_date: date | None) -> DataFrame:
    """Return the current raw tickets, filtered to `run_date` when the load does not need other dates."""
    sources = models.sources
    if (
        run_date is None
        or "ticket_updates" not in sources
        or not models.warehouse.fact.exists()
    ):
        return models.current_raw_tickets
    return get_current_tickets_for_day(
        run_date, sources["tickets"], sources["ticket_updates"]
    )


def bootstrap_warehouse(
    models: ModelCatalog, run_date: date | None = FIRST_RUN_DATE
) -> None:
    """Build both marts from the snapshot in a new warehouse, then run the load for `run_date`."""
    models.pin_lookups()
    refresh_marts(models, models.sources["tickets"])
    load_marts(models, tickets_to_load(models, run_date), run_date)


def daily_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = FIRST_RUN_DATE,
) -> DataFrame:
    """Upsert one day's tickets into the fact table and return the full table.

    All source tickets are loaded if `run_date` is None or the fact table does not exist yet.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        ensure_fact(models)
    load_fact(models, tickets_to_load(models, run_date), run_date)
    return models.warehouse.fact.read()


def daily_analysis_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = FIRST_RUN_DATE,
) -> DataFrame:
    """Load one day into the fact table and then the analysis table, and return the full analysis table."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        bootstrap_warehouse(models, run_date)
    else:
        load_marts(models, tickets_to_load(models, run_date), run_date)
    return models.warehouse.analysis.read().select(*ANALYSIS_COLUMNS)


def backfill_run_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_BACKFILL_DATE,
) -> DataFrame:
    """Backfill a past date and return each ticket's resulting state in both marts.

    The load is idempotent and affects only tickets dated `run_date` in the source. For a new warehouse, the first
    daily load runs and then the backfill runs twice, simulating a scheduler retry.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        bootstrap_warehouse(models)
        load_marts(models, models.current_raw_tickets, run_date)
    load_marts(models, models.current_raw_tickets, run_date)

    fact = models.warehouse.fact.read().select(
        "ticket_id",
        "created_date_key",
        "investor_id",
        "status",
        "priority",
        "resolved_at",
    )
    analysis = models.warehouse.analysis.read().select(
        "ticket_id",
        F.lit(True).alias("in_analysis"),
        F.col("investor_id").alias("analysis_investor_id"),
        F.col("priority").alias("analysis_priority"),
        "investor_lifetime_ticket_count",
        "ticket_rank_for_investor",
    )
    return fact.join(analysis, "ticket_id", "left").fillna({"in_analysis": False})


def full_refresh_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild both marts from the current tickets and return a row-level diff of the analysis table.

    Daily loads miss late-arriving updates to older tickets and leave lifetime counts and ranks stale. The old
    tables stay readable until the new ones are complete.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    models.pin_lookups()
    if warehouse_dir is None:
        bootstrap_warehouse(models)

    def read_analysis_for_diff(prefix: str) -> DataFrame:
        return models.warehouse.analysis.read().select(
            "ticket_id",
            digest(ANALYSIS_COLUMNS).alias(prefix),
            F.col("investor_lifetime_ticket_count").alias(f"{prefix}_ticket_count"),
            F.col("ticket_rank_for_investor").alias(f"{prefix}_rank"),
        )

    old_analysis = (
        read_analysis_for_diff("old") if models.warehouse.analysis.exists() else None
    )
    refresh_marts(models, models.current_raw_tickets)
    if old_analysis is None:
        old_analysis = read_analysis_for_diff("old").limit(0)
    old_hash, new_hash = F.col("old"), F.col("new")
    change = (
        F.when(old_hash.isNull(), "added")
        .when(new_hash.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_analysis.join(read_analysis_for_diff("new"), "ticket_id", "full")
        .where(~old_hash.eqNullSafe(new_hash))
        .select(
            "ticket_id",
            change.alias("change_type"),
            "old_ticket_count",
            "new_ticket_count",
            "old_rank",
            "new_rank",
        )
    )


def stale_fact_dates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the fact table with the current tickets and return the creation dates that need a backfill."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        ensure_fact(models)
        load_fact(models, models.current_raw_tickets, FIRST_RUN_DATE)
    fact = (
        models.warehouse.fact.read()
        if models.warehouse.fact.exists()
        else models.tickets.limit(0)
    )

    def hash_tickets(prefix: str, tickets: DataFrame) -> DataFrame:
        return tickets.select(
            "ticket_id",
            digest(TICKET_COLUMNS).alias(prefix),
            to_calendar_date("created_at").alias(f"{prefix}_date"),
        )

    source = hash_tickets("source", models.tickets)
    if models.changed_raw_tickets is not None:
        source = upsert_into_snapshot(
            source, hash_tickets("source", staging.tickets(models.changed_raw_tickets))
        )
    is_stale = F.col("stored") != F.col("source")
    return (
        source.join(hash_tickets("stored", fact), "ticket_id", "left")
        .groupBy(F.col("source_date").alias("created_date"))
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(F.col("stored").isNull()).alias("missing_rows"),
            F.count_if(is_stale).alias("stale_rows"),
            F.count_if(
                is_stale & ~F.col("stored_date").eqNullSafe(F.col("source_date"))
            ).alias("moved_rows"),
        )
        .where(F.col("missing_rows") + F.col("stale_rows") > 0)
    )
