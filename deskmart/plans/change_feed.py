"""Merge the help desk's change feed into stored tables, regardless of ticket creation date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.models.catalog import ModelCatalog
from deskmart.models.versions import latest_versions
from deskmart.operators.joins import last_per_key
from deskmart.plans.incremental import ensure_fact
from deskmart.sources.schemas import TICKET_COLUMNS


def merge_ticket_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each ticket's latest version into the raw ticket table, ignoring late-arriving older versions."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    table = models.warehouse.table("raw", "current_tickets", "created_month")
    month = F.trunc(to_calendar_date("created_at"), "month").alias("created_month")
    if not table.exists():
        null_ts = F.lit(None).cast("timestamp_ntz").alias("updated_at")
        table.replace(
            models.sources["tickets"].select(
                "*", null_ts, F.lit(0).cast("bigint").alias("versions"), month
            )
        )

    updates = models.sources["ticket_updates"]
    version_counts = updates.groupBy("ticket_id").agg(
        F.count_distinct("updated_at").alias("versions")
    )
    batch = latest_versions(updates).join(version_counts, "ticket_id")
    table.upsert(
        batch.select(*TICKET_COLUMNS, "updated_at", "versions", month),
        ["ticket_id"],
        choose=lambda df: last_per_key(df, ["ticket_id"], ["updated_at", "versions"]),
    )
    return table.read().drop("created_month")


def merge_ticket_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all changed tickets into the fact table, rewriting only the affected date partitions."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    ensure_fact(models)
    changed_tickets = latest_versions(models.sources["ticket_updates"]).select(
        *TICKET_COLUMNS
    )
    models.warehouse.fact.upsert(
        models.sharded_fact_of_batch(changed_tickets), ["ticket_id"]
    )
    return models.warehouse.fact.read()
