"""Attribution of ticket updates to their authors by joining the update and status change feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, hours
from deskmart.lifecycle.history import ChangeLog
from deskmart.models import staging
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import last_per_key, lookup
from deskmart.operators.ordered import as_of_join
from deskmart.storage.scratch import materialize
from deskmart.streaming.feeds import read_feed, run_stream
from deskmart.streaming.statuses import read_changes

# An update is attributed to a change to the same status made at most this many hours earlier.
ATTRIBUTION_WINDOW_HOURS = 1

_UPDATE_COLUMNS = ("ticket_id", "updated_at", "status")
_ONE_DAY = timedelta(days=1)


def attribute_updates(updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the latest matching change's ID, timestamp and author to each distinct update, or nulls if none matches."""
    join_keys = ["ticket_id", "status"]
    cause = F.struct("change_id", "changed_at", "changed_by").alias("cause")
    change_events = changes.select(
        *join_keys, F.col("changed_at").alias("updated_at"), cause
    )
    deduped_changes = last_per_key(
        change_events, [*join_keys, "updated_at"], ["cause.change_id"]
    )
    is_in_window = F.col("cause.changed_at") >= F.col("updated_at") - hours(
        ATTRIBUTION_WINDOW_HOURS
    )
    return (
        as_of_join(updates, deduped_changes, join_keys, "updated_at", "cause", [])
        .withColumn("cause", F.when(is_in_window, F.col("cause")))
        .select(*updates.columns, "cause.*")
    )


def stream_update_attribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of ticket updates, each attributed to a status change and its author.

    Updates are written immediately, matched or not, and revised when a better match arrives. A stream-stream
    outer join could do neither without a watermark that drops late rows.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    change_log = ChangeLog(models.warehouse, "update_attribution")
    target = models.warehouse.table("live", "attributed_updates", "update_date")
    change_stream = read_changes(models)
    update_stream = staging.tickets(read_feed(models, "ticket_updates")).select(
        *_UPDATE_COLUMNS, to_calendar_date("updated_at").alias("update_date")
    )

    def filter_by_tickets(df: DataFrame, tickets: DataFrame) -> DataFrame:
        return lookup(
            df, tickets.select("ticket_id").distinct(), "ticket_id", "left_semi"
        )

    def process_batch(batch: DataFrame) -> None:
        changes = batch.dropna(subset="change_id").select(*change_stream.columns)
        updates = batch.dropna(subset="updated_at").select(*update_stream.columns)
        change_log.add(changes)
        dates = target.dates_in(
            batch.select(
                F.coalesce("update_date", to_calendar_date("changed_at")).alias(
                    "update_date"
                )
            )
        )
        if target.exists():
            existing_updates = target.read(dates | {day + _ONE_DAY for day in dates})
            updates = updates.unionByName(
                filter_by_tickets(existing_updates, changes).select(*updates.columns)
            )
        updates = materialize(updates.distinct())
        candidates = change_log.table.read(
            {day + offset * _ONE_DAY for day in dates for offset in (-1, 0, 1)}
        )
        target.upsert(
            attribute_updates(updates, filter_by_tickets(candidates, updates)),
            ["ticket_id", "updated_at", "update_date"],
        )

    combined_stream = update_stream.unionByName(change_stream, allowMissingColumns=True)
    run_stream(models, "update_attribution", combined_stream, process_batch)
    return target.read().drop("update_date")
