"""Apply the help desk's change feed: one full row per ticket version, possibly duplicated or out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.operators.joins import last_per_key, lookup, union_all
from deskmart.operators.key_filter import KeyFilter
from deskmart.sources.schemas import TICKET_COLUMNS
from deskmart.storage.scratch import materialize


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each ticket's latest version by `updated_at`, regardless of arrival order. Nulls count as oldest."""
    return last_per_key(versions, ["ticket_id"], ["updated_at"])


def current_tickets(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the feed's `latest_versions` into raw tickets. Filters on the result push down to the snapshot scan."""
    updates = latest.select(*TICKET_COLUMNS)
    return snapshot.join(
        updates.select("ticket_id"), "ticket_id", "left_anti"
    ).unionByName(updates)


def get_current_tickets_for_day(
    day: date, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the `current_tickets` created on `day`, deduplicating only tickets that ever had that creation date."""
    created_on_day = to_calendar_date("created_at") == day
    candidate_ids = materialize(
        union_all(
            df.where(created_on_day).select("ticket_id") for df in (snapshot, updates)
        )
    )
    versions = updates.where(KeyFilter.of(candidate_ids).passes("ticket_id"))
    return current_tickets(snapshot, materialize(latest_versions(versions))).where(
        created_on_day
    )


def upsert_into_snapshot(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert like `current_tickets`, for inputs projected to a few derived columns.

    Avoids an anti-join, which Spark would push below the projection, shuffling all of the projection's input columns.
    """
    flagged = snapshot.join(
        updates.select("ticket_id", F.lit(True).alias("_changed")), "ticket_id", "left"
    )
    return (
        flagged.where(F.col("_changed").isNull()).drop("_changed").unionByName(updates)
    )


def build_daily_batches(
    snapshot: DataFrame, updates: DataFrame, run_dates: DataFrame
) -> DataFrame:
    """Reconstruct the daily load's batch for every `run_date` in a single pass.

    Each run loads the tickets created on its date, using the updates received by then. A version can
    therefore appear only in the batch for its own creation date, and only if it was the ticket's latest
    known version as of that day. Returns the raw ticket columns and `run_date`.
    """
    versions = updates.withColumn("known_from", to_calendar_date("received_at")).drop(
        "received_at"
    )
    received_by_run_date = F.coalesce(
        F.col("known_from") <= F.col("run_date"), F.lit(True)
    )
    candidates = (
        versions.unionByName(snapshot, allowMissingColumns=True)
        .withColumn("run_date", to_calendar_date("created_at"))
        .where(received_by_run_date)
    )
    run_candidates = lookup(candidates, run_dates, "run_date", "left_semi")
    latest_candidates = last_per_key(
        run_candidates, ["ticket_id", "run_date"], ["updated_at"]
    )

    arrivals = versions.groupBy("ticket_id", F.col("known_from").alias("run_date")).agg(
        F.max("updated_at").alias("arrived")
    )
    # At most two rows per ticket and day, so the date range bounds each window partition.
    as_of_window = Window.partitionBy("ticket_id").orderBy("run_date")
    timeline = latest_candidates.unionByName(
        arrivals, allowMissingColumns=True
    ).withColumn("latest_known", F.max("arrived").over(as_of_window))
    is_latest = F.col("arrived").isNull() & F.col("updated_at").eqNullSafe(
        F.col("latest_known")
    )
    return timeline.where(is_latest).select(*TICKET_COLUMNS, "run_date")
