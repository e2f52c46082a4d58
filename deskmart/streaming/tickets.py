"""Streaming jobs that consume the ticket version feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import as_instant, to_calendar_date, from_instant
from deskmart.models import staging
from deskmart.models.catalog import ModelCatalog
from deskmart.models.versions import latest_versions
from deskmart.operators.joins import first_per_key
from deskmart.quality.assertions import MIN_MATCHED_PERCENT
from deskmart.quality.monitors import match_rates
from deskmart.session import run_together
from deskmart.storage.warehouse import NOTIFY
from deskmart.streaming.feeds import read_feed, run_stream

SPAN, SPAN_STEP = "1 hour", "15 minutes"


def stream_ticket_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each ticket in the feed into the live fact table."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    models.pin_lookups()
    # Compute these before the stream starts, since intermediate results do not outlive their micro-batch.
    run_together(spark, lambda: models.directory, lambda: models.investor_context)
    fact_table = models.warehouse.table("live", "ticket_fact", "created_date_key")

    def process_batch(batch_df: DataFrame) -> None:
        fact_table.upsert(
            models.fact_of(latest_versions(batch_df)),
            ["ticket_id"],
            choose=latest_versions,
        )

    run_stream(
        models,
        "ticket_fact",
        read_feed(models, "ticket_updates").drop("received_at"),
        process_batch,
    )
    return fact_table.read()


def stream_topic_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain ticket update counts per topic category over one-hour windows sliding every 15 minutes.

    Late updates are never dropped. Versions are deduplicated into a date-partitioned log, and each batch
    recomputes only the affected dates, so the streaming query itself is stateless.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    version_log = models.warehouse.table("state", "topic_versions", "made_on")
    activity_table = models.warehouse.table("live", "topic_activity", "span_date")
    versions_df = staging.tickets(read_feed(models, "ticket_updates")).select(
        "ticket_id",
        "updated_at",
        "topic_category",
        "priority",
        to_calendar_date("updated_at").alias("made_on"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        version_log.append_new(batch_df, ["ticket_id", "updated_at"])
        # Windows can cross midnight, so also recompute the previous day and read one day past each window date.
        window_dates = {
            day - timedelta(offset)
            for day in version_log.dates_in(batch_df)
            for offset in (0, 1)
        }
        counts_df = (
            version_log.read(
                {day + timedelta(offset) for day in window_dates for offset in (0, 1)}
            )
            .groupBy(
                F.window(as_instant("updated_at"), SPAN, SPAN_STEP), "topic_category"
            )
            .agg(
                F.count("*").alias("updates"),
                F.count_if(F.col("priority") == "urgent").alias("urgent_updates"),
            )
            .select(
                from_instant("window.start").alias("span_start"),
                "topic_category",
                "updates",
                "urgent_updates",
            )
            .withColumn("span_date", to_calendar_date("span_start"))
        )
        activity_table.replace_dates(
            counts_df.where(F.col("span_date").isin(sorted(window_dates))), window_dates
        )

    run_stream(models, "topic_versions", versions_df, process_batch)
    return activity_table.read().drop("span_date")


def stream_coverage_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the daily investor match rate of incoming tickets and alert when it is below the threshold.

    Each ticket is counted once, on the date of its earliest version. If that version arrives late, the ticket
    is reassigned to the earlier date and alerts are recomputed from the corrected rates.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    warehouse = models.warehouse
    directory = models.directory.materialized()
    first_versions_table = warehouse.table("state", "first_versions", "feed_date")
    coverage_table = warehouse.table("live", "requester_coverage")

    def get_earliest_versions(versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, ["ticket_id"], ["updated_at"])

    def process_batch(batch_df: DataFrame) -> None:
        matched_df = directory.identify(
            staging.tickets(get_earliest_versions(batch_df))
        ).select(
            "ticket_id",
            "updated_at",
            "investor_id",
            to_calendar_date("updated_at").alias("feed_date"),
        )
        first_versions_table.upsert(
            matched_df, ["ticket_id"], choose=get_earliest_versions
        )
        # Tickets only move to earlier dates, so dates before the batch's minimum date are unaffected.
        min_date = (
            batch_df.agg(to_calendar_date(F.min("updated_at"))).first()[0] or date.max
        )
        affected_df = first_versions_table.read(
            [day for day in first_versions_table.dates() if day >= min_date]
        )
        rates_df = match_rates(affected_df, "feed_date")
        if coverage_table.exists():
            rates_df = rates_df.unionByName(
                coverage_table.read().where(F.col("feed_date") < min_date).drop("alert")
            )
        coverage_df = coverage_table.replace(
            rates_df.withColumn("alert", F.col("matched_pct") < MIN_MATCHED_PERCENT)
        )
        warehouse.post_alerts("live_coverage", NOTIFY, coverage_df.where("alert"))

    run_stream(
        models, "coverage_alerts", read_feed(models, "ticket_updates"), process_batch
    )
    return coverage_table.read()
