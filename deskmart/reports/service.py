"""Operational efficiency reports: hourly support demand and service levels in the investor's time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import (
    BUSINESS_END_HOUR,
    BUSINESS_START_HOUR,
    business_hours_between,
    to_calendar_date,
    in_business_hours,
    local_time,
)
from deskmart.functions.numbers import ratio
from deskmart.lifecycle.transitions import FIRST_RESPONSE_HOURS
from deskmart.models.catalog import ModelCatalog
from deskmart.models.geography import with_geography
from deskmart.operators.joins import with_group_aggregates
from deskmart.operators.percentiles import summarize_distribution
from deskmart.storage.scratch import materialize

_TIMEZONE_OFFSET_COLUMN = "investor_timezone_offset_hours"


def local_hour_service(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize ticket volume and resolution time by creation hour in the investor's time zone."""
    geo_tickets = ModelCatalog(spark, source_dir, warehouse_dir).located_tickets()
    tickets = geo_tickets.withColumnRenamed(
        "ticket_created_local_hour", "local_hour"
    ).dropna(subset="local_hour")
    stats = materialize(
        summarize_distribution(
            tickets, ["local_hour"], "resolution_hours", {"median_hours": 0.5}
        )
    )
    hour_spine = spark.range(24, numPartitions=1).select(
        F.col("id").cast("int").alias("local_hour")
    )
    dense_stats = hour_spine.join(stats, "local_hour", "left").fillna(
        0, ["rows", "valued_rows"]
    )
    return with_group_aggregates(dense_stats, total=F.sum("rows")).select(
        "local_hour",
        F.col("rows").alias("tickets"),
        ratio("rows", "total").alias("share"),
        F.col("valued_rows").alias("timed_tickets"),
        F.col("mean").alias("mean_hours"),
        "median_hours",
    )


def region_hour_staffing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute total and peak single-day ticket volume by region and UTC hour (the help desk's time zone)."""
    geo_tickets = ModelCatalog(spark, source_dir, warehouse_dir).located_tickets()
    is_business_hour = F.col("ticket_created_local_hour").between(
        BUSINESS_START_HOUR, BUSINESS_END_HOUR - 1
    )
    group_cols = ["investor_region", "utc_hour"]
    counts = materialize(
        geo_tickets.dropna(subset=["investor_region", "ticket_created_local_hour"])
        .withColumn("utc_hour", F.hour("created_at"))
        .groupBy(*group_cols, to_calendar_date("created_at"))
        .agg(
            F.count("*").alias("on_day"),
            F.count_if(is_business_hour).alias("in_office"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("on_day").alias("tickets"),
            F.sum("in_office").alias("local_office_tickets"),
            F.max("on_day").alias("peak_day_tickets"),
        )
    )
    grid = (
        counts.select("investor_region")
        .distinct()
        .withColumn("utc_hour", F.explode(F.lit(list(range(24)))))
    )
    region_total = F.sum("tickets").over(Window.partitionBy("investor_region"))
    return (
        grid.join(counts, group_cols, "left")
        .fillna(0)
        .withColumn("share_of_region", ratio("tickets", region_total))
    )


def business_hours_resolution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each resolved ticket's resolution time in the investor's local business hours."""
    tickets = ModelCatalog(spark, source_dir, warehouse_dir).located_tickets()
    local_times = tickets.where(
        F.col(_TIMEZONE_OFFSET_COLUMN).isNotNull() & (F.col("resolution_hours") >= 0)
    ).select(
        "ticket_id",
        local_time("created_at", _TIMEZONE_OFFSET_COLUMN).alias("local_created_at"),
        local_time("resolved_at", _TIMEZONE_OFFSET_COLUMN).alias("local_resolved_at"),
    )
    return local_times.withColumns(
        {
            "business_hours": business_hours_between(
                "local_created_at", "local_resolved_at"
            ),
            "created_in_business_hours": in_business_hours("local_created_at"),
        }
    )


def _with_first_response(tickets: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Add `responded_at`, `responded_by`, `wait_hours` and `is_breach` to tickets with a time-zone offset."""
    response = F.when(
        F.col("status") != "open", F.struct("changed_at", "change_id", "changed_by")
    )
    first_responses = (
        status_changes.groupBy("ticket_id")
        .agg(F.min(response).alias("answer"))
        .select(
            "ticket_id",
            F.col("answer.changed_at").alias("responded_at"),
            F.col("answer.changed_by").alias("responded_by"),
            F.coalesce(
                "answer.changed_at", status_changes.agg(F.max("changed_at")).scalar()
            ).alias("waited_until"),
        )
    )
    wait_hours = business_hours_between(
        local_time("created_at", _TIMEZONE_OFFSET_COLUMN),
        local_time("waited_until", _TIMEZONE_OFFSET_COLUMN),
    )
    is_measurable = (
        F.col("created_at").isNotNull()
        & F.col(_TIMEZONE_OFFSET_COLUMN).isNotNull()
        & F.col("waited_until").isNotNull()
    )
    return (
        tickets.join(first_responses, "ticket_id", "left")
        .withColumn(
            "wait_hours", F.when(is_measurable, F.greatest(wait_hours, F.lit(0.0)))
        )
        .withColumn("is_breach", F.col("wait_hours") > FIRST_RESPONSE_HOURS)
    )


def ticket_first_response(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each investor ticket's first response and whether it breached the SLA of four local business hours.

    The first response is the earliest change to a status other than open. Unanswered tickets are measured up to the
    latest timestamp in the status history. The wait is null if a ticket has no creation time, time zone or history.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    analysis = models.warehouse.analysis
    tickets = (
        analysis.read()
        if analysis.exists()
        else with_geography(models.investor_fact(), models.places)
    )
    responses = _with_first_response(tickets, models.status_changes).select(
        *("ticket_id", "investor_id", "partner_id", "partner_name", "investor_region"),
        *("primary_topic", "topic_category", "priority", "created_at"),
        *("responded_at", "responded_by", "wait_hours", "is_breach"),
    )
    return models.warehouse.table("analytics", "ticket_first_response").replace(
        responses
    )


def first_response_sla(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the breach rate of the first-response SLA (four local business hours) by region.

    Only tickets whose wait `ticket_first_response` can measure are included.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    breach_count = F.count_if("is_breach")
    return (
        _with_first_response(models.located_tickets(), models.status_changes)
        .where(F.col("waited_until").isNotNull())
        .dropna(subset=["created_at", _TIMEZONE_OFFSET_COLUMN])
        .groupBy("investor_region")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("responded_at").isNull()).alias("unanswered"),
            breach_count.alias("breaches"),
            ratio(breach_count, F.count("*")).alias("breach_rate"),
            F.avg("wait_hours").alias("mean_wait_hours"),
        )
    )
