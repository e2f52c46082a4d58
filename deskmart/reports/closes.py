"""Fund close reports: how support load changes around these revenue-generating events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero, ratio
from deskmart.models.catalog import ModelCatalog
from deskmart.models.closes import (
    MAX_CLOSE_DISTANCE_DAYS,
    PRE_CLOSE_DAYS,
    run_up_days,
    filter_scheduled_closes,
)
from deskmart.operators.calendar import sum_spans_by_day
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.reports.crosstab import ticket_counts, with_lift
from deskmart.sources.schemas import HIGH_PRIORITIES
from deskmart.storage.scratch import materialize

# Minimum committed capital for a close to be classified as medium or large.
MEDIUM_CLOSE = 50_000_000
LARGE_CLOSE = 250_000_000


def days_to_close_histogram(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count tickets by days to the nearest close, with each bin's volume relative to the mean of all bins."""
    counts = materialize(
        ModelCatalog(spark, source_dir, warehouse_dir)
        .close_tickets()
        .dropna(subset="days_to_close")
        .groupBy("days_to_close")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("priority").isin(*HIGH_PRIORITIES)).alias(
                "high_priority_tickets"
            ),
        )
    )
    offsets = spark.range(
        -MAX_CLOSE_DISTANCE_DAYS, MAX_CLOSE_DISTANCE_DAYS + 1, numPartitions=1
    )
    bins = offsets.select(F.col("id").cast("int").alias("days_to_close")).join(
        counts, "days_to_close", "left"
    )
    return with_group_aggregates(bins.fillna(0), mean=F.avg("tickets")).select(
        *counts.columns, ratio("tickets", "mean").alias("relative_volume")
    )


def priority_by_close_size(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the priority distribution of tickets near small, medium and large closes."""
    aum = F.col("total_committed_aum")
    band = (
        F.when(aum.isNull(), "unknown")
        .when(aum < MEDIUM_CLOSE, "small")
        .when(aum < LARGE_CLOSE, "medium")
    )
    tickets = (
        ModelCatalog(spark, source_dir, warehouse_dir)
        .close_tickets()
        .dropna(subset="days_to_close")
    )
    counts = ticket_counts(
        tickets.withColumn("size_band", band.otherwise("large")),
        "size_band",
        "priority",
    )
    return with_lift(counts, "size_band", "priority", "share_of_band").drop(
        "overall_share"
    )


def topic_by_close_proximity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the topic distribution by phase: close day, the week or month before or after, or no nearby close."""
    days = F.col("days_to_close")
    period = F.when(F.abs(days) <= PRE_CLOSE_DAYS, "week").otherwise("month")
    side = F.when(days > 0, "before").otherwise("after")
    phase = (
        F.when(days.isNull(), "no_close")
        .when(days == 0, "close_day")
        .otherwise(F.concat_ws("_", period, side))
    )
    tickets = (
        ModelCatalog(spark, source_dir, warehouse_dir)
        .close_tickets()
        .withColumn("phase", phase)
    )
    counts = ticket_counts(tickets, "phase", "topic_category")
    return with_lift(counts, "phase", "topic_category", "share_of_phase").drop(
        "overall_share"
    )


def close_support_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the partner's investor tickets within 30 days of each close, in total and per million raised.

    To avoid a range join between tickets and closes, each investor's daily count is mapped to the interval of
    close dates it contributes to, and the intervals are summed per partner and date.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    dated_tickets = models.partner_fact().dropna(subset="created_date_key")
    daily_df = ticket_counts(
        dated_tickets, "partner_id", "investor_id", "created_date_key"
    )

    day = F.col("created_date_key")
    span_start = day - MAX_CLOSE_DISTANCE_DAYS
    span_end = day + MAX_CLOSE_DISTANCE_DAYS + 1
    # Count each investor once per close by starting their span no earlier than their previous span's exclusive end.
    prev_span_end = F.lag(span_end).over(
        Window.partitionBy("partner_id", "investor_id").orderBy(day)
    )
    spans = {
        "tickets": (span_start, span_end, F.col("tickets")),
        "week_before_tickets": (day + 1, day + PRE_CLOSE_DAYS + 1, F.col("tickets")),
        "investors": (
            F.greatest(span_start, "counted_until"),
            span_end,
            F.lit(1).cast("bigint"),
        ),
    }
    structs = (
        F.struct(
            start.alias("from_day"),
            end.alias("until_day"),
            *(
                (amount * int(column_name == metric)).alias(column_name)
                for column_name in spans
            ),
        )
        for metric, (start, end, amount) in spans.items()
    )
    spans_df = daily_df.withColumn("counted_until", prev_span_end).select(
        "partner_id", F.inline(F.array(*structs))
    )
    totals = sum_spans_by_day(
        filter_scheduled_closes(models.closes),
        spans_df,
        ["partner_id"],
        "scheduled_close_date",
        list(spans),
    )

    aum = F.col("total_committed_aum")
    return (
        lookup(models.closes, totals, ["partner_id", "scheduled_close_date"])
        .fillna(0, list(spans))
        .select(
            "close_id",
            *spans,
            F.when(aum > 0, ratio(F.col("tickets") * 1e6, aum)).alias(
                "tickets_per_million"
            ),
        )
    )


def partner_close_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each partner's share of tickets near a close, and daily ticket rates in and outside pre-close weeks."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    date_col = "created_date_key"
    daily_df = materialize(
        models.close_tickets()
        .dropna(subset=["partner_id", date_col])
        .groupBy("partner_id", date_col)
        .agg(F.count("*").alias("raised"), F.count("days_to_close").alias("adjacent"))
    )
    pre_close_dates = filter_scheduled_closes(models.closes).select(
        "partner_id", run_up_days().alias(date_col), F.lit(True).alias("is_run_up")
    )
    date_range = daily_df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    partner_metrics = (
        daily_df.join(pre_close_dates.distinct(), ["partner_id", date_col], "full")
        .withColumn("period", date_range)
        .where(F.col(date_col).between(F.col("period.first"), F.col("period.last")))
        .groupBy(
            "partner_id",
            (F.datediff("period.last", "period.first") + 1).alias("period_days"),
        )
        .agg(
            F.sum("raised").alias("tickets"),
            ratio(F.sum("adjacent"), F.sum("raised")).alias("adjacent_share"),
            F.count("is_run_up").alias("run_up_days"),
            coalesce_zero(F.sum(F.when(F.col("is_run_up"), F.col("raised")))).alias(
                "run_up_tickets"
            ),
        )
        .dropna(subset="tickets")
    )
    rates = {
        "run_up_rate": ratio("run_up_tickets", "run_up_days"),
        "other_rate": ratio(
            F.col("tickets") - F.col("run_up_tickets"),
            F.col("period_days") - F.col("run_up_days"),
        ),
    }
    return partner_metrics.withColumns(rates).drop("period_days")
