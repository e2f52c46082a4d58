"""Investor behaviour reports: repeat support requests and ticket trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between
from deskmart.functions.numbers import ratio
from deskmart.models.analysis import with_history
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup, sort_key, with_group_aggregates
from deskmart.operators.ordered import OrderedGroups, lag_value
from deskmart.operators.percentiles import summarize_distribution
from deskmart.reports.crosstab import ticket_counts
from deskmart.storage.scratch import materialize

# Per-investor ticket numbers are capped at this value, so later tickets share one bucket.
LAST_TICKET_NUMBER = 10


def repeat_investors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ticket counts, time range, median gap and top topic for investors with more than one ticket."""
    tickets = materialize(
        ModelCatalog(spark, source_dir, warehouse_dir)
        .investor_tickets(investor_name="full_name")
        .select(
            "investor_id",
            "investor_name",
            "ticket_id",
            "created_at",
            "primary_topic",
            "resolution_method",
        )
    )
    topic_stats = tickets.groupBy("investor_id", "investor_name", "primary_topic").agg(
        F.count("*").alias("on_topic"),
        F.count_if(F.col("resolution_method") == "rm_email").alias("by_manager"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    investor_stats = topic_stats.groupBy("investor_id", "investor_name").agg(
        F.sum("on_topic").alias("tickets"),
        F.sum("by_manager").alias("manager_tickets"),
        F.min("first_at").alias("first_ticket_at"),
        F.max("last_at").alias("last_ticket_at"),
        F.min_by(
            "primary_topic", sort_key([-F.col("on_topic"), "primary_topic"])
        ).alias("top_topic"),
    )

    timelines = OrderedGroups.of(
        tickets.dropna(subset="created_at"),
        ["investor_id"],
        ["created_at", "ticket_id"],
    )
    lagged_tickets = (
        timelines.with_columns(previous_at=lag_value("created_at"))
        .rows()
        .dropna(subset="previous_at")
    )
    gaps = lagged_tickets.withColumn("gap", hours_between("previous_at", "created_at"))
    median_gaps = summarize_distribution(
        gaps, ["investor_id"], "gap", {"median_gap_hours": 0.5}
    )
    return (
        investor_stats.where(F.col("tickets") > 1)
        .join(median_gaps, "investor_id", "left")
        .select(
            *investor_stats.drop("top_topic").columns, "median_gap_hours", "top_topic"
        )
    )


def top_requesters_by_partner(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Return each partner's top investors by ticket count, with their share of the partner's tickets."""
    counts = ticket_counts(
        ModelCatalog(spark, source_dir, warehouse_dir).partner_fact(),
        "partner_id",
        "investor_id",
    )
    partner_totals = counts.groupBy("partner_id").agg(
        F.sum("tickets").alias("partner_tickets")
    )
    # Spark applies the row_number limit within each task before the shuffle, so skewed partners are safe.
    rank_window = Window.partitionBy("partner_id").orderBy(
        F.desc("tickets"), "investor_id"
    )
    ranked_investors = counts.withColumn(
        "requester_rank", F.row_number().over(rank_window)
    )
    return lookup(
        ranked_investors.where(F.col("requester_rank") <= top),
        partner_totals,
        "partner_id",
    ).select(
        "partner_id",
        "investor_id",
        "requester_rank",
        "tickets",
        ratio("tickets", "partner_tickets").alias("share_of_partner"),
    )


def new_investor_trajectory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize topic mix, resolution time and time since signup by per-investor ticket sequence number."""
    tickets = ModelCatalog(spark, source_dir, warehouse_dir).investor_tickets(
        signed_up_at="created_at"
    )
    tenure = (hours_between("signed_up_at", "created_at") / 24).alias(
        "days_since_signup"
    )
    projected = tickets.select(
        "investor_id",
        "ticket_id",
        "created_at",
        "topic_category",
        "resolution_hours",
        tenure,
    )
    ticket_number = F.least("ticket_rank_for_investor", F.lit(LAST_TICKET_NUMBER)).cast(
        "int"
    )
    category_stats = materialize(
        with_history(materialize(projected))
        .groupBy(ticket_number.alias("ticket_number"), "topic_category")
        .agg(
            F.count("*").alias("tickets"),
            F.avg("resolution_hours").alias("mean_resolution_hours"),
            F.avg("days_since_signup").alias("mean_days_since_signup"),
        )
    )
    return with_group_aggregates(
        category_stats, ["ticket_number"], with_number=F.sum("tickets")
    ).select(
        "ticket_number",
        "topic_category",
        "tickets",
        ratio("tickets", "with_number").alias("share"),
        "mean_resolution_hours",
        "mean_days_since_signup",
    )
