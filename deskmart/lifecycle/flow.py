"""Ticket flow metrics: dwell times, reopen rates and the status funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between, week_start
from deskmart.functions.numbers import one_if, ratio
from deskmart.lifecycle.transitions import (
    get_ticket_states,
    build_ticket_timelines,
    transitions,
)
from deskmart.models import staging
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.ordered import running_sum
from deskmart.operators.percentiles import summarize_distribution
from deskmart.sources.schemas import STATUSES


def status_dwell_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the time tickets spend in each status, by the week they entered it."""
    periods = transitions(ModelCatalog(spark, source_dir).status_changes).select(
        F.col("to_status").alias("status"),
        week_start("changed_at").alias("week_start"),
        hours_between("changed_at", "left_at").alias("hours"),
    )
    return summarize_distribution(
        periods,
        ["status", "week_start"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    ).select(
        "status",
        "week_start",
        F.col("valued_rows").alias("finished_stays"),
        (F.col("rows") - F.col("valued_rows")).alias("unfinished_stays"),
        F.col("mean").alias("mean_hours"),
        "median_hours",
        "p90_hours",
    )


def reopen_rate_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the reopen rate of solved tickets and the mean and maximum transitions per ticket, by topic."""
    models = ModelCatalog(spark, source_dir)
    topics = staging.tickets(models.current_raw_tickets).select(
        "ticket_id", "primary_topic"
    )
    solved_count = F.count_if("was_solved")
    reopened_count = F.count_if(F.col("reopens") > 0)
    return (
        get_ticket_states(models.status_changes)
        .join(topics, "ticket_id", "left")
        .groupBy("primary_topic")
        .agg(
            F.count("*").alias("tickets"),
            solved_count.alias("solved_tickets"),
            reopened_count.alias("reopened_tickets"),
            ratio(reopened_count, solved_count).alias("reopen_rate"),
            F.avg("transitions").alias("mean_transitions"),
            F.max("transitions").alias("max_transitions"),
        )
    )


def status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tickets in each weekly cohort that reached open, pending, resolved and closed in that order."""
    timelines = build_ticket_timelines(ModelCatalog(spark, source_dir).status_changes)
    passed_earlier_stages = F.lit(True)
    for status in STATUSES:
        enters_stage = passed_earlier_stages & (F.col("status") == status)
        timelines = timelines.with_columns(
            **{f"times_{status}": running_sum(one_if(enters_stage))}
        )
        passed_earlier_stages = F.col(f"times_{status}") > 0

    tickets = (
        timelines.rows()
        .groupBy("ticket_id")
        .agg(
            week_start(F.min("changed_at")).alias("week_start"),
            *(
                (F.max(f"times_{status}") > 0).alias(f"reached_{status}")
                for status in STATUSES
            ),
        )
    )
    cohorts = tickets.groupBy("week_start").agg(
        F.count("*").alias("cohort"),
        F.array(*(F.count_if(f"reached_{s}") for s in STATUSES)).alias("reached"),
    )
    return cohorts.select(
        "week_start", "cohort", F.posexplode("reached").alias("index", "tickets")
    ).select(
        "week_start",
        (F.col("index") + 1).alias("stage"),
        F.get(F.lit(list(STATUSES)), "index").alias("status"),
        "tickets",
        ratio("tickets", "cohort").alias("share"),
    )
