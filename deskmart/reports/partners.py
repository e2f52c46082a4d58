"""Partner performance reports: support demand, service and compliance metrics per partner and manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import added, one_if, ratio
from deskmart.functions.topics import ALL_CATEGORIES
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup
from deskmart.operators.ordered import OrderedGroups, running_sum
from deskmart.operators.percentiles import summarize_distribution
from deskmart.reports.crosstab import ticket_counts, with_lift
from deskmart.sources.schemas import HIGH_PRIORITIES
from deskmart.storage.scratch import materialize


def partner_ticket_rate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank partners by tickets per investor in descending order; ties share a rank."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    investor_totals = models.investor_entities.groupBy("partner_id").agg(
        F.count("*").alias("investors")
    )
    ticket_totals = (
        models.partner_fact().groupBy("partner_id").agg(F.count("*").alias("tickets"))
    )
    rate_col = "tickets_per_investor"
    partners = materialize(
        models.partners.select("partner_id", "partner_name")
        .join(investor_totals, "partner_id", "left")
        .join(ticket_totals, "partner_id", "left")
        .fillna(0)
        .withColumn(rate_col, ratio("tickets", "investors"))
    )
    rate_counts = (
        partners.dropna(subset=rate_col)
        .groupBy(rate_col)
        .agg(F.count("*").alias("tied"))
    )
    ranked = (
        OrderedGroups.of(rate_counts, [], [-F.col(rate_col)])
        .with_columns(as_high=running_sum("tied"))
        .rows()
    )
    return lookup(
        partners,
        ranked.select(
            rate_col, (F.col("as_high") - F.col("tied") + 1).alias("demand_rank")
        ),
        rate_col,
    )


def partner_resolution_times(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of resolution hours per partner."""
    tickets = ModelCatalog(spark, source_dir, warehouse_dir).investor_fact()
    stats = summarize_distribution(
        tickets,
        ["partner_id"],
        "resolution_hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return stats.withColumnsRenamed(
        {"rows": "tickets", "valued_rows": "timed_tickets", "mean": "mean_hours"}
    )


def partner_type_comparison(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare ticket volume, priority and resolution time across wealth managers, fund managers and family offices."""
    return (
        ModelCatalog(spark, source_dir, warehouse_dir)
        .investor_fact()
        .groupBy("partner_type")
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("partner_id").alias("partners"),
            F.count_distinct("investor_id").alias("investors"),
            F.avg(one_if(F.col("priority").isin(*HIGH_PRIORITIES))).alias(
                "high_priority_share"
            ),
            F.avg(one_if(F.col("resolution_method") == "rm_email")).alias(
                "manager_share"
            ),
            F.avg("resolution_hours").alias("mean_hours"),
            F.stddev_samp("resolution_hours").alias("stddev_hours"),
        )
    )


def partner_compliance_friction(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each partner's tickets by category and its entities without KYC approval."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    category_counts = (
        F.count_if(F.col("topic_category") == category).alias(category)
        for category in ALL_CATEGORIES
    )
    entity_counts = models.entities.groupBy("partner_id").agg(
        F.count("*").alias("entities"),
        F.count_if(~F.col("kyc_status").eqNullSafe("approved")).alias(
            "unapproved_entities"
        ),
    )
    return (
        models.partner_fact()
        .groupBy("partner_id")
        .agg(*category_counts)
        .withColumn("compliance_share", ratio("compliance", added(ALL_CATEGORIES)))
        .join(entity_counts, "partner_id", "left")
        .fillna(0, ["entities", "unapproved_entities"])
    )


def topic_partner_heatmap(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each topic's share of each partner's tickets and its lift over the topic's overall share."""
    counts = ticket_counts(
        ModelCatalog(spark, source_dir, warehouse_dir).partner_fact(),
        "partner_id",
        "primary_topic",
    )
    partners = counts.select("partner_id").distinct()
    partner_topic_grid = partners.withColumn(
        "topics", counts.agg(F.collect_set("primary_topic")).scalar()
    ).select("partner_id", F.explode("topics").alias("primary_topic"))
    dense_counts = materialize(
        partner_topic_grid.join(counts, ["partner_id", "primary_topic"], "left").fillna(
            0
        )
    )
    return with_lift(dense_counts, "partner_id", "primary_topic", "partner_share")


def manager_workload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each relationship manager's investor and ticket counts with the mean for their partner's managers."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    investors = models.investors.groupBy(
        F.col("relationship_manager_id").alias("rm_id")
    ).agg(F.count("*").alias("investors"))
    tickets = (
        models.investor_tickets(rm_id="rm_id")
        .groupBy("rm_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("resolution_method") == "rm_email").alias(
                "raised_tickets"
            ),
        )
    )
    managers = models.managers.select("rm_id", "partner_id")
    workloads = materialize(
        managers.join(investors, "rm_id", "left")
        .join(tickets, "rm_id", "left")
        .fillna(0)
    )
    partner_means = workloads.groupBy("partner_id").agg(
        F.avg("investors").alias("usual_investors"),
        F.avg("tickets").alias("usual_tickets"),
    )
    return lookup(workloads, partner_means, "partner_id").select(
        *workloads.columns,
        ratio("investors", "usual_investors").alias("investor_load"),
        ratio("tickets", "usual_tickets").alias("ticket_load"),
    )
