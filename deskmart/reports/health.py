"""Relationship health scores that show managers which investors to contact first and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between
from deskmart.functions.numbers import added, one_if, coalesce_zero
from deskmart.lifecycle.transitions import transitions
from deskmart.models.catalog import ModelCatalog
from deskmart.sources.schemas import ACTIVE_STATUSES, HIGH_PRIORITIES

# Maximum points per score component, out of 100 in total.
COMPONENT_WEIGHTS = {"support": 45, "kyc": 30, "commitment": 25}
# Score from 0 to 1 for each KYC status, and the default for an unrecognized or missing status.
KYC_SCORES = {"approved": 1.0, "pending": 0.6, "expired": 0.3, "failed": 0.0}
UNKNOWN_KYC_SCORE = 0.5
# Minimum scores for the "healthy" and "watch" bands; lower scores are "at_risk".
HEALTHY_FROM, WATCH_FROM = 70, 45

# Half-lives, in days, for the exponential decay of ticket and commitment weights.
_TICKET_HALF_LIFE, _COMMITMENT_HALF_LIFE = 90, 365
_SLOW_HOURS = 72
# The time-decayed friction at which the support component drops to half its maximum.
_FRICTION_AT_HALF_SCORE = 4.0


def investor_health_score(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each investor from 0 to 100 as of the latest ticket, and identify the component losing the most points.

    Recent tickets lower the support component, especially if high priority, slow to resolve, open or reopened.
    Tickets sent from a manager's email address are excluded, as they may concern any of that manager's investors.
    Recent commitments raise the commitment component.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    as_of = models.tickets.agg(F.max("created_at")).scalar()
    investors = (
        models.investor_entities.select("investor_id", "partner_id", "kyc_status")
        .join(_support_history(models, as_of), "investor_id", "left")
        .join(_commitment_history(models, as_of), "investor_id", "left")
        .fillna(0)
    )
    kyc_cases = (
        F.when(F.col("kyc_status") == status, kyc_score)
        for status, kyc_score in KYC_SCORES.items()
    )
    scores_df = investors.withColumns(
        {
            "support_health": _FRICTION_AT_HALF_SCORE
            / (_FRICTION_AT_HALF_SCORE + F.col("friction")),
            "kyc_health": F.coalesce(*kyc_cases, F.lit(UNKNOWN_KYC_SCORE)),
            "commitment_health": 1 - F.exp(-F.col("engagement")),
        }
    ).drop("friction", "engagement")

    score = F.round(
        added(
            F.col(f"{component}_health") * weight
            for component, weight in COMPONENT_WEIGHTS.items()
        ),
        1,
    )
    losses = (
        F.struct(
            ((1 - F.col(f"{component}_health")) * weight).alias("points"),
            F.lit(component).alias("part"),
        )
        for component, weight in COMPONENT_WEIGHTS.items()
    )
    band = (
        F.when(score >= HEALTHY_FROM, "healthy")
        .when(score >= WATCH_FROM, "watch")
        .otherwise("at_risk")
    )
    return scores_df.withColumns(
        {
            "health_score": score,
            "health_band": band,
            "weakest_part": F.greatest(*losses)["part"],
        }
    )


def _decay_weight(timestamp_col: str, half_life_days: int) -> Column:
    """Return an event's exponential decay weight, capped at 1, or 0.5 if its age is unknown."""
    age_days = hours_between(timestamp_col, "now") / 24
    return F.least(
        F.coalesce(F.pow(0.5, age_days / half_life_days), F.lit(0.5)), F.lit(1.0)
    )


def _support_history(models: ModelCatalog, as_of: Column) -> DataFrame:
    reopened = (
        transitions(models.status_changes)
        .where("is_reopen")
        .select("ticket_id", "is_reopen")
        .distinct()
    )
    is_open = F.col("status").isin(*ACTIVE_STATUSES)
    friction_flags = (
        F.col("priority").isin(*HIGH_PRIORITIES),
        F.col("resolution_hours") > _SLOW_HOURS,
        is_open,
        F.col("is_reopen"),
    )
    friction = (0.5 + added(map(one_if, friction_flags))) * _decay_weight(
        "created_at", _TICKET_HALF_LIFE
    )
    return (
        models.investor_tickets()
        .where(F.col("resolution_method") != "rm_email")
        .join(reopened, "ticket_id", "left")
        .withColumn("now", as_of)
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_open).alias("open_tickets"),
            F.count("is_reopen").alias("reopened_tickets"),
            F.sum(friction).alias("friction"),
        )
    )


def _commitment_history(models: ModelCatalog, as_of: Column) -> DataFrame:
    return (
        models.sources["commitments"]
        .distinct()
        .withColumn("now", as_of)
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("commitments"),
            coalesce_zero(F.sum("amount")).alias("committed_amount"),
            F.sum(_decay_weight("committed_at", _COMMITMENT_HALF_LIFE)).alias(
                "engagement"
            ),
        )
    )
