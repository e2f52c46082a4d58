"""Approximate dashboard metrics computed from bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import ratio
from deskmart.functions.text import blank_to_null
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import with_group_aggregates
from deskmart.storage.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def approx_active_investors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct requesting investors per partner and month, per partner, per month and overall.

    One sketch is stored per partner and month. Coarser levels merge those sketches without rescanning tickets.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    sketches = models.warehouse.table("analytics", "active_investor_sketches").replace(
        models.partner_fact()
        .dropna(subset="created_date_key")
        .groupBy(
            "partner_id", F.trunc("created_date_key", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_agg("investor_id", _REGISTER_BITS).alias("sketch"),
        )
    )
    level = F.get(
        F.lit(["partner_month", "partner", "month", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        sketches.cube("partner_id", "month_start")
        .agg(
            level.alias("level"),
            F.sum("tickets").alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("investors"),
        )
        .select("level", "partner_id", "month_start", "tickets", "investors")
    )


def approx_resolution_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of resolution hours per topic category and priority."""
    quantiles = F.percentile_approx(
        "resolution_hours", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ModelCatalog(spark, source_dir)
        .tickets.dropna(subset="resolution_hours")
        .groupBy("topic_category", "priority")
        .agg(
            F.count("*").alias("timed_tickets"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_requesters(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find requester emails that account for at least `min_share` of tickets, such as managers' shared mailboxes.

    A frequent-items sketch yields a bounded candidate list with no false negatives. A second scan counts
    only those candidates, so the long tail of emails is never shuffled.
    """
    tickets = ModelCatalog(spark, source_dir).tickets
    emails = tickets.select(
        blank_to_null("requester_email").alias("requester_email")
    ).dropna()
    frequent_items = emails.freqItems(["requester_email"], min_share / 2).toDF(
        "suspects"
    )
    # Safe to broadcast: the sketch holds at most 2 / min_share emails, regardless of ticket volume.
    candidates = F.broadcast(
        frequent_items.select(F.explode("suspects").alias("suspect"))
    )
    counts = materialize(
        emails.join(candidates, F.col("requester_email") == F.col("suspect"), "left")
        .groupBy(F.col("suspect").alias("requester_email"))
        .agg(F.count("*").alias("estimated_tickets"))
    )
    counts_with_total = with_group_aggregates(
        counts, total_tickets=F.sum("estimated_tickets")
    ).dropna()
    return counts_with_total.where(
        ratio("estimated_tickets", "total_tickets") >= min_share
    )
