"""Monitor ticket volume and match rates, and post tiered alerts.

Window functions run on daily or weekly aggregates, so their partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, week_start
from deskmart.functions.numbers import ratio, rounded_percentage
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.calendar import build_date_spine
from deskmart.operators.joins import lookup
from deskmart.quality.assertions import MIN_MATCHED_PERCENT
from deskmart.storage.scratch import materialize
from deskmart.storage.warehouse import LOG, NOTIFY

BASELINE_DAYS = 28
MAX_Z_SCORE = 3


def match_rates(tickets: DataFrame, date_col: Column | str) -> DataFrame:
    """Return each day's ticket count, with the count and rounded percentage matched to an investor."""
    n_tickets = F.count("*")
    n_matched = F.count("investor_id")
    return tickets.groupBy(date_col).agg(
        n_tickets.alias("tickets"),
        n_matched.alias("matched_tickets"),
        rounded_percentage(n_matched, n_tickets).alias("matched_pct"),
    )


def ticket_volume_anomalies(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily volume z-scores per category against the preceding four weeks, and alert on outliers."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    counts = materialize(
        models.tickets.dropna(subset="created_at")
        .groupBy("topic_category", to_calendar_date("created_at").alias("created_date"))
        .agg(F.count("*").alias("tickets"))
    )
    date_spine = build_date_spine(counts, ["topic_category"], "created_date")
    lookback = (
        Window.partitionBy("topic_category")
        .orderBy("created_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = F.count("*").over(lookback) == BASELINE_DAYS
    daily_metrics = materialize(
        date_spine.join(counts, date_spine.columns, "left")
        .fillna(0)
        .withColumn(
            "baseline_mean", F.when(has_baseline, F.avg("tickets").over(lookback))
        )
        .withColumn(
            "baseline_stddev",
            F.when(has_baseline, F.stddev_samp("tickets").over(lookback)),
        )
        .withColumn(
            "z_score",
            ratio(F.col("tickets") - F.col("baseline_mean"), "baseline_stddev"),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > MAX_Z_SCORE, F.lit(False))
        )
    )
    models.warehouse.post_alerts(
        "ticket_volume", NOTIFY, daily_metrics.where("is_anomaly")
    )
    return daily_metrics


def resolution_rate_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the daily ticket-to-investor match rate and alert on each day below the threshold."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    dated_tickets = models.requesters().dropna(subset="created_at")
    rates = match_rates(
        dated_tickets, to_calendar_date("created_at").alias("created_date_key")
    )

    day = F.unix_date("created_date_key")
    date_window = Window.orderBy(day)
    lookback = date_window.rangeBetween(-BASELINE_DAYS, -1)
    below_threshold = F.col("below_floor")
    continues_streak = F.coalesce(
        F.lag(F.when(below_threshold, day)).over(date_window) == day - 1, F.lit(False)
    )
    daily_metrics = materialize(
        rates.withColumn(
            "baseline_pct",
            rounded_percentage(
                F.sum("matched_tickets").over(lookback), F.sum("tickets").over(lookback)
            ),
        )
        .withColumn("below_floor", F.col("matched_pct") < MIN_MATCHED_PERCENT)
        .withColumn("run_start", F.when(below_threshold & ~continues_streak, day))
        .withColumn(
            "days_below",
            F.when(
                below_threshold, day - F.max("run_start").over(date_window) + 1
            ).otherwise(0),
        )
        .drop("run_start")
    )
    models.warehouse.post_alerts(
        "resolution_rate", NOTIFY, daily_metrics.where(below_threshold)
    )
    return daily_metrics


def weekly_quality_digest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a weekly digest of ticket counts by investor, partner and country match method."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    partner_entities = models.entities.dropna(subset="partner_id").select(
        "entity_id", F.lit(True).alias("by_entity")
    )
    tickets = lookup(models.fact(), partner_entities, "entity_id").transform(
        lookup, models.resolved_countries, {"source_country_name": "country"}
    )
    method = F.col("resolution_method")
    country_method = F.col("match_method")
    has_partner = F.col("partner_id").isNotNull()
    conditions = {
        "by_email": method == "email",
        "by_rm_email": method == "rm_email",
        "by_name": method == "name",
        "unresolved": method == "unresolved",
        "partner_by_label": has_partner & F.col("by_entity").isNull(),
        "without_partner": ~has_partner,
        "country_by_fallback": country_method == "fallback",
        "country_unresolved": country_method == "unresolved",
    }
    weekly_df = tickets.groupBy(week_start("created_at").alias("week_start")).agg(
        F.count("*").alias("tickets"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    prev_row = F.lag(F.struct("week_start", "tickets")).over(
        Window.orderBy("week_start")
    )
    delta = F.when(
        F.datediff("week_start", prev_row["week_start"]) == 7,
        F.col("tickets") - prev_row["tickets"],
    )
    return models.warehouse.post_alerts(
        "weekly_digest", LOG, weekly_df.withColumn("ticket_change", delta)
    ).drop("tier")
