"""Detect anomalies in the warehouse's daily metrics by comparing each metric with its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, hours_between
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.calendar import build_date_spine
from deskmart.storage.scratch import materialize
from deskmart.storage.warehouse import NOTIFY

# The rolling baseline covers this many days before and after each day.
_BASELINE_DAYS = 14
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_TO_SIGMA = 1.4826
# Pure noise should exceed the threshold in fewer than one in this many time series.
_FALSE_ALARM_ODDS = 10
# Minimum observations per weekday to estimate its seasonality; fewer would overfit.
_MIN_WEEKS = 8

_VOLUME = "ticket_volume"
_DELAY = "feed_delay_minutes"


def compute_daily_metrics(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per `metric` and day with its `value`, number of `observations` and sampling `noise`.

    Noise is expressed on the scale of `_stabilise_variance`, where it is independent of the value.
    """

    def build_metric(name: str, value: Column, noise: Column) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            value.cast("double").alias("value"),
            noise.alias("noise"),
        )

    row_count = F.count("*")
    ticket_metrics = fact.groupBy(F.col("created_date_key").alias("metric_date")).agg(
        row_count.alias("observations"),
        F.array(
            build_metric(_VOLUME, row_count, F.lit(1.0)),
            build_metric(
                "investor_match_rate",
                F.count("investor_id") / row_count,
                1 / F.sqrt(row_count),
            ),
            build_metric(
                "partner_match_rate",
                F.count("partner_id") / row_count,
                1 / F.sqrt(row_count),
            ),
        ).alias("metrics"),
    )
    delay_minutes = F.greatest(
        hours_between("updated_at", "received_at") * 60, F.lit(0.0)
    )
    versions = updates.select("ticket_id", "updated_at", "received_at").distinct()
    feed_metrics = versions.groupBy(
        to_calendar_date("updated_at").alias("metric_date")
    ).agg(
        row_count.alias("observations"),
        F.array(
            build_metric(
                _DELAY, F.expm1(F.avg(F.log1p(delay_minutes))), 1 / F.sqrt(row_count)
            )
        ).alias("metrics"),
    )
    daily_metrics = ticket_metrics.unionByName(feed_metrics).dropna(
        subset="metric_date"
    )
    return daily_metrics.select(F.inline("metrics"), "metric_date", "observations")


def fill_missing_days(metrics: DataFrame) -> DataFrame:
    """Add a ticket volume of 0 for days with no tickets, since a feed outage is also an incident."""
    volumes = metrics.where(F.col("metric") == _VOLUME)
    date_spine = build_date_spine(volumes, ["metric"], "metric_date")
    missing = date_spine.join(volumes, date_spine.columns, "left_anti")
    return metrics.unionByName(
        missing.withColumns(
            {"value": F.lit(0), "noise": F.lit(1), "observations": F.lit(0)}
        )
    )


def score_metrics(metrics: DataFrame) -> DataFrame:
    """Add each day's `expected` value, its robust z-score (`score`) and the metric's `threshold`.

    The baseline is day-of-week seasonality plus a rolling level over the surrounding weeks. Both are medians,
    so they are robust to incidents. The threshold is derived from the length of the series so that pure noise
    rarely exceeds it. Window partitions contain only one row per day.
    """
    metric_window = Window.partitionBy("metric")
    weekday_window = Window.partitionBy("metric", F.weekday("metric_date"))
    rolling_window = metric_window.orderBy(F.unix_date("metric_date")).rangeBetween(
        -_BASELINE_DAYS, _BASELINE_DAYS
    )
    seasonality = F.when(
        F.count("*").over(weekday_window) >= _MIN_WEEKS,
        F.median("levelled").over(weekday_window),
    )
    offsets = F.sort_array(
        F.collect_list(F.col("levelled") - F.col("rhythm")).over(rolling_window)
    )
    robust_stddev = F.greatest(
        F.median(F.abs("residual")).over(metric_window) * _MAD_TO_SIGMA, F.lit(1.0)
    )
    return (
        metrics.withColumn("levelled", _stabilise_variance(F.col("value")))
        .withColumn(
            "rhythm", F.coalesce(seasonality, F.median("levelled").over(metric_window))
        )
        .withColumn(
            "normal",
            F.col("rhythm") + F.get(offsets, (F.size(offsets) / 2).cast("int")),
        )
        .withColumn("residual", (F.col("levelled") - F.col("normal")) / F.col("noise"))
        .select(
            "metric",
            "metric_date",
            "observations",
            "value",
            _invert_variance_transform(F.col("normal")).alias("expected"),
            (F.col("residual") / robust_stddev).alias("score"),
            F.sqrt(
                2 * F.log(F.count("*").over(metric_window) * _FALSE_ALARM_ODDS)
            ).alias("threshold"),
        )
    )


def _stabilise_variance(value: Column) -> Column:
    """Apply the variance-stabilising transform for a count, duration or proportion."""
    metric = F.col("metric")
    return (
        F.when(metric == _VOLUME, 2 * F.sqrt(value))
        .when(metric == _DELAY, F.log1p(value))
        .otherwise(2 * F.asin(F.sqrt(value)))
    )


def _invert_variance_transform(stabilised: Column) -> Column:
    metric = F.col("metric")
    return (
        F.when(metric == _VOLUME, F.pow(stabilised / 2, 2))
        .when(metric == _DELAY, F.expm1(stabilised))
        .otherwise(F.pow(F.sin(stabilised / 2), 2))
    )


def learned_metric_anomalies(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score daily ticket volume, match rates and feed delay, and post incidents as alerts.

    Volume is flagged in either direction, match rates only when low and feed delay only when high.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    metrics = fill_missing_days(
        materialize(
            compute_daily_metrics(models.fact(), models.sources["ticket_updates"])
        )
    )
    metric, score = F.col("metric"), F.col("score")
    severity = (
        F.when(metric == _VOLUME, F.abs(score))
        .when(metric == _DELAY, score)
        .otherwise(-score)
    )
    scored = materialize(
        score_metrics(metrics).withColumn("is_incident", severity > F.col("threshold"))
    )
    models.warehouse.post_alerts(
        "metric_anomalies", NOTIFY, scored.where("is_incident")
    )
    return scored
