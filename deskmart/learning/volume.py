"""Forecast each partner's daily ticket volume from its history and close schedule to support staffing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.learning.common import build_feature_vector, save_model
from deskmart.models.catalog import ModelCatalog
from deskmart.models.closes import filter_scheduled_closes
from deskmart.operators.joins import repartition_for_expansion
from deskmart.storage.scratch import materialize

FORECAST_FROM = date(2025, 5, 15)
FORECAST_DAYS = 28

# Buckets of days until a close, each with its own coefficient; -1 is the day after the close.
_LEAD_DAY_RANGES = ((-1, -1), (0, 0), (1, 1), (2, 3), (4, 7), (8, 14))
_DATE_COLUMN = "created_date_key"


def learned_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = FORECAST_FROM,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return predicted and actual daily ticket counts per partner for `horizon_days` days from `start`.

    One pooled regression fits weekly seasonality, trend and the ramp-up before a close, each scaled by the
    partner's mean daily volume. This lets small partners benefit from the data of larger ones.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    daily = materialize(
        models.fact()
        .dropna(subset=["partner_id", _DATE_COLUMN])
        .groupBy("partner_id", _DATE_COLUMN)
        .agg(F.count("*").alias("actual"))
    )
    is_history = F.col(_DATE_COLUMN) < start
    first_day = daily.where(is_history).agg(F.min(_DATE_COLUMN)).first()[0]
    series = _build_partner_daily_series(
        daily,
        filter_scheduled_closes(models.closes),
        first_day or start,
        start,
        horizon_days,
    )

    forecast = series.where(~is_history).withColumn("prediction", F.col("level"))
    if first_day is not None:
        with_features = series.withColumn(
            "features", build_feature_vector(_build_features(start))
        )
        # The variance of a count grows with its mean, so downweight high-volume partners.
        training = with_features.where(is_history).withColumn(
            "weight", 1 / F.col("level")
        )
        model = LinearRegression(
            labelCol="actual", weightCol="weight", solver="normal", regParam=1e-4
        ).fit(training)
        save_model(models.warehouse, "volume_forecast", model)
        forecast = model.transform(with_features.where(~is_history))
    return forecast.select(
        "partner_id",
        F.col(_DATE_COLUMN).alias("forecast_date"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted_tickets"),
        F.col("actual").alias("actual_tickets"),
    )


def _build_partner_daily_series(
    daily: DataFrame, closes: DataFrame, first_day: date, start: date, horizon_days: int
) -> DataFrame:
    """Return every historical and forecast day per partner with history, with mean volume and upcoming closes."""
    history_days = max((start - first_day).days, 1)
    baselines = (
        daily.where(F.col(_DATE_COLUMN) < start)
        .groupBy("partner_id")
        .agg((F.sum("actual") / history_days).alias("level"))
    )
    close_day = F.col("scheduled_close_date")
    past_closes = (
        closes.where((close_day >= first_day) & (close_day < start))
        .groupBy("partner_id")
        .agg(F.count("*").alias("past_closes"))
    )
    lead_days = closes.withColumn(
        "lead",
        F.explode(
            F.lit(list(range(_LEAD_DAY_RANGES[0][0], _LEAD_DAY_RANGES[-1][1] + 1)))
        ),
    )
    upcoming_closes = lead_days.groupBy(
        "partner_id", (close_day - F.col("lead")).alias(_DATE_COLUMN)
    ).agg(
        F.array(
            *(F.count_if(F.col("lead").between(*bucket)) for bucket in _LEAD_DAY_RANGES)
        ).alias("closes_ahead")
    )
    date_spine = F.explode(
        F.sequence(F.lit(first_day), F.lit(start + timedelta(days=horizon_days - 1)))
    )
    return materialize(
        repartition_for_expansion(
            baselines.join(past_closes, "partner_id", "left"), "partner_id"
        )
        .withColumn(_DATE_COLUMN, date_spine)
        .join(daily, ["partner_id", _DATE_COLUMN], "left")
        .join(upcoming_closes, ["partner_id", _DATE_COLUMN], "left")
        .fillna(0)
    )


def _build_features(start: date) -> dict[str, Column]:
    baseline = F.col("level")
    # A partner's investors are spread across its closes, so more closes mean a smaller effect per close.
    baseline_per_close = baseline / (F.col("past_closes") + 1)
    return {
        **{
            f"weekday={day}": F.when(F.weekday(_DATE_COLUMN) == day, baseline)
            for day in range(7)
        },
        **{
            f"lead={bucket}": baseline_per_close * F.get("closes_ahead", index)
            for index, bucket in enumerate(_LEAD_DAY_RANGES)
        },
        "level_due_to_closes": baseline - baseline_per_close,
        "trend": baseline * F.least(F.datediff(_DATE_COLUMN, F.lit(start)), F.lit(0)),
    }
