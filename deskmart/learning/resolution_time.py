"""Predict a ticket's resolution time at creation to give early warning of SLA breaches."""

from __future__ import annotations

from datetime import date
from math import log1p

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date, is_weekend
from deskmart.functions.numbers import coalesce_zero
from deskmart.functions.topics import TOPICS
from deskmart.learning.common import (
    TRAINING_CUTOFF,
    build_feature_vector,
    build_indicator_columns,
    save_model,
)
from deskmart.models.catalog import ModelCatalog
from deskmart.models.identity import RESOLUTION_METHODS
from deskmart.operators.joins import lookup
from deskmart.quality.column_checks import MAX_RESOLUTION_HOURS
from deskmart.sources.schemas import PRIORITIES
from deskmart.storage.scratch import materialize

_SHIFT_HOURS = 3
# Smoothing prior: the effect of a partner with this many tickets is shrunk by half.
_PARTNER_PRIOR_TICKETS = 20


def build_creation_features() -> dict[str, Column]:
    """Build features from the fact columns that are available at ticket creation."""
    shift = F.floor(F.hour("created_at") / _SHIFT_HOURS)
    return {
        **build_indicator_columns("priority", PRIORITIES),
        **build_indicator_columns("primary_topic", TOPICS),
        **build_indicator_columns("resolution_method", RESOLUTION_METHODS),
        **{f"first_tag={topic}": F.lower("tags").startswith(topic) for topic in TOPICS},
        **{f"shift={index}": shift == index for index in range(24 // _SHIFT_HOURS)},
        "weekend": is_weekend("created_at"),
        "kyc_approved": F.col("kyc_status") == "approved",
    }


def learned_resolution_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on tickets resolved before `cutoff` and predict resolution hours for those created on or after it.

    A ridge regression is fitted to log hours. Its smoothed mean residual per partner is stored in a lookup
    table, which scales to any number of partners, unlike one coefficient per partner.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    has_label = F.col("resolution_hours").between(0, MAX_RESOLUTION_HOURS) & (
        to_calendar_date("resolved_at") < cutoff
    )
    input_columns = (
        "created_at",
        "priority",
        "primary_topic",
        "resolution_method",
        "tags",
        "kyc_status",
    )
    label = F.when(has_label, F.log1p("resolution_hours")).alias("label")
    tickets = materialize(
        models.fact().select("ticket_id", "partner_id", *input_columns, label)
    ).withColumn("features", build_feature_vector(build_creation_features()))
    training = tickets.dropna(subset="label")
    to_score = tickets.where(to_calendar_date("created_at") >= cutoff)
    if training.isEmpty():
        return to_score.select(
            "ticket_id", F.lit(None).cast("double").alias("predicted_hours")
        )

    model = LinearRegression(solver="normal", regParam=0.01).fit(training)
    save_model(models.warehouse, "resolution_time", model)
    effect = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PARTNER_PRIOR_TICKETS
    )
    partner_effects = models.warehouse.table(
        "models", "resolution_time_partner_effects"
    ).replace(
        model.transform(training).groupBy("partner_id").agg(effect.alias("effect"))
    )
    log_hours = F.greatest(F.col("prediction") + coalesce_zero("effect"), F.lit(0.0))
    return lookup(model.transform(to_score), partner_effects, "partner_id").select(
        "ticket_id",
        F.expm1(F.least(log_hours, F.lit(log1p(MAX_RESOLUTION_HOURS)))).alias(
            "predicted_hours"
        ),
    )
