"""Suggest corrections to reference data: country aliases, partner spellings and time zones."""

from __future__ import annotations

from collections.abc import Callable
from math import tau

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import BUSINESS_END_HOUR, BUSINESS_START_HOUR
from deskmart.functions.text import plain_name
from deskmart.models.catalog import ModelCatalog
from deskmart.models.labels import match_labels_to_partners
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.operators.nearest_text import distances_to_all, distances_to_nearest
from deskmart.storage.scratch import materialize, materialize_all

# A time zone is flagged if its tickets peak more than this many hours from the midpoint of business hours and
# the diurnal pattern is statistically significant (Rayleigh test, p < 0.001).
MAX_ZONE_ERROR_HOURS = 4
MIN_DIURNAL_STRENGTH = 7


def suggest_country_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the closest country by edit distance for each unresolved spelling that blocks a release."""
    models = ModelCatalog(spark, source_dir)
    unresolved = models.resolved_countries.where(F.col("match_method") == "unresolved")
    spelling_counts = models.investors.groupBy(
        F.col("country").alias("source_country_name")
    ).agg(F.count("*").alias("investors"))
    candidates = models.countries.select(
        F.col("cca3").alias("suggestion"),
        F.explode(F.array("common_name", "official_name")).alias("name"),
    )
    unmatched_df = spelling_counts.join(unresolved, "source_country_name", "left_semi")
    suggestions = _with_closest_match(
        unmatched_df, "source_country_name", candidates, distances_to_all
    )
    return suggestions.withColumnRenamed("suggestion", "suggested_place_id")


def suggest_partner_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a partner for each unmatched label by fuzzy matching on partner names and their first words.

    A label gets no suggestion only if it is more than two edits from every name and shares no trigram with any.
    """
    models = ModelCatalog(spark, source_dir)
    labelled_tickets = models.tickets.dropna(subset="partner_label")
    labels = labelled_tickets.groupBy(F.lower("partner_label").alias("label")).agg(
        F.count("*").alias("tickets")
    )
    spellings = F.array("partner_name", F.substring_index("partner_name", " ", 1))
    candidates = models.partners.select(
        F.col("partner_id").alias("suggestion"), F.explode(spellings).alias("name")
    )
    unmatched_df = labels.join(
        match_labels_to_partners(labelled_tickets, models.partners),
        "label",
        "left_anti",
    )
    suggestions = _with_closest_match(
        unmatched_df, "label", candidates, distances_to_nearest
    )
    return suggestions.withColumnRenamed("suggestion", "suggested_partner_id")


def _with_closest_match(
    df: DataFrame,
    text_col: str,
    candidates: DataFrame,
    distance_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add the closest `suggestion` by edit distance, ignoring accents.

    Ties resolve to the smallest `suggestion`, and `equally_close` counts the suggestions at that distance.
    """
    queries, choices = materialize_all(
        df.withColumn("typed", plain_name(text_col)),
        candidates.withColumn("name", plain_name("name")),
    )
    pairs = with_group_aggregates(
        materialize(distance_fn(queries, choices)), ["typed"], fewest=F.min("distance")
    )
    best_matches = (
        lookup(choices, pairs.where("distance = fewest").distinct(), "name", "inner")
        .groupBy("typed", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.count_distinct("suggestion").alias("equally_close"),
        )
    )
    return lookup(queries, best_matches, "typed").select(
        *df.columns, "suggestion", "distance", "equally_close"
    )


def timezone_plausibility(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each country's listed time zone with the time of day its investors create tickets.

    The reference data lists one zone per country, which for a multi-zone country may belong to a remote
    territory. Such entries are flagged but not modified. Tickets from relationship managers are excluded
    because they reflect the manager's own time zone.
    """
    angle = (
        (
            F.hour("created_at")
            + F.minute("created_at") / 60
            + F.col("listed_offset_hours")
        )
        * tau
        / 24
    )
    angle_from_midpoint = (
        angle - (BUSINESS_START_HOUR + BUSINESS_END_HOUR) / 2 * tau / 24
    )
    sin_sum = F.sum(F.sin(angle_from_midpoint))
    cos_sum = F.sum(F.cos(angle_from_midpoint))
    is_suspect = (F.abs("hours_off") > MAX_ZONE_ERROR_HOURS) & (
        F.col("rhythm_strength") > MIN_DIURNAL_STRENGTH
    )
    return (
        ModelCatalog(spark, source_dir, warehouse_dir)
        .located_tickets()
        .where(F.col("resolution_method") != "rm_email")
        .withColumnRenamed("investor_timezone_offset_hours", "listed_offset_hours")
        .dropna(subset=["created_at", "listed_offset_hours"])
        .groupBy("place_id", "investor_country", "listed_offset_hours")
        .agg(
            F.count("*").alias("tickets"),
            (F.atan2(sin_sum, cos_sum) * 24 / tau).alias("hours_off"),
            ((sin_sum * sin_sum + cos_sum * cos_sum) / F.count("*")).alias(
                "rhythm_strength"
            ),
        )
        .withColumn("is_suspect", is_suspect)
    )
