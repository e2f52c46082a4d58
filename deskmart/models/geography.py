"""Resolve an investor's free-text country to a country code, region and time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import local_hour
from deskmart.operators.joins import first_per_key, lookup, union_all
from deskmart.operators.substrings import find_occurrences

MATCH_METHODS = ("common_name", "official_name", "fallback", "unresolved")

# Maps the clean country columns to their analyst-facing names.
_COUNTRY_COLUMNS = {
    "cca2": "country_code",
    "common_name": "investor_country",
    "region": "investor_region",
    "subregion": "investor_subregion",
    "primary_timezone": "investor_timezone",
    "timezone_offset_hours": "investor_timezone_offset_hours",
}
GEOGRAPHY_COLUMNS = (
    "place_id",
    *_COUNTRY_COLUMNS.values(),
    "ticket_created_local_hour",
)


def resolve_countries(
    investors: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per distinct country spelling in clean investors, with its `place_id` and `match_method`.

    Common names, official names and aliases are combined into one prioritized rule list. Each spelling
    resolves to the first matching rule.
    """
    spellings = (
        investors.select(F.col("country").alias("source_country_name"))
        .where("country != ''")
        .distinct()
    )
    lowercased = spellings.withColumn("name", F.lower("source_country_name"))
    occurrences = find_occurrences(
        lowercased, "name", _build_match_rules(countries, aliases), "match_text"
    )

    match_kind = F.col("match_kind")
    is_match = (
        (match_kind == "contains")
        | ((match_kind == "prefix") & (F.col("position") == 1))
        | ((match_kind == "equals") & (F.col("match_text") == F.col("name")))
    )
    unresolved_defaults = spellings.withColumn(
        "step", F.lit(MATCH_METHODS.index("unresolved"))
    )
    candidates = occurrences.where(is_match).select(
        "source_country_name", "step", "rule_id", "cca3"
    )
    best_matches = first_per_key(
        candidates.unionByName(unresolved_defaults, allowMissingColumns=True),
        ["source_country_name"],
        ["step", "rule_id", "cca3"],
    )
    method = F.get(F.lit(list(MATCH_METHODS)), "step")
    return best_matches.select(
        "source_country_name",
        F.col("cca3").alias("place_id"),
        method.alias("match_method"),
    )


def _build_match_rules(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    exact_rules = (
        countries.select(
            F.lit(0).cast("bigint").alias("rule_id"),
            F.lit("equals").alias("match_kind"),
            F.lower(method).alias("match_text"),
            "cca3",
            F.lit(MATCH_METHODS.index(method)).alias("step"),
        )
        for method in ("common_name", "official_name")
    )
    return union_all(
        [
            *exact_rules,
            aliases.withColumn("step", F.lit(MATCH_METHODS.index("fallback"))),
        ]
    )


def places(resolved: DataFrame, countries: DataFrame) -> DataFrame:
    """Join country attributes to each resolved spelling, which is returned in the `country` column."""
    attributes = countries.select(
        "cca3", *(F.col(name).alias(alias) for name, alias in _COUNTRY_COLUMNS.items())
    )
    return lookup(resolved, attributes, {"cca3": "place_id"}).withColumnRenamed(
        "source_country_name", "country"
    )


def with_geography(tickets: DataFrame, place_lookup: DataFrame) -> DataFrame:
    """Add country attributes and the local creation hour to tickets that have their investor's `country`."""
    return with_local_hour(with_place(tickets, place_lookup))


def with_place(df: DataFrame, place_lookup: DataFrame) -> DataFrame:
    """Add the code, region and time zone of each row's `country`."""
    return lookup(df, place_lookup.drop("match_method"), "country")


def with_local_hour(tickets: DataFrame) -> DataFrame:
    """Add the local creation hour to the output of `with_place` and rename `country` to `investor_country_raw`."""
    hour = local_hour("created_at", "investor_timezone_offset_hours")
    return tickets.withColumnRenamed("country", "investor_country_raw").withColumn(
        "ticket_created_local_hour", hour
    )
