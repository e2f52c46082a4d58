"""Fuzzy matching of unresolved tickets to investors using name similarity and supporting signals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import hours, hours_between, latest_first_sort_key
from deskmart.functions.numbers import added, one_if
from deskmart.functions.text import email_domain, plain_name, without_title
from deskmart.models.catalog import ModelCatalog
from deskmart.models.labels import match_labels_to_partners, with_label_partner
from deskmart.operators.edit_distance import find_similar_strings
from deskmart.operators.joins import lookup, tiled_join
from deskmart.operators.ordered import OrderedGroups, as_of_join, lead_value, lag_value
from deskmart.storage.scratch import materialize, materialize_all

# Shorter names would produce too many false matches within an edit distance of two.
MIN_NAME_LENGTH = 5

# Points for an identical name (one less per edit), the same email domain, the same partner, and a signup
# within SIGNUP_HOURS of the ticket.
NAME_POINTS = 3
DOMAIN_POINTS = 3
PARTNER_POINTS = 5
SIGNUP_POINTS = 1
SIGNUP_HOURS = 24

_BLOCKING_KEYS = ["name", "pool_domain", "pool_partner_id"]


def _find_similar_names(models: ModelCatalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return unresolved tickets with their `typed` name, investors with their `name`, and the similar name pairs."""
    unresolved = models.requesters().where(F.col("investor_id").isNull())
    normalized_name = plain_name(without_title("requester_name")).alias("typed")
    tickets = unresolved.select(
        "ticket_id", normalized_name, "requester_email", "partner_label", "created_at"
    )
    investors = models.investors.select(
        "investor_id", plain_name("full_name").alias("name")
    )
    tickets, investors = materialize_all(
        tickets.where(F.length("typed") >= MIN_NAME_LENGTH),
        investors.where(F.length("name") >= MIN_NAME_LENGTH),
    )
    return tickets, investors, find_similar_strings(tickets, "typed", investors, "name")


def similar_name_candidates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return investors whose name is within two edits of an unresolved requester's, ignoring accents and hyphens."""
    tickets, investors, name_pairs = _find_similar_names(
        ModelCatalog(spark, source_dir, warehouse_dir)
    )
    candidates = materialize(
        lookup(investors, name_pairs, "name", "inner").drop("name")
    )
    requester_names = tickets.select("ticket_id", "typed")
    return tiled_join(candidates, requester_names, ["typed"]).select(
        "ticket_id", "investor_id", "distance"
    )


def score_requester_matches(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each unresolved ticket's top-scoring candidate, with its confidence and margin over the runner-up."""
    return build_scored_matches(ModelCatalog(spark, source_dir, warehouse_dir))


def build_scored_matches(models: ModelCatalog) -> DataFrame:
    """Build the result of `score_requester_matches` from an existing catalog."""
    tickets, investors, name_pairs = _find_similar_names(models)
    tickets_with_partner = with_label_partner(
        tickets, match_labels_to_partners(tickets, models.partners)
    )
    ticket_names = materialize(
        lookup(tickets_with_partner, name_pairs, "typed", "inner").select(
            "ticket_id",
            "name",
            "distance",
            _extract_domain("requester_email"),
            F.col("label_partner_id").alias("partner_id"),
            "created_at",
        )
    )
    profiles = models.investor_entities.select(
        "investor_id", _extract_domain("email"), "partner_id", "created_at"
    )
    matched_investors = lookup(
        investors, ticket_names.select("name").distinct(), "name", "left_semi"
    )
    candidates = materialize(matched_investors.join(profiles, "investor_id"))

    signals = (
        (DOMAIN_POINTS, F.col("domain") == F.col("investor.domain")),
        (PARTNER_POINTS, F.col("partner_id") == F.col("investor.partner_id")),
        (
            SIGNUP_POINTS,
            F.abs(hours_between("created_at", "investor.created_at")) <= SIGNUP_HOURS,
        ),
    )
    points = (
        NAME_POINTS
        - F.col("distance")
        + added(weight * one_if(condition) for weight, condition in signals)
    )
    scored = _shortlist_candidates(ticket_names, candidates).select(
        "ticket_id",
        "investor.investor_id",
        "investor.created_at",
        points.alias("points"),
    )
    rank_window = Window.partitionBy("ticket_id").orderBy(
        F.desc("points"), latest_first_sort_key("created_at"), "investor_id"
    )
    best_matches = (
        scored.distinct()
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "runner_up": F.lead("points").over(rank_window),
            }
        )
        .where(F.col("place") == 1)
    )
    name_counts = lookup(ticket_names, candidates.groupBy("name").count(), "name")
    candidate_counts = name_counts.groupBy("ticket_id").agg(
        F.sum("count").alias("candidates")
    )
    return best_matches.join(candidate_counts, "ticket_id").select(
        "ticket_id",
        "investor_id",
        "points",
        (F.col("points") / (NAME_POINTS + sum(weight for weight, _ in signals))).alias(
            "confidence"
        ),
        "candidates",
        (F.col("points") - F.col("runner_up")).alias("margin"),
    )


def _extract_domain(email_col: str) -> Column:
    return F.nullif(email_domain(email_col), F.lit("")).alias("domain")


def expand_blocking_keys(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of its non-null signals, as `pool_<signal>` columns that are null if excluded."""
    subsets = (
        F.struct(
            *(
                F.when(F.lit(included), F.col(name)).alias(f"pool_{name}")
                for name, included in zip(signals, mask)
            )
        )
        for mask in product((False, True), repeat=len(signals))
    )
    return df.select("*", F.inline(F.array_distinct(F.array(*subsets))))


def _shortlist_candidates(ticket_names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that can rank in the top two for each ticket and similar name, as an `investor` struct.

    Blocking avoids a cross product of tickets and investors for common names. Investors with the same name are
    blocked by each combination of domain and partner. From each of its blocks, a ticket takes the two most recent
    investors and the two most recent that signed up by the end of its signup window. Any other candidate is
    outranked by two of these, which match at least the same signals and win the tiebreak, so the result is exact.
    """
    investor = F.struct("investor_id", "domain", "partner_id", "created_at")
    blocked_candidates = expand_blocking_keys(
        candidates.withColumn("investor", investor), ["domain", "partner_id"]
    )
    ordered_blocks = OrderedGroups.of(
        blocked_candidates,
        _BLOCKING_KEYS,
        [latest_first_sort_key("created_at"), "investor_id"],
    )
    top_two_by_signup = materialize(
        ordered_blocks.with_columns(
            ahead=lag_value("investor"), behind=lead_value("investor")
        )
        .rows()
        .where(
            F.col("ahead").isNull()
            | ~F.col("ahead.created_at").eqNullSafe(F.col("created_at"))
        )
        .select(
            *_BLOCKING_KEYS,
            F.col("ahead").isNull().alias("leads_pool"),
            F.col("created_at").alias("signup_by"),
            F.array_compact(F.array("investor", "behind")).alias("two_best"),
        )
    )
    blocked_tickets = expand_blocking_keys(ticket_names, ["domain", "partner_id"])
    latest_matches = lookup(
        blocked_tickets,
        top_two_by_signup.where("leads_pool"),
        _BLOCKING_KEYS,
        "inner",
        nulls_match=True,
    )
    tickets_with_cutoff = blocked_tickets.withColumn(
        "signup_by", F.col("created_at") + hours(SIGNUP_HOURS)
    ).dropna(subset="signup_by")
    as_of_matches = as_of_join(
        tickets_with_cutoff,
        top_two_by_signup.dropna(subset="signup_by"),
        _BLOCKING_KEYS,
        "signup_by",
        "two_best",
        ["ticket_id"],
    )
    shortlist = latest_matches.drop("leads_pool").unionByName(as_of_matches)
    return shortlist.select(
        *ticket_names.columns, F.explode("two_best").alias("investor")
    )
