"""Audits of the exact-match rules: ambiguous matches, conflicts with ticket data and unresolved requesters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between
from deskmart.functions.numbers import ratio
from deskmart.functions.text import email_domain
from deskmart.models.catalog import ModelCatalog
from deskmart.models.identity import (
    RESOLUTION_METHODS,
    UNRESOLVED,
    investor_keys,
    explode_match_keys,
    most_recent_first,
    requester_keys,
)
from deskmart.models.labels import match_labels_to_partners, with_label_partner
from deskmart.operators.joins import (
    first_per_key,
    lookup,
    sort_key,
    with_group_aggregates,
)
from deskmart.operators.ordered import as_of_join
from deskmart.storage.scratch import materialize

_MATCH_KEY_COLUMNS = ["key_type", "key_value"]


def ambiguous_identity_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return emails, manager emails and names shared by several investors, with the chosen one and ticket count."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    ambiguous_keys = (
        explode_match_keys(
            models.managed_investors, investor_keys(), "investor_id", "created_at"
        )
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("investor_id", sort_key(most_recent_first())).alias(
                "chosen_investor_id"
            ),
        )
        .where(F.col("candidates") > 1)
    )
    method = F.col("resolution_method")
    matched_key = F.coalesce(
        *(F.when(method == key_type, key) for key_type, key in requester_keys().items())
    )
    tickets_by_key = models.investor_tickets().groupBy(
        method.alias("key_type"), matched_key.alias("key_value")
    )
    return ambiguous_keys.join(
        tickets_by_key.agg(F.count("*").alias("tickets")), _MATCH_KEY_COLUMNS, "left"
    ).fillna(0)


def partner_label_conflicts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return partner pairs where the investor's entity and the ticket's label resolve to different partners."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    investor_partners = models.investor_entities.select(
        "investor_id", F.col("partner_id").alias("chain_partner_id")
    )
    labelled_tickets = with_label_partner(
        models.investor_tickets(),
        match_labels_to_partners(models.ticket_rows(), models.partners),
    )
    pair_keys = ["chain_partner_id", "label_partner_id"]
    ticket_counts = materialize(
        lookup(labelled_tickets, investor_partners, "investor_id")
        .dropna(subset=pair_keys)
        .groupBy(*pair_keys, "investor_id", F.lower("partner_label").alias("label"))
        .count()
    )
    is_conflict = F.col("chain_partner_id") != F.col("label_partner_id")
    label_counts = (
        ticket_counts.where(is_conflict)
        .groupBy(*pair_keys, "label")
        .agg(F.sum("count").alias("uses"))
    )
    top_labels = first_per_key(label_counts, pair_keys, [-F.col("uses"), "label"])
    pair_counts = ticket_counts.groupBy(*pair_keys).agg(
        F.sum("count").alias("tickets"),
        F.count_distinct("investor_id").alias("investors"),
    )
    return (
        with_group_aggregates(
            pair_counts, ["chain_partner_id"], chain_tickets=F.sum("tickets")
        )
        .join(top_labels, pair_keys)
        .select(
            *pair_counts.columns,
            ratio("tickets", "chain_tickets").alias("share"),
            F.col("label").alias("top_label"),
        )
    )


def unresolved_requester_domains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the email domains of tickets that match no investor, with counts and first and last seen times."""
    is_unresolved = F.col("investor_id").isNull()
    unresolved_at = F.when(is_unresolved, F.col("created_at"))
    return (
        ModelCatalog(spark, source_dir, warehouse_dir)
        .requesters()
        .groupBy(email_domain("requester_email").alias("domain"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_unresolved).alias("unresolved_tickets"),
            F.count_distinct(F.when(is_unresolved, F.col("requester_email"))).alias(
                "unresolved_addresses"
            ),
            F.min(unresolved_at).alias("first_seen"),
            F.max(unresolved_at).alias("last_seen"),
        )
        .where(F.col("unresolved_tickets") > 0)
    )


def tickets_before_signup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return tickets created before their matched investor signed up, with the match as of ticket creation."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    pre_signup_tickets = materialize(
        models.investor_tickets(signed_up_at="created_at")
        .where(F.col("created_at") < F.col("signed_up_at"))
        .select(
            "ticket_id",
            "investor_id",
            "resolution_method",
            hours_between("created_at", "signed_up_at").alias("hours_before_signup"),
            "requester_email",
            "requester_name",
            "created_at",
        )
    )
    signups = (
        explode_match_keys(
            models.managed_investors.dropna(subset="created_at"),
            investor_keys(),
            "created_at",
            "investor_id",
        )
        .groupBy(*_MATCH_KEY_COLUMNS, "created_at")
        .agg(F.min("investor_id").alias("investor_id_then"))
    )
    ticket_keys = explode_match_keys(
        pre_signup_tickets, requester_keys(), "created_at", "ticket_id"
    )
    candidate_signups = lookup(
        signups,
        ticket_keys.select(*_MATCH_KEY_COLUMNS).distinct(),
        _MATCH_KEY_COLUMNS,
        "left_semi",
    )
    as_of_matches = as_of_join(
        ticket_keys,
        candidate_signups,
        _MATCH_KEY_COLUMNS,
        "created_at",
        "investor_id_then",
        ["ticket_id"],
    )
    method_priority = F.array_position(
        F.lit(list(RESOLUTION_METHODS)), F.col("key_type")
    )
    matches = as_of_matches.select("ticket_id", "investor_id_then", "key_type").dropna()
    return (
        pre_signup_tickets.drop("requester_email", "requester_name", "created_at")
        .join(
            first_per_key(matches, ["ticket_id"], [method_priority]),
            "ticket_id",
            "left",
        )
        .withColumnRenamed("key_type", "method_then")
        .fillna({"method_then": UNRESOLVED})
    )
