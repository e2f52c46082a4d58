"""Record linkage from ticket history and investor profiles, to recover links that the exact-match rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.models.catalog import ModelCatalog
from deskmart.models.identity import UNRESOLVED, explode_match_keys
from deskmart.operators.graphs import Graph, connected_components
from deskmart.operators.joins import lookup, sort_key, tiled_join, with_group_aggregates
from deskmart.operators.substrings import find_phrase_occurrences
from deskmart.storage.scratch import materialize, materialize_all

# Minimum number of supporting tickets for an email address to count as an investor's alias. None may conflict.
MIN_ALIAS_TICKETS = 2


def manager_ticket_attribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each ticket from a manager's address, find which of their investors is named in the subject.

    The exact-match rules attribute these tickets to the manager's newest investor. A ticket is `reassigned`
    if its subject names exactly one of the manager's investors and that investor differs from the default.
    """
    return build_subject_attribution(ModelCatalog(spark, source_dir, warehouse_dir))


def build_subject_attribution(models: ModelCatalog) -> DataFrame:
    """Build the result of `manager_ticket_attribution` from an existing catalog."""
    manager_tickets = models.requesters().where(
        F.col("resolution_method") == "rm_email"
    )
    tickets, clients = materialize_all(
        manager_tickets.select(
            "ticket_id",
            F.col("investor_id").alias("default_investor_id"),
            F.col("requester_email").alias("rm_email"),
            F.lower("subject").alias("subject"),
        ),
        models.managed_investors.where(
            F.col("rm_email").isNotNull() & (F.col("full_name") != "")
        )
        .groupBy("rm_email", F.lower("full_name").alias("name"))
        .agg(
            F.count("*").alias("namesakes"), F.min("investor_id").alias("investor_id")
        ),
    )
    subject_matches = (
        find_phrase_occurrences(
            tickets.drop("default_investor_id"),
            "subject",
            clients,
            "name",
            ["rm_email"],
        )
        .groupBy("ticket_id")
        .agg(
            F.sum("namesakes").alias("named"), F.min("investor_id").alias("investor_id")
        )
    )
    unique_match_id = F.when(F.col("named") == 1, F.col("investor_id"))
    return tickets.join(subject_matches, "ticket_id", "left").select(
        "ticket_id",
        "default_investor_id",
        coalesce_zero("named").alias("named_investors"),
        unique_match_id.alias("named_investor_id"),
        F.coalesce(unique_match_id != F.col("default_investor_id"), F.lit(False)).alias(
            "reassigned"
        ),
    )


def requester_email_aliases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return unregistered email addresses that have tickets matched by name, with their unresolved ticket counts."""
    return build_email_aliases(ModelCatalog(spark, source_dir, warehouse_dir))


def build_email_aliases(models: ModelCatalog) -> DataFrame:
    """Build the result of `requester_email_aliases` from an existing catalog."""
    method = F.col("resolution_method")
    ticket_counts = (
        models.requesters()
        .where(F.col("requester_email").contains("@") & method.isin("name", UNRESOLVED))
        .groupBy("requester_email", "investor_id")
        .count()
    )
    is_match = F.col("investor_id").isNotNull()
    matched_count = F.when(is_match, F.col("count"))
    email_stats = ticket_counts.groupBy("requester_email").agg(
        F.min_by(
            "investor_id", F.when(is_match, sort_key([-matched_count, "investor_id"]))
        ).alias("investor_id"),
        F.max(matched_count).alias("supporting_tickets"),
        (F.sum(matched_count) - F.max(matched_count)).alias("conflicting_tickets"),
        (F.sum("count") - F.sum(matched_count)).alias("unresolved_tickets"),
    )
    is_alias = (F.col("supporting_tickets") >= MIN_ALIAS_TICKETS) & (
        F.col("conflicting_tickets") == 0
    )
    return email_stats.dropna(subset="investor_id").withColumn("is_alias", is_alias)


def entity_address_pairs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return pairs of email addresses whose tickets all belong to the same entity, suggesting one person uses both.

    Only tickets matched by the investor's own email or name count, because a manager writes for many entities.
    `same_investor` is true if at least one investor has tickets from both addresses.
    """
    ticket_counts = materialize(
        ModelCatalog(spark, source_dir, warehouse_dir)
        .fact()
        .where(
            F.col("resolution_method").isin("email", "name")
            & F.col("requester_email").contains("@")
        )
        .dropna(subset="entity_id")
        .groupBy(F.col("requester_email").alias("email"), "entity_id", "investor_id")
        .count()
    )
    single_entity_emails = (
        ticket_counts.groupBy("email")
        .agg(
            F.min("entity_id").alias("entity_id"),
            F.max("entity_id").alias("last"),
            F.sum("count").alias("tickets"),
        )
        .where("entity_id = last")
    )
    candidate_emails = materialize(
        with_group_aggregates(
            single_entity_emails, ["entity_id"], addresses=F.count("*")
        ).where("addresses > 1")
    )
    investor_emails = lookup(
        ticket_counts, candidate_emails.select("email"), "email", "left_semi"
    )

    def build_email_pairs(
        df: DataFrame, join_keys: list[str], *value_cols: str
    ) -> DataFrame:
        left, right = (
            df.select(
                *join_keys,
                *(F.col(name).alias(f"{name}_{side}") for name in value_cols),
            )
            for side in "ab"
        )
        return tiled_join(left, right, join_keys).where("email_a < email_b")

    same_investor_pairs = (
        build_email_pairs(investor_emails, ["investor_id"], "email")
        .groupBy("email_a", "email_b")
        .count()
    )
    return (
        build_email_pairs(
            candidate_emails, ["entity_id", "addresses"], "email", "tickets"
        )
        .join(same_investor_pairs.hint("merge"), ["email_a", "email_b"], "left")
        .select(
            *("email_a", "email_b", "entity_id", "tickets_a", "tickets_b"),
            F.col("addresses").alias("entity_addresses"),
            F.col("count").isNotNull().alias("same_investor"),
        )
    )


def investor_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster investor profiles by person, using connected components over shared emails and logins."""
    return build_identity_clusters(ModelCatalog(spark, source_dir))


def build_identity_clusters(models: ModelCatalog) -> DataFrame:
    """Build the result of `investor_identity_clusters` from an existing catalog."""
    investors = models.investors
    match_keys = {"email": F.col("email"), "login": F.col("user_id")}
    investor_keys = explode_match_keys(investors, match_keys, "investor_id").where(
        F.col("key_value") != ""
    )
    key_cols = ["key_type", "key_value"]
    # Linking each investor to the key's minimum investor ID connects them all without generating every pair.
    key_stats = investor_keys.groupBy(*key_cols).agg(
        F.min("investor_id").alias("dst"), F.count("*").alias("holders")
    )
    edges = lookup(
        investor_keys, key_stats.where(F.col("holders") > 1), key_cols, "inner"
    )
    graph = Graph.of(edges.select(F.col("investor_id").alias("src"), "dst"))
    clusters = graph.named_groups(connected_components(graph.edges)).withColumnRenamed(
        "node", "investor_id"
    )
    return investors.join(clusters, "investor_id", "left").select(
        "investor_id",
        F.coalesce("group", "investor_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("profiles"),
    )
