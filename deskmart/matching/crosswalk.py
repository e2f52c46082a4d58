"""Crosswalk table mapping each ticket to its platform keys, for write-back to the help desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.matching.fuzzy import build_scored_matches
from deskmart.matching.recovery import (
    build_email_aliases,
    build_identity_clusters,
    build_subject_attribution,
)
from deskmart.models.catalog import ModelCatalog
from deskmart.models.identity import UNRESOLVED
from deskmart.models.labels import match_labels_to_partners, with_label_partner
from deskmart.operators.joins import lookup
from deskmart.session import run_together
from deskmart.storage.scratch import materialize
from deskmart.storage.warehouse import Warehouse


def build_ticket_crosswalk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Write the crosswalk from each source ticket to its best-matching investor, login, person, partner and country.

    Match precedence is: a client named in the subject of a manager's ticket, the exact-match rules, an email alias,
    then an untied scored match of at least `min_confidence`. Each method depends only on the exact matches, so a
    false match cannot propagate. The marts are not modified; `is_changed` flags tickets for which they have a
    different investor or none.
    """
    models = ModelCatalog(spark, source_dir)
    models.pin_requesters(
        "ticket_id",
        "requester_email",
        "requester_name",
        "subject",
        "partner_label",
        "created_at",
    )
    is_confident = (F.col("confidence") >= min_confidence) & F.coalesce(
        F.col("margin") > 0, F.lit(True)
    )
    subject_matches, alias_matches, scored_matches, profiles, labels = run_together(
        spark,
        lambda: materialize(
            build_subject_attribution(models)
            .select("ticket_id", "named_investor_id")
            .dropna()
        ),
        lambda: materialize(
            build_email_aliases(models)
            .where("is_alias")
            .select("requester_email", "investor_id")
        ),
        lambda: materialize(
            build_scored_matches(models)
            .where(is_confident)
            .select("ticket_id", "investor_id")
        ),
        lambda: materialize(_get_investor_profiles(models)),
        lambda: materialize(match_labels_to_partners(models.tickets, models.partners)),
    )
    matches = (
        with_label_partner(
            models.requesters().withColumnRenamed("investor_id", "by_rule"), labels
        )
        .transform(
            lookup, alias_matches.toDF("requester_email", "by_alias"), "requester_email"
        )
        .join(subject_matches.toDF("ticket_id", "by_subject"), "ticket_id", "left")
        .join(scored_matches.toDF("ticket_id", "by_score"), "ticket_id", "left")
    )
    methods = {
        "by_subject": "subject",
        "by_rule": F.col("resolution_method"),
        "by_alias": "alias",
        "by_score": "scored",
    }
    link_method = F.coalesce(
        *(
            F.when(F.col(column).isNotNull(), method)
            for column, method in methods.items()
        ),
        F.lit(UNRESOLVED),
    )
    crosswalk = lookup(
        matches.withColumn("investor_id", F.coalesce(*methods)), profiles, "investor_id"
    ).select(
        "ticket_id",
        link_method.alias("link_method"),
        "investor_id",
        "user_id",
        "person_id",
        F.coalesce("partner_id", "label_partner_id").alias("partner_id"),
        "place_id",
        (~F.col("investor_id").eqNullSafe(F.col("by_rule"))).alias("is_changed"),
    )
    table = Warehouse(spark, warehouse_dir, models.sources.verify_opened).table(
        "analytics", "ticket_crosswalk"
    )
    return table.replace(crosswalk, expected_rows=models.sources["tickets"].count())


def _get_investor_profiles(models: ModelCatalog) -> DataFrame:
    investors_with_country = lookup(
        models.investor_entities,
        models.resolved_countries,
        {"source_country_name": "country"},
    )
    profiles = investors_with_country.join(
        build_identity_clusters(models), "investor_id"
    )
    return profiles.select(
        "investor_id", "user_id", "person_id", "partner_id", "place_id"
    )
