"""Match requesters to investors without an email address, using email-matched tickets as training data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.functions.numbers import added, one_if, coalesce_zero
from deskmart.functions.text import plain_name, without_title
from deskmart.learning.common import TRAINING_CUTOFF, build_feature_vector, save_model
from deskmart.matching.fuzzy import expand_blocking_keys
from deskmart.models.catalog import ModelCatalog
from deskmart.models.identity import most_recent_first
from deskmart.models.labels import match_labels_to_partners, with_label_partner
from deskmart.operators.edit_distance import find_similar_strings
from deskmart.operators.joins import first_per_key, lookup
from deskmart.storage.scratch import materialize

_BLOCKING_KEYS = ["name", "pool_partner_id"]

# The default weights rank a current profile above any amount of past activity.
_UNTRAINED_WEIGHTS = {"current_profile": 100.0, "activity": 1.0}


def learned_requester_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on email-matched tickets before `cutoff` and predict the investor for later ones without using email.

    A logistic regression scores candidates on name similarity, whether the partner label matches the investor's
    partner, name frequency and the investor's past activity. Tickets with no similar investor name get a null
    prediction.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    tickets = _get_labelled_tickets(models, cutoff)
    history = tickets.dropna(subset="answer")
    variants = _build_name_variants(models, history)
    name_matches = lookup(
        tickets, _find_candidate_names(tickets, variants), "typed", "inner"
    )
    unlabelled = name_matches.where(F.col("answer").isNull())
    training = materialize(
        _candidates(name_matches.dropna(subset="answer"), variants, _UNTRAINED_WEIGHTS)
    ).select(
        build_feature_vector(_build_features()).alias("features"),
        one_if(F.col("investor_id") == F.col("answer")).alias("label"),
    )
    if training.where(F.col("label") == 1).isEmpty():
        fallback_score = 1 / (F.col("namesakes") + F.col("distance") + 1)
        scored = _candidates(unlabelled, variants, _UNTRAINED_WEIGHTS).withColumn(
            "confidence", fallback_score
        )
    else:
        model = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-4, family="binomial"
        ).fit(training)
        save_model(models.warehouse, "requester_match", model)
        weights = dict(zip(_build_features(), model.coefficients.toArray().tolist()))
        candidates = _candidates(unlabelled, variants, weights).withColumn(
            "features", build_feature_vector(_build_features())
        )
        scored = model.transform(candidates).withColumn(
            "confidence", vector_to_array("probability")[1]
        )

    scores = scored.select("ticket_id", "investor_id", "confidence", "signed_up_at")
    best_matches = first_per_key(
        scores,
        ["ticket_id"],
        [-F.col("confidence"), *most_recent_first("signed_up_at")],
    )
    return (
        tickets.where(F.col("answer").isNull())
        .join(best_matches, "ticket_id", "left")
        .select(
            "ticket_id",
            F.col("investor_id").alias("predicted_investor_id"),
            "confidence",
        )
    )


def _get_labelled_tickets(models: ModelCatalog, cutoff: date) -> DataFrame:
    """Return email-matched tickets with normalised name and label partner. `answer` is set only before `cutoff`."""
    matched = (
        models.requesters()
        .where(F.col("resolution_method") == "email")
        .dropna(subset="created_at")
    )
    given_name_first = F.regexp_replace(
        without_title("requester_name"), r"^([^,]+),(.+)$", "$2 $1"
    )
    return materialize(
        with_label_partner(
            matched, match_labels_to_partners(models.ticket_rows(), models.partners)
        ).select(
            "ticket_id",
            plain_name(given_name_first).alias("typed"),
            F.col("label_partner_id").alias("partner_id"),
            F.when(to_calendar_date("created_at") < cutoff, F.col("investor_id")).alias(
                "answer"
            ),
        )
    )


def _build_name_variants(models: ModelCatalog, history: DataFrame) -> DataFrame:
    """Return each investor's `name` variants (full name, initial and surname) with their ranking attributes."""
    ticket_counts = history.groupBy(F.col("answer").alias("investor_id")).count()
    email_owners = models.directory.addresses.where(
        F.col("key_type") == "email"
    ).select("investor.investor_id", F.lit(True).alias("owner"))
    abbreviated = F.regexp_replace("full", r"^(\S)\S* ", "$1. ")
    return materialize(
        models.investor_entities.dropna(subset="full_name")
        .join(ticket_counts, "investor_id", "left")
        .join(email_owners, "investor_id", "left")
        .withColumn("full", plain_name("full_name"))
        .select(
            F.explode(F.array_distinct(F.array("full", abbreviated))).alias("name"),
            "investor_id",
            "partner_id",
            F.col("created_at").alias("signed_up_at"),
            F.col("owner").isNotNull().alias("is_current_profile"),
            coalesce_zero("count").alias("past_tickets"),
        )
    )


def _find_candidate_names(tickets: DataFrame, variants: DataFrame) -> DataFrame:
    """Match each `typed` name to every `name` within two edits, with its `distance` and frequency (`namesakes`)."""
    name_counts = variants.groupBy("name").agg(F.count("*").alias("namesakes"))
    return materialize(
        lookup(
            find_similar_strings(tickets, "typed", variants, "name"),
            name_counts,
            "name",
        )
    )


def _candidates(
    name_matches: DataFrame, variants: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return a shortlist of investors per ticket and matched name that includes the best match under `weights`.

    Investors with the same name differ only in profile score and in whether they belong to the label's partner. So
    the best match is either that partner's top investor or one of the two highest-scoring per-partner top investors.
    """
    profile_score = added(
        weights[name] * value.cast("double")
        for name, value in _build_profile_features(F.col("past_tickets")).items()
    )
    sort_order = [-profile_score, *most_recent_first("signed_up_at")]
    top_per_partner = first_per_key(variants, ["name", "partner_id"], sort_order)
    top_per_partner = top_per_partner.withColumnRenamed("partner_id", "own_partner_id")
    partner_pool = top_per_partner.dropna(subset="own_partner_id").withColumn(
        "pool_partner_id", F.col("own_partner_id")
    )
    rank = F.row_number().over(Window.partitionBy("name").orderBy(*sort_order))
    global_pool = (
        top_per_partner.withColumn("place", rank).where("place <= 2").drop("place")
    )
    shortlist = partner_pool.unionByName(global_pool, allowMissingColumns=True)
    candidates = lookup(
        expand_blocking_keys(name_matches, ["partner_id"]),
        shortlist,
        _BLOCKING_KEYS,
        "inner",
        nulls_match=True,
    )
    # A global candidate who belongs to the label's partner is also matched through the partner pool.
    is_duplicate = F.col("pool_partner_id").isNull() & (
        F.col("own_partner_id") == F.col("partner_id")
    )
    return candidates.where(~F.coalesce(is_duplicate, F.lit(False)))


def _build_profile_features(past_tickets: Column) -> dict[str, Column]:
    return {
        "current_profile": F.col("is_current_profile"),
        "activity": F.log1p(past_tickets),
    }


def _build_features() -> dict[str, Column]:
    # Avoid target leakage: a training ticket is counted in its investor's past tickets, but a scored one never is.
    other_tickets = F.col("past_tickets") - one_if(
        F.col("investor_id") == F.col("answer")
    )
    return {
        "one_edit": F.col("distance") == 1,
        "two_edits": F.col("distance") == 2,
        "by_initial": F.col("name").substr(2, 1) == ".",
        "namesakes": F.log("namesakes"),
        "same_partner": F.col("partner_id") == F.col("own_partner_id"),
        "has_label_partner": F.col("partner_id").isNotNull(),
        **_build_profile_features(other_tickets),
    }
