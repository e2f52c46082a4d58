"""The ticket fact table: the system of record, with one row per ticket, matched to an investor or not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.functions.records import (
    build_digest_columns,
    pack_columns,
    unpack_columns,
)
from deskmart.models.identity import InvestorDirectory, match_columns, requester_keys
from deskmart.models.labels import with_label_partner
from deskmart.operators.joins import lookup
from deskmart.operators.key_filter import KeyFilter
from deskmart.storage.scratch import materialize
from deskmart.storage.shards import SHARD, DateShards, list_shards_by

FACT_COLUMNS = (
    "ticket_id",
    "created_date_key",
    "investor_id",
    "entity_id",
    "partner_id",
    "requester_type",
    "resolution_method",
    "has_relationship_manager",
    "requester_email",
    "requester_name",
    "investor_name",
    "country",
    "entity_name",
    "entity_type",
    "kyc_status",
    "partner_name",
    "partner_type",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "tags",
    "primary_topic",
    "topic_category",
    "partner_label",
    "resolution_hours",
)

_REQUESTER_DIGEST_COLUMNS = ("_requester_0", "_requester_1")
_INVESTOR_DIGEST_COLUMNS = ("_investor_0", "_investor_1")


def investor_context(profiles: DataFrame) -> DataFrame:
    """Select the fact table's investor attributes from clean investors enriched with entity and partner."""
    return profiles.select(
        "investor_id",
        F.col("full_name").alias("investor_name"),
        "country",
        F.col("relationship_manager_id").isNotNull().alias("has_relationship_manager"),
        "entity_id",
        "entity_name",
        "entity_type",
        "kyc_status",
        "partner_id",
        "partner_name",
        "partner_type",
    )


def ticket_fact(
    tickets: DataFrame,
    directory: InvestorDirectory,
    context: DataFrame,
    labels: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows from clean tickets, appending the ticket columns listed in `extra_cols`.

    The partner comes from the investor's entity, falling back to the free-text partner label.
    The wide investor context is joined last so that the earlier joins shuffle narrow rows.
    """
    labelled = with_label_partner(directory.identify(tickets), labels)
    return _build_fact_rows(lookup(labelled, context, "investor_id"), extra_cols)


def build_sharded_fact(
    tickets: DateShards,
    directory: InvestorDirectory,
    context: DataFrame,
    labels: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DateShards:
    """Build the `ticket_fact` rows, sharded for writing. `context` is read more than once, so materialize it first.

    Each distinct email is matched once. Names are looked up only for tickets whose email may be unmatched, and labels
    only for tickets that may have no partner.
    """
    is_unmatched = F.col("key_type").isNull()
    digest_col = _REQUESTER_DIGEST_COLUMNS[0]
    email_digest, name_digest = (
        _requester_digests(method)[digest_col] for method in ("email", "name")
    )
    by_email = _match_distinct_keys(tickets.source, "email", directory.addresses)
    needs_name = KeyFilter.of(by_email.where(is_unmatched).select(digest_col)).passes(
        email_digest
    )
    by_name = _match_distinct_keys(
        tickets.source.where(needs_name),
        "name",
        directory.names.withColumn("key_type", F.lit("name")),
    )
    matched = by_email.unionByName(by_name).where(~is_unmatched)

    profiles = context.withColumns(build_digest_columns("_investor", "investor_id"))
    no_partner_filter = KeyFilter.of(
        profiles.where("investor_id is null or partner_id is null").select(
            *_INVESTOR_DIGEST_COLUMNS
        )
    )
    fallback_keys = matched.where(
        no_partner_filter.passes(*_INVESTOR_DIGEST_COLUMNS)
    ).unionByName(by_name.where(is_unmatched))
    fallback_filter = KeyFilter.of(materialize(fallback_keys.select(digest_col)))
    needs_label = fallback_filter.passes(email_digest) | fallback_filter.passes(
        name_digest
    )

    records = profiles.dropna(subset="investor_id").select(
        *_INVESTOR_DIGEST_COLUMNS, pack_columns(context.columns).alias("_record")
    )
    shard_matches = (
        lookup(matched, records, _INVESTOR_DIGEST_COLUMNS)
        .drop(*_INVESTOR_DIGEST_COLUMNS)
        .withColumn(SHARD, F.explode(SHARD))
    )
    return (
        _join_preferred_match(tickets, shard_matches)
        .extend(
            ["partner_label"], lambda df: with_label_partner(df, labels), needs_label
        )
        .map(
            lambda df: unpack_columns(df, "_record", context.dtypes).withColumns(
                match_columns(F.col("key_type"))
            )
        )
        .map(lambda df: _build_fact_rows(df, [*extra_cols, SHARD]))
    )


def _requester_digests(method: str) -> dict[str, Column]:
    return build_digest_columns("_requester", F.lit(method), requester_keys()[method])


def _match_distinct_keys(
    tickets: DataFrame, method: str, entries: DataFrame
) -> DataFrame:
    """Return each distinct requester key with its shards and, if found in `entries`, its `key_type` and investor.

    Keys are unique on both sides, so there is no skew and the join can reuse the aggregation's partitioning.
    """
    distinct_keys = list_shards_by(tickets, requester_keys()[method].alias("key_value"))
    joined = distinct_keys.join(
        entries.withColumns(build_digest_columns("_investor", "investor.investor_id")),
        "key_value",
        "left",
    )
    hashed = joined.withColumns(
        build_digest_columns("_requester", F.lit(method), "key_value")
    )
    return materialize(
        hashed.select(
            SHARD, *_REQUESTER_DIGEST_COLUMNS, "key_type", *_INVESTOR_DIGEST_COLUMNS
        )
    )


def _join_preferred_match(tickets: DateShards, matches: DataFrame) -> DateShards:
    """Join each ticket to its email match, falling back to its name match. Both joins reuse the same shuffle."""
    email_renames = {"key_type": "_address_type", "_record": "_address_record"}
    name_digests = {
        key: F.when(F.col("key_type").isNull(), value)
        for key, value in _requester_digests("name").items()
    }
    return (
        tickets.map(lambda df: df.withColumns(_requester_digests("email")))
        .join(matches, _REQUESTER_DIGEST_COLUMNS)
        .map(lambda df: df.withColumns(name_digests).withColumnsRenamed(email_renames))
        .join(matches, _REQUESTER_DIGEST_COLUMNS)
        .map(
            lambda df: df.withColumns(
                {
                    column: F.coalesce(email_col, column)
                    for column, email_col in email_renames.items()
                }
            )
        )
    )


def _build_fact_rows(matched: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    has_entity_partner = F.col("partner_id").isNotNull()
    return matched.withColumns(
        {
            "created_date_key": to_calendar_date("created_at"),
            "has_relationship_manager": F.coalesce(
                "has_relationship_manager", F.lit(False)
            ),
            "partner_id": F.coalesce("partner_id", "label_partner_id"),
            "partner_name": F.when(has_entity_partner, F.col("partner_name")).otherwise(
                F.col("label_partner_name")
            ),
        }
    ).select(*FACT_COLUMNS, *extra_cols)
