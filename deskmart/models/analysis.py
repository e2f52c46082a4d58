"""The denormalized analysis table: one row per investor ticket with all its context, so queries need no joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import is_weekend, month_name, weekday_name
from deskmart.functions.records import build_digest_columns
from deskmart.models.closes import CLOSE_COLUMNS, with_nearest_close
from deskmart.models.geography import (
    GEOGRAPHY_COLUMNS,
    with_geography,
    with_local_hour,
    with_place,
)
from deskmart.operators.joins import PREFILTER, lookup
from deskmart.operators.key_filter import filter_by_keys
from deskmart.operators.ordered import OrderedGroups, group_size, position
from deskmart.storage.scratch import materialize
from deskmart.storage.shards import SHARD, DateShards

_TICKET_COLUMNS = (
    "ticket_id",
    "requester_email",
    "requester_name",
    "subject",
    "status",
    "priority",
    "tags",
    "primary_topic",
    "topic_category",
    "partner_label",
    "created_at",
    "resolved_at",
    "resolution_hours",
)
_REQUESTER_COLUMNS = (
    "investor_id",
    "investor_name",
    "investor_country_raw",
    "entity_id",
    "entity_name",
    "entity_type",
    "kyc_status",
    "partner_id",
    "partner_name",
    "partner_type",
    "requester_type",
    "resolution_method",
    "has_relationship_manager",
)
_CALENDAR_COLUMNS = {
    "created_day_of_week": weekday_name,
    "created_month": F.month,
    "created_month_name": month_name,
    "created_quarter": F.quarter,
    "created_year": F.year,
    "created_on_weekend": is_weekend,
}
_HISTORY_COLUMNS = (
    "investor_lifetime_ticket_count",
    "is_repeat_investor",
    "ticket_rank_for_investor",
)

ANALYSIS_COLUMNS = (
    *_TICKET_COLUMNS,
    *_REQUESTER_COLUMNS,
    *GEOGRAPHY_COLUMNS,
    *CLOSE_COLUMNS,
    *_CALENDAR_COLUMNS,
    *_HISTORY_COLUMNS,
)

# Fact columns that the analysis table uses as sort and join keys, and which therefore determine its rows.
KEY_FACT_COLUMNS = (
    "ticket_id",
    "created_at",
    "created_date_key",
    "investor_id",
    "partner_id",
    "country",
)


def filter_investor_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets matched to an investor. The rest come from help desk staff or unknown requesters."""
    return tickets.where(F.col("investor_id").isNotNull())


def with_history(
    tickets: DataFrame, investor_keys: Sequence[str] = ("investor_id",)
) -> DataFrame:
    """Count tickets per `investor_keys` group and rank them by creation time, nulls last."""
    order_by = [F.col("created_at").isNull(), "created_at", "ticket_id"]
    return (
        OrderedGroups.of(filter_investor_tickets(tickets), investor_keys, order_by)
        .with_columns(
            investor_lifetime_ticket_count=group_size(),
            ticket_rank_for_investor=position(),
        )
        .rows()
    )


def get_day_with_history(fact: DataFrame, day: date) -> DataFrame:
    """Return the rows of `with_history(fact)` created on `day`, without sorting the other days.

    Other days contribute only two counts per investor, computed from a single column of the fact table.
    """
    created_date = F.col("created_date_key")
    day_tickets = filter_investor_tickets(fact).where(created_date == day)
    counts = (
        filter_by_keys(fact, materialize(day_tickets.select("investor_id").distinct()))
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("all_tickets"),
            F.count_if(created_date < day).alias("earlier_tickets"),
        )
    )
    return lookup(with_history(day_tickets), counts, "investor_id").select(
        *fact.columns,
        F.col("all_tickets").alias("investor_lifetime_ticket_count"),
        (F.col("earlier_tickets") + F.col("ticket_rank_for_investor")).alias(
            "ticket_rank_for_investor"
        ),
    )


def ticket_analysis(
    ranked_fact: DataFrame, places: DataFrame, close_spans: DataFrame
) -> DataFrame:
    """Build analysis rows, with `created_date_key` as the last column, from fact rows with investor history."""
    return _build_analysis_rows(
        with_geography(with_nearest_close(ranked_fact, close_spans), places)
    )


def build_sharded_analysis(
    fact: DateShards, places: DataFrame, close_spans: DataFrame
) -> DateShards:
    """Build write-ready analysis shards from a full stored fact table, shuffling only the sort and join keys."""
    investor_digest = build_digest_columns("_investor", "investor_id")
    partner_digest = build_digest_columns("_partner", "partner_id")
    ranked = with_history(
        fact.source.select("ticket_id", "investor_id", "created_at", SHARD).withColumns(
            investor_digest
        ),
        list(investor_digest),
    )
    partner_tickets = fact.source.dropna(
        subset=["investor_id", "partner_id"]
    ).withColumns(partner_digest)
    lookup_keys = partner_tickets.select(
        SHARD, "created_date_key", *partner_digest
    ).distinct()
    closes = with_nearest_close(
        lookup_keys,
        close_spans.withColumns(partner_digest),
        PREFILTER,
        list(partner_digest),
    )
    return (
        fact.map(lambda df: filter_investor_tickets(df).withColumns(partner_digest))
        .join(ranked.drop("investor_id", "created_at", *investor_digest), ["ticket_id"])
        .join(closes, ["created_date_key", *partner_digest])
        .extend(["country"], lambda country_names: with_place(country_names, places))
        .map(lambda df: _build_analysis_rows(with_local_hour(df), SHARD))
    )


def _build_analysis_rows(enriched_fact: DataFrame, *extra_cols: str) -> DataFrame:
    calendar_cols = {
        name: derive(F.col("created_date_key"))
        for name, derive in _CALENDAR_COLUMNS.items()
    }
    derived = enriched_fact.withColumns(
        calendar_cols
        | {"is_repeat_investor": F.col("investor_lifetime_ticket_count") > 1}
    )
    return derived.select(*ANALYSIS_COLUMNS, "created_date_key", *extra_cols)
