"""Staging and intermediate models exposed as queries over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.models.catalog import ModelCatalog
from deskmart.models.closes import (
    CLOSE_COLUMNS,
    build_nearest_close_spans,
    with_nearest_close,
)
from deskmart.models.geography import GEOGRAPHY_COLUMNS
from deskmart.models.labels import match_labels_to_partners, with_label_partner


def clean_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean tickets with their resolution hours, primary topic and topic category."""
    return ModelCatalog(spark, source_dir).tickets


def clean_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean investor profiles, with blank manager IDs converted to null."""
    return ModelCatalog(spark, source_dir).investors


def clean_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean legal entities with lowercase type and KYC status."""
    return ModelCatalog(spark, source_dir).entities


def clean_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean partner firms with a lowercase type."""
    return ModelCatalog(spark, source_dir).partners


def clean_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean relationship managers with a lowercase email."""
    return ModelCatalog(spark, source_dir).managers


def clean_fund_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean fund closes with a lowercase status."""
    return ModelCatalog(spark, source_dir).closes


def clean_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean countries with their UTC offset in hours."""
    return ModelCatalog(spark, source_dir).countries


def enrich_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every investor with their relationship manager, legal entity and partner."""
    return ModelCatalog(spark, source_dir).enriched_investors


def enrich_fund_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every fund close with its partner name."""
    return ModelCatalog(spark, source_dir).enriched_closes


def resolve_requesters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each ticket's requester to an investor by investor email, then manager email, then name."""
    return ModelCatalog(spark, source_dir).resolved_requesters


def resolve_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the country code and match method for each country spelling entered by investors."""
    return ModelCatalog(spark, source_dir).resolved_countries


def match_partner_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each labelled ticket with the partner that matches its free-text label, if any."""
    models = ModelCatalog(spark, source_dir)
    labelled = models.tickets.where(F.col("partner_label").isNotNull())
    return with_label_partner(
        labelled, match_labels_to_partners(labelled, models.partners)
    ).select(
        "ticket_id",
        "partner_label",
        F.col("label_partner_id").alias("partner_id"),
        F.col("label_partner_name").alias("partner_name"),
    )


def ticket_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each investor ticket's country, region, time zone and local creation hour."""
    tickets = ModelCatalog(spark, source_dir, warehouse_dir).located_tickets()
    return tickets.select("ticket_id", "investor_country_raw", *GEOGRAPHY_COLUMNS)


def nearest_fund_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    ignored_status: str | None = None,
) -> DataFrame:
    """Match each ticket to its partner's nearest fund close, omitting tickets with none within +/- 30 days.

    All closes are considered, including cancelled ones, except those with `ignored_status`.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    closes = models.closes
    if ignored_status is not None:
        closes = closes.where(~F.col("close_status").eqNullSafe(ignored_status))
    matched = with_nearest_close(
        models.fact(), build_nearest_close_spans(closes), "inner"
    )
    return matched.select("ticket_id", "partner_id", "close_id", *CLOSE_COLUMNS)
