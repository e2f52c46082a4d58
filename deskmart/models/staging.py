"""Staging models: clean each raw source independently of the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between, utc_offset_hours
from deskmart.functions.text import blank_to_null, folded
from deskmart.functions.topics import primary_topic, topic_category
from deskmart.operators.joins import first_per_key


def _clean_text_columns(
    df: DataFrame,
    *,
    trim: Sequence[str] = (),
    fold: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Trim free text, lowercase emails and codes, and convert blank optional values to null."""
    rules = ((F.trim, trim), (folded, fold), (blank_to_null, optional))
    return df.withColumns(
        {column: clean(column) for clean, columns in rules for column in columns}
    )


def tickets(raw: DataFrame) -> DataFrame:
    """Clean tickets and derive their resolution time and topic. Other columns pass through unchanged."""
    cleaned = _clean_text_columns(
        raw,
        trim=["requester_name", "subject", "tags"],
        fold=["requester_email", "status", "priority"],
        optional=["partner_label"],
    )
    return cleaned.withColumns(
        {
            "resolution_hours": hours_between("created_at", "resolved_at"),
            "primary_topic": primary_topic("tags"),
            "topic_category": topic_category("tags"),
        }
    )


def investors(raw: DataFrame) -> DataFrame:
    """Clean investor profiles."""
    return _clean_text_columns(
        raw,
        trim=["full_name", "country"],
        fold=["email"],
        optional=["relationship_manager_id"],
    )


def entities(raw: DataFrame) -> DataFrame:
    """Clean legal entities."""
    return _clean_text_columns(
        raw, trim=["entity_name"], fold=["entity_type", "kyc_status"]
    )


def partners(raw: DataFrame) -> DataFrame:
    """Clean partner firms."""
    return _clean_text_columns(raw, trim=["partner_name"], fold=["partner_type"])


def managers(raw: DataFrame) -> DataFrame:
    """Clean relationship managers."""
    return _clean_text_columns(
        raw.withColumnRenamed("name", "rm_name"), trim=["rm_name"], fold=["email"]
    )


def fund_closes(raw: DataFrame) -> DataFrame:
    """Clean fund closes."""
    return _clean_text_columns(raw, trim=["fund_name"], fold=["close_status"])


def status_changes(raw: DataFrame) -> DataFrame:
    """Clean status changes. Duplicate rows are kept."""
    return _clean_text_columns(raw, fold=["status"])


def countries(raw: DataFrame) -> DataFrame:
    """Clean countries, deduplicate by country code and add the UTC offset in hours."""
    cleaned = _clean_text_columns(
        raw, trim=[column for column in raw.columns if column != "cca3"]
    ).withColumns(
        {
            "raw_code": F.col("cca3"),
            "cca3": F.upper(F.trim("cca3")),
            "cca2": F.upper("cca2"),
            "timezone_offset_hours": utc_offset_hours("primary_timezone"),
        }
    )
    return first_per_key(cleaned, ["cca3"], ["raw_code"]).drop("raw_code")
