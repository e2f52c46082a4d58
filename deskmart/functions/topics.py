"""Ticket topic and category classification based on comma-separated tags."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column
from deskmart.functions.text import folded

OTHER = "other"

# Topics in descending priority order; a ticket that matches several is assigned the first.
TOPICS = (
    "kyc",
    "commitment",
    "payment",
    "e-signature",
    "documents",
    "onboarding",
    "fund-info",
    "portal",
    "access",
    "account",
)

# Business categories and their topics, also in descending priority order. Here any compliance tag takes precedence
# over close-critical tags, so "onboarding,payment" has the topic payment and the category compliance.
CATEGORIES = {
    "compliance": ("kyc", "onboarding"),
    "close_critical": ("commitment", "payment", "e-signature", "documents"),
    "pre_investment": ("fund-info",),
    "platform": ("portal", "access", "account"),
}

ALL_TOPICS = (*TOPICS, OTHER)
ALL_CATEGORIES = (*CATEGORIES, OTHER)

_TOPIC_TO_CATEGORY = {
    topic: category for category, topics in CATEGORIES.items() for topic in topics
}


def _first_matching_label(
    labels: Mapping[str, str], predicate: Callable[[str], Column]
) -> Column:
    return F.coalesce(
        *(F.when(predicate(topic), label) for topic, label in labels.items()),
        F.lit(OTHER),
    )


def primary_topic(tags: ColumnOrName) -> Column:
    """Return the highest-priority topic in the tags, using a case-sensitive substring match."""
    return _first_matching_label(
        {topic: topic for topic in TOPICS}, column(tags).contains
    )


def topic_category(tags: ColumnOrName) -> Column:
    """Return the highest-priority category with a topic that is a substring of the tags."""
    return _first_matching_label(_TOPIC_TO_CATEGORY, column(tags).contains)


def tag_category(tag: ColumnOrName) -> Column:
    """Return the category of a single normalised tag, using an exact match."""
    return _first_matching_label(_TOPIC_TO_CATEGORY, lambda topic: column(tag) == topic)


def tag_list(tags: ColumnOrName) -> Column:
    """Return the distinct normalised tags in order of first appearance."""
    return F.array_distinct(F.array_remove(F.split(folded(tags), " *, *"), ""))
