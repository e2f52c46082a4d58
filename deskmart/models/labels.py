"""Match the free-text partner labels on tickets to partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import lookup, union_all
from deskmart.operators.substrings import find_occurrences
from deskmart.storage.scratch import materialize_all

# Shorter labels are too ambiguous to match on their first word alone.
MIN_LENGTH_FOR_FIRST_WORD = 3


def match_labels_to_partners(tickets: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the best partner for each distinct lowercased `label` in clean tickets, omitting unmatched labels.

    A partner matches if the label contains its name, its name contains the label, or its name starts with the
    label's first word. The shortest name is selected as the closest match.
    """
    rank = F.struct(
        F.length("partner_name").alias("length"), "partner_name", "partner_id"
    )
    labels, names = materialize_all(
        tickets.select(F.lower("partner_label").alias("label")).dropna().distinct(),
        _select_best_partner(
            partners.select(
                F.lower("partner_name").alias("name"), rank.alias("partner")
            ).dropna(),
            "name",
        ),
    )

    matches = (
        find_occurrences(labels, "label", names, "name", sift=True),
        find_occurrences(names, "name", labels, "label", sift=True),
        _match_by_first_word(labels, names),
    )
    return _select_best_partner(
        union_all(match.select("label", "partner") for match in matches), "label"
    ).select(
        "label",
        F.col("partner.partner_id").alias("label_partner_id"),
        F.col("partner.partner_name").alias("label_partner_name"),
    )


def with_label_partner(tickets: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `label_partner_id` and `label_partner_name` from the result of `match_labels_to_partners`."""
    return lookup(tickets, matches, {"label": F.lower("partner_label")})


def _select_best_partner(candidates: DataFrame, key: str) -> DataFrame:
    return candidates.groupBy(key).agg(F.min("partner").alias("partner"))


def _first_word(text_col: str) -> Column:
    return F.substring_index(text_col, " ", 1)


def _match_by_first_word(labels: DataFrame, names: DataFrame) -> DataFrame:
    """Join each label's first word to name prefixes, deduplicated first because related firms share a first word."""
    exploded = names.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(_first_word("name"))))
    )
    prefixes = _select_best_partner(
        exploded.withColumn("beginning", F.left("name", "cut")), "beginning"
    )
    eligible_labels = labels.where(F.length("label") >= MIN_LENGTH_FOR_FIRST_WORD)
    return lookup(
        eligible_labels, prefixes, {"beginning": _first_word("label")}, "inner"
    )
