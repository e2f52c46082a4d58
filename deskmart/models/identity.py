"""Identity resolution: match ticket requesters to investors.

The help desk shares no join key with the platform, so requesters are matched by investor email, then by
relationship manager email, then by name. If several investors share a match key, the most recent profile
is used. This depends only on investor data, so keys are deduplicated up front. Tickets then need just two
lookups, which avoids a many-to-many join between tickets and investors on a manager's email.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import latest_first_sort_key
from deskmart.functions.text import without_title
from deskmart.operators.joins import first_per_key, lookup, union_all
from deskmart.operators.key_filter import filter_by_keys
from deskmart.storage.scratch import materialize_all

UNRESOLVED = "unresolved"
RESOLUTION_METHODS = ("email", "rm_email", "name", UNRESOLVED)
REQUESTER_TYPES = ("investor", UNRESOLVED)
IDENTITY_COLUMNS = ("investor_id", "requester_type", "resolution_method")


def investor_keys() -> dict[str, Column]:
    """Return each method's match key for clean investors joined to their managers, in priority order."""
    return {
        "email": F.col("email"),
        "rm_email": F.col("rm_email"),
        "name": F.lower("full_name"),
    }


def requester_keys() -> dict[str, Column]:
    """Return each method's match key for clean tickets, in priority order."""
    email = F.col("requester_email")
    return {
        "email": email,
        "rm_email": email,
        "name": F.lower(without_title("requester_name")),
    }


def match_columns(method: Column) -> dict[str, Column]:
    """Derive `requester_type` and `resolution_method` from `method`, which is null for unmatched tickets."""
    return {
        "requester_type": F.when(method.isNull(), UNRESOLVED).otherwise("investor"),
        "resolution_method": F.coalesce(method, F.lit(UNRESOLVED)),
    }


def explode_match_keys(
    df: DataFrame, keys: dict[str, Column], *columns: Column | str
) -> DataFrame:
    """Explode each row into one row per non-null key, with `key_type`, `key_value` and the given columns."""
    entries = (
        F.struct(F.lit(key_type).alias("key_type"), key.alias("key_value"))
        for key_type, key in keys.items()
    )
    return df.select(F.inline(F.array(*entries)), *columns).where(
        F.col("key_value").isNotNull()
    )


def most_recent_first(signup_col: str = "created_at") -> list[Column]:
    """Return sort keys that order investors newest first, then by ID. Null timestamps count as the newest."""
    return [latest_first_sort_key(signup_col), F.col("investor_id")]


def filter_candidate_investors(investors: DataFrame, tickets: DataFrame) -> DataFrame:
    """Keep investors that share a match key with any ticket. This does not change those tickets' matches."""
    ticket_keys = explode_match_keys(tickets, requester_keys()).distinct()
    candidates = lookup(
        explode_match_keys(investors, investor_keys(), "investor_id"),
        ticket_keys,
        ticket_keys.columns,
        "left_semi",
    )
    return investors.join(candidates, "investor_id", "left_semi")


class InvestorDirectory(NamedTuple):
    """Lookup tables that map each email address and each name to its highest-priority investor."""

    addresses: DataFrame
    names: DataFrame

    @classmethod
    def of(cls, investors: DataFrame, **attributes: str) -> InvestorDirectory:
        """Index clean investors joined to their managers. `attributes` maps output names to investor columns."""
        attribute_cols = (
            F.col(source).alias(name) for name, source in attributes.items()
        )
        investor = F.struct("investor_id", *attribute_cols).alias("investor")

        def build_lookup(*methods: str) -> DataFrame:
            keys = {
                method: key
                for method, key in investor_keys().items()
                if method in methods
            }
            candidates = explode_match_keys(
                investors, keys, "investor_id", "created_at", investor
            )
            order_by = [F.col("key_type") != methods[0], *most_recent_first()]
            return first_per_key(candidates, ["key_value"], order_by).select(
                "key_value", "key_type", "investor"
            )

        return cls(
            addresses=build_lookup("email", "rm_email"),
            names=build_lookup("name").drop("key_type"),
        )

    def materialized(self) -> InvestorDirectory:
        """Materialize the directory for reuse across several batches of tickets."""
        return InvestorDirectory(*materialize_all(*self))

    def asked_by(self, tickets: DataFrame) -> InvestorDirectory:
        """Filter the directory to the match keys of the given clean tickets."""
        keys = requester_keys()
        return InvestorDirectory(
            *(
                filter_by_keys(entries, tickets.select(keys[method].alias("key_value")))
                for entries, method in ((self.addresses, "email"), (self.names, "name"))
            )
        )

    def investor_ids(self) -> DataFrame:
        """Return the `investor_id` of every entry."""
        return union_all(entries.select("investor.investor_id") for entries in self)

    def identify(self, tickets: DataFrame) -> DataFrame:
        """Add `investor_id`, `requester_type`, `resolution_method` and the attributes to clean tickets."""
        keys = requester_keys()
        name_lookup = self.names.withColumnRenamed("investor", "namesake")
        by_email = lookup(tickets, self.addresses, {"key_value": keys["email"]})
        matched = lookup(by_email, name_lookup, {"key_value": keys["name"]})
        method = F.coalesce("key_type", F.when(F.col("namesake").isNotNull(), "name"))
        return matched.withColumn(
            "investor", F.coalesce("investor", "namesake")
        ).select(
            *tickets.columns,
            "investor.*",
            *(value.alias(name) for name, value in match_columns(method).items()),
        )
