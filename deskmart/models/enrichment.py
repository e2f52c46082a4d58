"""Left joins on the platform's foreign keys. An orphaned key yields nulls and never drops a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import lookup


def with_manager(investors: DataFrame, managers: DataFrame) -> DataFrame:
    """Add the `rm_id`, `rm_name` and `rm_email` of each investor's manager, if that manager exists."""
    manager_lookup = managers.select(
        F.col("rm_id").alias("relationship_manager_id"),
        "rm_id",
        "rm_name",
        F.col("email").alias("rm_email"),
    )
    return lookup(investors, manager_lookup, "relationship_manager_id")


def with_entity(investors: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each investor's entity and its `partner_id`. An `entity_id` with no matching entity becomes null."""
    keyed_investors = investors.withColumnRenamed("entity_id", "named_entity")
    entity_lookup = entities.withColumn("named_entity", F.col("entity_id"))
    return lookup(keyed_investors, entity_lookup, "named_entity").drop("named_entity")


def with_partner(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Add `partner_name` and `partner_type` by joining on `partner_id`."""
    return lookup(df, partners, "partner_id")
