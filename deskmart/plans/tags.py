"""Build the tag dimension and the ticket-to-tag bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.topics import tag_category, tag_list
from deskmart.models.catalog import ModelCatalog


def ticket_tags(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode ticket tags, write the bridge table and the tag dimension, and return the bridge table."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    tags = models.tickets.select(
        "ticket_id", F.posexplode(tag_list("tags")).alias("index", "tag")
    ).select(
        "ticket_id",
        "tag",
        (F.col("index") + 1).alias("tag_position"),
        tag_category("tag").alias("tag_category"),
    )
    bridge_df = models.warehouse.table("analytics", "ticket_tags").replace(tags)
    models.warehouse.table("analytics", "tags").replace(
        bridge_df.select("tag", "tag_category").distinct()
    )
    return bridge_df
