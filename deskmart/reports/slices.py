"""Aggregates for self-service dashboards, precomputed as a cube over five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import ratio
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup

_INVESTOR_DIMENSIONS = ("partner_type", "entity_type", "investor_region")
_TICKET_DIMENSIONS = ("topic_category", "priority")


def ticket_slices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute ticket counts, distinct investors and mean resolution hours for all 32 grouping sets.

    `pooled_mask` sets one bit per rolled-up dimension; the first dimension is the most significant bit. Investors are
    counted under their current partner type, entity type and region, so distinct counts are additive across those
    three. Only the two ticket dimensions expand the ticket rows, giving a 4x fan-out instead of 32x.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    grouping_sets = (
        _TICKET_DIMENSIONS,
        _TICKET_DIMENSIONS[:1],
        _TICKET_DIMENSIONS[1:],
        (),
    )
    investor_aggregates = (
        models.investor_tickets()
        .groupingSets(
            [["investor_id", *dimensions] for dimensions in grouping_sets],
            "investor_id",
            *_TICKET_DIMENSIONS,
        )
        .agg(
            F.grouping_id().alias("ticket_mask"),
            F.count("*").alias("tickets"),
            F.lit(1).alias("investors"),
            F.sum("resolution_hours").alias("hours"),
            F.count("resolution_hours").alias("timed"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tickets", "investors", "hours", "timed")
    ]
    partial_aggregates = (
        lookup(investor_aggregates, models.investor_context, "investor_id")
        .groupBy(
            "partner_type", "entity_type", "country", *_TICKET_DIMENSIONS, "ticket_mask"
        )
        .agg(*sum_exprs)
    )

    masked_dimensions = {
        name: F.when(F.getbit("investor_mask", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(_INVESTOR_DIMENSIONS))
    }
    grouping_mask = F.shiftleft("investor_mask", len(_TICKET_DIMENSIONS)) + F.col(
        "ticket_mask"
    )
    return (
        lookup(
            partial_aggregates,
            models.places.select("country", "investor_region"),
            "country",
        )
        .withColumn(
            "investor_mask",
            F.explode(F.lit(list(range(2 ** len(_INVESTOR_DIMENSIONS))))),
        )
        .withColumns(masked_dimensions)
        .groupBy(
            grouping_mask.cast("int").alias("pooled_mask"),
            *_INVESTOR_DIMENSIONS,
            *_TICKET_DIMENSIONS,
        )
        .agg(*sum_exprs)
        .withColumn("mean_hours", ratio("hours", "timed"))
        .drop("hours", "timed")
    )
