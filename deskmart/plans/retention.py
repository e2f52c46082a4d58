"""Identify mart data that later loads have superseded but that is still in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import union_all
from deskmart.plans.incremental import bootstrap_warehouse


def list_expirable_mart_folders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the folders in both marts that contain only superseded rows or orphan files from interrupted loads.

    The list is written out for storage lifecycle tooling; this job deletes nothing. Expiring these folders, once no
    readers of older versions remain, leaves one copy of each ticket per mart. Without a warehouse directory, the job
    inspects a new warehouse after its first daily load.
    """
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    if warehouse_dir is None:
        bootstrap_warehouse(models)
    marts = {"fact": models.warehouse.fact, "analysis": models.warehouse.analysis}
    folders = (
        table.superseded_folders().select(F.lit(name).alias("mart"), "*")
        for name, table in marts.items()
    )
    return models.warehouse.table("operations", "expirable_folders").replace(
        union_all(folders)
    )
