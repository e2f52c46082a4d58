"""Warehouse folder layout: `<folder>/<layer>/<table>`."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.storage.scratch import get_shared_folder
from deskmart.storage.table import StoredTable

# Notification tiers: page the on-call engineer, notify the team, log for the weekly digest.
PAGE, NOTIFY, LOG = "P1", "P2", "P3"


class Warehouse:
    """The tables stored under a root folder, which defaults to a new subfolder of the shared folder.

    The `before_write` hook runs before every write and can abort it by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        before_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.before_write = before_write
        self.folder = (
            folder.rstrip("/")
            if folder
            else f"{get_shared_folder(spark)}/warehouse-{uuid4().hex}"
        )

    def table(
        self, layer: str, name: str, date_column: str | None = None
    ) -> StoredTable:
        """Return the named table in a layer such as raw, analytics or quality."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{layer}/{name}",
            date_column,
            before_write=self.before_write,
        )

    @cached_property
    def fact(self) -> StoredTable:
        """The ticket fact table: one row per ticket, partitioned by creation date."""
        return self.table("analytics", "ticket_fact", "created_date_key")

    @cached_property
    def analysis(self) -> StoredTable:
        """The wide analyst table: one row per investor ticket, partitioned by creation date."""
        return self.table("analytics", "ticket_analysis", "created_date_key")

    def post_alerts(self, name: str, tier: str, alerts: DataFrame) -> DataFrame:
        """Overwrite a monitor's active alerts, for a paging or chat integration to consume."""
        return self.table("alerts", name).replace(
            alerts.withColumn("tier", F.lit(tier))
        )
