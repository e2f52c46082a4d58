"""Parquet tables with atomic commits.

Spark cannot overwrite several partitions atomically, or overwrite files that it is reading. Each load therefore
writes to its own folder and then publishes a manifest listing the folders that now make up the table:

    <table>/load=<id>/<partition column>=<date>/part-*.parquet
    <table>/_manifests/<version>.json

Readers use the latest manifest, so they see a snapshot from either before or after a load, and an
interrupted load is never visible. Partitions that a load does not touch keep their files. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.session import (
    COMPRESSION_SETTINGS,
    COPARTITIONED_JOIN_SETTINGS,
    SKEW_JOIN_SETTINGS,
    defaulted,
)
from deskmart.storage.files import Folder
from deskmart.storage.scratch import materialize
from deskmart.storage.shards import SHARD, DateShards

Dates = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDERS_PER_DATE = 50
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# A small load across many partitions is dominated by file open overhead, so use every core regardless of its size.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
_WRITE_SETTINGS = SKEW_JOIN_SETTINGS | COMPRESSION_SETTINGS
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, this does not start a Python worker."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class RowCountError(RuntimeError):
    """Raised when a load writes an unexpected number of rows. The load is not published."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one published table version. `built_from` identifies the input of a full build."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    built_from: str | None = None

    def folders_on(self, dates: Dates) -> list[str]:
        """Return the folders for the given partition dates."""
        target_dates = set(dates)
        return [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) in target_dates
        ]

    def folders_per_date(self) -> Counter[date | None]:
        """Count the folders in each non-empty date partition."""
        return Counter(map(_parse_partition_date, self.folders))


def _parse_partition_date(folder: str) -> date | None:
    value = folder.partition("/")[2].rpartition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


class StoredTable:
    """A published table, optionally partitioned by one date column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        manifest_dir: str = "_manifests",
        before_write: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self._before_write = before_write
        self._manifests = Folder(spark, f"{path}/{manifest_dir}")
        self._listed: dict[int, DataFrame] = {}
        self._bucketed: dict[int, DateShards | None] = {}

    # Reading

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if nothing has been published."""
        latest_file = self._manifests.last_name("*.json")
        return (
            Manifest(**json.loads(self._manifests.read_text(latest_file)))
            if latest_file
            else Manifest()
        )

    def exists(self) -> bool:
        """Return whether any load has been published."""
        return self._manifests.last_name("*.json") is not None

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given dates. Later loads don't affect the result."""
        manifest = self.manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if dates is not None:
            return self._scan(manifest.folders_on(dates), schema)
        if manifest.version not in self._listed:
            self._listed = {manifest.version: self._scan(manifest.folders, schema)}
        return self._listed[manifest.version]

    def read_shards(self, key: Sequence[str], dates: Dates | None = None) -> DateShards:
        """Return the result of `read` as shards, reusing the bucketing of just-written shards to avoid a shuffle."""
        bucketed = self._bucketed.get(self.manifest().version)
        if bucketed is None or bucketed.key != tuple(key):
            return DateShards.of(self.read(dates), self.date_column, key)
        if dates is None:
            return bucketed
        literals = ", ".join(f"date'{day}'" for day in dates if day) or "null"
        rows = bucketed.rows.where(
            f"{self.date_column} in ({literals}) or {self.date_column} is null and {None in dates}"
        )
        return replace(bucketed, rows=rows, source=rows)

    def read_matching(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the stored rows whose key appears in `rows`.

        The first key column is numeric and increases over time, so range predicates let the scan skip most files. Keys
        are grouped into ranges by log2 of their distance from the newest key, so a few old ones don't force a full scan.
        """
        keys_with_max = with_group_aggregates(
            rows.select(key[0]).dropna(), newest=F.max(key[0])
        )
        distance_bucket = F.floor(
            F.log2(F.col("newest").cast("double") - F.col(key[0]) + 1)
        )
        ranges = (
            keys_with_max.groupBy(distance_bucket)
            .agg(F.min(key[0]), F.max(key[0]))
            .collect()
        )
        predicates = [f"{key[0]} between {low} and {high}" for _, low, high in ranges]
        in_range = self.read().where(" or ".join(predicates) or "false")
        return lookup(in_range, rows.select(*key).distinct(), key, "left_semi")

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, excluding the null partition."""
        return sorted(self.manifest().folders_per_date().keys() - {None})

    def dates_in(self, rows: DataFrame) -> set[date | None]:
        """Return the distinct partition dates in `rows`. With at most one per day, they are safe to collect."""
        return {row[0] for row in rows.select(self.date_column).distinct().collect()}

    # Writing

    def replace(
        self,
        rows: DataFrame | DateShards,
        *,
        expected_rows: int | None = None,
        built_from: str | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows. A row count mismatch leaves the table unchanged."""
        version = self.manifest().version + 1
        if isinstance(rows, DateShards):
            folders, shards = self._write_buckets(rows)
            schema = rows.rows.drop(SHARD).schema
            bucketed = {version: shards}
        else:
            folders = self._write(rows)
            schema = rows.schema
            bucketed = {}
        stored = self._scan(folders, schema)
        if (
            expected_rows is not None
            and (actual_rows := stored.count()) != expected_rows
        ):
            raise RowCountError(
                f"{self.path}: wrote {actual_rows} rows instead of {expected_rows}"
            )
        self._publish(Manifest(version, schema.jsonValue(), folders, built_from))
        self._listed, self._bucketed = {version: stored}, bucketed
        return stored

    def replace_dates(
        self, rows: DataFrame, dates: Dates, retained: DateShards | None = None
    ) -> None:
        """Atomically drop the given date partitions, except for their `retained` rows, and add `rows`."""
        current = self.manifest()
        if (
            current.schema
            and StructType.fromJson(current.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"{self.path}: the columns have changed, so the table needs a full refresh"
            )
        unchanged = set(current.folders) - set(current.folders_on(dates))
        self._publish(
            Manifest(
                current.version + 1,
                rows.schema.jsonValue(),
                sorted(unchanged) + self._write(rows, retained),
            )
        )

    def append(self, rows: DataFrame) -> None:
        """Append the rows, compacting any partitions fragmented by repeated appends."""
        folder_counts = self.manifest().folders_per_date() if self.date_column else {}
        fragmented = [
            day
            for day, count in folder_counts.items()
            if count >= _MAX_FOLDERS_PER_DATE
        ]
        self.replace_dates(
            rows.unionByName(self.read(fragmented)) if fragmented else rows, fragmented
        )

    def append_new(self, batch: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate the batch and append rows with new keys. Rows that share a key must be exact duplicates."""
        new_rows = batch.distinct()
        if self.exists():
            new_rows = new_rows.join(
                self.read(self.dates_in(batch)), list(key), "left_anti"
            ).select(*batch.columns)
        self.append(new_rows)

    def upsert(
        self,
        batch: DataFrame | DateShards,
        key: Sequence[str],
        *,
        choose: Callable[[DataFrame], DataFrame] | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert the batch by key, replacing matching rows in any date partition.

        Only partitions that contain a batch key before or after the upsert are rewritten; including the date column
        in the key avoids a scan to find them. Batch rows take precedence unless `choose` is given: it receives the
        existing and new rows for these keys and returns those to store. Batch rows that fail `keep` act as deletes.
        """
        batch, settings = (
            (batch.rows.drop(SHARD), COPARTITIONED_JOIN_SETTINGS)
            if isinstance(batch, DateShards)
            else (batch, {})
        )
        with defaulted(self.spark, settings):
            if not self.exists():
                self.append(batch if keep is None else batch.where(keep))
                return
            batch = materialize(batch)
        inserts = batch if keep is None else batch.where(keep)
        outdated = batch if self.date_column in key else self.read_matching(batch, key)
        affected_dates = self.dates_in(outdated.unionByName(inserts))
        if not affected_dates:
            return
        existing = self.read(affected_dates)
        batch_keys = batch.select(*key).distinct()
        if choose:
            inserts = choose(
                lookup(existing, batch_keys, key, "left_semi").unionByName(inserts)
            )
        retained = self.read_shards(key, affected_dates).without(outdated)
        self.replace_dates(
            existing.limit(0).unionByName(inserts), affected_dates, retained
        )

    # Staging, promotion and cleanup

    def candidate(self) -> StoredTable:
        """Return a staging table for writing and auditing new data before this table's readers can see it."""
        return StoredTable(
            self.spark, self.path, self.date_column, "_candidates", self._before_write
        )

    def release_candidate(self) -> None:
        """Publish the staged candidate as this table's next version, without copying data."""
        staged = self.candidate().manifest()
        self._publish(
            Manifest(
                self.manifest().version + 1,
                staged.schema,
                staged.folders,
                staged.built_from,
            )
        )

    def superseded_folders(self) -> DataFrame:
        """List each data `folder` that neither the table nor its candidate references, with its `files` and `bytes`.

        These are overwritten partitions and orphaned files from interrupted loads. Folders written after the
        latest commit are excluded because they may belong to a load in progress.
        """
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.path}")
        active_folders = [
            folder
            for table in (self, self.candidate())
            for folder in table.manifest().folders
        ]
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        files = listing.withColumn(
            "folder",
            F.regexp_extract("path", r"/(load=x[0-9a-f]{32}(/[^/]+)?)/[^/]+$", 1),
        )
        published_at = F.timestamp_millis(
            F.lit(self._manifests.changed_at(self._manifests.last_name("*.json")))
        )
        return (
            files.where(~F.col("folder").isin("", *active_folders))
            .groupBy(F.concat(F.lit(f"{self.path}/"), "folder").alias("folder"))
            .agg(
                F.count("*").alias("files"),
                F.sum("length").alias("bytes"),
                F.max("modificationTime").alias("last"),
            )
            .where(F.col("last") < published_at)
            .drop("last")
        )

    def _write(self, rows: DataFrame, retained: DateShards | None = None) -> list[str]:
        load_dir = self._start_load()
        if self.date_column is None:
            with defaulted(self.spark, _WRITE_SETTINGS):
                rows.write.parquet(f"{self.path}/{load_dir}")
            return [load_dir]
        # Rebalancing writes one file for a typical date and splits a skewed date across many tasks.
        balanced = rows.hint("rebalance", self.date_column)
        settings = _WRITE_SETTINGS | _SMALL_WRITE_SETTINGS
        if retained is not None:
            balanced = balanced.unionByName(retained.rows.drop(SHARD))
            settings = settings | COPARTITIONED_JOIN_SETTINGS
        with defaulted(self.spark, settings):
            balanced.write.partitionBy(self.date_column).parquet(
                f"{self.path}/{load_dir}"
            )
        return self._date_folders(load_dir)

    def _write_buckets(self, shards: DateShards) -> tuple[list[str], DateShards | None]:
        """Write each task's shards as one bucket. Return the folders and, if reusable, the stored shards.

        Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
        """
        load_dir = self._start_load()
        table_name = f"deskmart_load_{uuid4().hex}"
        writer = shards.rows.write.partitionBy(self.date_column).bucketBy(
            shards.tasks, SHARD
        )
        with defaulted(
            self.spark,
            _WRITE_SETTINGS
            | COPARTITIONED_JOIN_SETTINGS
            | _PARTITION_DISCOVERY_SETTINGS
            | self._few_listings(),
        ):
            try:
                writer.saveAsTable(
                    table_name,
                    format="parquet",
                    path=Folder(self.spark, f"{self.path}/{load_dir}").uri(),
                )
                stored = self.spark.table(table_name)
            finally:
                self.spark.sql(f"drop table if exists {table_name}")
            readable_after_drop = all(
                self.spark.conf.get(setting) == "false"
                for setting in _PARTITION_DISCOVERY_SETTINGS
            )
        folders = self._date_folders(load_dir)
        return folders, (
            replace(shards, rows=stored, source=stored)
            if folders and readable_after_drop
            else None
        )

    def _start_load(self) -> str:
        self._before_write()
        # The "x" prefix stops partition type inference from parsing an ID such as 1234e567 as a number.
        return f"load=x{uuid4().hex}"

    def _date_folders(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/{load_dir}").names("*=*")
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        with defaulted(self.spark, self._few_listings()):
            return reader.parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            ).selectExpr(*schema.names)

    def _few_listings(self) -> dict[str, str]:
        # By default Spark starts one listing task per folder, which costs more than the listing itself.
        return {
            _LISTING_PARALLELISM_SETTING: str(
                self.spark.sparkContext.defaultParallelism
            )
        }

    def _publish(self, manifest: Manifest) -> None:
        self._manifests.create_text(
            f"{manifest.version:010d}.json", json.dumps(asdict(manifest))
        )
