"""Date-based sharding that keeps wide rows in the same partition from the first shuffle until they are written.

Each join on a new key shuffles every column, and a date-partitioned write shuffles them again. To avoid this, rows are
repartitioned by date up front. Enrichments are computed from a narrow projection and added with co-partitioned joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName
from deskmart.functions.numbers import coalesce_zero
from deskmart.functions.records import build_digest_columns
from deskmart.operators.joins import get_shuffle_partitions
from deskmart.operators.ordered import get_max_group_rows

SHARD = "_shard"

# Spark's limit on the number of buckets per table.
_MAX_TASKS = 100_000


def list_shards_by(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Group by `columns` and collect each group's distinct shard IDs into a `SHARD` array."""
    return rows.groupBy(*columns).agg(F.collect_set(SHARD).alias(SHARD))


@dataclass(frozen=True)
class DateShards:
    """Rows split into `tasks` partitions by `SHARD`: one shard per date, with oversized dates salted by row key."""

    rows: DataFrame
    source: DataFrame
    """The rows before repartitioning or enrichment, from which individual columns are cheap to read."""
    key: tuple[str, ...]
    shard: Column
    tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, date_column: ColumnOrName, key: Sequence[str]
    ) -> DateShards:
        """Shard the rows by date. They are counted eagerly, so they should be materialized or cheap to compute."""
        epoch_day = coalesce_zero(F.unix_date(date_column)).cast("bigint")
        max_rows = get_max_group_rows(rows)
        counts = rows.groupBy(epoch_day).count().collect()
        salt_map = ", ".join(
            f"{day}L, {ceil(count / max_rows)}"
            for day, count in counts
            if count > max_rows
        )
        num_salts = (
            F.coalesce(
                F.try_element_at(F.expr(f"map({salt_map})"), epoch_day), F.lit(1)
            )
            if salt_map
            else F.lit(1)
        )
        shard = F.shiftleft(epoch_day, 32) + F.pmod(F.xxhash64(*key), num_salts)
        num_partitions = min(
            max(
                get_shuffle_partitions(rows), ceil(sum(n for _, n in counts) / max_rows)
            ),
            _MAX_TASKS,
        )
        source = rows.withColumn(SHARD, shard)
        return cls(
            source.repartition(num_partitions, SHARD),
            source,
            tuple(key),
            shard,
            num_partitions,
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> DateShards:
        """Apply a filter, or a projection that preserves `SHARD`."""
        return replace(self, rows=transform(self.rows))

    def prepare(self, transform: Callable[[DataFrame], DataFrame]) -> DateShards:
        """Apply a projection to both `rows` and `source`. The derived columns are not shuffled."""
        return replace(self, rows=transform(self.rows), source=transform(self.source))

    def join(self, table: DataFrame, on: Sequence[str]) -> DateShards:
        """Left join `table`, which must have a `SHARD` column and at most one match per row."""
        copartitioned = table.repartition(self.tasks, SHARD).hint("shuffle_hash")
        return self.map(lambda rows: rows.join(copartitioned, [SHARD, *on], "left"))

    def not_in(self, table: DataFrame, on: Sequence[str]) -> DateShards:
        """Drop rows that `join` would match. Spark would push an anti-join below the repartition, adding a shuffle."""
        flagged = self.join(table.select(SHARD, *on, F.lit(True).alias("_matched")), on)
        return flagged.map(
            lambda rows: rows.where(F.col("_matched").isNull()).drop("_matched")
        )

    def extend(
        self,
        columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        condition: Column | None = None,
    ) -> DateShards:
        """Add the columns that `transform` derives from the source `columns`, computed once per distinct value.

        Rows that do not satisfy `condition` may get nulls instead.
        """
        lookup_keys = list_shards_by(
            self.source if condition is None else self.source.where(condition), *columns
        )
        return self.answer(
            transform(lookup_keys).withColumn(SHARD, F.explode(SHARD)), columns
        )

    def answer(self, table: DataFrame, on: Sequence[str]) -> DateShards:
        """Perform a null-safe `join`, shuffling a digest of the `on` columns instead of their values."""
        digests = build_digest_columns("_digest", *on)
        joined = self.map(lambda rows: rows.withColumns(digests)).join(
            table.withColumns(digests).drop(*on), list(digests)
        )
        return joined.map(lambda rows: rows.drop(*digests))

    def without(self, excluded: DataFrame) -> DateShards:
        """Drop rows whose date and key match a row in `excluded`."""
        return self.not_in(excluded.withColumn(SHARD, self.shard), self.key)
