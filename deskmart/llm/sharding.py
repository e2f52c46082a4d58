"""A uniform random shuffle into shards of exact sizes."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.llm.frames import (
    PassthroughColumns,
    count_at_most,
    with_row_number,
    row_hash,
    salt_hot_keys,
)
from deskmart.llm.hypergeometric import sample_communication_matrix
from deskmart.storage.scratch import materialize

_MIN_PARTITIONS = 64
_MAX_ROWS_PER_KEY = 64


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_cols: Sequence[str] = (),
    seed: int = 0,
    partition_rows: int = 50_000,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard, contiguous from 0.

    Shard sizes differ by at most one, with the larger shards first. Rows are hashed into partitions of up to about
    `partition_rows`, and a hypergeometric matrix determines exactly how many each partition sends to each shard. Each
    partition permutes its rows and splits them by these counts, then each shard permutes the rows it receives. No task
    holds an entire shard. The assignment is computed on 8-byte keys, so the full rows are shuffled only once.

    The result depends on the data and the seed, not on row order or the cluster. `key_cols` names the columns that
    identify a row, which avoids scanning the others twice; by default all columns are used. Rows with duplicate keys,
    including nulls, each get their own slot, and hot keys are salted to avoid skew. Null, empty and very long values
    need no special handling. With fewer rows than shards, the last shards are empty. Existing `shard` and `slot`
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_aliases = {f"key_{index}": name for index, name in enumerate(key_cols)}
    passthrough = PassthroughColumns(df, **key_aliases)
    key_hash = row_hash(passthrough.rows, list(key_aliases) or passthrough.columns)
    keyed = passthrough.rows.select(
        *passthrough.columns, F.xxhash64(F.lit(seed), key_hash).alias("key")
    )

    key_counts = materialize(keyed.groupBy("key").count())
    total_rows, max_key_count = (
        value or 0 for value in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_key_count > _MAX_ROWS_PER_KEY:
        keyed = salt_hot_keys(
            keyed, "key", key_counts.where(F.col("count") > _MAX_ROWS_PER_KEY)
        )
        key_counts = materialize(keyed.groupBy("key").count())
    num_partitions = max(_MIN_PARTITIONS, ceil(total_rows / partition_rows))
    quotas = [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]
    assignments = (
        _assign_shard_slots(key_counts, num_partitions, quotas, seed)
        .repartition(num_partitions, "key")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("ticket", "shard", "slot"))).alias(
                "places"
            )
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(row_hash(keyed, passthrough.columns))
    )
    joined = (
        keyed.repartition(num_partitions, "key")
        .withColumn("copy", row_num)
        .join(assignments.hint("merge"), "key")
    )
    assignment = F.element_at("places", F.col("copy"))
    return passthrough.restore(
        joined, {"shard": assignment.shard, "slot": assignment.slot}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `shuffle_into_shards` as Parquet partitioned by shard, without another shuffle.

    Each file contains consecutive slots in order. The path must not already exist.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_shard_slots(
    key_counts: DataFrame, num_partitions: int, quotas: Sequence[int], seed: int
) -> DataFrame:
    """Expand each `key` into `count` rows and assign each a hashed row id (`ticket`), a `shard` and a `slot`."""
    ids = (
        key_counts.select("key", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
        .select("key", F.xxhash64("key", "copy").alias("ticket"))
        .withColumn("partition", F.pmod("ticket", num_partitions))
    )
    matrix = materialize(
        sample_communication_matrix(
            ids.groupBy("partition").count(), num_partitions, quotas, seed
        )
    )
    send_window = Window.partitionBy("partition").orderBy(
        F.xxhash64("ticket", F.lit("send")), "key"
    )
    sharded = materialize(
        ids.withColumn("rank", F.row_number().over(send_window) - 1)
        .join(matrix, "partition", "left")
        .select(
            "key",
            "ticket",
            (count_at_most(F.col("bounds"), F.col("rank")) - 1).alias("shard"),
        )
    )
    # Match the hash partitioning of the full rows so that each task receives consecutive slots.
    target_partition = F.pmod(F.hash("key"), num_partitions)
    numbered = with_row_number(
        sharded,
        "shard",
        target_partition,
        [F.xxhash64("ticket", F.lit("receive")), "key"],
    )
    return numbered.withColumnRenamed("number", "slot")
