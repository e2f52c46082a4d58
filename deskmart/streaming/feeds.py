"""Helpers for reading a feed as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.clock import hours_between
from deskmart.functions.numbers import coalesce_zero, ratio
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import with_group_aggregates
from deskmart.sources.schemas import SCHEMAS
from deskmart.storage.files import Folder
from deskmart.storage.scratch import materialize, scratch_scope
from deskmart.storage.table import create_empty_df

BATCH_BYTES_SETTING = "spark.deskmart.maxBatchBytes"
DEFAULT_BATCH_BYTES = 4 << 30

# Split even a small feed into this many micro-batches, so that its tables are updated incrementally.
_NUM_BATCHES = 3


def read_feed(models: ModelCatalog, name: str) -> DataFrame:
    """Read a source table's folder as a file stream, with a size limit on each micro-batch."""
    spark, sources = models.spark, models.sources
    sources.verify([name])
    if sources.folder.holds_folder(f"{name}.parquet"):
        folder = Folder(spark, f"{sources.folder.path}/{name}.parquet")
    else:
        folder = _replay_feed(models, name)
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    batch_bytes = min(max_batch_bytes, folder.size() // _NUM_BATCHES + 1)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder.path)
    )


def _replay_feed(models: ModelCatalog, name: str) -> Folder:
    """Replay a feed archived as a single file into a landing folder, in arrival order, and return the folder.

    An interrupted replay restarts from the beginning. All jobs tolerate the resulting duplicates.
    """
    landing = Folder(models.spark, f"{models.warehouse.folder}/landing/{name}")
    marker = f"_replayed-{models.sources.fingerprint([name])}"
    if not landing.holds(marker):
        feed = models.sources[name]
        with_bounds = with_group_aggregates(
            feed, first=F.min("received_at"), last=F.max("received_at")
        )
        progress = coalesce_zero(
            ratio(hours_between("first", "received_at"), hours_between("first", "last"))
        )
        batch_index = F.least(F.floor(progress * _NUM_BATCHES), F.lit(_NUM_BATCHES - 1))
        for index in range(_NUM_BATCHES):
            with_bounds.where(batch_index == index).select(*feed.columns).write.mode(
                "append"
            ).parquet(landing.path)
        landing.create_text(marker, "")
    return landing


def run_stream(
    models: ModelCatalog,
    job_name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
) -> None:
    """Call `handler` on each available micro-batch, then return.

    Each batch is materialized and passed as a regular DataFrame in the job's session. If the first run
    finds no data, one empty batch is processed so that the job's tables are created.
    """
    spark = models.spark
    checkpoint = Folder(spark, f"{models.warehouse.folder}/checkpoints/{job_name}")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch, spark))

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not checkpoint.names("commits/[0-9]*"):
        handler(create_empty_df(spark, stream.schema))
