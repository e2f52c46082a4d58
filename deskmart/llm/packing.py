"""Packs tokenized documents into training sequences to minimize padding.

Token ids are stored in a binary column as little-endian uint32 values, the layout that data loaders memory-map.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.bin_slack import BinPattern, minimum_slack_patterns
from deskmart.llm.frames import (
    PassthroughColumns,
    count_at_most,
    with_row_number,
    select_with_aliases,
    row_hash,
    sanitise_text,
    salt_hot_keys,
)
from deskmart.llm.vocabulary import broadcast_encoder
from deskmart.storage.scratch import materialize

_ID_BYTES = 4
_DOCS_PER_BATCH = 256
_LANE_ROWS = 100_000
_MIN_LANES = 64

# A run assigns pieces of one length, starting at row number `first`, to consecutive sequences starting at `sequence`,
# with `per_bin` pieces per sequence.
_RUN_SCHEMA = pa.struct(
    [(name, pa.int64()) for name in ("first", "per_bin", "sequence", "offset")]
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece with the document id, `piece`, `start`, `length` and `token_ids`.

    `end_id` is appended to each document's token ids. Only documents longer than `capacity` are split, into full
    pieces plus a remainder. A null or empty text yields just `end_id`. Each row is treated as a document, even if its
    id is null or duplicated. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = end_id.to_bytes(_ID_BYTES, "little")
    df = select_with_aliases(docs, id=id_col, text=text_col).withColumn(
        "text", sanitise_text("text")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = (
                ids.astype("<u4").tobytes() + eos_bytes
                for ids in get_encoder().encode(batch["text"])
            )
            # Token ids take more memory than the source text, so yield them in small batches.
            for start in range(0, len(batch), _DOCS_PER_BATCH):
                doc_ids = batch["id"][start : start + _DOCS_PER_BATCH]
                yield pa.record_batch(
                    {"id": doc_ids, "ids": list(islice(encoded, len(doc_ids)))}
                )

    start_offsets = F.sequence(
        F.lit(0), (F.length("ids") / _ID_BYTES).cast("int") - 1, F.lit(capacity)
    )
    token_ids = F.col("ids").substr(
        F.col("start") * _ID_BYTES + 1, F.lit(capacity * _ID_BYTES)
    )
    return (
        df.mapInArrow(
            tokenize, df.select("id").schema.toNullable().add("ids", "binary")
        )
        .select("id", "ids", F.posexplode(start_offsets).alias("piece", "start"))
        .select(
            F.col("id").alias(id_col),
            "piece",
            F.col("start").cast("long"),
            (F.length(token_ids) / _ID_BYTES).cast("long").alias("length"),
            token_ids.alias("token_ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, *, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a `sequence_id`, contiguous from 0, and an `offset` within that sequence.

    Pieces are packed globally with the minimum bin slack heuristic. Only the length histogram (at most `capacity`
    counts) is collected to the driver, and only the bin patterns are broadcast. Each pattern consumes all or half of
    the remaining pieces of some length, so the pattern count depends on the capacity and barely on corpus size. Pieces
    are then numbered within each length, using many tasks for frequent lengths, and each row number maps to a slot.

    Pieces of equal length are ordered by row hash. Duplicate rows each get their own slot, and heavily duplicated rows
    are salted to avoid skew. Pieces whose length is null or outside 1 to `capacity` get null outputs. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(pieces, length=length_col)
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    df = materialize(
        passthrough.rows.withColumns(
            {"length": size, "lot": row_hash(passthrough.rows, passthrough.columns)}
        )
    )
    histogram = dict(df.groupBy("length").count().collect())
    num_buckets = max(_MIN_LANES, ceil(max(histogram.values(), default=0) / _LANE_ROWS))
    hot_keys = df.groupBy("lot").count().where(F.col("count") > _LANE_ROWS)
    if (
        any(count > _LANE_ROWS for count in histogram.values())
        and not hot_keys.isEmpty()
    ):
        df = salt_hot_keys(df, "lot", materialize(hot_keys))
    histogram.pop(0, None)
    placement = pieces.sparkSession.createDataFrame(
        _build_placement_table(minimum_slack_patterns(histogram, capacity))
    )

    run = F.col("run")
    assigned = (
        with_row_number(df, "length", F.pmod("lot", num_buckets), ["lot"])
        .join(F.broadcast(placement), "length", "left")
        .withColumn(
            "run", F.element_at("runs", count_at_most(F.col("firsts"), F.col("number")))
        )
        .withColumn("seat", F.col("number") - run["first"])
    )
    outputs = {
        "sequence_id": run.sequence + F.expr("seat div run.per_bin"),
        "offset": run.offset + F.col("seat") % run.per_bin * F.col("length"),
    }
    return passthrough.restore(assigned, outputs)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `token_ids` of the pieces in each `sequence_id` in offset order, without padding."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece.token_ids)
    )
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(token_ids.alias("token_ids"))
    )


def _build_placement_table(patterns: Iterable[BinPattern]) -> pa.Table:
    """Build a lookup table from each `length` to its `runs` of slots and their starting row numbers (`firsts`)."""
    runs = defaultdict(list)
    assigned_counts = Counter()
    sequence_id = 0
    for items, num_bins in patterns:
        offset = 0
        for length, per_bin in sorted(items.items(), reverse=True):
            runs[length].append((assigned_counts[length], per_bin, sequence_id, offset))
            assigned_counts[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    run_starts = [[run[0] for run in length_runs] for length_runs in runs.values()]
    schema = pa.schema(
        {
            "length": pa.int64(),
            "runs": pa.list_(_RUN_SCHEMA),
            "firsts": pa.list_(pa.int64()),
        }
    )
    return pa.table(
        {"length": list(runs), "runs": list(runs.values()), "firsts": run_starts},
        schema=schema,
    )
