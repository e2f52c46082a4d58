"""Clusters near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Identical fingerprints are first deduplicated into one node. The bits are split into more bands than the maximum
distance, so two fingerprints within that distance must match on some combination of bands. Only those candidates are
compared, using `bit_planes`. No edge is missed, and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.bit_planes import unpack_bits, find_near_pairs
from deskmart.llm.frames import (
    DOCUMENT_KEY,
    PassthroughColumns,
    select_with_aliases,
    row_hash,
    with_document_key,
)
from deskmart.llm.linking import (
    NO_CLIQUE,
    SpanningForest,
    split_tile_pair,
    group_by_tile_pair,
    with_connected_components,
)
from deskmart.operators.joins import first_per_key, lookup, with_group_aggregates
from deskmart.storage.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_MAX_BAND_CHOICES = 128


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace and A-Z are lowercased. Text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def simhash_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each document's id, hexadecimal `fingerprint` and `component_id`.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the smallest id in
    the connected component. `tile_rows` limits the comparisons per task and does not affect the result.

    Texts are never truncated. Null texts and texts without words get fingerprint zero, which is matched like any
    other. All rows are returned, including duplicates. Null ids are ignored when taking the minimum, so `component_id`
    is null only if every id in the component is null. Other columns are dropped. Empty input yields empty output.
    """
    fingerprints = _compute_fingerprints(
        select_with_aliases(docs, id=id_col, text=text_col), shingle_words
    )
    nodes = _find_components(fingerprints, max_distance, tile_rows)
    component_ids = with_group_aggregates(
        nodes, ["component"], component_id=F.min("id")
    ).select("bits", "component_id")
    hex_fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return lookup(fingerprints, component_ids, "bits").select(
        F.col("id").alias(id_col), hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Deduplicate to exactly one row per component of `simhash_components`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by content hash.
    """
    passthrough = PassthroughColumns(docs, id=id_col, text=text_col)
    nodes = _find_components(
        _compute_fingerprints(passthrough.rows, shingle_words), max_distance, tile_rows
    )
    canonical_keys = materialize(
        _first_document_per_key(nodes, "component").select(*DOCUMENT_KEY)
    )
    keyed_docs = with_document_key(passthrough.rows).select(
        *passthrough.columns, *DOCUMENT_KEY
    )
    canonical_docs = keyed_docs.join(canonical_keys, DOCUMENT_KEY, "left_semi")
    return passthrough.restore(
        first_per_key(
            canonical_docs,
            DOCUMENT_KEY,
            [row_hash(canonical_docs, passthrough.columns)],
        ),
        {},
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's `id` and key, with its fingerprint as a signed long in `bits`."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        unsigned = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    text_bytes = F.col("text").cast("string").cast("binary")
    return materialize(
        with_document_key(docs).select(
            "id", *DOCUMENT_KEY, fingerprint_udf(text_bytes).alias("bits")
        )
    )


def _first_document_per_key(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], [F.col("id").isNull(), "id", "text_hash"])


def _find_components(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its first document and its `component` number."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    # xxhash64 is collision-free on a bigint. Hashing keeps chains of similar fingerprints from having sorted node ids.
    nodes = materialize(
        _first_document_per_key(fingerprints, "bits").withColumn(
            "node", F.xxhash64("bits")
        )
    )
    node_count = nodes.count()
    masks = _band_masks(node_count, max_distance, tile_rows // 4)
    # Pack many small candidate sets into each bucket to fill blocks and balance task sizes.
    bucket_index = F.pmod(
        F.xxhash64(F.col("bits").bitwiseAND(F.col("mask"))),
        max(ceil(node_count * 4 / tile_rows), 1),
    )
    members = nodes.select(
        "node",
        "bits",
        F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"),
    )
    members = members.withColumns(
        {
            "bucket": F.struct("mask", bucket_index.alias("cell")),
            "clique": F.lit(NO_CLIQUE),
        }
    )
    edges = group_by_tile_pair(members, tile_rows).applyInArrow(
        lambda group: _find_spanning_edges(group, max_distance), "src long, dst long"
    )
    return materialize(with_connected_components(nodes, edges))


def _band_masks(
    node_count: int, max_distance: int, target_candidates: int
) -> list[int]:
    """Return signed bitmasks such that fingerprints within `max_distance` are equal under at least one mask.

    More bands produce more masks, each with more bits set. Uses the fewest bands that leave a random fingerprint with
    about `target_candidates` candidates.
    """
    num_bands = max_distance + 1
    while (
        num_bands < 64
        and node_count >> 64 * (num_bands - max_distance) // num_bands
        > target_candidates
        and comb(num_bands + 1, max_distance) <= _MAX_BAND_CHOICES
    ):
        num_bands += 1
    band_bits = [
        (1 << 64 * (band + 1) // num_bands) - (1 << 64 * band // num_bands)
        for band in range(num_bands)
    ]
    masks = [
        sum(selected_bands)
        for selected_bands in combinations(band_bits, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(group: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs between two tiles that match under the group's mask."""
    mask = group["mask"][0].as_py()
    left, right = split_tile_pair(
        group.take(np.argsort(group["bits"].to_numpy() & mask))
    )
    queries = left["bits"].to_numpy()
    candidates = right["bits"].to_numpy()
    stops = np.searchsorted(candidates & mask, queries & mask, "right")
    if left is right:
        nodes = left["node"].to_numpy()
        right_offset = 0
        starts = np.arange(1, len(left) + 1)
    else:
        nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
        right_offset = len(left)
        starts = np.searchsorted(candidates & mask, queries & mask, "left")
    forest = SpanningForest(nodes)
    for query, match in find_near_pairs(
        queries.view(np.uint64), candidates.view(np.uint64), starts, stops, max_distance
    ):
        forest.link(query, match + right_offset)
    roots = forest.roots()
    return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})
