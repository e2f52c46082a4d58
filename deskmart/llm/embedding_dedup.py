"""Groups near-duplicate embeddings by cosine similarity using spherical-cap filters.

Identical vectors are deduplicated into one node. Each node is list-decoded to all filters whose cap contains it.
Nodes that share a filter form candidate pairs, which are verified by exact cosine similarity. Tasks return link
counts and a spanning forest instead of individual pairs.

A very large cluster of near duplicates would still have quadratic cost. To avoid this, nodes within half the
threshold angle of a dense cluster's centre form a clique: the triangle inequality guarantees that all its members
are linked, so they need no comparison.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import select_with_aliases, uniform
from deskmart.llm.linking import (
    NO_CLIQUE,
    SpanningForest,
    split_tile_pair,
    group_by_tile_pair,
    with_connected_components,
)
from deskmart.llm.product_code import ProductCode, estimate_code_size, normalise_rows
from deskmart.llm.workers import expand_udf_struct, sizes_to_offsets, cache_per_worker
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.storage.scratch import materialize

_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_MAX_CAP_SHARE = 0.02
_MIN_CLUSTER_SIZE = 4


def embedding_components(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.995,
    bucket_rows: int = 384,
    tile_rows: int = 1024,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's id with `n_links`, `component_id` and `kept`.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is at least
    `threshold`. The product code is sized so that each filter holds about `bucket_rows` vectors and pairs exactly at
    the threshold are found with the given `recall`; recall is higher for more similar pairs. `n_links` counts the
    other directly linked rows, `component_id` is the smallest id in the connected component, and the row with that
    id is `kept`. `tile_rows` limits how many rows one task compares. Dense clusters are detected from a sample of at
    most `sample_rows` distinct vectors.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    lengths are never linked. Every row is returned, and duplicate rows link to each other. A null id is never the
    smallest; it is kept only if all ids in its component are null. Other columns are dropped, and empty input
    produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = select_with_aliases(vectors, id=id_col, vector=vector_col)
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = _is_usable(F.col("vector"))
    hashed_rows = rows.where(is_valid).withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    distinct_vectors = materialize(
        hashed_rows.groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .sortWithinPartitions(*_DIGEST_COLUMNS)
        .withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
    )
    nodes = materialize(
        _assign_filters_and_cliques(
            distinct_vectors, threshold, recall, bucket_rows, sample_rows, seed
        )
    )
    summary = _summarise_components(
        nodes, materialize(_verified(nodes, threshold, tile_rows))
    )

    valid_rows = lookup(hashed_rows.drop("vector"), summary, _DIGEST_COLUMNS).select(
        "id", "n_links", "component_id"
    )
    invalid_rows = rows.where(~is_valid).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return valid_rows.unionByName(invalid_rows).select(
        F.col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )


def _is_usable(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _assign_filters_and_cliques(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    bucket_rows: int,
    sample_rows: int,
    seed: int,
) -> DataFrame:
    """Add each vector's `filters`, in ascending order, and its `clique`."""
    counts_by_length = dict(
        distinct_vectors.groupBy(F.size("vector")).count().collect()
    )
    sample_key = uniform(*_DIGEST_COLUMNS)
    sample = (
        distinct_vectors.where(
            sample_key * sum(counts_by_length.values()) < sample_rows
        )
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    sample_vectors = sample.select("vector").toArrow()["vector"]
    # The margin absorbs rounding error, so that no pair in a clique can fall below the threshold.
    centre_threshold = cos(acos(threshold) / 2) + 1e-9
    params_by_length = {}
    for length, count in counts_by_length.items():
        cap_share = min(bucket_rows / count, _MAX_CAP_SHARE)
        unit_vectors = _to_unit_vectors(
            sample_vectors.filter(
                pc.equal(pc.list_value_length(sample_vectors), length)
            ),
            length,
        )
        params_by_length[length] = (
            estimate_code_size(length, cap_share, threshold, recall, seed),
            cap_share,
            _find_dense_cluster_centres(unit_vectors, centre_threshold),
        )
    get_assigner = cache_per_worker(
        distinct_vectors.sparkSession,
        _FilterAssigner,
        params_by_length,
        centre_threshold,
        seed,
    )

    @F.arrow_udf("filters array<long>, clique int")
    def decode(vectors: pa.Array) -> pa.Array:
        return get_assigner().decode(vectors)

    return distinct_vectors.select("*", expand_udf_struct(decode("vector")))


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return normalise_rows(pc.list_flatten(vectors).to_numpy().reshape(-1, length))


def _find_dense_cluster_centres(
    sample: np.ndarray, centre_threshold: float
) -> np.ndarray:
    """Return the centres of the sample's dense clusters, largest cluster first."""
    is_near = sample @ sample.T >= centre_threshold
    unassigned = np.ones(len(sample), bool)
    centres = [sample[:0]]
    for row in np.argsort(-is_near.sum(axis=1), kind="stable"):
        if (
            unassigned[row]
            and (in_cluster := is_near[row] & unassigned).sum() >= _MIN_CLUSTER_SIZE
        ):
            centres.append(
                normalise_rows(sample[in_cluster].sum(axis=0, keepdims=True))
            )
            unassigned &= ~in_cluster & (sample @ centres[-1][0] < centre_threshold)
    return np.concatenate(centres)


class _FilterAssigner:
    """Assigns filters and cliques using the product code and cluster centres for each vector length."""

    def __init__(
        self,
        params_by_length: Mapping[int, tuple[int, float, np.ndarray]],
        centre_threshold: float,
        seed: int,
    ):
        self._codes = {
            length: ProductCode(length, size, cap_share, seed)
            for length, (size, cap_share, _) in params_by_length.items()
        }
        self._centres = {
            length: centres for length, (_, _, centres) in params_by_length.items()
        }
        self._near_centre = centre_threshold

    def decode(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's filters and the clique id of the first cluster centre within range."""
        lengths = pc.list_value_length(vectors).to_numpy()
        cliques = np.zeros(len(vectors), np.int32)
        assignments = [np.empty((2, 0), np.int64)]
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            unit_vectors = _to_unit_vectors(vectors.take(rows), length)
            vector_idx, code = self._codes[length].decode(unit_vectors)
            assignments.append(np.stack([rows[vector_idx], code]))
            is_near = unit_vectors @ self._centres[length].T >= self._near_centre
            cliques[rows] = np.insert(is_near, NO_CLIQUE, False, axis=1).argmax(axis=1)
        row_idx, codes = np.concatenate(assignments, axis=1)
        offsets = sizes_to_offsets(np.bincount(row_idx, minlength=len(vectors))).astype(
            np.int32
        )
        filters = pa.ListArray.from_arrays(
            offsets, codes[np.argsort(row_idx, kind="stable")]
        )
        return pa.StructArray.from_arrays(
            [filters, pa.array(cliques)], ["filters", "clique"]
        )


def _verified(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Verify candidates and return, per task, each linked node `src`, its `links` count and its root node `dst`."""
    bucket_members = nodes.select(
        "*", F.posexplode("filters").alias("place", "code")
    ).select(
        F.struct(F.size("vector").alias("length"), "code").alias("bucket"),
        F.slice("filters", 1, F.col("place")).alias("earlier"),
        *("node", "clique", "copies", "vector"),
    )
    tile_pairs = group_by_tile_pair(bucket_members, tile_rows)
    return tile_pairs.applyInArrow(
        lambda group: _verify_candidate_pairs(group, threshold),
        "src long, dst long, links long",
    )


def _verify_candidate_pairs(group: pa.Table, threshold: float) -> pa.Table:
    """Compare two tiles of a filter in one matrix product. Pairs within a clique are counted separately."""
    left, right = split_tile_pair(group)
    combined, right_offset = (
        (left, 0) if left is right else (pa.concat_tables([left, right]), len(left))
    )
    unit_vectors = _to_unit_vectors(combined["vector"], len(group["vector"][0]))
    nodes, cliques, copies = (
        combined[name].to_numpy() for name in ("node", "clique", "copies")
    )
    left_idx, right_idx = np.nonzero(
        unit_vectors[: len(left)] @ unit_vectors[right_offset:].T >= threshold
    )
    right_idx += right_offset
    is_eligible = (left_idx < right_idx) & (
        (cliques[left_idx] != cliques[right_idx]) | (cliques[left_idx] == NO_CLIQUE)
    )
    left_idx, right_idx = _exclude_previously_compared_pairs(
        left_idx[is_eligible],
        right_idx[is_eligible],
        combined["earlier"].combine_chunks(),
    )

    forest = SpanningForest(nodes)
    forest.link(left_idx, right_idx)
    link_counts = np.bincount(left_idx, copies[right_idx], len(nodes)) + np.bincount(
        right_idx, copies[left_idx], len(nodes)
    )
    return pa.table(
        {"src": nodes, "dst": forest.roots(), "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _exclude_previously_compared_pairs(
    left_idx: np.ndarray, right_idx: np.ndarray, earlier_filters: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share an earlier filter, so that each link is counted exactly once."""
    if not len(left_idx):
        return left_idx, right_idx
    row_idx = np.repeat(
        np.arange(len(earlier_filters)), earlier_filters.value_lengths().to_numpy()
    )
    in_pair = np.isin(row_idx, np.concatenate([left_idx, right_idx]))
    filters, filter_idx = np.unique(
        earlier_filters.flatten().to_numpy()[in_pair], return_inverse=True
    )
    bitmaps = np.zeros((len(filters) // 64 + 1, len(earlier_filters)), np.int64)
    np.bitwise_or.at(
        bitmaps, (filter_idx // 64, row_idx[in_pair]), 1 << filter_idx % 64
    )
    for bitmap in bitmaps:
        is_disjoint = bitmap[left_idx] & bitmap[right_idx] == 0
        left_idx = left_idx[is_disjoint]
        right_idx = right_idx[is_disjoint]
    return left_idx, right_idx


def _summarise_components(nodes: DataFrame, verified_edges: DataFrame) -> DataFrame:
    """Return each distinct vector's digest with its `n_links` and `component_id`."""
    node_metadata = nodes.select(
        *_DIGEST_COLUMNS,
        "node",
        "first_id",
        "copies",
        "clique",
        F.size("vector").alias("length"),
    )
    clique_members = node_metadata.where(F.col("clique") != NO_CLIQUE)
    clique_stats = with_group_aggregates(
        clique_members, ["length", "clique"], hub=F.min("node"), crowd=F.sum("copies")
    )
    edges = verified_edges.unionByName(
        clique_stats.selectExpr("node as src", "hub as dst", "crowd - copies as links")
    )
    link_totals = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    node_stats = node_metadata.join(link_totals, "node", "left").select(
        *_DIGEST_COLUMNS, "node", "first_id", n_links.alias("n_links")
    )
    components = materialize(
        with_connected_components(node_stats, edges.select("src", "dst"))
    )
    return with_group_aggregates(
        components, ["component"], component_id=F.min("first_id")
    ).drop("node", "first_id", "component")
