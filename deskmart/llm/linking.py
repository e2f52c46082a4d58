"""Builds connected components from candidate buckets without materializing every pair in a bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from deskmart.operators.graphs import symmetrize_edges, connected_components
from deskmart.operators.joins import lookup
from deskmart.storage.scratch import materialize

NO_CLIQUE = 0


def group_by_tile_pair(members: DataFrame, tile_rows: int) -> GroupedData:
    """Group rows with a `bucket`, `node` and `clique` so that each pair in a bucket is compared in exactly one group.

    Buckets with more than `tile_rows` rows are hash-partitioned into tiles, and each pair of tiles forms a group; see
    `split_tile_pair`. Members of a clique are already known to be connected, so its tiles are not paired together.
    """

    def first_tile_id(clique: Column) -> Column:
        return F.shiftleft(clique.cast("long"), 32)

    clique = F.col("clique")
    clique_sizes = members.groupBy("bucket", "clique").count()
    tile_counts = F.map_from_entries(
        F.collect_list(F.struct("clique", F.ceil(F.col("count") / tile_rows)))
    )
    bucket_sizes = clique_sizes.groupBy("bucket").agg(
        tile_counts.alias("tiles"), F.sum("count").alias("rows")
    )
    with_tiles = lookup(
        members,
        materialize(bucket_sizes.where(F.col("rows") > tile_rows).drop("rows")),
        "bucket",
    )

    to_compare = F.filter(
        F.map_entries("tiles"), lambda e: (e.key != clique) | (clique == NO_CLIQUE)
    )
    paired_ids = F.transform(
        to_compare,
        lambda e: F.sequence(first_tile_id(e.key), first_tile_id(e.key) + e.value - 1),
    )
    tile_id = first_tile_id(clique) + F.pmod(
        F.xxhash64("node", "bucket"), F.col("tiles")[clique]
    )
    replicated = with_tiles.select(
        *members.columns,
        F.coalesce(tile_id, F.lit(0)).alias("tile"),
        F.explode(
            F.coalesce(F.flatten(paired_ids), F.array(F.lit(0).cast("long")))
        ).alias("partner"),
    )
    pair_cols = {
        "low_tile": F.least("tile", "partner"),
        "high_tile": F.greatest("tile", "partner"),
    }
    return (
        replicated.withColumns(pair_cols)
        .drop("partner")
        .groupBy("bucket", "low_tile", "high_tile")
    )


def split_tile_pair(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a `group_by_tile_pair` group into its two tiles, returning the same object twice for a self-pair."""
    low = group["low_tile"][0]
    high = group["high_tile"][0]
    if low == high:
        return group, group
    return group.filter(pc.equal(group["tile"], low)), group.filter(
        pc.equal(group["tile"], high)
    )


class SpanningForest:
    """Union-find structure that reduces a task's edges to at most one per node while preserving connectivity."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at indices `left[i]` and `right[i]` for each i."""
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each node's tree."""
        return self._nodes[self._roots]


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected `component` id of each `node`, treating the `src` to `dst` edges as undirected."""
    undirected_edges = symmetrize_edges(
        materialize(edges.where(F.col("src") != F.col("dst")))
    )
    labels = connected_components(undirected_edges).withColumnRenamed("id", "node")
    return nodes.join(labels, "node", "left").select(
        *nodes.columns, F.coalesce("group", "node").alias("component")
    )
