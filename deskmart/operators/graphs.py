"""Algorithms on undirected graphs, implemented as iterative joins.

Each iteration is checkpointed to shared storage, so query plans stay short and a lost executor costs at
most one iteration. A checkpoint is deleted as soon as no later iteration needs it.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import (
    lookup,
    union_all,
    get_shuffle_partitions,
    with_group_aggregates,
)
from deskmart.operators.ordered import get_max_group_rows
from deskmart.storage.scratch import LoopState, materialize, new_scratch_path

_ITERATIONS_PER_WRITE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving the other columns."""
    directions = (
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
        for a, b in (("src", "dst"), ("dst", "src"))
    )
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop("src", "dst").columns
    )


def relabel_edges(
    edges: DataFrame, mapping: DataFrame, old_col: str = "id", new_col: str = "group"
) -> DataFrame:
    """Relabel both endpoints of each edge using `mapping`, dropping edges with an unmapped endpoint."""
    for endpoint in ("src", "dst"):
        replacements = mapping.select(
            F.col(old_col).alias(endpoint), F.col(new_col).alias("_new")
        )
        edges = (
            lookup(edges, replacements, endpoint, "inner")
            .withColumn(endpoint, F.col("_new"))
            .drop("_new")
        )
    return edges


class Graph(NamedTuple):
    """An undirected graph with numeric node IDs, so iterations shuffle eight bytes per node instead of a name.

    `nodes` has the columns `id` and `node`. `edges` holds each edge in both directions, as node IDs.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Graph:
        """Build a graph from edges listed once each, assigning node IDs and dropping self-loops."""
        symmetric_edges = symmetrize_edges(
            materialize(edges.where(F.col("src") != F.col("dst")))
        )
        # The hash is collision-free on a bigint. It randomizes ID order so that chains of nodes are not sorted by ID.
        node_id = F.xxhash64(F.monotonically_increasing_id())
        names = (
            symmetric_edges.select(F.col("src").alias("node"))
            .distinct()
            .sortWithinPartitions("node")
        )
        nodes = materialize(names.select(node_id.alias("id"), "node"))
        return cls(
            nodes, materialize(relabel_edges(symmetric_edges, nodes, "node", "id"))
        )

    def degrees(self) -> DataFrame:
        """Return each `node` with its `degree` (number of neighbours)."""
        counts = self.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("degree")
        )
        return self.nodes.join(counts, "id")

    def named_groups(self, groups: DataFrame) -> DataFrame:
        """Convert numeric `id` and `group` pairs to `node`, `group` (named after its smallest node) and group `size`."""
        members = materialize(
            self.nodes.join(groups.withColumnRenamed("group", "number"), "id")
        )
        return with_group_aggregates(
            members, ["number"], group=F.min("node"), size=F.count("*")
        ).select("node", "group", "size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component (`group`) of each `id`, given symmetric edges with numeric node IDs.

    Each iteration maps every node to a minimum ID by two hops of pointer jumping, then continues on the contracted
    graph. A long chain therefore takes a logarithmic number of iterations rather than one per edge.
    """
    mappings, edge_state = [], LoopState()
    while not mappings or not edges.isEmpty():
        parents = edges.groupBy(F.col("src").alias("id")).agg(
            F.min(F.least("src", "dst")).alias("via")
        )
        grandparents = parents.select(
            F.col("id").alias("via"), F.col("via").alias("group")
        )
        mappings.append(materialize(lookup(parents, grandparents, "via").drop("via")))
        edges = edge_state.advance(
            relabel_edges(edges, mappings[-1])
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
    return compose_mappings(mappings)


def compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose successive `id` to `group` mappings into one, starting from the last (smallest) mapping."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_groups = composed.select(
            F.col("id").alias("group"), F.col("group").alias("final")
        )
        composed = lookup(mapping, final_groups, "group").select(
            "id", F.coalesce("final", "group").alias("group")
        )
    return composed


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its `degree` and its PageRank `score` after a fixed number of iterations.

    Edges are partitioned by source once and cached, so each iteration shuffles only the score contributions.
    Edges from hubs (high-degree nodes) use a separate join that can be split to handle skew.
    """
    nodes = materialize(graph.degrees())
    is_hub = F.col("degree") > get_max_group_rows(nodes)
    node_count, hub_count = nodes.agg(F.count("*"), F.count_if(is_hub)).first()
    uniform_score = 1 / max(node_count, 1)
    edges = materialize(
        lookup(graph.edges, nodes.drop("node"), {"id": "src"}).withColumnRenamed(
            "src", "id"
        )
    )
    non_hub_edges = (
        edges.where(~is_hub)
        .repartition(get_shuffle_partitions(edges), "id")
        .sortWithinPartitions("id")
        .persist()
    )
    scores = nodes.select("id", F.lit(uniform_score).alias("score"))
    state = LoopState()
    try:
        non_hub_edges.count()
        for iteration in range(1, iterations + 1):
            contributions = non_hub_edges.join(scores.hint("merge"), "id")
            if hub_count:
                contributions = contributions.unionByName(
                    lookup(edges.where(is_hub), scores, "id")
                )
            score = (1 - damping) * uniform_score + damping * F.sum(
                F.col("score") / F.col("degree")
            )
            scores = contributions.groupBy(F.col("dst").alias("id")).agg(
                score.alias("score")
            )
            if (
                hub_count
                or iteration % _ITERATIONS_PER_WRITE == 0
                or iteration == iterations
            ):
                scores = state.advance(scores)
    finally:
        non_hub_edges.unpersist()
    return nodes.join(scores, "id").drop("id")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source BFS on symmetric edges, returning each reachable `node`, its `hops` and its nearest `origin`.

    Ties go to the smallest origin. Each hop adds a partition to one table, so query plans do not grow with graph depth.
    """
    spark = edges.sparkSession
    path = new_scratch_path(edges.sparkSession)
    edge_state = LoopState()
    frontier = origins.select("node", F.col("node").alias("origin"))
    schema = frontier.withColumn("hops", F.lit(0)).schema
    recent_frontiers = []
    for hops in count():
        frontier.write.parquet(f"{path}/hops={hops}")
        recent_frontiers = [
            *recent_frontiers[-1:],
            spark.read.schema(frontier.schema).parquet(f"{path}/hops={hops}"),
        ]
        if recent_frontiers[-1].isEmpty():
            break
        # Prune edges that lead to visited nodes each time the depth doubles.
        if hops > 1 and hops.bit_count() == 1:
            visited = spark.read.schema(schema).parquet(path)
            edges = edge_state.advance(
                lookup(edges, visited, {"node": "dst"}, "left_anti")
            )
        neighbours = lookup(
            edges, recent_frontiers[-1], {"node": "src"}, "inner"
        ).groupBy(F.col("dst").alias("node"))
        # In an undirected graph, any visited neighbour is in one of the last two frontiers.
        frontier = neighbours.agg(F.min("origin").alias("origin")).join(
            union_all(recent_frontiers), "node", "left_anti"
        )
    return spark.read.schema(schema).parquet(path).select("node", "hops", "origin")
