"""Community detection by the Louvain method (Blondel et al., 2008), with node moves applied in parallel."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.operators.graphs import (
    compose_mappings,
    connected_components,
    relabel_edges,
)
from deskmart.operators.joins import lookup, with_group_aggregates
from deskmart.storage.scratch import LoopState, delete_materialized, materialize

# A level has converged when the total modularity gain of all nodes' best moves is below this value.
_CONVERGENCE_TOLERANCE = 1e-4


class _CommunityState(NamedTuple):
    moves: DataFrame
    """Each node with its current community and its best move."""
    modularity: float
    """The modularity, up to a per-level constant."""
    on_offer: float
    """The total modularity gain of the candidate moves."""
    keenest: int
    """The ID of the node with the largest gain."""


def louvain(edges: DataFrame) -> DataFrame:
    """Return the community (`group`) of each node (`id`), given symmetric edges with numeric IDs and a `weight`.

    Nodes move to the neighbouring community with the largest modularity gain; communities then become the nodes
    of the next level. Each level runs to convergence, and levels are added until no node moves. Every community
    is connected: disconnected ones are split at the end, which can only increase modularity.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    levels = []
    level_edges = edges
    loop_state = LoopState()
    while total_weight:
        assignments, gain = _optimize_level(level_edges, total_weight)
        if not gain:
            break
        levels.append(assignments)
        grouped_edges = relabel_edges(level_edges, assignments).groupBy("src", "dst")
        level_edges = loop_state.advance(
            grouped_edges.agg(F.sum("weight").alias("weight"))
        )
    if not levels:
        return connected_components(edges.select("src", "dst"))

    endpoints = edges.select(
        "src", "dst", F.col("src").alias("one"), F.col("dst").alias("other")
    )
    # Turn inter-community edges into self-loops so that nodes without intra-community edges stay in the result.
    internal_edges = relabel_edges(
        endpoints, materialize(compose_mappings(levels))
    ).select(
        "one",
        F.when(F.col("src") == F.col("dst"), F.col("other")).otherwise(F.col("one")),
    )
    return connected_components(materialize(internal_edges.toDF("src", "dst")))


def _optimize_level(edges: DataFrame, total_weight: int) -> tuple[DataFrame, float]:
    """Optimize one level from singleton communities; return the best assignment found and its modularity gain."""
    strengths = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    best = initial = _evaluate_communities(
        edges, strengths.withColumn("group", F.col("id")), total_weight
    )
    move_rate = 1.0
    for iteration in count():
        if best.on_offer < _CONVERGENCE_TOLERANCE:
            break
        candidate = _evaluate_communities(
            edges, _moved(best, move_rate, iteration), total_weight
        )
        if candidate.modularity > best.modularity:
            delete_materialized(best.moves)
            best = candidate
            move_rate = min(1.0, 1.5 * move_rate)
        else:
            delete_materialized(candidate.moves)
            move_rate /= 2
    return best.moves.select("id", "group"), best.modularity - initial.modularity


def _evaluate_communities(
    edges: DataFrame, nodes: DataFrame, total_weight: int
) -> _CommunityState:
    members = with_group_aggregates(nodes, ["group"], volume=F.sum("strength"))
    communities = members.select(
        "id", F.col("group").alias("target"), F.col("volume").alias("target_volume")
    )
    community_weights = (
        lookup(edges, communities, {"id": "dst"})
        .groupBy(F.col("src").alias("id"), "target", "target_volume")
        .agg(
            F.sum(
                F.when(F.col("src") != F.col("dst"), F.col("weight")).otherwise(0)
            ).alias("weight")
        )
    )
    is_current_community = F.col("target") == F.col("group")
    strength_ratio = F.col("strength") / total_weight
    candidate = F.struct(
        (F.col("weight") - strength_ratio * F.col("target_volume")).alias("worth"),
        "target",
        "target_volume",
    )
    current_score = F.col("inner_weight") - strength_ratio * (
        F.col("volume") - F.col("strength")
    )
    moves = materialize(
        lookup(community_weights, members, "id")
        .groupBy(*members.columns)
        .agg(
            coalesce_zero(F.sum(F.when(is_current_community, F.col("weight")))).alias(
                "inner_weight"
            ),
            F.max(F.when(~is_current_community, candidate)).alias("best"),
        )
        .withColumn(
            "gain",
            F.greatest(
                2 * (F.col("best.worth") - current_score) / total_weight, F.lit(0.0)
            ),
        )
    )
    modularity = (
        F.sum(F.col("inner_weight") - strength_ratio * F.col("volume")) / total_weight
    )
    return _CommunityState(
        moves,
        *moves.agg(
            modularity, F.sum("gain"), F.max(F.struct("gain", "id"))["id"]
        ).first(),
    )


def _moved(grouping: _CommunityState, boldness: float, iteration: int) -> DataFrame:
    """Apply a subset of the candidate moves, sampled to limit oscillation.

    To avoid two nodes swapping communities, a node may always join a higher-volume community, but joins a
    lower-volume one with probability 0.5. Singletons do so on alternate iterations: the lower-volume community may
    never merge into them, and they would otherwise move one per iteration. `boldness` scales all probabilities.
    The node with the largest gain always moves: that move alone is guaranteed to increase modularity, so reducing
    `boldness` eventually makes progress.
    """
    is_target_larger = F.array("best.target_volume", "best.target") > F.array(
        "volume", "group"
    )
    move_prob = (
        F.when(is_target_larger, 1.0)
        .when(F.col("volume") > F.col("strength"), 0.5)
        .otherwise(iteration % 2)
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64("id", F.lit(iteration)), 11) / 2.0**53
    )
    should_move = (F.col("id") == grouping.keenest) | (
        (F.col("gain") > 0) & (random_value < move_prob * boldness)
    )
    new_community = F.when(should_move, F.col("best.target")).otherwise(F.col("group"))
    return grouping.moves.select("id", "strength", new_community.alias("group"))
