"""Test the graph algorithms against sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from deskmart.graph.co_investment import co_investment_communities
from deskmart.operators import graphs
from deskmart.operators import louvain as louvain_steps
from deskmart.operators.cooccurrence import find_cooccurring_pairs
from deskmart.operators.louvain import louvain
from deskmart.sql_definitions import sql_definition
from tests.comparison import as_dict, as_tuples, get_executed_plan, run_sql, sorted_rows
from tests.made_up import make_df


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    return adjacency


def modularity(adjacency: dict, membership: dict) -> float:
    volumes, internal_weight = Counter(), 0
    for node, neighbors in adjacency.items():
        volumes[membership[node]] += neighbors.total()
        internal_weight += sum(
            weight
            for dst, weight in neighbors.items()
            if membership[dst] == membership[node]
        )
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def sequential_louvain_modularity(adjacency: dict) -> float:
    membership = {node: node for node in adjacency}
    volumes = Counter(
        {node: neighbors.total() for node, neighbors in adjacency.items()}
    )
    total_volume, moved = volumes.total(), True
    while moved:
        moved = False
        for node, neighbors in adjacency.items():
            weights = Counter({membership[node]: 1e-9})
            for neighbor, weight in neighbors.items():
                weights[membership[neighbor]] += weight * (neighbor != node)
            volumes[membership[node]] -= neighbors.total()
            best = max(
                weights,
                key=lambda target: weights[target]
                - neighbors.total() * volumes[target] / total_volume,
            )
            volumes[best] += neighbors.total()
            moved, membership[node] = moved or best != membership[node], best
    if len(set(membership.values())) == len(membership):
        return modularity(adjacency, membership)
    merged = [
        (membership[u], membership[v], weight / 2)
        for u in adjacency
        for v, weight in adjacency[u].items()
    ]
    return sequential_louvain_modularity(build_adjacency(merged))


def assert_good_communities(edges, actual: dict) -> None:
    adjacency = build_adjacency(edges)
    membership = {node: community_id for node, (community_id, _) in actual.items()}
    assert membership.keys() == adjacency.keys()
    for community_id in set(membership.values()):
        visited, stack = {community_id}, [community_id]
        while stack:
            unvisited = {
                dst for dst in adjacency[stack.pop()] if membership[dst] == community_id
            } - visited
            visited |= unvisited
            stack += unvisited
        assert visited == {
            node for node in membership if membership[node] == community_id
        }
        assert actual[community_id] == (min(visited), len(visited))
    assert (
        modularity(adjacency, membership)
        >= sequential_louvain_modularity(adjacency) - 0.03
    )


@pytest.mark.parametrize("members, groups", [(60, 8), (8, 60), (25, 25)])
def test_cooccurring_pairs_match_brute_force(spark, members, groups):
    rng = random.Random(members)
    edges = [
        (f"n{int(members * rng.random() ** 2)}", f"n{int(groups * rng.random() ** 2)}")
        for _ in range(220)
    ]
    groups_by_member = defaultdict(set)
    for member, group in edges:
        groups_by_member[member].add(group)
    expected = [
        (
            a,
            len(groups_by_member[a]),
            b,
            len(groups_by_member[b]),
            len(groups_by_member[a] & groups_by_member[b]),
        )
        for a, b in combinations(sorted(groups_by_member), 2)
        if len(groups_by_member[a] & groups_by_member[b]) > 1
    ]
    pairs_df = find_cooccurring_pairs(
        make_df(spark, "member group", [*edges, (None, "n0"), ("n0", None)])
    )
    assert as_tuples(pairs_df) == sorted(expected, key=repr)


def test_cooccurring_pairs_avoid_quadratic_blowup_on_hot_group_and_member(spark):
    ids_df = spark.range(1, 200_000).select(F.col("id").cast("string"))
    hot_group_df = ids_df.select("id", F.lit("flagship"))
    hot_member_df = ids_df.select(F.lit("anchor"), "id")
    edges_df = (
        hot_group_df.union(hot_member_df)
        .union(ids_df.select("id", "id"))
        .toDF("member", "group")
    )
    pairs_df = find_cooccurring_pairs(
        edges_df.union(make_df(spark, "member group", [("7", "8")]))
    )
    assert as_tuples(pairs_df.select("a", "b", "shared")) == [
        ("7", "8", 2),
        ("7", "anchor", 2),
    ]


def test_connected_components_converge_quickly_on_long_chain(spark):
    chain = [(node, node + 1) for node in range(3000)]
    star = [(5000, leaf) for leaf in range(4000, 4500)]
    graph = graphs.Graph.of(
        make_df(spark, "src dst", [*chain, *star, (9000, 9001), (9500, 9500)])
    )
    components_df = graphs.connected_components(graph.edges)
    groups_df = graph.named_groups(components_df)
    assert as_dict(
        groups_df.groupBy("group", "size").count(), "group", "size", "count"
    ) == {
        0: (3001, 3001),
        4000: (501, 501),
        9000: (2, 2),
    }
    merge_table_dirs = {file.rpartition("/")[0] for file in components_df.inputFiles()}
    assert len(merge_table_dirs) <= 16


def test_nearest_origins_plan_has_single_scan_regardless_of_depth(spark):
    edges_df = graphs.symmetrize_edges(
        make_df(spark, "src dst", [(node, node + 1) for node in range(18)])
    )
    reached_df = graphs.find_nearest_origins(edges_df, make_df(spark, "node", [(0,)]))
    assert as_dict(reached_df, "node", "hops") == {node: node for node in range(19)}
    assert get_executed_plan(reached_df).count("FileScan") == 1


def test_louvain_finds_planted_communities_despite_noise(spark):
    rng = random.Random(8)
    pairs = combinations(range(200), 2)
    edges = [
        (a, b, 2)
        for a, b in pairs
        if rng.random() < (0.3 if a // 25 == b // 25 else 0.02)
    ]
    graph = graphs.Graph.of(make_df(spark, "src dst weight", edges))
    assert_good_communities(
        edges,
        as_dict(graph.named_groups(louvain(graph.edges)), "node", "group", "size"),
    )


def test_co_investment_communities_match_sequential_louvain(spark, sample_dir):
    edges = [
        row[:3]
        for row in sorted_rows(run_sql(sql_definition("co_investor_pairs"), sample_dir))
    ]
    communities_df = co_investment_communities(spark, sample_dir)
    assert_good_communities(
        edges, as_dict(communities_df, "investor_id", "community_id", "community_size")
    )


def test_louvain_moves_singletons_to_lower_volume_communities_in_parallel(
    spark, monkeypatch
):
    # Each self-loop node gains modularity by joining a lower-volume pair, whose members gain nothing by joining it.
    edges = [
        edge
        for n in range(0, 120, 3)
        for edge in ((n, n, 10), (n, n + 1, 2), (n + 1, n + 2, 4))
    ]
    original_move = louvain_steps._moved
    iterations = []

    def spy_move(grouping, move_probability, iteration):
        if grouping.moves.sparkSession is session:
            iterations.append(iteration)
        return original_move(grouping, move_probability, iteration)

    session = spark.newSession()
    monkeypatch.setattr(louvain_steps, "_moved", spy_move)
    membership = as_dict(
        louvain(graphs.symmetrize_edges(make_df(session, "src dst weight", edges))),
        "id",
        "group",
    )
    assert len(set(membership.values())) == 40 and all(
        membership[n] == membership[n - n % 3] for n in range(120)
    )
    assert len(iterations) <= 4
