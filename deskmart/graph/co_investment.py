"""The co-investment graph, which links investors who committed to at least two of the same closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.cooccurrence import find_cooccurring_pairs
from deskmart.operators.graphs import (
    Graph,
    symmetrize_edges,
    connected_components,
    find_nearest_origins,
    page_rank,
)
from deskmart.operators.joins import first_per_key
from deskmart.operators.louvain import louvain
from deskmart.sources.tables import Sources
from deskmart.storage.scratch import materialize

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def build_co_investment_edges(sources: Sources) -> DataFrame:
    """Build edges with `src` < `dst`, the number of shared closes as `weight`, and the `jaccard` similarity."""
    memberships = sources["commitments"].select(
        F.col("investor_id").alias("member"), F.col("close_id").alias("group")
    )
    union_size = F.col("a_groups") + F.col("b_groups") - F.col("shared")
    return (
        find_cooccurring_pairs(memberships)
        .select("a", "b", "shared", F.col("shared") / union_size)
        .toDF("src", "dst", "weight", "jaccard")
    )


def co_investor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of investors who committed to at least two of the same closes."""
    return build_co_investment_edges(Sources(spark, source_dir)).toDF(
        "investor_a", "investor_b", "shared_closes", "jaccard"
    )


def co_investment_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster investors by connected component of the co-investment graph."""
    graph = Graph.of(
        build_co_investment_edges(Sources(spark, source_dir)).select("src", "dst")
    )
    clusters = graph.named_groups(connected_components(graph.edges))
    return clusters.join(graph.degrees().drop("id"), "node").toDF(
        "investor_id", "cluster_id", "cluster_size", "co_investors"
    )


def co_investment_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect connected communities of co-investors by maximising weighted modularity with Louvain."""
    graph = Graph.of(
        build_co_investment_edges(Sources(spark, source_dir)).select(
            "src", "dst", "weight"
        )
    )
    return graph.named_groups(louvain(graph.edges)).toDF(
        "investor_id", "community_id", "community_size"
    )


def influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute PageRank for investors and managers over co-investment and investor-manager edges."""
    models = ModelCatalog(spark, source_dir)

    def build_node(node_type: str, id_column: str) -> Column:
        return F.struct(
            F.lit(node_type).alias("node_type"), F.col(id_column).alias("node_id")
        )

    investor_edges = build_co_investment_edges(models.sources).select(
        build_node("investor", "src"), build_node("investor", "dst")
    )
    manager_edges = models.managed_investors.dropna(subset="rm_id").select(
        build_node("investor", "investor_id"), build_node("manager", "rm_id")
    )
    graph = Graph.of(investor_edges.union(manager_edges).toDF("src", "dst"))
    return page_rank(graph, RANK_ITERATIONS, RANK_DAMPING).select(
        "node.*", "degree", "score"
    )


def withdrawal_contagion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find investors exposed to a withdrawal by a partner's largest investor, with co-investment hop counts."""
    models = ModelCatalog(spark, source_dir)
    commitments = (
        models.sources["commitments"]
        .select("commitment_id", "investor_id", "amount")
        .distinct()
    )
    capital = materialize(
        commitments.groupBy("investor_id").agg(
            coalesce_zero(F.sum("amount")).alias("capital")
        )
    )
    partner_investors = (
        models.investor_entities.select("partner_id", "investor_id")
        .dropna()
        .join(capital.where(F.col("capital") > 0), "investor_id")
    )
    key_investors = first_per_key(
        partner_investors, ["partner_id"], [-F.col("capital"), "investor_id"]
    )
    edges = materialize(
        symmetrize_edges(build_co_investment_edges(models.sources).select("src", "dst"))
    )
    reachable_investors = find_nearest_origins(
        edges, key_investors.withColumnRenamed("investor_id", "node")
    )
    return reachable_investors.toDF("investor_id", "hops", "key_investor_id").join(
        capital, "investor_id"
    )
