"""Knowledge graph of tickets, investors, entities, managers, partners, closes and funds, with path queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.clock import to_calendar_date
from deskmart.functions.numbers import one_if
from deskmart.models.catalog import ModelCatalog
from deskmart.models.closes import run_up_days
from deskmart.operators.joins import PREFILTER, lookup, union_all
from deskmart.session import run_together
from deskmart.storage.scratch import materialize

# A partner is risky if more than this fraction of its entities failed their KYC check.
MAX_KYC_FAILURE_RATE = 0.1

# Maps each node kind to its source table and id column.
NODE_KINDS = {
    "ticket": ("tickets", "ticket_id"),
    "investor": ("investors", "investor_id"),
    "entity": ("entities", "entity_id"),
    "manager": ("relationship_managers", "rm_id"),
    "partner": ("partners", "partner_id"),
    "close": ("fund_closes", "close_id"),
    "fund": ("fund_closes", "fund_id"),
}
EDGE_KINDS = (
    ("ticket", "investor"),
    ("investor", "entity"),
    ("investor", "manager"),
    ("investor", "close"),
    ("entity", "partner"),
    ("manager", "partner"),
    ("close", "partner"),
    ("close", "fund"),
)


def nodes(models: ModelCatalog, kind: str) -> DataFrame:
    """Return the `node_id` of every node of the given kind."""
    table, key = NODE_KINDS[kind]
    ids = models.sources[table].select(F.col(key).cast("string").alias("node_id"))
    return ids.dropna().distinct() if kind == "fund" else ids


def edges(models: ModelCatalog, source_kind: str, target_kind: str) -> DataFrame:
    """Return the `source_id`, `target_id` and `weight` of edges between existing nodes of the two kinds."""

    def drop_dangling(df: DataFrame, endpoint_col: str, kind: str) -> DataFrame:
        return lookup(df, nodes(models, kind), {"node_id": endpoint_col}, "left_semi")

    (table, source_key), (_, target_key) = (
        NODE_KINDS[source_kind],
        NODE_KINDS[target_kind],
    )
    endpoints = (
        F.col(source_key).cast("string").alias("source_id"),
        F.col(target_key).alias("target_id"),
    )
    if target_kind == "close":
        commitment_edges = (
            models.sources["commitments"]
            .groupBy(*endpoints)
            .agg(F.count_distinct("commitment_id").alias("weight"))
        )
        return drop_dangling(
            drop_dangling(commitment_edges, "source_id", source_kind),
            "target_id",
            target_kind,
        )

    weight = F.lit(1).cast("bigint").alias("weight")
    if source_kind == "ticket":
        return models.investor_tickets().select(*endpoints, weight)
    if target_kind == "manager":
        return models.managed_investors.select(*endpoints, weight).dropna()
    candidate_edges = models.sources[table].select(*endpoints, weight).dropna()
    return (
        candidate_edges
        if target_kind == "fund"
        else drop_dangling(candidate_edges, "target_id", target_kind)
    )


def knowledge_graph_edges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the graph's node and edge tables to the warehouse and return the edges."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    all_nodes = union_all(
        nodes(models, kind).select(F.lit(kind).alias("node_kind"), "*")
        for kind in NODE_KINDS
    )
    all_edges = union_all(
        edges(models, *kinds).select(F.lit("_".join(kinds)).alias("edge_type"), "*")
        for kinds in EDGE_KINDS
    )
    stored_edges, _ = run_together(
        spark,
        lambda: models.warehouse.table("graph", "edges").replace(all_edges),
        lambda: models.warehouse.table("graph", "nodes").replace(all_nodes),
    )
    return stored_edges


def kyc_risk_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find investors two hops from a partner with a high KYC failure rate, and flag the connecting path types."""
    models = ModelCatalog(spark, source_dir)
    risky_partners = materialize(
        models.entities.groupBy("partner_id")
        .agg(F.avg(one_if(F.col("kyc_status") == "failed")).alias("failure_rate"))
        .where(F.col("failure_rate") > MAX_KYC_FAILURE_RATE)
    )
    via_kinds = ("entity", "manager", "close")

    def find_paths_via(via_kind: str) -> DataFrame:
        partner_edges = edges(models, via_kind, "partner").select(
            "source_id", F.col("target_id").alias("partner_id")
        )
        risky_edges = lookup(partner_edges, risky_partners, "partner_id", "inner")
        return lookup(
            edges(models, "investor", via_kind),
            risky_edges,
            {"source_id": "target_id"},
            "inner",
        ).select(
            "partner_id",
            F.col("source_id").alias("investor_id"),
            "failure_rate",
            F.lit(via_kind).alias("via"),
        )

    return (
        union_all(map(find_paths_via, via_kinds))
        .groupBy("partner_id", "investor_id", "failure_rate")
        .agg(
            *(
                F.bool_or(F.col("via") == via_kind).alias(f"via_{via_kind}")
                for via_kind in via_kinds
            )
        )
    )


def managers_with_pre_close_tickets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count tickets raised by a close's committed investors in the preceding week, per manager and close."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    daily_tickets = (
        models.investor_tickets(rm_id="rm_id")
        .dropna(subset=["rm_id", "created_at"])
        .groupBy("rm_id", "investor_id", to_calendar_date("created_at").alias("day"))
        .agg(F.count("*").alias("raised"), F.max("created_at").alias("last_at"))
    )
    commitments = (
        models.sources["commitments"]
        .select("investor_id", "close_id")
        .dropna()
        .distinct()
    )
    with_close_date = lookup(
        commitments,
        models.closes.select("close_id", "scheduled_close_date").dropna(),
        "close_id",
        "inner",
    )
    pre_close_days = with_close_date.select(
        "investor_id", "close_id", run_up_days().alias("day")
    )
    return (
        lookup(pre_close_days, daily_tickets, ["investor_id", "day"], PREFILTER)
        .groupBy("rm_id", "close_id")
        .agg(
            F.sum("raised").alias("tickets"),
            F.count_distinct("investor_id").alias("investors"),
            F.max("last_at").alias("last_ticket_at"),
        )
    )
