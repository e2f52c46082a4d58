"""Community detection for connected investors with similar support topics.

Two investors are neighbours if they co-invest or share an entity, and their topic count vectors are similar.
Neighbours are stored as explicit edges, except within a large entity, where that would need an all-pairs join.
There, investors with identical vectors are grouped into one `circle`. They have the same neighbours in the entity,
so `count_similarity_votes` counts their votes once per circle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.topics import ALL_TOPICS
from deskmart.graph.co_investment import build_co_investment_edges
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.graphs import symmetrize_edges, relabel_edges
from deskmart.operators.joins import first_per_key, lookup, with_group_aggregates
from deskmart.operators.ordered import get_max_group_rows
from deskmart.operators.similarity import is_similar, count_similarity_votes
from deskmart.session import run_together
from deskmart.storage.scratch import LoopState, materialize, materialize_all

MIN_TICKETS = 2
PROPAGATION_ITERATIONS = 10

_VOTE_KEY_COLUMNS = ("group", "vector", "label")


class LargeEntityVotes:
    """Counts label votes among the `investors` of large entities, given their `entity_id`, `pattern` and `circle`."""

    def __init__(self, investors: DataFrame):
        self.investors = investors
        self._voters = investors.withColumnsRenamed(
            {"entity_id": "group", "pattern": "vector"}
        )
        self._last_count: tuple[DataFrame, DataFrame] | None = None
        self._ballots = LoopState()
        self._tally = LoopState()

    def votes(self, labels: DataFrame, all_distinct: bool) -> DataFrame:
        """Count `votes` per `circle` and `label` incrementally, comparing only votes changed since the last call."""
        circles = self._voters.where(F.col("investor_id") == F.col("circle"))
        receivers = circles.select("group", "vector", F.col("circle").alias("listener"))
        sent_votes = _sum_net_votes(
            self._voters.join(labels, "investor_id").withColumn("votes", F.lit(1)),
            *_VOTE_KEY_COLUMNS,
        )
        if all_distinct or self._last_count is None:
            totals = count_similarity_votes(
                receivers, sent_votes, smallest_only=all_distinct
            )
        else:
            prev_votes, prev_totals = self._last_count
            deltas = _sum_net_votes(
                sent_votes.unionByName(prev_votes.withColumn("votes", -F.col("votes"))),
                *_VOTE_KEY_COLUMNS,
            )
            affected = lookup(
                receivers, deltas.select("group").distinct(), "group", "left_semi"
            )
            totals = _sum_net_votes(
                prev_totals.unionByName(count_similarity_votes(affected, deltas)),
                "listener",
                "label",
            )
        totals = self._tally.advance(totals)
        self._last_count = (
            None if all_distinct else (self._ballots.advance(sent_votes), totals)
        )
        return totals.withColumnRenamed("listener", "circle")


class PropagationGraph(NamedTuple):
    """The graph used for label propagation. Every investor also receives their own label."""

    links: DataFrame
    """Explicit edges: the receiving `investor_id`, its `circle` if any, and the sending investor in `heard`."""
    crowd: LargeEntityVotes | None
    """Vote counter for large entities, or None if there are none."""


def support_pattern_communities(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster repeat requesters by label propagation over similar investors who co-invest or share an entity."""
    models = ModelCatalog(spark, source_dir, warehouse_dir)
    requesters, co_investment_edges = run_together(
        spark,
        lambda: _get_repeat_requesters(models),
        lambda: materialize(
            build_co_investment_edges(models.sources).select("src", "dst")
        ),
    )
    id_mapping = requesters.select("investor_id", "name")
    requesters = requesters.drop("name")
    co_investment_edges = relabel_edges(
        co_investment_edges, id_mapping, "name", "investor_id"
    )
    edges, large_entity_investors = materialize_all(
        _build_similarity_edges(requesters, co_investment_edges),
        requesters.dropna(subset="circle"),
    )
    graph = PropagationGraph(
        edges,
        (
            None
            if large_entity_investors.isEmpty()
            else LargeEntityVotes(large_entity_investors)
        ),
    )

    # With a constant label, each investor's vote count is their number of neighbours plus their own vote.
    constant_label_votes = _select_majority_labels(
        graph, requesters.select("investor_id", F.lit("").alias("label"))
    )
    degrees = materialize(
        constant_label_votes.select(
            "investor_id", (F.col("votes") - 1).alias("neighbours")
        )
    )
    labels = _propagate_labels(
        graph, requesters.select("investor_id", F.col("investor_id").alias("label"))
    )
    labels_with_size = with_group_aggregates(
        labels, ["label"], community_size=F.count("*")
    )
    communities = lookup(
        labels_with_size, id_mapping.toDF("label", "community_id"), "label"
    )
    result = id_mapping.join(degrees, "investor_id").join(communities, "investor_id")
    return result.select(
        F.col("name").alias("investor_id"),
        "neighbours",
        "community_id",
        "community_size",
    )


def _get_repeat_requesters(models: ModelCatalog) -> DataFrame:
    """Return repeat requesters with their entity, ticket counts per topic (`pattern`) and `circle`.

    The original id is kept as `name`. `investor_id` becomes an order-preserving numeric surrogate key, so that
    vote counting shuffles only eight bytes per id.
    """
    topic_counts = F.array(
        *(F.count_if(F.col("primary_topic") == topic) for topic in ALL_TOPICS)
    )
    requesters = materialize(
        models.investor_tickets()
        .groupBy("investor_id")
        .agg(topic_counts.alias("pattern"), F.count("*").alias("tickets"))
        .where(F.col("tickets") >= MIN_TICKETS)
        .join(
            models.investor_entities.select("investor_id", "entity_id"), "investor_id"
        )
        .drop("tickets")
    )
    sorted_requesters = requesters.withColumnRenamed("investor_id", "name").orderBy(
        "name"
    )
    investors = materialize(
        sorted_requesters.select(
            F.monotonically_increasing_id().alias("investor_id"), "*"
        )
    )
    # An entity is large if it has more investor pairs than a single task should process.
    large_entities = (
        investors.groupBy("entity_id")
        .count()
        .where(F.pow("count", 2) > get_max_group_rows(investors))
    )
    circles = (
        lookup(investors, large_entities, "entity_id", "left_semi")
        .groupBy("entity_id", "pattern")
        .agg(F.min("investor_id").alias("circle"))
    )
    return materialize(lookup(investors, circles, ["entity_id", "pattern"]))


def _build_similarity_edges(
    requesters: DataFrame, co_investment_edges: DataFrame
) -> DataFrame:
    """Build explicit edges between similar neighbours whose votes are not already counted per `circle`."""
    sender = F.struct(*requesters.columns).alias("speaker")
    ungrouped_investors = requesters.where(F.col("circle").isNull())
    same_entity_pairs = ungrouped_investors.join(
        ungrouped_investors.select("entity_id", sender), "entity_id"
    )
    no_entity_self_loops = requesters.where(F.col("entity_id").isNull()).select(
        "*", sender
    )
    co_investors = (
        symmetrize_edges(co_investment_edges)
        .toDF("investor_id", "heard")
        .transform(lookup, requesters, "investor_id", "inner")
        .transform(
            lookup,
            requesters.select("investor_id", sender),
            {"investor_id": "heard"},
            "inner",
        )
        .where(
            F.coalesce(F.col("entity_id") != F.col("speaker.entity_id"), F.lit(True))
        )
        .drop("heard")
    )
    return (
        same_entity_pairs.unionByName(co_investors)
        .where(is_similar("pattern", "speaker.pattern", len(ALL_TOPICS)))
        .unionByName(no_entity_self_loops)
        .select("investor_id", "circle", F.col("speaker.investor_id").alias("heard"))
    )


def _propagate_labels(graph: PropagationGraph, labels: DataFrame) -> DataFrame:
    """Run label propagation, repeatedly assigning each investor the most frequent `label` in their neighbourhood."""
    checksum, state = 0, LoopState()
    for iteration in range(PROPAGATION_ITERATIONS):
        labels = state.advance(
            _select_majority_labels(graph, labels, all_distinct=iteration == 0).drop(
                "votes"
            )
        )
        # Stop at convergence: once an iteration changes no label, no later one will.
        prev_checksum = checksum
        checksum = labels.agg(F.bit_xor(F.xxhash64("investor_id", "label"))).first()[0]
        if checksum == prev_checksum:
            break
    return labels


def _select_majority_labels(
    graph: PropagationGraph, labels: DataFrame, all_distinct: bool = False
) -> DataFrame:
    """Return each investor's most frequent `label` and its `votes`. If all labels are distinct, pick the smallest."""
    vote_order = [-F.col("votes"), "label"]
    candidates = (
        lookup(graph.links, labels, {"investor_id": "heard"})
        .groupBy("investor_id", "circle", "label")
        .agg(F.count("*").alias("votes"))
    )
    if graph.crowd is not None:
        # The selected label is either the top label of the investor's circle or one received over an explicit edge.
        entity_votes = graph.crowd.votes(labels, all_distinct)
        top_labels = lookup(
            graph.crowd.investors,
            first_per_key(entity_votes, ["circle"], vote_order),
            "circle",
        )
        candidates = (
            lookup(
                candidates,
                entity_votes.withColumnRenamed("votes", "more"),
                ["circle", "label"],
            )
            .withColumn("votes", F.col("votes") + F.coalesce("more", F.lit(0)))
            .unionByName(top_labels, allowMissingColumns=True)
        )
    return first_per_key(
        candidates.select("investor_id", "label", "votes"), ["investor_id"], vote_order
    )


def _sum_net_votes(votes: DataFrame, *group_cols: str) -> DataFrame:
    return (
        votes.groupBy(*group_cols)
        .agg(F.sum("votes").alias("votes"))
        .where("votes != 0")
    )
