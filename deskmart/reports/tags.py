"""Tag co-occurrence patterns that a ticket's single primary topic does not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.numbers import ratio
from deskmart.functions.topics import tag_list
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.joins import lookup, union_all
from deskmart.storage.scratch import materialize

# A frequent itemset appears on at least MIN_TICKETS tickets and at least 1 / MIN_SUPPORT_DENOMINATOR of tagged tickets.
MIN_TICKETS = 2
MIN_SUPPORT_DENOMINATOR = 1000
MAX_ITEMSET_SIZE = 3


def tag_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three tags, with their support and lift relative to independence.

    Tickets with identical tags form one weighted basket. Only frequent itemsets are extended, using frequent tags.
    """
    tickets = ModelCatalog(spark, source_dir).tickets
    baskets = materialize(
        tickets.groupBy("tags")
        .agg(F.count("*").alias("weight"))
        .select(F.array_sort(tag_list("tags")).alias("basket"), "tags", "weight")
        .where(F.size("basket") > 0)
    )
    tagged_count = baskets.agg(F.sum("weight")).first()[0] or 0
    is_frequent = (F.col("tickets") >= MIN_TICKETS) & (
        F.col("tickets") * MIN_SUPPORT_DENOMINATOR >= tagged_count
    )
    support = ratio("tickets", F.lit(tagged_count))

    items = baskets.select("tags", "weight", F.explode("basket").alias("tag"))
    frequent_tags = (
        items.groupBy("tag").agg(F.sum("weight").alias("tickets")).where(is_frequent)
    )
    # Each row is a candidate itemset from a basket, with the subsequent tags in sort order that could extend it.
    candidates = materialize(
        lookup(items, frequent_tags, "tag", "inner")
        .groupBy("tags", "weight")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("tag", support.alias("support")))
            ).alias("later")
        )
        .select(
            "weight",
            "later",
            F.lit(None).cast("string").alias("tag_set"),
            F.lit(1.0).alias("if_independent"),
        )
    )

    itemset_dfs = []
    for size in range(1, MAX_ITEMSET_SIZE + 1):
        candidates = _extend_itemsets(candidates)
        if size > 1:
            counts = candidates.groupBy("tag_set", "if_independent").agg(
                F.sum("weight").alias("tickets")
            )
            frequent_itemsets = counts.where(is_frequent).withColumn(
                "set_size", F.lit(size)
            )
            candidates = lookup(
                candidates, frequent_itemsets.select("tag_set"), "tag_set", "left_semi"
            )
            itemset_dfs.append(frequent_itemsets)
    return union_all(itemset_dfs).select(
        "tag_set",
        "set_size",
        "tickets",
        support.alias("support"),
        ratio(support, "if_independent").alias("lift"),
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each candidate itemset by one tag, producing a row for each subsequent tag in its basket."""
    return candidates.select("*", F.posexplode("later").alias("index", "next")).select(
        "weight",
        F.slice("later", F.col("index") + 2, F.size("later")).alias("later"),
        F.concat_ws(",", "tag_set", "next.tag").alias("tag_set"),
        (F.col("if_independent") * F.col("next.support")).alias("if_independent"),
    )
