"""Find members that co-occur in at least two groups, without self-joining the largest groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.operators.joins import lookup, tiled_join, with_group_aggregates
from deskmart.storage.scratch import materialize


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Find pairs `a` < `b` of `member` values that share at least two `group` values.

    Returns the number of `shared` groups and each member's total group count, `a_groups` and `b_groups`.

    Each member's largest group is excluded from the self-join, so a hot group with, say, a third of all members is never
    expanded into pairs. Two members cannot share a group ranked above the smaller of their two excluded groups. Joining
    on the remaining groups thus finds every pair once per shared group, and one lookup checks that smaller excluded group.
    """
    deduplicated = memberships.select("member", "group").dropna().distinct()
    with_sizes = with_group_aggregates(deduplicated, ["group"], members=F.count("*"))
    size_order = F.struct("members", "group")
    ranked = materialize(
        with_group_aggregates(
            with_sizes, ["member"], groups=F.count("*"), largest=F.max(size_order)
        )
    )
    without_largest = ranked.where(
        (F.col("members") > 1) & (F.col("group") != F.col("largest.group"))
    )

    def build_join_side(alias: str) -> DataFrame:
        return without_largest.select("group", "member", "groups", "largest").toDF(
            "group", alias, f"{alias}_groups", f"{alias}_top"
        )

    pairs = (
        tiled_join(build_join_side("a"), build_join_side("b"), ["group"])
        .where("a < b")
        .groupBy("a", "a_groups", "a_top", "b", "b_groups", "b_top")
        .count()
    )
    join_keys = {
        "member": F.when(F.col("a_top") < F.col("b_top"), F.col("b")).otherwise(
            F.col("a")
        ),
        "group": F.least("a_top", "b_top")["group"],
    }
    return (
        lookup(
            pairs, ranked.select("member", "group", F.lit(1).alias("held")), join_keys
        )
        .select(
            "a",
            "a_groups",
            "b",
            "b_groups",
            (F.col("count") + coalesce_zero("held")).alias("shared"),
        )
        .where("shared > 1")
    )
