"""An exact string similarity join for Levenshtein distance of at most two.

Each string is split into seven parts. Two edits affect at most two parts, so the remainder (the text before,
between and after them) is unchanged and serves as a blocking key. Right-side strings are indexed by their
remainder for every pair of parts. Left-side strings probe those keys for every way in which two edits can
change the lengths of the two parts. A remainder covers five sevenths of the string, so a shared first name
alone does not produce a candidate pair, and the number of keys does not grow with string length.

The keys themselves are not shuffled. Two edits leave the start, middle or end of a string intact, and equal
remainders share that *anchor*. Each string is shuffled once per anchor, and its keys are generated afterwards. Keys
are shuffled individually only for skewed anchors that are too frequent for one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, product
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import (
    repartition_for_expansion,
    union_all,
    get_shuffle_partitions,
)
from deskmart.session import COPARTITIONED_JOIN_SETTINGS, defaulted
from deskmart.storage.scratch import materialize, materialize_all

_MAX_DISTANCE = 2
_PARTS = 7
_EDITED_PART_PAIRS = list(combinations(range(_PARTS), 2))
_TEXTS_PER_TASK = 200_000
_SLOTS_PER_TASK = 16

_Split = tuple[int, int, int, int]
_SplitsByAnchor = dict[tuple[int, int, int, int], list[_Split]]


def _get_length_deltas(first: int, second: int) -> Iterable[tuple[int, int]]:
    """Return the length deltas two edits can cause in two parts. Adjacent pairs cover two edits within one part."""
    return (
        product(range(-2, 3), [0])
        if second == first + 1
        else product(range(-1, 2), repeat=2)
    )


def _group_by_anchor(splits: Iterable[_Split]) -> _SplitsByAnchor:
    """Group splits by anchor, keyed as (start part, exclusive end part, offset, total length delta)."""
    anchors = defaultdict(list)
    for split in splits:
        first, second, first_delta, second_delta = split
        length_delta = first_delta + second_delta
        anchor = (
            (4, _PARTS, length_delta)
            if second < 4
            else (0, 2, 0) if first >= 2 else (2, 4, first_delta)
        )
        anchors[(*anchor, length_delta)].append(split)
    return anchors


_INDEX_ANCHORS = _group_by_anchor((*parts, 0, 0) for parts in _EDITED_PART_PAIRS)
_PROBE_ANCHORS = _group_by_anchor(
    (*parts, *deltas)
    for parts in _EDITED_PART_PAIRS
    for deltas in _get_length_deltas(*parts)
)


def find_similar_strings(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Eagerly compute all distinct pairs of left and right strings within two edits, with their `distance`.

    The left side generates eight times as many keys per string, so it should be the smaller input.
    """
    left, right = materialize_all(
        left.select(left_col).dropna().distinct(),
        right.select(right_col).dropna().distinct(),
    )
    shuffle_rows = left.count() * len(_PROBE_ANCHORS) + right.count() * len(
        _INDEX_ANCHORS
    )
    num_partitions = max(
        get_shuffle_partitions(left), ceil(shuffle_rows / _TEXTS_PER_TASK)
    )
    sides = [
        _explode_anchors(df, anchors, num_partitions)
        for df, anchors in ((left, _PROBE_ANCHORS), (right, _INDEX_ANCHORS))
    ]
    slot_counts = (
        union_all(side.select("slot") for side in sides).groupBy("slot").count()
    )
    # Safe to collect: each skewed slot exceeds one task's share of rows, so there are fewer of them than tasks.
    skewed_slots = [
        row.slot
        for row in slot_counts.where(F.col("count") > _TEXTS_PER_TASK).collect()
    ]
    is_skewed = F.col("slot").isin(skewed_slots)

    pairs = _join_candidates(
        *(side.where(~is_skewed).repartition(num_partitions, "slot") for side in sides)
    )
    if skewed_slots:
        pairs = pairs.union(
            _join_candidates(*(side.where(is_skewed) for side in sides))
        )
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein(left_col, right_col, _MAX_DISTANCE)
    )
    with defaulted(left.sparkSession, COPARTITIONED_JOIN_SETTINGS):
        return materialize(scored_pairs.where(F.col("distance") >= 0).distinct())


def _join_candidates(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: both sides are far larger than Spark estimates, so neither is safe to broadcast.
    join_keys = ["slot", "remainder"]
    return (
        _build_remainder_keys(probe_df, _PROBE_ANCHORS)
        .join(_build_remainder_keys(index_df, _INDEX_ANCHORS).hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _explode_anchors(
    df: DataFrame, anchors: _SplitsByAnchor, num_partitions: int
) -> DataFrame:
    """Return one row per string and `anchor`, with the hash bucket (`slot`) of the anchor's substring."""
    (text_col,) = df.columns
    exploded = repartition_for_expansion(df, text_col).selectExpr(
        text_col, f"posexplode({_listed(anchors)}) as (anchor, place)"
    )
    start, stop, offset, length_delta = (F.col(f"place.col{i}") for i in range(1, 5))
    original_length = F.length(text_col) - length_delta
    anchor_hash = F.hash(
        original_length,
        start,
        _extract_parts(text_col, original_length, start, stop, offset),
    )
    return exploded.select(
        text_col,
        "anchor",
        F.pmod(anchor_hash, F.lit(num_partitions * _SLOTS_PER_TASK)).alias("slot"),
    )


def _build_remainder_keys(anchored: DataFrame, anchors: _SplitsByAnchor) -> DataFrame:
    """Build one blocking key per string and split of its anchor. A split is two parts and their length deltas."""
    text_col = anchored.columns[0]
    splits_sql = ", ".join(map(_listed, anchors.values()))
    exploded = anchored.selectExpr(
        text_col,
        "slot",
        f"length({text_col}) as length",
        f"inline(array({splits_sql})[anchor]) as (first, second, first_growth, second_growth)",
    )

    first, second = F.col("first"), F.col("second")
    length_delta = F.col("first_growth") + F.col("second_growth")
    original_length = F.col("length") - length_delta
    remainder_hash = F.xxhash64(
        original_length,
        first,
        second,
        _extract_parts(text_col, original_length, F.lit(0), first, F.lit(0)),
        _extract_parts(
            text_col, original_length, first + 1, second, F.col("first_growth")
        ),
        _extract_parts(
            text_col, original_length, second + 1, F.lit(_PARTS), length_delta
        ),
    )
    return exploded.select(text_col, "slot", remainder_hash.alias("remainder"))


def _extract_parts(
    text_col: str, original_length: Column, start: Column, stop: Column, offset: Column
) -> Column:
    start_pos, end_pos = (
        (original_length * part / _PARTS).cast("int") for part in (start, stop)
    )
    return F.col(text_col).substr(start_pos + offset + 1, end_pos - start_pos)


def _listed(tuples: Iterable[tuple[int, ...]]) -> str:
    return f"array({', '.join(f'struct{values}' for values in tuples)})"
