"""Test the generic operators against brute-force results on random data with a hot key."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskmart.operators import ordered, similarity
from deskmart.operators.edit_distance import find_similar_strings
from deskmart.operators.joins import first_per_key, lookup
from deskmart.operators.percentiles import summarize_distribution
from deskmart.operators.substrings import find_occurrences, find_phrase_occurrences
from tests.comparison import as_dict, as_tuples, assert_same_rows, get_executed_plan
from tests.made_up import make_df


@pytest.fixture(params=["spark", "harsh_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def make_skewed_rows(count: int = 300) -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([None, 1, 2]),
            row_id,
            value,
        )
        for row_id in range(count)
        for value in [rng.choice([None, None, rng.randrange(-9, 9)])]
    ]


def words(rng: random.Random, alphabet: str, lengths: range, count: int) -> list[str]:
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def test_ordered_groups_match_native_window_functions(either_spark):
    df = make_df(either_spark, "key time id value", make_skewed_rows())
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "size": F.count("*").over(Window.partitionBy("key")),
            "running": F.sum("id").over(window),
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
            "known": F.last("value", ignorenulls=True).over(window),
        }
    )
    groups = ordered.OrderedGroups.of(df, ["key"], ["time", "id"]).with_columns(
        position=ordered.position(),
        size=ordered.group_size(),
        running=ordered.running_sum("id"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        known=ordered.forward_fill("value"),
    )
    assert_same_rows(groups.rows(), expected_df)


def test_skewed_group_is_sliced_evenly_when_all_timestamps_are_equal(harsh_spark):
    df = harsh_spark.range(900).withColumns(
        {"key": F.least("id", F.lit(300)), "time": F.lit(0)}
    )
    groups = ordered.OrderedGroups.of(df, ["key"], ["time", "id"])
    assert groups.whole.count() == 300
    slice_sizes = [
        row["count"] for row in groups.sliced.groupBy("_slice").count().collect()
    ]
    assert len(slice_sizes) == 3 and sum(slice_sizes) == 600 and max(slice_sizes) < 300


def test_all_oversized_groups_are_sliced_regardless_of_group_count(harsh_spark):
    df = harsh_spark.range(13 * 1100 + 5).withColumn("key", F.expr("id div 13"))
    groups = ordered.OrderedGroups.of(df, ["key"], ["id"])
    assert (groups.whole.count(), groups.sliced.count()) == (5, 13 * 1100)


def test_as_of_join_matches_latest_event_at_or_before_probe_time(either_spark):
    rng = random.Random(4)
    events = sorted({(rng.choice("aab"), rng.randrange(10, 90)) for _ in range(30)})
    probes = [
        (rng.choice("aabc"), rng.randrange(100), probe_id) for probe_id in range(200)
    ]
    joined_df = ordered.as_of_join(
        make_df(either_spark, "key time id", probes),
        make_df(
            either_spark, "key time value", [(key, time, time) for key, time in events]
        ),
        ["key"],
        "time",
        "value",
        ["id"],
    )
    assert as_dict(joined_df, "id", "value") == {
        probe_id: max(
            (
                event_ts
                for event_key, event_ts in events
                if event_key == key and event_ts <= time
            ),
            default=None,
        )
        for key, time, probe_id in probes
    }


def test_percentiles_match_numpy(either_spark):
    rows = make_skewed_rows()
    summary_df = summarize_distribution(
        make_df(either_spark, "key time id value", rows),
        ["key"],
        "value",
        {"p50": 0.5, "p90": 0.9},
    )
    for key, stats in as_dict(
        summary_df, "key", "valued_rows", "mean", "p50", "p90"
    ).items():
        values = [row[3] for row in rows if row[0] == key and row[3] is not None]
        expected = (
            (np.mean(values), *np.quantile(values, [0.5, 0.9]))
            if values
            else (None, None, None)
        )
        assert stats == pytest.approx((len(values), *expected))


def test_lookup_supports_opt_in_null_safe_matching_and_mixed_integer_keys(spark):
    df = make_df(spark, "id key", [(1, 5), (2, None), (3, 6)]).withColumn(
        "key", F.col("key").cast("int")
    )
    lookup_df = make_df(spark, "key name", [(5, "five"), (None, "none")])
    assert as_dict(lookup(df, lookup_df, "key"), "id", "name") == {
        1: "five",
        2: None,
        3: None,
    }
    assert as_dict(lookup(df, lookup_df, "key", nulls_match=True), "id", "name") == {
        1: "five",
        2: "none",
        3: None,
    }


def test_lookup_enables_skew_join_optimization_where_plain_join_does_not(skew_spark):
    df = skew_spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )
    lookup_df = first_per_key(df.withColumnRenamed("id", "first"), ["key"], ["first"])
    assert "skew=true" not in get_executed_plan(
        df.join(lookup_df, "key", "left").groupBy("key").max("first", "id")
    )
    assert "skew=true" in get_executed_plan(
        lookup(df, lookup_df, "key").groupBy("key").max("first", "id")
    )


def test_substring_occurrences_match_brute_force(spark):
    rng = random.Random(5)
    texts = words(rng, "aé%", range(9), 40)
    patterns = words(rng, "aé%", range(5), 25)
    matches_df = find_occurrences(
        make_df(spark, "text", zip(texts)),
        "text",
        make_df(spark, "part", zip(patterns)),
        "part",
    )
    assert set(as_tuples(matches_df.select("text", "part", "position"))) == {
        (text, pattern, start + 1)
        for text, pattern in product(texts, patterns)
        for start in range(len(text) + 1)
        if text.startswith(pattern, start)
    }


def test_phrases_are_found_only_between_word_boundaries(spark):
    rng = random.Random(6)
    texts = words(rng, "aя1 -🙂", range(12), 80)
    phrases = words(rng, "aя1 -🙂", range(1, 5), 80)
    matches_df = find_phrase_occurrences(
        make_df(spark, "key id text", [(1, text, text) for text in texts]),
        "text",
        make_df(spark, "key phrase", [(1, phrase) for phrase in phrases] + [(2, "a")]),
        "phrase",
        ["key"],
    )
    expected = [
        pair
        for pair in product(texts, phrases)
        if re.search(rf"(?<!\w){re.escape(pair[1])}(?!\w)", pair[0])
    ]
    assert as_tuples(matches_df.select("id", "phrase")) == sorted(expected, key=repr)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for index, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[index] + (left_char != right_char),
                    prev_costs[index + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_similar_strings_match_brute_force(spark):
    rng = random.Random(7)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "я", "z"])
                + text[position + rng.randrange(2) :]
            )
        return text

    right = words(rng, "abcя🙂", range(40), 70)
    left = sorted({apply_random_edits(text) for text in right * 8})
    matches_df = find_similar_strings(
        make_df(spark, "one", zip(left)),
        "one",
        make_df(spark, "other", zip(right)),
        "other",
    )
    pairs = (
        (a, b, edit_distance(a, b))
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= 2
    )
    assert as_tuples(matches_df) == sorted(
        (pair for pair in pairs if pair[2] <= 2), key=repr
    )


def test_cosine_similarity_threshold_is_exact_in_expression_and_blockwise_voting(
    spark, monkeypatch
):
    def meets_threshold(a, b) -> bool:
        a, b = np.array(a, object), np.array(b, object)
        return 4 * (a @ b) ** 2 >= (a @ a) * (b @ b)

    scale = 2**29
    boundary_vectors = [
        [scale, scale, 0, 0],
        [scale, 0, scale, 0],
        [scale, 0, scale, 1],
    ]
    vectors = [
        list(vector) for vector in product(range(3), repeat=4) if any(vector)
    ] + boundary_vectors
    pairs_df = make_df(spark, "a b", product(vectors, boundary_vectors + vectors[:5]))
    assert all(
        actual == meets_threshold(a, b)
        for a, b, actual in pairs_df.select(
            "*", similarity.is_similar("a", "b", 4)
        ).collect()
    )

    monkeypatch.setattr(similarity, "_BLOCK_ROWS", 20)
    queries = [
        (group, vector, f"{group}{index}")
        for index, vector in enumerate(vectors)
        for group in "gh"
    ]
    references = [
        ("g", vector, f"label{index % 7}", index + 1)
        for index, vector in enumerate(vectors)
    ]
    expected = Counter()
    for (query_group, query_vector, query_id), (
        ref_group,
        ref_vector,
        label,
        votes,
    ) in product(queries, references):
        expected[query_id, label] += votes * (
            query_group == ref_group and meets_threshold(query_vector, ref_vector)
        )
    votes_df = similarity.count_similarity_votes(
        make_df(spark, "group vector listener", queries),
        make_df(spark, "group vector label votes", references),
    )
    assert {
        (query_id, label): votes for query_id, label, votes in votes_df.collect()
    } == +expected
