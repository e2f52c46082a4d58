"""Random count matrices with fixed row and column sums, sampled using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import let, uniform
from deskmart.operators.joins import repartition_for_expansion

_HALVINGS_PER_STAGE = 6


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count for `draws` draws without replacement from `total` items with `successes` successes.

    Log probabilities are computed by recurrence, and the Gumbel-max trick selects an outcome with exactly that
    distribution. The truncated tails have a probability mass below double precision.
    """
    p = successes / F.greatest(total, F.lit(1))
    max_deviation = 9 * F.sqrt(draws * p * (1 - p)) + 30
    min_outcome = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(draws * p - max_deviation)
    )
    max_outcome = F.least(successes, draws, F.ceil(draws * p + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        gumbel_score = acc.weight - F.log(-F.log(uniform(seed, outcome)))
        return make_state(
            acc.weight + F.log(ratio),
            F.greatest(acc.best, make_candidate(gumbel_score, outcome)),
        )

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), min_outcome)
    )
    return F.aggregate(
        F.sequence(min_outcome, max_outcome),
        initial_state,
        update_state,
        lambda acc: acc.best.outcome,
    )


def sample_communication_matrix(
    sizes: DataFrame, num_partitions: int, quotas: Sequence[int], seed: int
) -> DataFrame:
    """Sample the number of rows each partition sends to each shard under a uniform shuffle.

    `sizes` has up to `num_partitions` rows of `partition` and `count`, and the counts sum to the total of `quotas`.
    The result has cumulative `bounds` for each `partition`, which sends `bounds[s + 1] - bounds[s]` rows to shard s.

    The list of partitions is bisected recursively. At each level, a multivariate hypergeometric sample splits the
    quotas between the halves, which are then independent and can be processed by different tasks.
    """
    members = F.col("members")
    bounds = F.col("bounds")
    mid = F.floor(F.size(members) / 2).cast("int")
    left = F.slice(members, 1, mid)
    right = F.slice(members, mid + 1, F.size(members) - mid)
    left_rows = F.aggregate(
        left, F.lit(0).cast("long"), lambda acc, member: acc + member["count"]
    )
    split_seed = F.xxhash64(F.lit(seed), members[0]["partition"], F.size(members))

    def split_range(sample: Column) -> Column:
        rest = F.zip_with(bounds, sample, lambda total, sampled: total - sampled)
        return F.array(
            *(
                F.struct(m.alias("members"), b.alias("bounds"))
                for m, b in ((left, sample), (right, rest))
            )
        )

    halves = F.inline(
        let(
            _sample_multivariate_hypergeometric(
                bounds, len(quotas), left_rows, split_seed
            ),
            split_range,
        )
    )
    initial_bounds = F.from_json(F.lit(str([0, *accumulate(quotas)])), "array<long>")
    all_partitions = F.sort_array(F.collect_list(F.struct("partition", "count")))
    ranges = sizes.agg(
        all_partitions.alias("members"), initial_bounds.alias("bounds")
    ).where(F.size(members) > 0)
    for depth in range((num_partitions - 1).bit_length()):
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            ranges = repartition_for_expansion(ranges, "members")
        ranges = ranges.select(halves).where(F.size(members) > 0)
    return ranges.select(members[0]["partition"].alias("partition"), "bounds")


def _sample_multivariate_hypergeometric(
    bounds: Column, num_categories: int, draws: Column, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample by bisecting the categories.

    Both `bounds` and the result are cumulative counts starting at 0.
    """

    def make_span(low: Column, high: Column, offset: Column, count: Column) -> Column:
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            offset.alias("before"),
            count.alias("taken"),
        )

    def split_span(span: Column) -> Column:
        lo = span.low
        hi = span.high
        offset = span.before
        count = span.taken
        mid = F.shiftright(lo + hi, 1)
        n_left = sample_hypergeometric(
            bounds[mid] - bounds[lo],
            bounds[hi] - bounds[lo],
            count,
            F.xxhash64(seed, lo, hi),
        )
        halves = let(
            n_left,
            lambda n: F.array(
                make_span(lo, mid, offset, n), make_span(mid, hi, offset + n, count - n)
            ),
        )
        return F.when(hi - lo > 1, halves).otherwise(F.array(span))

    spans = F.aggregate(
        F.array_repeat(F.lit(0), (num_categories - 1).bit_length()),
        F.array(
            make_span(F.lit(0), F.lit(num_categories), F.lit(0).cast("long"), draws)
        ),
        lambda acc, _: F.flatten(F.transform(acc, split_span)),
    )
    return F.array_append(spans["before"], draws)
