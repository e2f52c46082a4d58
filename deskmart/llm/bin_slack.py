"""Minimum bin slack packing of a histogram of lengths.

Items of equal length are interchangeable, so runtime depends on bin capacity rather than the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern: the count per length in one bin (`items`) and the number of such `bins`."""

    items: Counter[int]
    bins: int


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[BinPattern]:
    """Yield packing patterns, greedily minimising each bin's unused capacity.

    Each bin starts with the longest remaining item, as it would be the hardest to place later. A pattern stays
    optimal until one of its lengths runs out, so it is applied to as many bins as possible in one step.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        items = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        ) + Counter([longest])
        num_bins = min(remaining[length] // count for length, count in items.items())
        for length, count in items.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield BinPattern(items, num_bins)


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the items with the largest total length within `capacity`. `histogram` must be ordered longest first.

    Bit s of `reachable` is set if a subset of the items seen so far sums to s. The search stops at the first exact
    fit, which saves the short items for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in histogram.items():
        remaining = min(count, capacity // length)
        chunk_size = 1
        # Binary splitting: chunks of 1, 2, 4, ... copies can represent any count.
        while remaining:
            chunk_size = min(chunk_size, remaining)
            steps.append((reachable, length, chunk_size))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    items = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, chunk_size in reversed(steps):
        if not prev_reachable >> total & 1:
            items[length] += chunk_size
            total -= length * chunk_size
    return items
