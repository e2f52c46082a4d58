"""Hamming-radius search over bit-sliced fingerprints.

Fingerprints are stored transposed: word b of plane p holds bit p of the 64 fingerprints in block b. A single XOR
compares one query bit against a whole block, and bitwise adders accumulate the block's 64 distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from deskmart.llm.workers import bounded_slices, sizes_to_offsets

_LANES = 64
_PLANES_PER_SWEEP = 8
_BLOCKS_PER_BATCH = 1 << 14
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)

# Candidates already match on a range of adjacent bits, so each sweep uses planes spread across the fingerprint.
_SWEEPS = np.arange(64).reshape(_PLANES_PER_SWEEP, -1).T.tolist()


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, each with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_near_pairs(
    queries: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (i, j) where query i is within `radius` of fingerprint j and `starts[i] <= j < stops[i]`."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in bounded_slices(block_counts, _BLOCKS_PER_BATCH):
        counts = block_counts[batch]
        query_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
        block_idx = (
            starts[query_idx] // _LANES
            + np.arange(len(query_idx))
            - np.repeat(sizes_to_offsets(counts)[:-1], counts)
        )
        below_start, below_stop = (
            _LOW_BIT_MASKS[np.clip(bound[query_idx] - block_idx * _LANES, 0, _LANES)]
            for bound in (starts, stops)
        )
        match_idx, lane_masks = _filter_lanes_within_radius(
            planes, queries[query_idx], block_idx, below_stop & ~below_start, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield query_idx[match_idx[row]], block_idx[match_idx[row]] * _LANES + lane


def _filter_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes and return the indices and lane masks of the matches."""
    # Bias the counters so that they overflow when the distance reaches radius + 1.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _LOW_BIT_MASKS[_LANES * (bias >> bit & 1)])
        for bit in range(counter_bits)
    ]
    active_idx = np.arange(len(lane_masks))
    for sweep in _SWEEPS:
        differences = (
            planes[plane][blocks] ^ -(queries >> np.uint64(plane) & np.uint64(1))
            for plane in sweep
        )
        for first, second in zip(differences, differences):
            # A carry-save adder adds two planes to the lowest counter bit and produces a single carry.
            partial_sum = first ^ second
            carry = first & second | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks = lane_masks & ~carry
        # Prune a block once all its distances exceed the radius.
        remaining = np.flatnonzero(lane_masks)
        active_idx, queries, blocks, lane_masks = (
            active_idx[remaining],
            queries[remaining],
            blocks[remaining],
            lane_masks[remaining],
        )
        counters = [counter[remaining] for counter in counters]
        if not len(remaining):
            break
    return active_idx, lane_masks
