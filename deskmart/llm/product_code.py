"""Random product codes: large sets of filter directions with efficient list decoding of those near a vector."""

from __future__ import annotations

from math import ceil, log, sqrt

import numpy as np

_MAX_CODEWORDS = 2048
_MAX_FILTERS_PER_VECTOR = 4096
_VECTORS_PER_BATCH = 64
_TRIAL_PAIRS = 3000
_MAX_TRIAL_DIMENSION = 512


class ProductCode:
    """A set of about `size` unit directions, each the centre of a spherical cap covering `cap_share` of the sphere.

    After a random rotation, the coordinates are split into blocks, each with its own small random codebook. A
    direction concatenates one codeword from each block, so only the codewords are stored and multiplied.
    """

    def __init__(self, dimension: int, size: int, cap_share: float, seed: int):
        rng = np.random.default_rng([seed, dimension])
        n_blocks = max(2, ceil(log(size, _MAX_CODEWORDS)))
        block_dim = max(ceil(dimension / n_blocks), 4)
        n_words = ceil(size ** (1 / n_blocks))
        self.words = np.stack(
            [_sample_codewords(rng, block_dim, n_words) for _ in range(n_blocks)]
        ) / sqrt(n_blocks)
        self.min_filters = ceil(size * cap_share)
        self.height = _cap_height(n_blocks * block_dim, cap_share)
        self._signs = rng.choice([-1.0, 1.0], size=(3, n_blocks * block_dim))

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inner products of rotated unit vectors and codewords, indexed by (block, vector, codeword)."""
        rotated = np.pad(
            unit_vectors, ((0, 0), (0, self._signs.shape[1] - unit_vectors.shape[1]))
        )
        # Sign flips and Hartley transforms are orthogonal, and together approximate a random rotation.
        for signs in self._signs:
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return np.stack(np.split(rotated, len(self.words), axis=1)) @ self.words

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, filter) index pairs where the vector lies in the filter's cap, in sorted order.

        Codewords are chosen block by block. A prefix is pruned if it cannot reach the cap even with the best codewords
        of the remaining blocks, so the cost scales with the output size. False negatives come mostly from vectors
        that lie in few caps, so the caps are widened for those vectors until they match `min_filters`, the average.
        """
        matches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            scores = self.block_scores(unit_vectors[start : start + _VECTORS_PER_BATCH])
            best = scores.max(axis=2, keepdims=True)
            score_gaps = best - scores
            slack = np.maximum(
                best.sum(axis=0)[:, 0] - self.height,
                _nth_smallest_sum(score_gaps, self.min_filters),
            )
            vector_idx = np.arange(len(slack))
            code = np.zeros(len(slack), np.int64)
            for block_gaps in score_gaps:
                prefix_idx, codeword_idx = np.nonzero(
                    block_gaps[vector_idx] <= slack[:, None]
                )
                vector_idx = vector_idx[prefix_idx]
                code = code[prefix_idx] * block_gaps.shape[1] + codeword_idx
                slack = slack[prefix_idx] - block_gaps[vector_idx, codeword_idx]
            matches.append(np.stack([start + vector_idx, code]))
        vector_ids, filter_ids = np.concatenate(matches, axis=1)
        return vector_ids, filter_ids


def estimate_code_size(
    dimension: int, cap_share: float, threshold: float, recall: float, seed: int
) -> int:
    """Estimate the code size at which a fraction `recall` of pairs with cosine similarity `threshold` share a filter.

    Recall is measured on random pairs, which are representative of any data because the code applies a random rotation.
    """
    dimension = min(max(dimension, 2), _MAX_TRIAL_DIMENSION)
    left, noise = np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, dimension))
    left = normalise_rows(left)
    orthogonal = normalise_rows(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    right = threshold * left + sqrt(1 - threshold**2) * orthogonal
    filters_per_vector = 2.0
    while filters_per_vector <= _MAX_FILTERS_PER_VECTOR:
        size = ceil(filters_per_vector / cap_share)
        code = ProductCode(dimension, size, cap_share, seed)
        hits = (
            filter_ids * _TRIAL_PAIRS + pair_ids
            for pair_ids, filter_ids in map(code.decode, (left, right))
        )
        if (
            len(np.unique(np.intersect1d(*hits, assume_unique=True) % _TRIAL_PAIRS))
            >= recall * _TRIAL_PAIRS
        ):
            return size
        filters_per_vector *= 1.25
    raise ValueError(f"a recall of {recall} at cosine {threshold} needs larger buckets")


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision without overflow. Rows must be finite and non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sample_codewords(
    rng: np.random.Generator, block_dim: int, n_words: int
) -> np.ndarray:
    """Sample unit column vectors from random orthonormal bases, each followed by its negation.

    Independently sampled codewords would cover the sphere less evenly.
    """
    n_axes = ceil(n_words / 2)
    bases = np.linalg.qr(
        rng.normal(size=(ceil(n_axes / block_dim), block_dim, min(n_axes, block_dim)))
    )[0]
    columns = np.concatenate(bases, axis=1)
    return np.stack([columns, -columns], axis=2).reshape(block_dim, -1)[:, :n_words]


def _nth_smallest_sum(terms: np.ndarray, n: int) -> np.ndarray:
    """Return each vector's nth smallest sum of one term per block, plus a small epsilon."""
    # The ith smallest of one list and the jth of another can be among the n smallest sums only if i * j <= n.
    sum_idx, term_idx = np.nonzero(
        np.outer(np.arange(1, n + 1), np.arange(1, n + 1)) <= n
    )
    sums = np.zeros((terms.shape[1], 1))
    for block in np.sort(terms, axis=2):
        in_bounds = (sum_idx < sums.shape[1]) & (term_idx < block.shape[1])
        sums = np.sort(
            sums[:, sum_idx[in_bounds]] + block[:, term_idx[in_bounds]], axis=1
        )[:, :n]
    return sums[:, -1] + 1e-12


def _cap_height(dimension: int, cap_share: float) -> float:
    """Return the inner product threshold of a spherical cap covering the fraction `cap_share` of the unit sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return float(
        np.cos(
            angles[np.searchsorted(cumulative_area, cap_share * cumulative_area[-1])]
        )
    )
