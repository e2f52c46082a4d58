"""Tests for embedding deduplication, comparing spherical-cap filters with a brute-force all-pairs search."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from deskmart.llm.embedding_dedup import embedding_components
from deskmart.llm.product_code import ProductCode, normalise_rows
from tests.comparison import as_dict, as_tuples
from tests.llm.samples import rows, reference_components, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count and component ID from the operator and from a brute-force reference."""
    result_df = embedding_components(
        rows(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist()))), **options
    )
    actual = as_dict(result_df, "vec_id", "n_links", "component_id")
    adjacency = [
        np.flatnonzero(row >= 0.9)
        for row in normalise_rows(vectors) @ normalise_rows(vectors).T
    ]
    expected = [
        (len(neighbours) - 1, label)
        for neighbours, label in zip(adjacency, reference_components(adjacency))
    ]
    return np.array([actual[vec_id] for vec_id in range(len(vectors))]), np.array(
        expected
    )


@pytest.mark.parametrize(
    "dimension, size, share", [(64, 2000, 0.01), (33, 300_000, 1e-4), (1, 50, 0.02)]
)
def test_list_decoding_matches_exhaustive_cap_search(dimension, size, share):
    code = ProductCode(dimension, size, share, seed=3)
    unit_vectors = normalise_rows(
        np.random.default_rng(1).normal(size=(140, dimension))
    )
    vec_ids, filter_ids = code.decode(unit_vectors)
    for vec_id, block_scores in enumerate(
        code.block_scores(unit_vectors).swapaxes(0, 1)
    ):
        scores = reduce(np.add.outer, block_scores).ravel()
        threshold = min(code.height, np.sort(scores)[-code.min_filters])
        assert (
            filter_ids[vec_ids == vec_id].tolist()
            == np.flatnonzero(scores >= threshold).tolist()
        )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalise_rows(rng.normal(size=(900, 64)))
    perturbed = make_vectors_at_cosine(
        base, np.where(np.arange(900) < 600, 0.9001, 0.8999)[:, None], rng
    )
    actual, expected = get_actual_and_expected(
        spark, np.concatenate([base, 7 * perturbed]), bucket_rows=12
    )
    assert (actual[:, 0] <= expected[:, 0]).all() and actual[
        :, 0
    ].sum() >= 0.98 * expected[:, 0].sum() > 0


def test_duplicates_clusters_and_chains_have_exact_counts_across_tiles(spark):
    rng = np.random.default_rng(3)
    centre, *chain = normalise_rows(rng.normal(size=(2, 32)))
    cluster = make_vectors_at_cosine(
        np.tile(centre, (200, 1)), rng.uniform(0.94, 1, (200, 1)), rng
    )
    for _ in range(20):
        chain.extend(make_vectors_at_cosine(chain[-1][None], 0.95, rng))
    tight_cluster = rng.normal(size=32) + rng.normal(size=(50, 32)) / 100
    vectors = np.concatenate(
        [
            rng.normal(size=(100, 32)),
            cluster,
            np.tile(cluster[0], (100, 1)),
            chain,
            tight_cluster,
        ]
    )
    actual, expected = get_actual_and_expected(
        spark, rng.permutation(vectors), tile_rows=40, recall=1.0
    )
    assert actual.tolist() == expected.tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    vectors = [(10 + index, vector) for index, vector in enumerate(invalid_vectors)]
    vectors += [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        *[(4, [-2.0])] * 2,
    ]
    result_df = embedding_components(
        with_clashing_columns(rows(spark, VECTOR_SCHEMA, vectors), "kept", "vector")
    )
    expected_valid = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
    ]
    assert as_tuples(result_df) == sorted(
        [*expected_valid, *((n, 0, n, True) for n in range(10, 22))], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(rows(spark, VECTOR_SCHEMA, [])).collect() == []
