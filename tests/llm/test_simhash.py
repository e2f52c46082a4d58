"""Tests for SimHash near-deduplication against a brute-force all-pairs reference, on synthetic text."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmart.llm.bit_planes import find_near_pairs
from deskmart.llm.linking import group_by_tile_pair
from deskmart.llm.simhash import (
    _band_masks,
    drop_near_duplicates,
    fingerprint,
    simhash_components,
)
from tests.comparison import as_dict, as_tuples
from tests.llm.samples import (
    has_clashing_columns,
    generate_text,
    rows,
    reference_components,
    make_documents,
    with_clashing_columns,
)

EDGE_CASE_DOCS = [
    *[(5, None), (6, ""), (7, " \n")],
    *[(2, "Twice over"), (2, "Twice over"), (2, "twice  OVER"), (None, "twice over")],
    *[(None, "without any id")] * 2,
    (9, generate_text("long", 70_000)),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@settings(deadline=None, database=None)
@given(st.text("aB É\t\n\x0b\x1c\u00a0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_comparison_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (400, 6), dtype=np.uint64)
    fingerprints = np.bitwise_xor.reduce(
        bit_flips * (rng.random((400, 6)) < 0.4), axis=1
    ) ^ np.uint64(0xF00D << 48)
    starts, stops = rng.integers(0, 401, (2, 400))
    near_pairs = [
        pair
        for batch in find_near_pairs(fingerprints, fingerprints, starts, stops, radius)
        for pair in zip(*batch)
    ]
    candidates = [(i, j) for i in range(400) for j in range(starts[i], stops[i])]
    assert near_pairs and sorted(near_pairs) == [
        (i, j)
        for i, j in candidates
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, choices", [(10**3, 4), (10**9, 10), (10**12, 20)])
def test_any_three_bit_flips_leave_one_band_unchanged_at_every_corpus_size(
    count, choices
):
    masks = _band_masks(count, 3, 2048)
    assert len(masks) == choices
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("tile_rows", [8192, 16])
def test_components_match_all_pairs_reference(spark, tile_rows):
    near_duplicates = [
        f"{generate_text('crowd', 300)} {generate_text(n, n % 25)}" for n in range(200)
    ]
    samples = [
        *(generate_text(n, 30) for n in range(50)),
        *near_duplicates,
        *near_duplicates[:1] * 100,
    ]
    fingerprints = [fingerprint(text.encode()) for text in samples]
    labels = reference_components(
        [
            [n for n, b in enumerate(fingerprints) if (a ^ b).bit_count() <= 3]
            for a in fingerprints
        ]
    )
    assert 50 < len(set(labels)) < len(set(fingerprints))
    components_df = simhash_components(
        make_documents(spark, samples), tile_rows=tile_rows
    )
    assert as_dict(components_df, "doc_id", "fingerprint", "component_id") == {
        n: (f"{fingerprints[n]:016x}", label) for n, label in enumerate(labels)
    }


def test_hot_bucket_is_tiled_and_intra_clique_pairs_are_skipped(spark):
    members = spark.range(3000).selectExpr(
        "id as node", "0 as bucket", "int(id >= 300) as clique"
    )
    groups = (
        group_by_tile_pair(members, 100)
        .agg(F.count("*").alias("rows"), F.min("clique").alias("least"))
        .collect()
    )
    assert len(groups) == 6 + 3 * 27 and all(
        group.rows < 280 and group.least == 0 for group in groups
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(
        rows(spark, "doc_id long, text string", EDGE_CASE_DOCS),
        "fingerprint",
        "component",
    )
    labels = [5, 5, 5, 2, 2, 2, 2, None, None, 9]
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}", label)
        for (doc_id, text), label in zip(EDGE_CASE_DOCS, labels)
    ]
    assert as_tuples(simhash_components(docs)) == sorted(expected, key=repr)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and has_clashing_columns(
        deduped_df.collect()
    )
    assert as_tuples(deduped_df.select("doc_id")) == [(2,), (5,), (9,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(make_documents(spark, [])).collect() == []
