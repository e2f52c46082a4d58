"""Tests for minimum bin slack packing, using brute-force and round-trip checks."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskmart.llm.bin_slack import minimum_slack_patterns
from deskmart.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from deskmart.llm.queries import (
    PACKING_VOCABULARY,
    packed_documents,
    read_table,
    vocabulary_path,
)
from tests.comparison import as_dict
from tests.llm.samples import (
    has_clashing_columns,
    generate_text,
    rows,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_valid_sequences(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_has_minimum_slack_given_longest_remaining_item(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in minimum_slack_patterns(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            totals = (
                longest + sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            )
            assert pattern <= remaining and sum(pattern.elements()) == max(
                total for total in totals if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_uses_fewer_bins_than_greedy_packing():
    assert list(minimum_slack_patterns({4: 2 * 10**12, 3: 4 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**12)
    ]


def test_edge_case_documents_round_trip(spark, ids_of):
    docs = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text("long", 20_000)),
        (None, "no id"),
    ]
    docs += [(6, "twice <|endoftext|>")] * 2
    docs_df = with_clashing_columns(
        rows(spark, "doc_id long, text string", docs), "piece", "length", "ids"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, vocabulary_path(PACKING_VOCABULARY), 64), 64
    )
    pieces = packed_df.collect()
    sequences = as_dict(assemble_sequences(packed_df), "sequence_id", "token_ids")
    assert count_valid_sequences(pieces, 64) == len(sequences)
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            *np.frombuffer(sequences[p.sequence_id], "<u4")[p.offset :][
                : p.length
            ].tolist(),
        )
        for p in pieces
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in docs]
    assert actual == Counter(
        (d, n // 64, n, *ids[n : n + 64])
        for d, ids in encoded
        for n in range(0, len(ids), 64)
    )


def test_packs_frequent_lengths_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [3] * 2000 + [4] * 1000 + [None, 0, -1, 11]
    pieces_df = with_clashing_columns(
        rows(spark, "n long, length long", list(enumerate(lengths))), "offset"
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert has_clashing_columns(packed) and {
        p.length for p in packed if p.sequence_id is None
    } == {None, 0, -1, 11}
    assert (
        count_valid_sequences([p for p in packed if p.sequence_id is not None], 10)
        == 1000
    )


def test_many_identical_pieces_are_distributed_across_tasks(harsh_spark, monkeypatch):
    monkeypatch.setattr("deskmart.llm.packing._LANE_ROWS", 100)
    pieces_df = harsh_spark.range(3000).selectExpr(
        "if(id < 2000, null, id) as doc_id", "if(id < 2000, 3, 4) as length"
    )
    packed = (
        pack_pieces(pieces_df, 10)
        .selectExpr("*", "spark_partition_id() as task")
        .collect()
    )
    assert count_valid_sequences(packed, 10) == 1000 and len(packed) == 3000
    assert (
        max(Counter(piece.task for piece in packed if piece.doc_id is None).values())
        < 1200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents(spark, []), vocabulary_path(PACKING_VOCABULARY), 8
            ),
            8,
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_near_minimal_padding(spark, sample_dir, ids_of):
    pieces = packed_documents(spark, sample_dir).collect()
    expected = {}
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = np.array(ids_of(doc.text), "<u4")
        expected |= {
            (doc.doc_id, n): zlib.crc32(ids[n : n + 2048].tobytes())
            for n in range(0, len(ids), 2048)
        }
    assert {
        (piece.doc_id, piece.start): piece.ids_crc32 for piece in pieces
    } == expected
    assert (
        count_valid_sequences(pieces, 2048)
        <= ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )
