"""Tests for decontamination using synthetic benchmark questions."""

from __future__ import annotations

import re

import pytest

from deskmart.llm.decontamination import flag_contamination
from deskmart.llm.queries import benchmark_contamination, read_table
from tests.comparison import as_dict, as_tuples
from tests.llm.samples import (
    has_clashing_columns,
    generate_text,
    rows,
    make_documents,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {3} to visit {1} and then {4} cycles {5} {6} back home. How far did {7} travel in total?"
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ada", 5, "km", "Tom", 12, "km", "Tom")
PASSAGE = generate_text("item", 60)

CASES = {
    "verbatim": (QUESTION, [1]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Juno", "Kit", "3.5", "miles", "Juno", "eight", "miles", "Juno"
        ),
        [1],
    ),
    "one name split three ways": (
        QUESTION_TEMPLATE.format("Juno", "Kit", 3, "miles", "Bo", 8, "feet", "Cy"),
        [],
    ),
    "two names merged": (
        QUESTION_TEMPLATE.format("Kit", "Kit", 3, "miles", "Kit", 8, "miles", "Kit"),
        [],
    ),
    "lower case": (QUESTION.lower(), [1]),
    "shouted": (QUESTION.upper().replace(" ", "!!\n"), [1]),
    "title case": (QUESTION.title(), [1]),
    "thirteen words": (" ".join(PASSAGE.split()[20:33]), [2]),
    "twelve words": (" ".join(PASSAGE.split()[20:32]), []),
    "edited": (
        " ".join(w if n % 11 else "put in" for n, w in enumerate(PASSAGE.split())),
        [2],
    ),
    "two items": (f"{PASSAGE} {QUESTION}", [1, 2]),
    "short item": ("which bird lays square eggs", [3]),
    "same numbers": ("2 3 5 7 11 13 17 19 23", [4]),
    "any numbers": ("1 4 9 16 25 36 49 64 81", []),
}


@pytest.fixture(scope="module")
def findings(spark) -> dict:
    items = [
        (1, QUESTION),
        (2, PASSAGE),
        (3, "Which bird lays square eggs?"),
        (4, "2, 3, 5, 7, 11, 13, 17, 19, 23"),
    ]
    docs = [
        (name, f"{generate_text(name, 30)} {text} {generate_text(text, 30)}")
        for name, (text, _) in CASES.items()
    ]
    flagged_df = flag_contamination(
        rows(spark, "doc_id string, text string", docs), rows(spark, ITEM_SCHEMA, items)
    )
    return {row.doc_id: row for row in flagged_df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_items_match_only_with_consistent_slot_values(findings, name):
    assert (findings[name].item_ids, findings[name].contaminated) == (
        CASES[name][1],
        bool(CASES[name][1]),
    )


def test_counts_swapped_values(findings):
    assert [
        (findings[name].coverage, findings[name].n_swapped)
        for name in ("verbatim", "other values")
    ] == [
        (1.0, 0),
        (1.0, 5),
    ]


def test_query_flags_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = {
        doc.doc_id: bool(item_ngrams & extract_ngrams(doc.text)) for doc in docs
    }
    assert any(expected.values())
    assert (
        as_dict(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (None, PASSAGE),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (3, "too short"),
        (None, PASSAGE),
        (None, "clean"),
    ]
    docs.append((4, f"{generate_text('long', 100_000)} {'1,' * 20_000} {PASSAGE}"))
    docs_df = with_clashing_columns(
        rows(spark, "doc_id long, text string", docs), "coverage", "item_id"
    )
    flagged_df = flag_contamination(
        docs_df, with_clashing_columns(rows(spark, ITEM_SCHEMA, items))
    )
    assert has_clashing_columns(flagged_df.collect())
    assert as_tuples(flagged_df.select("doc_id", "contaminated", "item_ids")) == [
        *[(1, False, []), (2, False, []), (3, False, [])],
        *[(3, True, [1, 2])] * 2,
        *[(4, True, []), (None, False, []), (None, True, [])],
    ]


def test_handles_empty_tables(spark):
    assert (
        not flag_contamination(
            make_documents(spark, [QUESTION]), rows(spark, ITEM_SCHEMA, [])
        )
        .first()
        .contaminated
    )
    assert (
        flag_contamination(
            make_documents(spark, []), rows(spark, ITEM_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )
