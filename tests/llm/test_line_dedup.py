"""Tests for per-site line deduplication on synthetic pages."""

from __future__ import annotations

from deskmart.llm.line_dedup import drop_boilerplate_lines
from deskmart.llm.queries import (
    DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
    documents_without_boilerplate,
)
from tests.comparison import (
    as_dict,
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    run_sql,
)
from tests.llm.samples import has_clashing_columns, rows, with_clashing_columns

SCHEMA = "doc_id long, source string, text string"


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    cleaned_df = documents_without_boilerplate(spark, sample_dir)
    assert_same_rows(cleaned_df, run_sql(DOCUMENTS_WITHOUT_BOILERPLATE_SQL, sample_dir))
    assert cleaned_df.where(
        "n_dropped > 0"
    ).count() > 0 and "Python" not in get_executed_plan(cleaned_df)


def test_drops_lines_by_per_host_document_frequency(spark):
    small_site = [
        "menu\nown a\n\n menu\r",
        "menu\n\nhalf",
        "half\nmenu",
        "echo\necho\necho",
    ]
    large_site = ["menu\nx"] * 3 + [f"own {n}" for n in range(7)]
    pages = [
        (n, "small" if n < 4 else "large", text)
        for n, text in enumerate(small_site + large_site)
    ]
    cleaned_df = drop_boilerplate_lines(
        rows(spark, SCHEMA, pages), max_ratio=0.5, min_pages=2
    )
    assert as_dict(
        cleaned_df.where("doc_id < 5"), "doc_id", "text", "n_lines", "n_dropped"
    ) == {
        0: ("own a\n", 4, 2),
        1: ("\nhalf", 3, 1),
        2: ("half", 2, 1),
        3: ("echo\necho\necho", 3, 0),
        4: ("menu\nx", 2, 0),
    }


def test_handles_edge_case_rows(spark):
    pages = (
        [(1, "a", "menu")] * 3
        + [(None, "a", None), (2, "a", ""), (3, "b", "menu")]
        + [(4, None, "menu")] * 3
    )
    cleaned_df = drop_boilerplate_lines(
        with_clashing_columns(rows(spark, SCHEMA, pages), "N_LINES", "kept")
    )
    assert has_clashing_columns(cleaned_df.collect())
    assert as_tuples(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")) == [
        *[(1, "", 1, 1)] * 3,
        (2, "", 1, 0),
        (3, "menu", 1, 0),
        *[(4, "menu", 1, 0)] * 3,
        (None, None, 0, 0),
    ]


def test_very_long_pages_are_fully_cleaned(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(50_000))
    cleaned_df = drop_boilerplate_lines(
        rows(spark, SCHEMA, [(n, "a", f"{boilerplate}\nown {n}") for n in range(3)])
    )
    assert as_dict(cleaned_df, "doc_id", "text") == {n: f"own {n}" for n in range(3)}


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(rows(spark, SCHEMA, [])).collect() == []
