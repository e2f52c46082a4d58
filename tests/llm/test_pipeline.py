"""Tests for the corpus pipeline on synthetic documents, with one targeted case per stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from deskmart.storage.scratch import materialize
from tests.llm.samples import (
    has_clashing_columns,
    generate_text,
    rows,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 8)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "site",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


CLEAN_DOCS = [
    make_document(n, f"{generate_text(n, 150, lang)}\n{FOOTER}", lang)
    for n, lang in enumerate(["north", "south"] * 5)
]
BAD_DOCS = [
    make_document(20, "12 34 56"),
    make_document(21, generate_text(0, 150).upper(), source="mirror"),
    make_document(22, f"{generate_text('leak', 100)} {ITEM}"),
    make_document(23, generate_text("unlabelled", 100, "south"), lang=None),
]
EDGE_CASE_DOCS = [
    make_document(30, None),
    make_document(31, ""),
    make_document(None, generate_text("no id", 80), source=None),
    CLEAN_DOCS[1],
]
EDGE_CASE_DOCS.append(make_document(32, generate_text("long", 50_000)))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows(spark, DOCUMENT_SCHEMA, CLEAN_DOCS + BAD_DOCS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    rows(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, corpus_dir):
    docs = with_clashing_columns(
        rows(spark, DOCUMENT_SCHEMA, CLEAN_DOCS + BAD_DOCS + EDGE_CASE_DOCS),
        "rejected",
        "contaminated",
        "n_lines",
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{20, 30, 31}, set(), {21}, {22}]
    ):
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes and has_clashing_columns(
            filtered_df.collect()
        )
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == dropped_ids
        docs = filtered_df
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    assert (
        docs.count() == len(docs_by_id)
        and docs_by_id[23].lang == "south"
        and docs_by_id[0].rejected == "rejected"
    )
    assert (docs_by_id[0].text, docs_by_id[0].n_chars) == (
        generate_text(0, 150),
        len(generate_text(0, 150)),
    )
    assert {
        chunk.doc_id for chunk in pack_stage(spark, docs, corpus_dir).collect()
    } == docs_by_id.keys()


def test_run_packs_clean_documents(spark, corpus_dir):
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, corpus_dir).collect()
    } == {*range(10), 23}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert stage(spark, rows(spark, DOCUMENT_SCHEMA, []), corpus_dir).collect() == []
