"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from deskmart.llm.language_id import identify_languages, train_dictionaries
from deskmart.llm.queries import document_languages, read_table
from tests.comparison import as_dict, as_tuples
from tests.llm.samples import (
    SYLLABLES,
    has_clashing_columns,
    generate_text,
    rows,
    make_documents,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    examples = [
        (generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return train_dictionaries(
        rows(
            spark,
            LABELLED_SCHEMA,
            [*examples, (None, "void"), ("12 !", "void"), ("words", None)],
        )
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_table(spark, sample_dir, "documents")
    predictions_df = document_languages(spark, sample_dir)
    results = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in results
    )
    held_out_correct = [row.lang_pred == row.lang for row in results if row.held_out]
    assert len(results) == docs_df.count() and sum(held_out_correct) >= 0.97 * len(
        held_out_correct
    )
    assert sum(row.rejected for row in results) <= 0.02 * len(results)

    relabelled_df = docs_df.join(predictions_df, "doc_id").withColumn(
        "lang", F.expr("if(held_out, 'other', lang)")
    )
    relabelled_df.select(*docs_df.columns).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert as_tuples(document_languages(spark, str(tmp_path))) == as_tuples(
        predictions_df
    )


def test_handles_edge_case_rows(spark, dictionaries):
    upper_text = generate_text("a", 30, "east").upper()
    prefix = generate_text("b", 2000, "south")
    samples = [
        None,
        "",
        "12 - 34 …",
        upper_text,
        upper_text,
        f"{prefix} {generate_text('c', 60_000)}",
        generate_text("d", 4, "south"),
    ]
    result_df = identify_languages(
        with_clashing_columns(make_documents(spark, samples), "score"), dictionaries
    )
    assert dictionaries.keys() == SYLLABLES.keys() and has_clashing_columns(
        result_df.collect()
    )
    assert as_dict(result_df, "doc_id", "lang_pred", "rejected") == dict(
        enumerate(
            [
                *[("und", True)] * 3,
                *[("east", False)] * 2,
                ("north", False),
                ("south", False),
            ]
        )
    )


def test_unknown_script_ties_and_is_rejected(spark, dictionaries):
    result_df = identify_languages(
        make_documents(spark, ["αβγδ εζηθ ικλμ νξοπ"]), dictionaries
    )
    assert as_tuples(result_df.select("lang_pred", "score", "rejected")) == [
        ("east", 0.0, True)
    ]


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = make_documents(spark, [generate_text("e", 50)])
    assert (
        not identify_languages(docs_df, {"north": dictionaries["north"]})
        .first()
        .rejected
    )
    assert (
        identify_languages(
            docs_df, train_dictionaries(rows(spark, LABELLED_SCHEMA, []))
        )
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), dictionaries).collect() == []


def test_training_sample_is_bounded_and_deduplicated(spark):
    examples = [("hot", "copies")] * 50 + [
        (f"w{'x' * length}", "many") for length in range(200)
    ]
    trained = train_dictionaries(rows(spark, LABELLED_SCHEMA, examples), sample_docs=5)
    assert trained["copies"] == b" hot " and len(trained["many"].split()) == 5
    assert identify_languages(make_documents(spark, ["hot"]), trained).count() == 1
    with pytest.raises(ValueError, match="over 1 values"):
        train_dictionaries(rows(spark, LABELLED_SCHEMA, examples), max_languages=1)
