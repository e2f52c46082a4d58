"""Tests for the whole-token fast path against the reference tokenizer libraries, on synthetic text."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmart.llm import vocabulary
from deskmart.llm.queries import (
    COUNTING_VOCABULARY,
    document_token_counts,
    read_table,
    vocabulary_path,
)
from deskmart.llm.token_counts import count_tokens
from tests.comparison import as_dict
from tests.llm.samples import (
    has_clashing_columns,
    generate_text,
    make_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u0085",
        "\x1c",
        "▁",
        "\u0301",
        "\0",
    ),
    *(
        "the",
        "The",
        "'s",
        "'",
        "12",
        ".",
        "à",
        "Σ",
        "İ",
        "字",
        "🙂",
        "<s>",
        "<0x0A>",
        "<|endoftext|>",
        "</w>",
    ),
    *(" karitu", " Çãozza,", " жакоми.", " aİb", " aİb!"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    max_size=8,
)


@pytest.fixture(
    scope="module",
    params=[COUNTING_VOCABULARY, "word_bpe_49k.json", "byte_bpe_50k.json"],
)
def encoders(request) -> tuple:
    """Return the caching encoder and the reference library's encode function."""
    path = Path(vocabulary_path(request.param))
    vocab_cls = (
        vocabulary.PieceVocabulary
        if path.suffix == ".model"
        else vocabulary.JsonVocabulary
    )
    whole_tokens = vocabulary.find_verified_whole_tokens(vocab_cls(path.read_bytes()))
    encoder = vocabulary.CachingEncoder(path.suffix, path.read_bytes(), whole_tokens)
    if path.suffix == ".model":
        return (
            encoder,
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode,
        )
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(COUNTING_VOCABULARY)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_ids_and_counts_match_reference_tokenizer(encoders, batch):
    encoder, reference_encode = encoders
    expected = [reference_encode(text) for text in batch]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(batch, pa.string()))
    ] == expected
    assert [
        n_tokens for n_tokens, _ in encoder.count(pa.array(batch, pa.string()))
    ] == list(map(len, expected))


def test_full_cache_and_small_slices_do_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 1)
    monkeypatch.setattr(vocabulary, "_SLICE_BYTES", 500)
    encoder, reference_encode = encoders
    batch = [generate_text(seed % 7, 40, "south") for seed in range(20)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == [
        reference_encode(text) for text in batch
    ]


def test_whole_tokens_must_encode_to_a_single_token():
    model_bytes = Path(vocabulary_path(COUNTING_VOCABULARY)).read_bytes()
    whole_tokens = vocabulary.find_verified_whole_tokens(
        vocabulary.PieceVocabulary(model_bytes)
    )
    assert " the" in whole_tokens and not {"<s>", "<0x0A>", "ing"} & whole_tokens.keys()

    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc", " "])
    }
    unreachable_token_bpe = tokenizers.Tokenizer(
        tokenizers.models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    assert "abc" not in vocabulary.find_verified_whole_tokens(
        vocabulary.JsonVocabulary(unreachable_token_bpe.to_str().encode())
    )


def test_rejects_vocabulary_with_tokens_spanning_word_boundaries():
    cross_word_bpe = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    with pytest.raises(ValueError, match="in context"):
        vocabulary.find_verified_whole_tokens(
            vocabulary.JsonVocabulary(cross_word_bpe.to_str().encode())
        )


def test_handles_edge_case_rows(spark, library):
    samples = [
        None,
        "",
        " ",
        "the end",
        "the end",
        generate_text("long", 200_000),
        "x" * 50_000,
    ]
    path = vocabulary_path(COUNTING_VOCABULARY)
    result = (
        count_tokens(
            with_clashing_columns(make_documents(spark, samples), "n_tokens"), path
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in result] == [
        len(library.encode(text or "")) for text in samples
    ]
    assert result[3].n_whole_tokens == 2 and has_clashing_columns(result)
    invalid_utf8_df = spark.sql("select cast(x'61ff' as string) as text")
    assert count_tokens(invalid_utf8_df, path).first().n_tokens == len(
        library.encode("a\ufffd")
    )
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_query_counts_tokens_for_every_document(spark, sample_dir, library):
    expected = {
        doc.doc_id: (
            len(doc.text.encode()),
            n_tokens := len(library.encode(doc.text)),
            n_tokens > 4096,
        )
        for doc in read_table(spark, sample_dir, "documents").collect()
    }
    assert (
        as_dict(
            document_token_counts(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
