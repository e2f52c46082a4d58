"""Subword vocabularies and a caching encoder that avoids most tokenization work.

Texts are split into pre-tokens at boundaries that no token can cross. A pre-token verified to be a single whole token
skips subword merging. The rest are deduplicated and then merged by the underlying tokenizer library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from deskmart.llm.workers import bounded_slices, sizes_to_offsets, cache_per_worker

_SPACE_MARK = "▁"
_WHITESPACE_BYTES = [
    char.encode()
    for char in map(chr, range(0x3001))
    if char.isspace() or char in (_SPACE_MARK, "\u180e")
]
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

_SLICE_BYTES = 2 << 20
_MERGE_BATCH_SIZE = 2000
_MEMO_BYTES = 32 << 20

# Common pre-token patterns, keyed by minimum word count: Latin or Cyrillic letters, alone or followed by punctuation.
_WORD_PATTERN = " [A-Za-zÀ-ÖØ-öø-ɏА-я]+"
_PRE_TOKEN_PATTERNS = {
    1: re.compile(_WORD_PATTERN),
    2: re.compile(f"{_WORD_PATTERN}[.,;:!?]"),
}

_PROBE_TEXTS = [
    "It's 12 o'clock , and  then\n more. ",
    "  of the \t x\u00a0 ▁ y\r\n\n z  ",
    " ",
    "é 字 <s> !",
]


class PieceVocabulary:
    """A vocabulary backed by a SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.prefix = (
            " " if self._processor.normalize("a").startswith(_SPACE_MARK) else ""
        )
        ids_without_space, ids_with_space = self.encode_texts(["a", "a "])
        self._lone_space = ids_with_space[len(ids_without_space) :]

    def strings(self) -> list[str]:
        """Return the decoded text of each token."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [piece.replace(_SPACE_MARK, " ") for piece in pieces]

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode full texts to token ids with the underlying library."""
        return self._processor.encode(texts, num_threads=1)

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token. The leading space is stripped because the library adds it back."""
        encoded = self.encode_texts(
            [pre_token.removeprefix(self.prefix) for pre_token in pre_tokens]
        )
        return [
            self._lone_space if pre_token == " " else ids
            for pre_token, ids in zip(pre_tokens, encoded)
        ]


class JsonVocabulary:
    """A vocabulary backed by a Hugging Face `tokenizers` JSON file."""

    prefix = ""

    def __init__(self, model: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        token_to_id = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        if self._suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(self._suffix)
                ]
            ] = True

    def strings(self) -> list[str]:
        """Return the decoded text of each token. End-of-word tokens are returned as the word with a leading space."""
        config = json.loads(self._tokenizer.to_str())
        tokens = sorted(self._tokenizer.get_vocab())
        if "ByteLevel" in json.dumps(config["pre_tokenizer"]):
            decoder = tokenizers.decoders.ByteLevel()
            tokens = [decoder.decode([token]) for token in tokens]
        if self._suffix:
            return [
                f" {token.removesuffix(self._suffix)}"
                for token in tokens
                if token.endswith(self._suffix)
            ]
        return [token.replace(_SPACE_MARK, " ") for token in tokens]

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode full texts to token ids with the underlying library."""
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token.

        The library encodes one long text twice as fast as many short ones. If the vocabulary has end-of-word markers,
        pre-tokens matching the same pattern are therefore encoded together and split at those markers, provided that
        no pre-token produces an extra marker.
        """
        merged = {}
        for word_count, pattern in _PRE_TOKEN_PATTERNS.items() if self._suffix else ():
            matches = list(filter(pattern.fullmatch, pre_tokens))
            (ids,) = self.encode_texts(["".join(matches)])
            word_offsets = [0, *(np.flatnonzero(self._ends_word[ids]) + 1).tolist()]
            if len(word_offsets) == word_count * len(matches) + 1 and word_offsets[
                -1
            ] == len(ids):
                merged.update(
                    zip(
                        matches,
                        (
                            ids[start:stop]
                            for start, stop in pairwise(word_offsets[::word_count])
                        ),
                    )
                )
        remaining = [pre_token for pre_token in pre_tokens if pre_token not in merged]
        merged.update(zip(remaining, self.encode_texts(remaining)))
        return [merged[pre_token] for pre_token in pre_tokens]


Vocabulary = PieceVocabulary | JsonVocabulary
_KINDS = {".model": PieceVocabulary, ".json": JsonVocabulary}


def split_pre_tokens(texts: pa.Array, prefix: str) -> pa.LargeListArray:
    """Prepend `prefix` to each non-empty text, then split before every space not preceded by whitespace."""
    encoded = [
        prefix.encode() + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_offsets = sizes_to_offsets(np.array([len(text) for text in encoded]))
    data = b"".join(encoded)
    padded = np.frombuffer(b"\0\0\0" + data, np.uint8)
    is_boundary = np.append(padded[3:] == ord(" "), True)
    space_offsets = np.flatnonzero(is_boundary[:-1])
    candidates = space_offsets[
        np.isin(
            padded[space_offsets + 2],
            [whitespace[-1] for whitespace in _WHITESPACE_BYTES],
        )
    ]
    preceding_bytes = padded[candidates[:, None] + np.arange(3)].astype(np.int64) @ [
        1 << 16,
        1 << 8,
        1,
    ]
    for whitespace in _WHITESPACE_BYTES:
        is_boundary[
            candidates[
                preceding_bytes & (256 ** len(whitespace) - 1)
                == int.from_bytes(whitespace, "big")
            ]
        ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), pre_tokens
    )


def find_verified_whole_tokens(vocabulary: Vocabulary) -> dict[str, int]:
    """Map each vocabulary string that encodes to exactly one token in isolation to its token id.

    Vocabulary membership is not enough: the merge rules may never produce a token, and control tokens never match.
    Raises ValueError if the vocabulary does not support splitting at spaces.
    """
    tokens = list(dict.fromkeys(vocabulary.strings()))
    probes = split_pre_tokens(pa.array(_PROBE_TEXTS), vocabulary.prefix).to_pylist()
    piecewise_ids = [
        [token_id for ids in vocabulary.merge(probe) for token_id in ids]
        for probe in probes
    ]
    if piecewise_ids != vocabulary.encode_texts(_PROBE_TEXTS) or any(
        re.search(r"\S ", token) for token in tokens
    ):
        raise ValueError(
            "this vocabulary encodes words differently in context than alone"
        )
    candidates = [token for token in tokens if token.startswith(vocabulary.prefix)]
    return {
        token: ids[0]
        for token, ids in zip(candidates, vocabulary.merge(candidates))
        if len(ids) == 1
    }


class CachingEncoder:
    """Encodes text using a lookup table of verified whole tokens followed by a bounded cache of merged pre-tokens."""

    def __init__(self, kind: str, model: bytes, whole_tokens: dict[str, int]):
        self._vocabulary = _KINDS[kind](model)
        self._whole = len(whole_tokens)
        self._known = pa.array(list(whole_tokens), pa.large_string())
        self._ids = pa.array(
            [[token_id] for token_id in whole_tokens.values()], _TOKEN_IDS_TYPE
        )

    def count(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield the total token count and the whole-token count of each text."""
        for row_indices, text_offsets in self._table_rows(texts):
            is_whole = row_indices < self._whole
            token_counts = np.ones(len(row_indices), np.int64)
            token_counts[~is_whole] = self._ids.value_lengths().to_numpy()[
                row_indices[~is_whole]
            ]
            yield from zip(
                *(
                    np.diff(sizes_to_offsets(counts)[text_offsets]).tolist()
                    for counts in (token_counts, is_whole)
                )
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        for row_indices, text_offsets in self._table_rows(texts):
            ids = self._ids.take(row_indices)
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
            )

    def _table_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pre-token's lookup table index and each text's start offset, in batches of a few megabytes."""
        for batch_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), _SLICE_BYTES
        ):
            pre_tokens = split_pre_tokens(texts[batch_slice], self._vocabulary.prefix)
            dict_encoded = pre_tokens.values.dictionary_encode()
            yield self._enter(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ], pre_tokens.offsets.to_numpy()
            pa.default_memory_pool().release_unused()

    def _enter(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        """Return the lookup table indices of the given pre-tokens, encoding and caching any that are missing."""
        # Frequent words are cached early, so evict the newer half when the cache is full.
        while (
            len(self._known) > self._whole
            and self._known.nbytes + self._ids.nbytes > _MEMO_BYTES
        ):
            retained_count = (self._whole + len(self._known)) // 2
            self._known, self._ids = (
                self._known[:retained_count],
                self._ids[:retained_count],
            )
        input_indices = (
            pc.index_in(self._known, value_set=distinct_pre_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        row_indices = np.full(len(distinct_pre_tokens), -1)
        row_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_pre_tokens.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(self._known) + np.arange(len(cache_misses))
        batches = (
            cache_misses[start : start + _MERGE_BATCH_SIZE].to_pylist()
            for start in range(0, len(cache_misses), _MERGE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._vocabulary.merge(batch), _TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        return row_indices


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], CachingEncoder]:
    """Load a `.model` or `.json` tokenizer, verify its whole tokens before any text is read, and broadcast both."""
    path = Path(tokenizer_path)
    if path.suffix not in _KINDS:
        raise ValueError(
            f"{path.name} is neither a sentencepiece .model nor a tokenizers .json file"
        )
    model = path.read_bytes()
    return cache_per_worker(
        spark,
        CachingEncoder,
        path.suffix,
        model,
        find_verified_whole_tokens(_KINDS[path.suffix](model)),
    )
