"""Compression-based language identification using one Zstandard dictionary per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import PassthroughColumns, select_with_aliases, sanitise_text
from deskmart.llm.workers import expand_udf_struct, cache_per_worker

UNDETERMINED = "und"

_PASSAGE_CHARS = 2048

# Compress in frames of this size; otherwise a long text would mostly match itself instead of the dictionary.
_FRAME_BYTES = 4096

# Frames that barely compress are stored raw, which would make all languages tie on short texts. Trailing zeros add
# the same cost for every language and ensure the frame is always compressed.
_ZERO_PADDING = bytes(64)

_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 256,
    dictionary_bytes: int = 256 * 1024,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of up to `dictionary_bytes` for each language label.

    Each dictionary concatenates one random passage from each of up to `sample_docs` documents. Documents are sampled
    by text hash, so duplicates count once and row order does not matter. Rows with a null label or no letters are
    ignored, and empty input returns no dictionaries. Raises ValueError for more than `max_languages` distinct labels.
    """
    labelled = select_with_aliases(docs, text=text_col, lang=lang_col).where(
        F.col("lang").isNotNull()
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} has over {max_languages} values")
    text = sanitise_text("text")
    key = F.xxhash64("text")
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length(text) - _PASSAGE_CHARS + 1, F.lit(1))
        )
        + 1
    )
    sample = (
        labelled.where(F.col("text").rlike(r"\p{L}"))
        .select(
            F.col("lang").cast("string"),
            key.alias("lot"),
            text.substr(start, F.lit(_PASSAGE_CHARS)).alias("text"),
        )
        .groupBy("lang", F.pmod("lot", sample_docs))
        .agg(F.min_by("text", "lot"))
    )
    passages = defaultdict(list)
    for lang, _, passage in sorted(sample.collect()):
        passages[lang].append(_normalise_text(passage))
    return {
        lang: b"".join(parts)[:dictionary_bytes] for lang, parts in passages.items()
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text_col: str = "text",
    min_margin: float = 0.01,
    level: int = 5,
) -> DataFrame:
    """Predict the language of each row, adding `lang_pred`, `score` and `rejected`.

    The full text is lowercased, stripped of ASCII digits and punctuation, and compressed with each language's
    dictionary at the given Zstandard `level`. The language with the smallest output is predicted. The score is the
    margin: the relative size reduction over the runner-up. Predictions below `min_margin` are rejected.

    Null texts and texts with no letters are labelled `und` and rejected with score 0, as are all texts if there are
    no dictionaries. Ties are broken by language name and score 0. A single language is compared against compression
    without a dictionary. Predictions depend only on the text, so duplicate rows get the same result. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(docs, text=text_col)
    get_classifier = cache_per_worker(
        docs.sparkSession, _Classifier, dict(dictionaries), level
    )

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        predict = get_classifier().predict
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array([predict(text.as_py()) for text in texts], result_type)

    predictions = passthrough.rows.select(
        *passthrough.columns, expand_udf_struct(classify(sanitise_text("text")))
    )
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_margin)
    return passthrough.restore(
        predictions,
        {"lang_pred": "lang_pred", "score": "score", "rejected": is_rejected},
    )


def _normalise_text(text: str) -> bytes:
    return b" %b " % b" ".join(
        text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
    )


class _Classifier:
    """Language classifier that holds one compressor with a precomputed dictionary per language."""

    def __init__(self, dictionaries: Mapping[str, bytes], level: int):
        self._compressors = {
            lang: self._compressor(content, level)
            for lang, content in dictionaries.items()
        }
        self._unaided = zstandard.ZstdCompressor(level)

    @staticmethod
    def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            level, dict_size=len(content)
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its margin over the runner-up."""
        if not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = _normalise_text(text)
        frames = [
            data[start : start + _FRAME_BYTES] + _ZERO_PADDING
            for start in range(0, len(data), _FRAME_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(frame)) for frame in frames)

        (best_size, lang), *others = sorted(
            (compressed_size(cctx), lang) for lang, cctx in self._compressors.items()
        )
        runner_up_size = others[0][0] if others else compressed_size(self._unaided)
        return lang, max(0.0, 1 - best_size / runner_up_size)
