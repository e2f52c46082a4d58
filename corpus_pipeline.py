"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory of
the corpus tables. All stages but the last preserve their input columns, regardless of name. Every stage processes texts
of any length without truncation, accepts null ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.llm.decontamination import flag_contamination
from deskmart.llm.frames import PassthroughColumns
from deskmart.llm.language_id import identify_languages, train_dictionaries
from deskmart.llm.line_dedup import drop_boilerplate_lines
from deskmart.llm.packing import tokenize_into_pieces, pack_pieces
from deskmart.llm.queries import (
    MAX_BIT_DISTANCE,
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    read_table,
    vocabulary_path,
)
from deskmart.llm.simhash import drop_near_duplicates
from deskmart.storage.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill missing labels with the predicted language.

    Null, empty and letterless texts are dropped, as are ties between languages. Duplicate rows are kept or dropped
    together. The dictionaries are trained on the labelled documents, so the result is empty if there are no labels.
    """
    passthrough = PassthroughColumns(docs, text="text", lang="lang")
    identified = identify_languages(passthrough.rows, train_dictionaries(docs)).where(
        ~F.col("rejected")
    )
    return passthrough.restore(identified, {"lang": F.coalesce("lang", "lang_pred")})


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute `n_chars`.

    No document is dropped, though one may become empty. Null and empty texts and those without a source are unchanged,
    and a line exactly at the ratio threshold is kept. Each duplicate row counts as a separate page.
    """
    passthrough = PassthroughColumns(docs, text="text", source="source")
    cleaned = drop_boilerplate_lines(passthrough.rows)
    return passthrough.restore(
        cleaned, {"text": "text", "n_chars": F.length("text").cast("long")}
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each group of near-duplicates.

    Null and empty texts form one group. Null ids sort last, and exactly one row is kept when rows or ids are tied.
    """
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its id is not unique.
    """
    passthrough = PassthroughColumns(docs, doc_id="doc_id", text="text")
    flagged = flag_contamination(
        passthrough.rows, read_table(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(flagged.where(~F.col("contaminated")), {})


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its token ids and its position in a training sequence.

    A null or empty text yields only the end token. Duplicate rows are packed separately, and a hash breaks ties
    between pieces of equal length.
    """
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
