"""Detects benchmark items in documents, even when their numbers, names and units have been substituted.

Documents and items are normalised to templates: "Tom ran 5 km" and "Ada ran twelve miles" both become
`NAME ran NUMBER UNIT`. Sliding windows over the templates are hashed and joined. Windows that match an item at the
same offset form an alignment, which is accepted if its slot substitutions are consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm import slot_words
from deskmart.llm.frames import (
    DOCUMENT_KEY,
    PassthroughColumns,
    select_with_aliases,
    with_document_key,
)
from deskmart.operators.joins import PREFILTER, lookup
from deskmart.storage.scratch import materialize

# Matches a word, a number with its separators, one character of a script written without spaces, or a unit symbol.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9fff]]+|\p{N}+(?:[.,]\p{N}+)*+|[\u3040-\u9fff%°\p{Sc}]"
)

# Placeholders have even codes; literal words have odd codes.
_NUMBER, _NAME, _UNIT, _PRONOUN = 2, 4, 6, 8

# A window with fewer literal words is too generic as a template and must match verbatim.
_MIN_LITERALS = 4

# Maximum size of the prefilter bitmap in 64-bit words, regardless of benchmark size.
_PREFILTER_WORDS = 1 << 22


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.5,
    min_consistency: float = 0.85,
) -> DataFrame:
    """Return every document with `contaminated`, `item_ids`, `coverage` and `n_swapped`.

    A document matches an item if its matching windows cover at least `min_tokens` of the item's tokens or a
    `min_coverage` fraction of them. Matching ignores punctuation, whitespace and conversion of the whole item to
    lower, upper or title case. Windows with substituted slots count only if at least `min_consistency` of their
    alignment's substitutions are consistent: each item value always has the same replacement, and distinct names
    stay distinct. `item_ids` lists the matched items, `coverage` is the highest coverage among them, and
    `n_swapped` is the largest number of values substituted in any one of them.

    An item shorter than the window must match in full; null items and items under four tokens never match. Null and
    empty texts are not flagged, and long texts are not truncated. Each row is evaluated on its own text, even if its
    id is null or duplicated. Items with identical text are all listed, a duplicated item is listed once, and an item
    with a null id flags the document without being listed. Other columns pass through unless an output column has
    the same name. An empty benchmark flags no documents.
    """
    if window < _MIN_LITERALS:
        raise ValueError(f"window must be at least {_MIN_LITERALS}")
    passthrough = PassthroughColumns(docs, id=id_col, text=text_col)
    keyed_docs = with_document_key(passthrough.rows)
    item_index = materialize(
        _build_item_windows(
            select_with_aliases(benchmark, item_id=item_id_col, text=item_text_col),
            window,
        )
    )
    widths = sorted(
        row.width for row in item_index.select("width").distinct().collect()
    ) or [window]

    doc_windows = _build_token_windows(
        keyed_docs.select(*DOCUMENT_KEY, "text"), widths
    ).select(*DOCUMENT_KEY, "start", "words", "key")
    item_coverage = _compute_coverage(
        lookup(
            _prefilter_windows(doc_windows, item_index), item_index, "key", PREFILTER
        ),
        min_consistency,
    )
    contaminated_docs = (
        item_coverage.where(
            (F.col("covered") >= min_tokens) | (F.col("coverage") >= min_coverage)
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("n_swapped").alias("n_swapped"),
        )
    )
    outputs = {
        "contaminated": F.col("coverage").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "n_swapped": F.coalesce("n_swapped", F.lit(0)),
    }
    return passthrough.restore(
        lookup(keyed_docs, materialize(contaminated_docs), DOCUMENT_KEY), outputs
    )


def _encode_token(token: Column, word: Column) -> Column:
    """Return the token's placeholder code, or the hash of its lowercase form `word` if it is a literal."""
    is_name = (
        (token != word)
        & ~word.isin(slot_words.SENTENCE_OPENERS)
        & token.rlike(r"^\p{Lu}.*\p{Ll}")
    )
    return (
        F.when(
            ((word >= "0") & (word < ":")) | word.isin(slot_words.NUMBER_WORDS), _NUMBER
        )
        .when(word.isin(slot_words.UNITS), _UNIT)
        .when(word.isin(slot_words.PRONOUNS), _PRONOUN)
        .when(is_name, _NAME)
        .otherwise(F.xxhash64(word).bitwiseOR(1))
    )


def _build_token_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per sliding window of each width, with its 1-based `start`, `words`, `codes` and join `key`."""
    other_cols = texts.drop("text").columns
    start = F.col("start")
    width = F.col("width")
    n_tokens = F.array_size("codes")
    encoded = (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            *other_cols,
            "words",
            F.zip_with("tokens", "words", _encode_token).alias("codes"),
        )
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn(
            "start",
            F.explode(
                F.when(n_tokens >= width, F.sequence(F.lit(1), n_tokens - width + 1))
            ),
        )
    )
    n_literals = sum(
        F.when(
            width > offset, F.get("codes", start + (offset - 1)).bitwiseAND(1)
        ).otherwise(0)
        for offset in range(max(widths))
    )
    words, codes = (F.slice(name, start, width) for name in ("words", "codes"))
    join_key = F.when(n_literals >= _MIN_LITERALS, F.xxhash64(codes)).otherwise(
        F.xxhash64(words)
    )
    return encoded.withColumns(
        {"key": join_key, "n_tokens": n_tokens, "words": words, "codes": codes}
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Build windows for every case variant of each item. An item shorter than `window` forms a single window."""
    case_variants = F.array_distinct(
        F.array("text", F.lower("text"), F.upper("text"), F.initcap("text"))
    )
    item_variants = items.select(
        "item_id",
        F.xxhash64("text").alias("item"),
        F.explode(case_variants).alias("text"),
    )
    return (
        _build_token_windows(item_variants, range(_MIN_LITERALS, window + 1))
        .where(F.col("width") == F.least("n_tokens", F.lit(window)))
        .withColumnsRenamed({"start": "item_start", "words": "item_words"})
        .distinct()
    )


def _prefilter_windows(windows: DataFrame, item_index: DataFrame) -> DataFrame:
    """Keep windows whose key may be in the index, using a broadcast bitmap to drop the rest before any shuffle."""
    word_idx = F.pmod(F.shiftright("key", 6), _PREFILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63).cast("int")
    )
    bitmap = item_index.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    join_condition = (word_idx == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return windows.join(F.broadcast(bitmap), join_condition, "left_semi")


def _compute_coverage(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Count the item tokens `covered` by verbatim or consistent windows for each document-item pair."""
    group_cols = [*DOCUMENT_KEY, "item_id", "item", "n_tokens", "width"]
    tokens = F.arrays_zip(
        F.col("codes").alias("kind"),
        F.col("item_words").alias("old"),
        F.col("words").alias("new"),
    )
    slots = F.filter(tokens, lambda token: token.kind.isin(_NUMBER, _NAME, _UNIT))
    match_struct = F.struct(
        "item_start",
        (F.col("words") == F.col("item_words")).alias("verbatim"),
        slots.alias("slots"),
    )
    # An alignment has at most one match per item window, regardless of document length.
    alignments = (
        matches.groupBy(
            *group_cols, (F.col("start") - F.col("item_start")).alias("shift")
        )
        .agg(F.collect_set(match_struct).alias("matches"))
        .withColumn("fills", F.array_distinct(F.flatten("matches.slots")))
        .withColumn(
            "consistent", _substitution_consistency(F.col("fills")) >= min_consistency
        )
    )
    valid_matches = F.filter(
        "matches", lambda match: match.verbatim | F.col("consistent")
    )
    n_swapped = F.when(
        F.col("consistent"),
        F.size(F.filter("fills", lambda slot: slot.old != slot.new)),
    ).otherwise(0)
    positions = F.flatten(
        F.transform(
            F.collect_set("start"),
            lambda start: F.sequence(start, start + F.col("width") - 1),
        )
    )
    return (
        alignments.select(
            *group_cols,
            n_swapped.alias("n_swapped"),
            F.explode(valid_matches["item_start"]).alias("start"),
        )
        .groupBy(*group_cols)
        .agg(
            F.size(F.array_distinct(positions)).alias("covered"),
            F.max("n_swapped").alias("n_swapped"),
        )
        .withColumn("coverage", F.col("covered") / F.col("n_tokens"))
    )


def _substitution_consistency(substitutions: Column) -> Column:
    """Return the fraction of distinct substitutions that are neither one-to-many nor, for names, many-to-one."""

    def count_duplicates(slots: Column, field: str) -> Column:
        return F.size(slots) - F.size(
            F.array_distinct(F.arrays_zip(slots["kind"], slots[field]))
        )

    conflicts = count_duplicates(substitutions, "old") + count_duplicates(
        F.filter(substitutions, lambda slot: slot.kind == _NAME), "new"
    )
    return 1 - conflicts / F.greatest(F.size(substitutions), F.lit(1))
