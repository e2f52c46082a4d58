"""Multi-pattern substring search using equi-joins instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import PREFILTER, lookup, repartition_for_expansion
from deskmart.operators.key_filter import KeyFilter

# Zero or more letters or digits, followed by one non-alphanumeric delimiter.
_WORD_PATTERN = r"[\p{L}\p{Nd}]*+[^\p{L}\p{Nd}]"


def find_occurrences(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    *,
    sift: bool = False,
) -> DataFrame:
    """Return one row per literal match of a pattern in a text, with both rows' columns and the match `position`.

    Each text is exploded into all substrings of each pattern length, and these are joined to the patterns.
    The cost per text depends on its length, not on the number of patterns. Set `sift` for materialized patterns
    that may be too large to broadcast: a Bloom filter then drops most non-matching substrings before the join.
    """
    pattern_lengths = patterns.agg(F.collect_set(F.length(pattern_col))).scalar()
    last_position = F.length(text_col) - F.col("_width") + 1
    substrings = (
        repartition_for_expansion(texts, text_col)
        .withColumn("_widths", pattern_lengths)
        .select(*texts.columns, F.explode("_widths").alias("_width"))
        .where(last_position >= 1)
        .withColumn("position", F.explode(F.sequence(F.lit(1), last_position)))
        .withColumn(
            pattern_col, F.col(text_col).substr(F.col("position"), F.col("_width"))
        )
    )
    if sift:
        substrings = substrings.where(
            KeyFilter.of(patterns.select(pattern_col)).passes(pattern_col)
        )
    return lookup(substrings.drop("_width"), patterns, pattern_col, PREFILTER)


def find_phrase_occurrences(
    texts: DataFrame,
    text_col: str,
    phrases: DataFrame,
    phrase_col: str,
    join_keys: Sequence[str],
) -> DataFrame:
    """Return one row per text and phrase that share a join key and match on whole words, dropping `text_col`.

    A match cannot be directly preceded or followed by a letter or digit. Each text is exploded into word n-grams
    of the same lengths as its key's phrases, so the cost stays linear for keys with many texts and many phrases.
    """
    word_counts = phrases.groupBy(*join_keys).agg(
        F.collect_set(F.size(_words(phrase_col))).alias("_counts")
    )
    last_start = F.size("_words") - F.col("_count") + 1
    ngrams = (
        lookup(texts, word_counts, join_keys, PREFILTER)
        .withColumn("_words", _words(text_col))
        .withColumn("_count", F.explode("_counts"))
        .where(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("_run", F.array_join(F.slice("_words", "_start", "_count"), ""))
    )
    candidates = ngrams.select(
        *texts.drop(text_col).columns,
        F.left("_run", F.length("_run") - 1).alias(phrase_col),
    )
    return lookup(candidates, phrases, [*join_keys, phrase_col], PREFILTER).distinct()


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.concat(text_col, F.lit(" ")), F.lit(_WORD_PATTERN), 0)
