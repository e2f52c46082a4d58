"""Nearest-name search by Levenshtein distance, with no upper limit on the distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.numbers import coalesce_zero
from deskmart.operators.edit_distance import find_similar_strings
from deskmart.operators.joins import first_per_key, lookup, tiled_join
from deskmart.storage.scratch import materialize

_NGRAM_SIZE = 3


def distances_to_all(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the `distance` from each distinct `typed` text to every `name` in a fixed-size list, such as countries."""
    with_names = (
        texts.select("typed")
        .distinct()
        .withColumn("names", names.agg(F.collect_set("name")).scalar())
    )
    return _compute_edit_distances(with_names.withColumn("name", F.explode("names")))


def distances_to_nearest(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the `distance` from each distinct `typed` text to candidate `name` values, including all nearest matches.

    A name is eligible if it is within two edits of the text or shares a trigram with it. Names indexed under the
    text's rarest trigram give an upper bound on the distance. An edit changes at most three trigrams, so any name
    within that bound is indexed under one of the next few rarest, and frequent trigrams are seldom looked up.
    """
    name_index = materialize(_explode_trigrams(names, "name"))
    frequency_window = Window.partitionBy("typed").orderBy(
        coalesce_zero("count"), "trigram"
    )
    text_trigrams = materialize(
        lookup(
            _explode_trigrams(texts, "typed"),
            name_index.groupBy("trigram").count(),
            "trigram",
        )
        .withColumn("rarer", F.row_number().over(frequency_window) - 1)
        .dropna(subset="count")
    )
    initial_matches = _compute_edit_distances(
        tiled_join(
            first_per_key(text_trigrams, ["typed"], ["rarer"]), name_index, ["trigram"]
        )
    )
    upper_bounds = initial_matches.groupBy("typed").agg(
        F.min("distance").alias("to_beat")
    )
    probes = materialize(
        text_trigrams.join(upper_bounds, "typed").where(
            F.col("rarer") <= _NGRAM_SIZE * F.col("to_beat")
        )
    )
    return _compute_edit_distances(
        tiled_join(probes, name_index, ["trigram"])
    ).unionByName(find_similar_strings(texts, "typed", names, "name"))


def _compute_edit_distances(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "typed", "name", F.levenshtein("typed", "name").alias("distance")
    )


def _explode_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    padded = F.concat(F.lit(" "), text_col, F.lit(" "))
    trigrams = F.transform(
        F.sequence(F.lit(1), F.length(text_col)),
        lambda start: padded.substr(start, F.lit(_NGRAM_SIZE)),
    )
    distinct_texts = df.select(text_col).where(F.col(text_col) != "").distinct()
    return distinct_texts.withColumn("trigram", F.explode(F.array_distinct(trigrams)))
