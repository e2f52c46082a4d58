"""Bloom filtering to drop rows that cannot match a join before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmart.functions import ColumnOrName, column
from deskmart.operators.joins import lookup

_KEYS_PER_WORD = 2
# Caps the bitmap at 8 MB. Exceeding its capacity only increases the false positive rate.
_MOST_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter with no false negatives and about 1 in 30 false positives. Null is a valid key."""

    schema: StructType
    words: Column
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build a filter from `keys`. They are counted eagerly, so they should be materialized or cheap to compute."""
        num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        empty_bitmap = keys.sparkSession.range(num_words, numPartitions=1).selectExpr(
            "id as word", "0L as bits"
        )
        word_index, bit_index = _place(keys.columns, num_words)
        bitmasks = keys.select(
            word_index, F.call_function("shiftleft", F.expr("1L"), bit_index)
        )
        bitmap = (
            empty_bitmap.union(bitmasks)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        return cls(keys.schema, bitmap.agg(sorted_words).scalar(), num_words)

    def passes(self, *values: ColumnOrName) -> Column:
        """Return whether the filter might contain the given key, passed as one value per key column."""
        cast_values = [
            column(value).cast(field.dataType)
            for value, field in zip(values, self.schema, strict=True)
        ]
        word_index, bit_index = _place(cast_values, self.size)
        return F.getbit(F.get(self.words, word_index), bit_index) == 1


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to the materialized `keys`, dropping most non-matching rows before the shuffle."""
    candidates = df.where(KeyFilter.of(keys).passes(*keys.columns))
    return lookup(candidates, keys.distinct(), keys.columns, "left_semi")


def _place(values: Sequence[ColumnOrName], num_words: int) -> tuple[Column, Column]:
    """Hash a key to its word index in the bitmap and its bit index within that word."""
    key_hash = F.xxhash64(*values)
    return F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).cast(
        "int"
    ), key_hash.bitwiseAND(63).cast("int")
