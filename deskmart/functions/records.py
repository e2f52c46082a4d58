"""Compact column encodings that reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions import ColumnOrName, column

_SEPARATOR, _ESCAPE = "\x1f", "\x1e"


def build_digest_columns(prefix: str, *values: ColumnOrName) -> dict[str, Column]:
    """Build a null-safe 128-bit digest in two columns, to replace long values as a join or grouping key."""
    # xxhash64 skips nulls, so include null flags. The last value needs none because a trailing null is unambiguous.
    hash_inputs = [*(column(value).isNull() for value in values[:-1]), *values]
    return {
        f"{prefix}_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)
    }


def pack_columns(columns: Sequence[str]) -> Column:
    """Losslessly serialize string and boolean columns into one string.

    This avoids the per-column slot and padding overhead in a shuffle.
    """

    def encode_field(name: str) -> str:
        escaped = f"replace(replace(string({name}), '{_ESCAPE}', '{_ESCAPE}0'), '{_SEPARATOR}', '{_ESCAPE}1')"
        return f"coalesce({escaped}, '{_ESCAPE}')"

    return F.expr(f"concat_ws('{_SEPARATOR}', {', '.join(map(encode_field, columns))})")


def unpack_columns(
    df: DataFrame, packed_col: str, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace a `pack_columns` record with its columns, given their names and types. A null record yields nulls."""

    def decode_field(index: int, dtype: str) -> Column:
        field_sql = f"replace(nullif({packed_col}[{index}], '{_ESCAPE}'), '{_ESCAPE}1', '{_SEPARATOR}')"
        return F.expr(
            f"cast(replace({field_sql}, '{_ESCAPE}0', '{_ESCAPE}') as {dtype})"
        )

    # split is much faster than substring_index per field, but would replace bytes that are not valid UTF-8.
    prefixes = (
        f"substring_index({packed_col}, '{_SEPARATOR}', {index + 1})"
        for index in range(len(dtypes))
    )
    fallback_sql = ", ".join(
        f"substring_index({prefix}, '{_SEPARATOR}', -1)" for prefix in prefixes
    )
    fields = F.expr(
        f"if(is_valid_utf8({packed_col}), split({packed_col}, '{_SEPARATOR}'), array({fallback_sql}))"
    )
    columns = {
        name: decode_field(index, dtype) for index, (name, dtype) in enumerate(dtypes)
    }
    return df.withColumn(packed_col, fields).withColumns(columns).drop(packed_col)
