"""Exact token counting that skips subword merging for words that are already a single token."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import PassthroughColumns, sanitise_text
from deskmart.llm.vocabulary import broadcast_encoder
from deskmart.llm.workers import expand_udf_struct


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `n_whole_tokens` (the tokens counted without subword merging) to every row.

    The count matches the tokenizer library's for the full text, without truncation or BOS/EOS tokens.
    See `vocabulary` for the fast path. No shuffle is required.

    Null and empty texts have zero tokens, and invalid UTF-8 is treated as the replacement character. Counts depend
    only on the text, so duplicate rows get the same result. Other columns pass through unless an output column has
    the same name. Empty input yields empty output.
    """
    passthrough = PassthroughColumns(docs, text=text_col)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("n_tokens long, n_whole_tokens long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("n_tokens", pa.int64()), ("n_whole_tokens", pa.int64())]
        )
        return pa.array(list(get_encoder().count(texts)), result_type)

    docs_with_counts = passthrough.rows.select(
        *passthrough.columns, expand_udf_struct(count_tokens_udf(sanitise_text("text")))
    )
    return passthrough.restore(
        docs_with_counts, {"n_tokens": "n_tokens", "n_whole_tokens": "n_whole_tokens"}
    )
