"""Extracts the main text of web pages by removing boilerplate repeated across each host.

A host's pages are hash-partitioned into shards of bounded size, so a large host is spread over many tasks. Counts
remain exact for the whole host, using three passes over a single shuffle:

1. Each shard concatenates its pages' tokens, builds a suffix array and reports long repeats. An unreported repeat
   occurs on at most one page of that shard, which gives an upper bound on its count across the host.
2. Candidate repeats whose upper bound reaches the threshold are recounted in all of the host's shards.
3. Each shard removes the tokens covered by confirmed repeats and keeps the unique runs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from deskmart.llm.frames import select_with_aliases, sanitise_text, salt_hot_keys
from deskmart.llm.html_blocks import Block, parse_page
from deskmart.llm.suffix_array import ConcatenatedTokenStreams
from deskmart.llm.unique_runs import select_unique_runs
from deskmart.llm.url_filter import url_host
from deskmart.llm.workers import expand_udf_struct
from deskmart.operators.joins import lookup, repartition_for_expansion
from deskmart.storage.scratch import materialize

# Shards are sized so that a repeat at the frequency threshold occurs this many times per shard on average.
_REPEATS_PER_SHARD = 4
_SHARDS_PER_TASK = 1024


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_tokens: int = 8,
    min_share: float = 0.01,
) -> DataFrame:
    """Return each page's id, URL, main `text` and `n_repeated_words`, the number of words removed as repeats.

    A repeat is a sequence of at least `min_tokens` words and block tags that occurs on at least `min_share` of a
    host's pages, with a minimum of two pages. `select_unique_runs` determines which text is kept. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a space in document order. Each task
    holds about 4 / `min_share` pages.

    Pages are never truncated, and null or empty HTML produces empty text. If a page has no host, or all of its
    host's pages are identical, nothing counts as a repeat and extraction relies on markup alone. Each row is a
    separate page, even if its id is null or duplicated, and heavily duplicated rows are salted across shards. If
    containers tie, the first is chosen as the article. Other columns are dropped, and empty input produces empty
    output.
    """
    if not 0 < min_share <= 0.5 or min_tokens < 1:
        raise ValueError(
            "min_share must lie above 0 and be at most 0.5, and min_tokens must be positive"
        )
    rows = select_with_aliases(pages, id=id_col, url=url_col, html=html_col).withColumn(
        "url", F.col("url").cast("string")
    )
    rows = rows.withColumns(
        {"host": url_host(sanitise_text("url")), "content": F.xxhash64("html")}
    )
    rows = rows.withColumn("lot", F.xxhash64("id", "url", "content"))
    key_counts = materialize(rows.groupBy("host", "content", "lot").count())
    pages_per_shard = ceil(_REPEATS_PER_SHARD / min_share)
    hot_keys = key_counts.where(F.col("count") > pages_per_shard)
    if not hot_keys.isEmpty():
        rows = salt_hot_keys(rows, "lot", hot_keys)
    hosts = materialize(
        key_counts.groupBy("host").agg(
            F.sum("count").alias("pages"),
            F.ceil(F.sum("count") / pages_per_shard).alias("shards"),
            ((F.min("content") != F.max("content")) & (F.col("host") != "")).alias(
                "is_site"
            ),
        )
    )
    sites = hosts.where("is_site").drop("is_site")
    shards = _shards(rows, hosts)
    min_pages = F.greatest(F.lit(2), F.col("pages") * min_share)
    count_schema = "host string, window long, seen long"

    shard_repeats = shards.applyInArrow(
        lambda shard: _find_shard_repeats(shard, min_tokens), count_schema
    )
    # Regardless of host size, there are fewer candidates than 2 / min_share times the mean token count per page.
    candidates = _aggregate_window_counts(shard_repeats, sites).where(
        F.col("seen") + F.col("shards") - F.col("reports") >= min_pages
    )
    exact_counts = shards.cogroup(_replicate_to_shards(candidates)).applyInArrow(
        lambda shard, host_candidates: _count_candidate_windows(
            shard, host_candidates, min_tokens
        ),
        count_schema,
    )
    repeats = _aggregate_window_counts(exact_counts, sites).where(
        F.col("seen") >= min_pages
    )
    output_schema = rows.select(
        "id",
        "url",
        F.lit("").alias("text"),
        F.lit(0).cast("long").alias("n_repeated_words"),
    ).schema
    extracted = shards.cogroup(_replicate_to_shards(repeats)).applyInArrow(
        lambda shard, known: _extract_shard_text(shard, known, min_tokens),
        output_schema.toNullable(),
    )
    return extracted.toDF(id_col, url_col, "text", "n_repeated_words")


def _shards(rows: DataFrame, hosts: DataFrame) -> GroupedData:
    """Parse each page into a compressed token `stream` and block `layout`, then group by `host` and `shard`."""

    @F.arrow_udf("stream binary, layout binary")
    def parse(pages: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(1).compress
        parsed = [
            (
                compress(" ".join([*tokens, ""]).encode()),
                compress(np.array(blocks, np.int32).tobytes()),
            )
            for tokens, blocks in (parse_page(html.as_py()) for html in pages)
        ]
        return pa.array(
            parsed, pa.struct([("stream", pa.binary()), ("layout", pa.binary())])
        )

    parsed = rows.select("id", "url", "host", "lot", "html").select(
        "*", expand_udf_struct(parse(sanitise_text("html")))
    )
    with_shard_count = lookup(
        parsed.drop("html"), hosts.where("shards > 1").select("host", "shards"), "host"
    )
    shard = F.pmod("lot", F.coalesce("shards", F.lit(1)))
    return (
        with_shard_count.withColumn("shard", shard)
        .drop("lot", "shards")
        .groupBy("host", "shard")
    )


def _aggregate_window_counts(shard_counts: DataFrame, sites: DataFrame) -> DataFrame:
    host_counts = shard_counts.groupBy("host", "window").agg(
        F.sum("seen").alias("seen"), F.count("*").alias("reports")
    )
    return lookup(host_counts, sites, "host", "inner")


def _replicate_to_shards(window_counts: DataFrame) -> GroupedData:
    """Replicate each host's `repeats` to one row per shard, spreading a large host's fan-out over many tasks."""
    host_repeats = window_counts.groupBy("host", "pages", "shards").agg(
        F.collect_list(F.struct("window", "seen")).alias("repeats")
    )
    first_shard = F.col("first")
    last_shard = F.col("shards") - 1
    shard_ranges = host_repeats.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_shard, F.lit(_SHARDS_PER_TASK)))
    )
    shard = F.explode(
        F.sequence(first_shard, F.least(first_shard + _SHARDS_PER_TASK - 1, last_shard))
    ).alias("shard")
    return (
        repartition_for_expansion(shard_ranges, "host", "first")
        .select("host", shard, "pages", "repeats")
        .groupBy("host", "shard")
    )


def _concatenate_token_streams(
    shard: pa.Table, window: int
) -> ConcatenatedTokenStreams:
    decompress = zstandard.ZstdDecompressor().decompress
    return ConcatenatedTokenStreams(
        [decompress(stream) for stream in shard["stream"].to_pylist()], window
    )


def _unpack_window_counts(host_repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    repeats = host_repeats["repeats"].combine_chunks().flatten()
    return repeats.field("window").to_numpy(), repeats.field("seen").to_numpy()


def _build_count_table(
    shard: pa.Table, windows: np.ndarray, seen: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "host": shard["host"].take(np.zeros(len(seen), int)),
            "window": windows,
            "seen": seen,
        }
    )


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    return _build_count_table(
        shard, *_concatenate_token_streams(shard, window).repeats()
    )


def _count_candidate_windows(
    shard: pa.Table, candidates: pa.Table, window: int
) -> pa.Table:
    windows, page_counts = _unpack_window_counts(candidates)
    if len(windows) and candidates["pages"][0].as_py() > len(shard):
        page_counts = _concatenate_token_streams(shard, window).page_counts(windows)
    return _build_count_table(
        candidates, windows[page_counts > 0], page_counts[page_counts > 0]
    )


def _extract_shard_text(shard: pa.Table, known: pa.Table, window: int) -> pa.Table:
    tokens = _concatenate_token_streams(shard, window)
    repeat_counts = tokens.cover(*_unpack_window_counts(known))
    n_host_pages = known["pages"][0].as_py() if len(known) else 1
    decompress = zstandard.ZstdDecompressor().decompress
    texts, n_repeated_words = [], []
    for layout, page_start, page_stop in zip(
        shard["layout"].to_pylist(), tokens.page_starts.tolist(), tokens.page_starts[1:]
    ):
        blocks = (
            np.frombuffer(decompress(layout), np.int32)
            .reshape(-1, len(Block._fields))
            .tolist()
        )
        selection = select_unique_runs(
            [Block(*block) for block in blocks],
            repeat_counts[page_start:page_stop],
            n_host_pages,
            window,
        )
        texts.append(
            b"".join(
                tokens.text(page_start + start, page_start + stop)
                for start, stop in selection.spans
            )[:-1]
        )
        n_repeated_words.append(selection.repeated)
    outputs = {
        "text": pa.array(texts, shard["url"].type),
        "n_repeated_words": pa.array(n_repeated_words, pa.int64()),
    }
    return pa.table({"id": shard["id"], "url": shard["url"], **outputs})
