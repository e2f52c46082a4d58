"""Line-level deduplication: removes boilerplate lines that appear on a large fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import PassthroughColumns, count_at_most, let
from deskmart.operators.joins import lookup
from deskmart.storage.scratch import materialize

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    *,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove boilerplate lines from each row's text, adding `n_lines` and `n_dropped`.

    A line is boilerplate for a host if it appears on more than `max_ratio` of the host's pages and on at least
    `min_pages` pages, which avoids false positives on small hosts. Text is split on line feeds, and lines are compared
    after trimming spaces, tabs and carriage returns. All occurrences are removed; other lines stay unchanged, in order.

    Each row counts as one page, including duplicate rows and null texts, and a line counts once per page. Blank lines
    and lines exactly at `max_ratio` are kept. A null text stays null with zero lines, a page containing only
    boilerplate becomes empty, and a page with a null host is unchanged. Long texts are not truncated. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie above 0 and be at most 1")
    passthrough = PassthroughColumns(docs, host=host_col, text=text_col)
    df = lookup(
        passthrough.rows,
        materialize(_find_boilerplate_lines(passthrough.rows, max_ratio, min_pages)),
        "host",
    )
    boilerplate = F.col("boilerplate")

    def is_content(line: Column) -> Column:
        return let(
            _line_key(line),
            lambda k: ~F.get(boilerplate, count_at_most(boilerplate, k) - 1).eqNullSafe(
                k
            ),
        )

    lines = _split_lines(passthrough.carried(text_col))
    filtered = df.withColumn("lines", lines).withColumn(
        "kept", F.filter("lines", is_content)
    )
    outputs = {
        text_col: F.array_join("kept", "\n"),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(
            F.array_size("lines") - F.array_size("kept"), F.lit(0)
        ).cast("long"),
    }
    return passthrough.restore(filtered, outputs)


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each `host` with a sorted `boilerplate` array of line hashes.

    Regardless of the host's page count, the array is shorter than its mean lines per page divided by `max_ratio`.
    """
    pages_with_host = pages.where(F.col("host").isNotNull())
    line_keys = F.array_except(
        F.transform(_split_lines(F.col("text")), _line_key),
        F.array(_line_key(F.lit(""))),
    )
    line_counts = (
        pages_with_host.select("host", F.explode(line_keys).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    page_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("pages"))
    return (
        lookup(line_counts.where(F.col("count") >= min_pages), page_counts, "host")
        .where(F.col("count") / F.col("pages") > max_ratio)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))
