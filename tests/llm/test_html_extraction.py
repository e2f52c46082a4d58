"""Tests for main-text extraction on synthetic sites. Some markup is intentionally malformed."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmart.llm import html_extraction
from deskmart.llm.html_blocks import parse_page
from deskmart.llm.html_extraction import extract_main_text
from deskmart.llm.queries import page_texts, read_table
from deskmart.llm.suffix_array import ConcatenatedTokenStreams, build_suffix_array
from deskmart.llm.unique_runs import select_unique_runs
from tests.comparison import as_dict, as_tuples, get_executed_plan
from tests.llm.samples import generate_text, rows, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)
MENU = generate_text("menu", 12)
LEGAL = generate_text("legal", 25)


def extract_by_host(
    spark, sites: dict[str, list[str]], **options
) -> dict[str, list[str]]:
    data = [
        (n, f"https://{host}.example/{n}", page)
        for host, pages in sites.items()
        for n, page in enumerate(pages)
    ]
    texts = as_dict(
        extract_main_text(rows(spark, PAGE_SCHEMA, data), **options), "url", "text"
    )
    return {
        host: [texts[f"https://{host}.example/{n}"] for n in range(len(pages))]
        for host, pages in sites.items()
    }


def extract_single_page(page: str) -> str:
    tokens, blocks = parse_page(page)
    spans = select_unique_runs(blocks, np.zeros(len(tokens), int), 1, 8).spans
    return " ".join(word for start, stop in spans for word in tokens[start:stop])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert build_suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("ab", max_size=15), min_size=1, max_size=5))
def test_repeated_ngram_counts_and_coverage_match_brute_force(pages):
    counts = Counter(
        ngram
        for page in pages
        for ngram in {page[n : n + 3] for n in range(len(page) - 2)}
    )
    counts = Counter({ngram: count for ngram, count in counts.items() if count > 1})
    tokens = ConcatenatedTokenStreams(
        [" ".join([*page, ""]).encode() for page in pages], 3
    )
    windows, doc_freqs = tokens.repeats()
    assert (
        sorted(doc_freqs) == sorted(counts.values())
        and tokens.page_counts(windows).tolist() == doc_freqs.tolist()
    )
    expected = [
        max(counts[page[start : start + 3]] for start in range(max(n - 2, 0), n + 1))
        for page in pages
        for n in range(len(page) + 1)
    ]
    assert tokens.cover(windows, doc_freqs).tolist() == expected


def test_removes_repeated_boilerplate_without_semantic_markup(spark):
    bodies = [
        (generate_text(("first", n), 20), generate_text(("second", n), 20))
        for n in range(8)
    ]
    adverts = [generate_text(("advert", n % 4), 30) for n in range(8)]
    sites = {
        "flat": [f"<p>{MENU}</p><p>{a}</p><p>{LEGAL}</p><p>{b}</p>" for a, b in bodies],
        "glued": [f"{MENU} {a} {b} {LEGAL}" for a, b in bodies],
        "rotating": [
            f"<div><p>{ad}</p></div><div><p>{a}</p><p>{b}</p></div>"
            for (a, b), ad in zip(bodies, adverts)
        ],
        "inset": [
            f"<article><p>{a}<div>{ad}</div><p>{b}<p>{MENU}</article>"
            for (a, b), ad in zip(bodies, adverts)
        ],
        "pair": [
            f"<div>{LEGAL}</div><div>{a}</div><div>{b}</div>" for a, b in bodies[:2]
        ],
    }
    actual = extract_by_host(
        spark, sites | {"elsewhere": [f"<p>{LEGAL}</p>", "<p>Another page</p>"]}
    )
    assert actual.pop("elsewhere") == [LEGAL, "Another page"]
    assert actual == {
        host: [f"{a} {b}" for a, b in bodies[: len(pages)]]
        for host, pages in sites.items()
    }


def test_preserves_text_of_duplicate_articles(spark):
    few_dups, most_dups = (
        [generate_text(max(n, min_seed), 40) for n in range(9)] for min_seed in (2, 6)
    )
    sites = {
        "few": [f"<div>{MENU}</div><div><p>{text}</p></div>" for text in few_dups],
        "most": [f"<div>{MENU}</div><div><p>{text}</p></div>" for text in most_dups],
        "declared": [
            f"<div>{MENU}</div><article><p>{text}</p></article>" for text in most_dups
        ],
        "all": [f"<p>{LEGAL}</p>"] * 5,
    }
    assert extract_by_host(spark, sites) == {
        "few": few_dups,
        "most": most_dups,
        "declared": most_dups,
        "all": [LEGAL] * 5,
    }


def test_counts_are_exact_for_host_split_across_shards(spark):
    # With 200 pages, the threshold is 20 pages and each shard holds about 40.
    snippets = [LEGAL] * 20 + [MENU] * 19 + [""] * 161
    pages = [
        f"<article><p>{generate_text(n, 30)}</p><div>{text}</div></article>"
        for n, text in enumerate(snippets)
    ]
    expected = [
        generate_text(n, 30) + f" {MENU}" * (text == MENU)
        for n, text in enumerate(snippets)
    ]
    assert extract_by_host(spark, {"large": pages}, min_share=0.1) == {
        "large": expected
    }


def test_heavily_duplicated_row_does_not_skew_shards(spark, monkeypatch):
    captured_shards = []
    original_shards = html_extraction._shards

    def capture_shards(*args):
        captured_shards.append(original_shards(*args))
        return captured_shards[-1]

    monkeypatch.setattr(html_extraction, "_shards", capture_shards)
    ids = [0] * 300 + list(range(1, 601))
    pages = [
        (
            n,
            "https://hot.example/",
            f"<div>{MENU}</div><article><p>{generate_text(n, 20)}</article>",
        )
        for n in ids
    ]
    actual = extract_main_text(rows(spark, PAGE_SCHEMA, pages), min_share=0.1).collect()
    assert Counter((row.page_id, row.text) for row in actual) == Counter(
        (n, generate_text(n, 20)) for n in ids
    )
    assert max(shard["count"] for shard in captured_shards[0].count().collect()) < 80


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>No</title><script>a='</p>'</script><p>R&amp;D&#33; <b>bo</b>ld<br>\n on<!-- no -->",
            "R&D! bold on",
        ),
        (
            "<header>No</header><article><header><h1>Top</h1></header>Body<footer>No</footer></article>",
            "Top Body",
        ),
        (
            "<main><p>Story</p><div id='readerComments'><p>A far longer reply to it</p></div></main>",
            "Story",
        ),
        (
            "<article><p>Story</p><article><p>Reply</p></article><form>Your name</form></article>",
            "Story",
        ),
        (
            "<form><div class='has-sidebar'><h1>Top</h1><p>The story</p><aside>No</aside></div></form>",
            "Top The story",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a>News</a></ul><p>See <a>this</a> for more<p hidden>No",
            "See this for more",
        ),
        (
            "<article><table><tr><td>1<td>2<tr><td>3</table><p><a>Source</a></article>",
            "1 2 3 Source",
        ),
        (
            "<div class=header><h1>Site</h1></div><div class=post-header><h1>Top</h1></div><p>A tale",
            "Top A tale",
        ),
        (
            "<nav>One two three four</nav><article class=has-comments><h1>Top</h1>Short</article>",
            "Top Short",
        ),
        (
            "<div>Notice</div><div><h1>Top</h1><p>The whole story</p></div><div><p>A reply",
            "Top The whole story",
        ),
        (
            "<![odd]><p>1 < 2</div></span><svg/> end &#" + "9" * 5000 + ";",
            "1 < 2 end \ufffd",
        ),
    ],
    ids=[
        "text",
        "header",
        "comments",
        "nested",
        "wrapper",
        "links",
        "table",
        "site",
        "short",
        "unnamed",
        "broken",
    ],
)
def test_uses_markup_when_no_text_repeats(page, text):
    assert extract_single_page(page) == text


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> <li> <td> <![ <!-- <svg> &# < > x \n".split(" ")
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert "  " not in extract_single_page("".join(parts))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <svg> </svg> <script> </script> 1 2".split()
        )
    )
)
def test_tags_are_case_insensitive(parts):
    page = " ".join(parts)
    assert parse_page(page) == parse_page(page.upper())


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    pages = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (3, "junk", "<div>" * 5000 + long_text),
    ]
    pages += [(None, None, f"<p>{MENU}</p>")] * 2
    result_df = extract_main_text(
        with_clashing_columns(rows(spark, PAGE_SCHEMA, pages), "text", "shard")
    )
    assert as_tuples(result_df.select("page_id", "text")) == [
        (1, ""),
        (2, ""),
        (3, long_text),
        (None, MENU),
        (None, MENU),
    ]
    assert extract_main_text(rows(spark, PAGE_SCHEMA, [])).collect() == []


def test_query_extracts_articles_and_parses_each_page_once(spark, sample_dir):
    def extract_article(page: str) -> tuple[str, int]:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    result_df = page_texts(spark, sample_dir)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    expected = {
        page.page_id: extract_article(page.html)
        for page in read_table(spark, sample_dir, "pages").collect()
    }
    assert {
        row.page_id: (row.text, row.n_chars) for row in result_df.collect()
    } == expected
