"""Tests for URL rules and path templates on synthetic hosts."""

from __future__ import annotations

import pytest

from deskmart.llm.queries import URL_RULES, URL_RULE_VERDICTS_SQL, url_verdicts
from deskmart.llm.url_filter import Rule, filter_urls
from tests.comparison import as_tuples, assert_same_rows, run_sql
from tests.llm.samples import has_clashing_columns, rows, with_clashing_columns

URL_SCHEMA = "url string, is_bad boolean"


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    pages = [(f"a.example/news/{n}.html", n == 0) for n in range(30)]
    pages += [(f"a.example/tag/word{n}", True) for n in range(30)] + [
        ("a.example/tag/unseen", None)
    ]
    pages += [(f"a.example/label/word{n}", True if n < 2 else None) for n in range(6)]
    pages += [(f"a.example/mixed/{n}", n % 5 < 3) for n in range(40)]
    pages += [(f"a.example/unknown/{n:032x}f", None) for n in range(6)] + [
        ("a.example/tag/allowed", None)
    ]
    pages += [
        (f"a.example/forum/{board}/{n}", board == 13)
        for board in (13, 14)
        for n in range(9)
    ]
    pages += [("b.example/tag/word1", None), ("c.example/alone", True)]
    pages_df = rows(
        spark, URL_SCHEMA, [(f"https://{url}", label) for url, label in pages]
    )
    result = filter_urls(
        pages_df, [Rule("allow", "a.example", "/tag/allowed")]
    ).collect()
    return {
        row.host + row.path: (row.template, row.purity, row.verdict) for row in result
    }


@pytest.mark.parametrize(
    "url, template, purity, verdict",
    [
        ("a.example/news/0.html", "/~news/~{n}.html", 2 / 32, "allow"),
        ("a.example/tag/unseen", "/tag/~*", 31 / 32, "block"),
        ("a.example/tag/allowed", "/tag/~*", 31 / 32, "allow"),
        ("a.example/mixed/1", "/~mixed/~{n}", (24 + 2 + 1) / (40 + 2 + 2), "allow"),
        ("a.example/label/word0", "/~mixed/~{n}", (24 + 2 + 1) / (40 + 2 + 2), "allow"),
        (f"a.example/unknown/{0:032x}f", "/unknown/{id}", 0.5, "allow"),
        ("a.example/forum/13/1", "/forum/~13/~{n}", 10 / 11, "block"),
        ("a.example/forum/14/1", "/forum/~14/~{n}", 1 / 11, "allow"),
        ("b.example/tag/word1", "/*/*", 0.5, "allow"),
        ("c.example/alone", "/~*", 2 / 3, "allow"),
    ],
)
def test_templates_are_classified_by_smoothed_purity(
    judged, url, template, purity, verdict
):
    assert judged[url] == (template, pytest.approx(purity), verdict)


def test_similar_branches_pool_sparse_labels(spark):
    pages = [
        (f"http://a.example/{user}/{n}", True if n == 0 else None)
        for user in "wxyz"
        for n in range(5)
    ]
    result_df = (
        filter_urls(rows(spark, URL_SCHEMA, pages))
        .select("template", "purity", "verdict")
        .distinct()
    )
    assert as_tuples(result_df) == [("/~z/~{n}", pytest.approx(5 / 6), "block")]


def test_handles_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://Ä.Example.NET/en/x?to=a://b#c": (
            "Ä.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://example.com"
        + "/de" * 50_000: ("example.com", "/de" * 50_000, "example.com/de/", "block"),
    }
    pages_df = with_clashing_columns(
        rows(spark, URL_SCHEMA, [(url, None) for url in expected] * 2), "rule"
    )
    result = filter_urls(pages_df, URL_RULES, max_depth=2).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected
    assert len(result) == 2 * len(expected) and has_clashing_columns(
        [row.asDict() | {"host": "host"} for row in result]
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(rows(spark, URL_SCHEMA, [])).collect() == []


def test_query_applies_rules_and_blocks_unmatched_suspect_sites(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    rule_verdicts = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"
    )
    assert_same_rows(rule_verdicts, run_sql(URL_RULE_VERDICTS_SQL, sample_dir))
    blocked_by_template = verdicts.where("rule is null and verdict = 'block'").collect()
    assert blocked_by_template and all("-" in row.host for row in blocked_by_template)
