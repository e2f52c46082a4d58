"""Classifies URLs using hand-written rules and path templates inferred for each host."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.frames import PassthroughColumns
from deskmart.operators.joins import lookup, union_all, with_group_aggregates
from deskmart.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_EXTENSION_PATTERN = r"\.[A-Za-z][A-Za-z0-9]{0,4}\z"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for paths that start with `path`, on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z; empty without `://`."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and the next `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_expr = match_expr.when(is_match, rule_struct)
    return match_expr


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    label_col: str = "is_bad",
    min_pages: int = 5,
    merge_z: float = 1.96,
    smoothing: float = 1.0,
    min_purity: float = 0.8,
    max_depth: int = 6,
) -> DataFrame:
    """Return every page with its `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    A matching rule takes precedence. Otherwise a page is blocked if its template's purity is at least `min_purity`.
    Purity is the fraction of true labels after adding a pseudocount of `smoothing` to each class. Templates are the
    leaves of a per-host prefix tree, built from all of the host's pages one path segment at a time:

    - A segment shared by fewer than `min_pages` pages under its parent becomes a wildcard: `{n}` for a number,
      `{id}` for a hexadecimal key and `*` otherwise. The file extension is preserved.
    - A labelled branch is merged with the most-labelled sibling of the same majority class, as `~sibling`, if their
      rates are within `merge_z` standard errors. Their subtrees then pool their label counts.

    At `max_depth` the entire remaining path is treated as one segment. Null labels are ignored, so an unlabelled
    template has purity 0.5. A null or malformed URL has an empty host and path; such pages are not grouped as a site,
    have no template and are allowed. Duplicate rows are each counted, and sibling ties go to the name that sorts last.
    Other columns pass through unless an output column has the same name. Empty input yields empty output.
    """
    if smoothing <= 0 or max_depth < 1:
        raise ValueError("smoothing and max_depth must be positive")
    passthrough = PassthroughColumns(pages, url=url_col, label=label_col)
    urls = passthrough.rows.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    label = F.col("label").cast("boolean")
    path_counts = (
        urls.where(F.col("host") != "")
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            F.count(label).alias("labelled"),
            F.count_if(label).alias("bad"),
        )
    )
    purity = (F.sum("bad") + smoothing) / (F.sum("labelled") + 2 * smoothing)
    path_templates = with_group_aggregates(
        _infer_path_templates(path_counts, min_pages, merge_z, max_depth),
        ["host", "template"],
        purity=purity,
    )
    scored_urls = lookup(urls, path_templates.drop(*_COUNT_COLUMNS), ["host", "path"])

    rule_match = matching_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    outputs = {
        "host": "host",
        "path": "path",
        "rule": rule_match.rule,
        "verdict": F.coalesce(rule_match.verdict, template_verdict),
    }
    return passthrough.restore(
        scored_urls, outputs | {"template": "template", "purity": "purity"}
    )


def _infer_path_templates(
    path_counts: DataFrame, min_pages: int, merge_z: float, max_depth: int
) -> DataFrame:
    """Add each path's `template`, building the prefix trees for all hosts at once with aggregations and joins."""
    segments = F.split(F.substr("path", F.lit(2)), "/", max_depth)
    pending = materialize(path_counts.withColumn("template", F.lit("")))
    finished = []
    for level in range(pending.agg(F.max(F.size(segments))).first()[0] or 1):
        path_branches = materialize(
            _with_branch(
                pending.withColumn("segment", F.get(segments, level)), min_pages
            )
        )
        extended = materialize(
            lookup(
                path_branches,
                _merge_similar_branches(path_branches, merge_z),
                ["host", "template", "branch"],
            )
            .withColumn(
                "template",
                F.concat("template", F.lit("/"), F.coalesce("merged", "branch")),
            )
            .select(*pending.columns)
        )
        finished.append(extended.where(F.size(segments) == level + 1))
        pending = extended.where(F.size(segments) > level + 1)
    return union_all(finished)


def _with_branch(path_segments: DataFrame, min_pages: int) -> DataFrame:
    """Replace `segment` with `branch`: the literal segment if it is frequent, otherwise its wildcard."""
    segment_keys = ["host", "template", "segment"]
    frequent_segments = (
        path_segments.groupBy(*segment_keys)
        .agg(F.sum("pages").alias("support"))
        .where(F.col("support") >= min_pages)
    )
    stem = F.regexp_replace("segment", _EXTENSION_PATTERN, "")
    wildcard = (
        F.when(stem.rlike(r"^[0-9]+\z"), "{n}")
        .when(stem.rlike(r"^[0-9a-fA-F-]{16,}\z"), "{id}")
        .otherwise("*")
    )
    wildcard_segment = F.concat(
        wildcard, F.regexp_extract("segment", _EXTENSION_PATTERN, 0)
    )
    branch = F.when(
        F.col("support").isNotNull() | (F.col("segment") == ""), F.col("segment")
    ).otherwise(wildcard_segment)
    return (
        lookup(path_segments, frequent_segments, segment_keys)
        .withColumn("branch", branch)
        .drop("segment", "support")
    )


def _merge_similar_branches(path_branches: DataFrame, merge_z: float) -> DataFrame:
    """Return `merged` names for branches a two-proportion z-test cannot separate from their most-labelled sibling."""
    labelled = F.col("labelled")
    bad = F.col("bad")
    leader = F.col("leader")
    branch_counts = (
        path_branches.where(labelled > 0)
        .groupBy("host", "template", "branch")
        .agg(F.sum(labelled).alias("labelled"), F.sum(bad).alias("bad"))
        .withColumn("leans_bad", 2 * bad > labelled)
    )
    branches_with_leader = with_group_aggregates(
        branch_counts,
        ["host", "template", "leans_bad"],
        leader=F.max(F.struct(labelled, "branch", bad)),
    )
    pooled_rate = (bad + leader.bad) / (labelled + leader.labelled)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / leader.labelled)
    )
    similar_branches = branches_with_leader.where(
        F.abs(bad / labelled - leader.bad / leader.labelled) <= merge_z * standard_error
    )
    return similar_branches.select(
        "host",
        "template",
        "branch",
        F.concat(F.lit("~"), leader.branch).alias("merged"),
    )
