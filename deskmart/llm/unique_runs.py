"""Selects a page's main content based on how many pages of the same host share each token's context."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from deskmart.llm.html_blocks import (
    ASIDE,
    HEADLINE,
    IN_ARTICLE,
    IN_MAIN,
    LINKS,
    PROSE,
    Block,
)

# Minimum fraction of words for a block to count as covered. Below 1 so a varying date or name cannot prevent removal.
_COVERAGE_THRESHOLD = 0.8

# With fewer pages, a host's articles may all share a passage by chance.
_MIN_PAGES_TO_OVERRULE_MARKUP = 4


class ContentSelection(NamedTuple):
    """The token `spans` to keep and the number of `repeated` words removed."""

    spans: list[tuple[int, int]]
    repeated: int


def select_unique_runs(
    blocks: Sequence[Block], page_counts: np.ndarray, host_page_count: int, window: int
) -> ContentSelection:
    """Remove repeated text and keep the runs of remaining blocks that make up the article.

    Text on most of the host's pages is template boilerplate and is removed wherever it appears. Less frequent repeats,
    such as rotating ads, are also removed, except for body text inside the article, which indicates a quotation or a
    duplicate article. Repetition cannot detect one-off content such as reader comments, so blocks marked up as asides
    are removed afterwards.
    """
    declared = _find_declared_content_blocks(blocks, IN_ARTICLE)
    candidates = (
        declared
        or _find_declared_content_blocks(blocks, IN_MAIN)
        or {i for i, block in enumerate(blocks) if not block.traits & ASIDE}
    )
    template_mask = _find_template_tokens(
        [blocks[i] for i in candidates], page_counts, host_page_count, bool(declared)
    )
    template = _find_covered_blocks(blocks, template_mask)
    repeated = _find_covered_blocks(blocks, page_counts > 0)
    article, location = (
        (declared, None)
        if declared
        else _find_main_container(blocks, candidates - template, repeated)
    )
    # If one element contains both a headline and most of the text, the article ends with that element.
    if (
        not declared
        and article
        and article
        <= (
            under_headlines := _find_blocks_under_headlines(
                blocks, candidates - template
            )
        )
    ):
        candidates &= under_headlines

    removed = template | {
        i
        for i in repeated
        if i not in article or not _is_running_text(blocks[i], len(article))
    }
    remaining = {
        i for i in candidates - removed if i in article or not blocks[i].traits & LINKS
    }
    selected = []
    for is_remaining, indices in groupby(range(len(blocks)), remaining.__contains__):
        run = list(indices)
        if is_remaining and any(
            i in article or blocks[i].place == location or blocks[i].traits & HEADLINE
            for i in run
        ):
            selected += run
    if not declared:
        content_indices = [
            i
            for i in selected
            if not blocks[i].traits & LINKS or blocks[i].traits & HEADLINE
        ]
        selected = [
            i
            for i in selected
            if content_indices and content_indices[0] <= i <= content_indices[-1]
        ]

    spans = [
        span
        for i in selected
        for span in _get_non_template_spans(blocks[i], template_mask, window)
    ]
    trimmed_word_count = _words([blocks[i] for i in selected]) - sum(
        stop - start for start, stop in spans
    )
    return ContentSelection(
        spans, _words([blocks[i] for i in removed]) + trimmed_word_count
    )


def _words(blocks: Sequence[Block]) -> int:
    return sum(block.stop - block.start for block in blocks)


def _is_running_text(block: Block, article_block_count: int) -> bool:
    """Return whether a block is part of the article body rather than an inset in its own container."""
    return bool(block.traits & PROSE) or block.box_stop - block.box_start >= min(
        article_block_count, 2
    )


def _find_declared_content_blocks(blocks: Sequence[Block], trait: int) -> set[int]:
    """Return the indices of blocks marked up as content, or an empty set if they are all links."""
    indices = {
        i for i, block in enumerate(blocks) if block.traits & (trait | ASIDE) == trait
    }
    return indices if any(not blocks[i].traits & LINKS for i in indices) else set()


def _find_covered_blocks(blocks: Sequence[Block], token_mask: np.ndarray) -> set[int]:
    """Return the indices of blocks mostly covered by `token_mask`. Short ranges are fastest to count as bytes."""
    count = token_mask.tobytes().count
    return {
        i
        for i, (start, stop, *_) in enumerate(blocks)
        if count(1, start, stop) >= _COVERAGE_THRESHOLD * (stop - start)
    }


def _find_template_tokens(
    blocks: Sequence[Block],
    page_counts: np.ndarray,
    host_page_count: int,
    has_article_markup: bool,
) -> np.ndarray:
    """Flag the tokens found on most of the host's pages, unless those pages are duplicates of this article."""
    on_most_pages = 2 * page_counts > host_page_count
    covered_word_count = _words(
        [blocks[i] for i in _find_covered_blocks(blocks, on_most_pages)]
    )
    if has_article_markup and (
        host_page_count < _MIN_PAGES_TO_OVERRULE_MARKUP
        or covered_word_count >= _COVERAGE_THRESHOLD * _words(blocks)
    ):
        return np.zeros_like(on_most_pages)
    return (
        page_counts == host_page_count
        if covered_word_count == _words(blocks)
        else on_most_pages
    )


def _find_main_container(
    blocks: Sequence[Block], candidates: set[int], repeated: set[int]
) -> tuple[set[int], int | None]:
    """Return the block indices and `place` of the container directly holding the most words, down-weighting repeats."""
    weights = Counter()
    for i in sorted(candidates):
        start, stop, traits, *container = blocks[i]
        if not traits & LINKS:
            weights[tuple(container)] += (stop - start) / (4 if i in repeated else 1)
    if not weights:
        return set(), None
    container_start, container_stop, location = max(weights, key=weights.__getitem__)
    return set(range(container_start, container_stop)), location


def _find_blocks_under_headlines(
    blocks: Sequence[Block], candidates: set[int]
) -> set[int]:
    containers = {
        (blocks[i].box_start, blocks[i].box_stop)
        for i in candidates
        if blocks[i].traits & HEADLINE
    }
    return {i for container in containers for i in range(*container)}


def _get_non_template_spans(
    block: Block, template_mask: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the spans left in a block after removing runs of at least `window` template words."""
    block_mask = template_mask[block.start : block.stop]
    if np.count_nonzero(block_mask) < window:
        return [(block.start, block.stop)]
    template_spans = block.start + np.flatnonzero(
        np.diff(block_mask, prepend=False, append=False)
    ).reshape(-1, 2)
    boundaries = [
        block.start,
        *template_spans[template_spans[:, 1] - template_spans[:, 0] >= window]
        .ravel()
        .tolist(),
        block.stop,
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
