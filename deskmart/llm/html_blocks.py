"""Parses an HTML page into a stream of tag and word tokens, with metadata for each text block."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Bit flags for `Block.traits`, derived from the markup.
ASIDE = 1
LINKS = 2
PROSE = 4
HEADLINE = 8
IN_ARTICLE = 16
IN_MAIN = 32

# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "iframe noscript object script select style svg template textarea title".split()
)
# Prose elements and layout containers.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre td th ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div figure main section summary table td tr".split()
)
# Tags, roles and class name keywords that indicate boilerplate.
_ASIDE_TAGS = frozenset(
    "aside button dialog fieldset footer form header menu nav".split()
)
_ASIDE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share
    sharing sidebar social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Class name keywords that mark a header as part of the article.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _ASIDE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

_BARE_TAG = re.compile("([a-z][a-z0-9]*)>")
_BARE_BLOCK_TAG = re.compile(f"({'|'.join(sorted(_BLOCK_TAGS))})>")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d+[a-z])|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block spanning the token range [`start`, `stop`).

    Its box is the nearest enclosing layout container, which spans the block range [`box_start`, `box_stop`).
    `place` is a hash of the tags and classes on the container's DOM path.
    """

    start: int
    stop: int
    traits: int
    box_start: int
    box_stop: int
    place: int


def parse_page(html: str) -> tuple[list[str], list[Block]]:
    """Return a page's whitespace-free tokens and its blocks in document order. Malformed markup is tolerated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.finish()


class _Element:
    """An HTML element spanning the block range [`start`, `stop`)."""

    __slots__ = (
        "tag",
        "parent",
        "box",
        "place",
        "start",
        "stop",
        "traits",
        "wraps_content",
    )

    def __init__(
        self, tag: str, token: str, parent: _Element | None, start: int, traits: int
    ):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.stop = start
        self.traits = traits
        self.box = (
            parent.box
            if parent and tag in _PROSE_TAGS and tag not in _CONTAINER_TAGS
            else self
        )
        self.place = zlib.crc32(token.encode(), parent.place if parent else 0) >> 1
        self.wraps_content = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._tokens: list[str] = []
        self._blocks: list[tuple[int, int, bool, _Element]] = []
        self._current = _Element("", "", None, 0, 0)
        self._elements = [self._current]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._link_owner: _Element | None = None
        self._unseen_tag: str | None = None
        self._unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in _BLOCK_TAGS:
            self._open(tag, dict(attrs))
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _NON_CONTENT_TAGS or (
            attrs
            and tag not in _VOID_TAGS
            and tag != "html"
            and _is_hidden(dict(attrs))
        ):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag == "a":
            self._link_owner = self._current

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag:
            self._unseen_depth -= tag == self._unseen_tag
            if not self._unseen_depth:
                self._unseen_tag = None
        elif tag == "a":
            self._link_owner = None
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._text.append(data)
            if self._link_owner:
                self._link_chars += len("".join(data.split()))

    def parse_starttag(self, i: int) -> int:
        """Parse a start tag, with a fast path for the most common case: a block tag without attributes."""
        if match := _BARE_BLOCK_TAG.match(self.rawdata, i + 1):
            self.handle_starttag(match[1], [])
            return match.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        """Parse an end tag, with a fast path except inside <script> and <style>, where tags are raw text."""
        if not self.cdata_elem and (match := _BARE_TAG.match(self.rawdata, i + 2)):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(i)

    def updatepos(self, i: int, j: int) -> int:
        """Advance without tracking line and column numbers, which are unused."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a bogus comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> tuple[list[str], list[Block]]:
        """Close any open elements, propagate element traits to their blocks, and return the tokens and blocks."""
        self._end_block()
        while self._current.parent:
            self._close()
        self._current.stop = len(self._blocks)
        word_offsets = [
            0,
            *accumulate(stop - start for start, stop, _, _ in self._blocks),
        ]
        for element in self._elements[1:]:
            # A page-wide <form> or a class such as "has-sidebar" must not mark the article as boilerplate.
            has_most_words = (
                2 * (word_offsets[element.stop] - word_offsets[element.start])
                > word_offsets[-1]
            )
            if element.wraps_content and (has_most_words or element.tag == "article"):
                element.traits &= ~ASIDE
            element.traits |= element.parent.traits & ~PROSE
        return self._tokens, [
            Block(
                start,
                stop,
                element.traits | LINKS * is_link_dense,
                element.box.start,
                element.box.stop,
                element.box.place,
            )
            for start, stop, is_link_dense, element in self._blocks
        ]

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        self._end_block()
        while tag != "button" and (
            self._current.tag == "p" or self._current.tag in _CLOSED_BY.get(tag, ())
        ):
            self._close()
        token = f"<{'.'.join([tag, *(attrs.get('class') or '').split()])}>"
        self._tokens.append(token)
        self._current = _Element(
            tag, token, self._current, len(self._blocks), self._traits(tag, attrs)
        )
        self._elements.append(self._current)
        self._open_tags[tag] += 1

    def _traits(self, tag: str, attrs: dict[str, str | None]) -> int:
        in_article = self._open_tags["article"] > 0
        hints = {tag} & _ASIDE_TAGS
        if attrs and tag not in ("body", "main"):
            attr_text = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            )
            hints |= {word.lower() for word in _NAME_WORD.findall(attr_text)} & (
                _ASIDE_WORDS | _ARTICLE_WORDS
            )
        # An article's header contains its headline and is not boilerplate. A nested article is treated as a comment.
        if in_article or hints & _ARTICLE_WORDS:
            hints -= _ARTICLE_WORDS | {"header"}
        is_aside = (
            bool(hints)
            or (tag == "article" and in_article)
            or (tag != "body" and _is_hidden(attrs))
        )
        return (
            ASIDE * is_aside
            | PROSE * (tag in _PROSE_TAGS)
            | HEADLINE * (tag == "h1")
            | IN_ARTICLE * (tag == "article")
            | IN_MAIN * (tag == "main" or attrs.get("role") == "main")
        )

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        element.stop = len(self._blocks)
        is_content = element.traits & (HEADLINE | IN_MAIN)
        self._current.wraps_content |= element.wraps_content or bool(is_content)
        if self._link_owner is element:
            self._link_owner = None
        self._open_tags[element.tag] -= 1
        self._tokens.append(f"</{element.tag}>")
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            is_link_dense = self._link_chars > 0 and 2 * self._link_chars > sum(
                map(len, words)
            )
            self._blocks.append(
                (
                    len(self._tokens),
                    len(self._tokens) + len(words),
                    is_link_dense,
                    self._current,
                )
            )
            self._tokens += words
        self._text, self._link_chars = [], 0


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        attrs.get("style") and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
