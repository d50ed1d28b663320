"""Main text of web pages by the distribution of text over lines.

A page is cut into lines at block elements and its markup is stripped. Text lengths are summed over
sliding windows of lines: the article begins where the sums surge and ends where they dive for good,
and everything between is kept. Links count as no length, as menus consist of them. An article or main
element narrows the search to its own lines. Menus, headers, footers, sidebars, adverts, forms and
comments are left out before, so that they neither count nor appear.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from clockfix.llm.shared import appended

_MORE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|title|select|object)\b{_MORE}.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<more>{_MORE})"
    r"|<[/!?]?[a-zA-Z!?][^<>]*>?", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_RIGHTS = re.compile(r"©|\(c\)|copyright\b|all rights reserved", re.I)

LINES = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Lines of these elements are text however short they are.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
# Elements whose text is never part of an article.
ASIDE_TAGS = frozenset("aside button dialog footer head menu nav".split())
# Class, id or role names of such elements.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices popup promo promoted "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_BODIES = frozenset(("article", "main"))

# Lines in a window, and the part of the fullest window's text that a window of the article holds at least.
WINDOW = 3
LEAST_PART = 1 / 8

_KEPT, _UNCLOSED, _LEFT_OUT = range(3)


class Line(NamedTuple):
    text: str
    length: int  # characters outside links; all of them in an article element
    prose: bool  # text however short; so is all of an article element
    body: bool  # inside an article or main element


class _Element:
    """An open or closed element: what speaks against its text, and how much of it there is."""

    def __init__(self, tag: str, more: str, parent: _Element | None):
        self.tag, self.parent, self.closed, self.length = tag, parent, False, 0
        self.body = tag in _BODIES or parent is not None and parent.body
        self.prose = tag in PROSE or tag not in LINES and parent is not None and parent.prose
        names = [] if tag in ("html", "body") else "".join("".join(m) + " " for m in _NAMES.findall(more)).lower().split()
        self.aside = tag in ASIDE_TAGS or tag == "header" and not self.body or not ASIDE_NAMES.isdisjoint(names)
        # A name such as "has-sidebar" may also stand round the text, and so may a form.
        self.doubtful = tag == "form" or any(not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", name)) for name in names)
        self.state = _KEPT

    def decide(self, aside: bool) -> None:
        """Leave out an aside with all that is in it; one that is never closed ends where an article begins."""
        before = self.parent.state if self.parent else _KEPT
        if before == _UNCLOSED and self.tag in _BODIES:
            before = _KEPT
        self.state = max(before, (_LEFT_OUT if self.closed else _UNCLOSED) if aside else _KEPT)


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, bool] | None]]:
    """The elements in page order, and the text as (element, text, linked) with None at each line end."""
    elements = [_Element("", "", None)]
    pieces, stack, open_ = [], [elements[0]], Counter()
    linked, at = False, 0

    def pop() -> _Element:
        open_[stack[-1].tag] -= 1
        return stack.pop()

    for m in _MARKUP.finditer(page):
        if at < m.start():
            pieces.append((stack[-1], page[at:m.start()], linked))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append((stack[-1], " ", linked))
        if tag in LINES:
            pieces.append(None)
        if tag == "a":
            linked = not m["close"]
        if m["close"]:
            if open_[tag]:
                while stack[-1].tag != tag:
                    pop()
                pop().closed = True
        elif tag and tag not in VOID and (tag in LINES or tag in ASIDE_TAGS or len(m["more"]) > 1):
            if tag in ("p", "li") and stack[-1].tag == tag:
                pop().closed = True
            elements.append(_Element(tag, m["more"], stack[-1]))
            stack.append(elements[-1])
            open_[tag] += 1
    pieces += [(stack[-1], page[at:], linked), None]
    return elements, pieces


def _leave_out(elements: list[_Element], pieces: list[tuple[_Element, str, bool] | None]) -> None:
    """Set each element's state. Doubtful ones stay if they hold more than half of the text."""
    for e in elements:
        e.decide(e.aside)
    for e, text, linked in filter(None, pieces):
        if e.state == _KEPT and not linked:
            e.length += len(text.strip())
    for e in reversed(elements[1:]):
        e.parent.length += e.length
    for e in elements:
        e.decide(e.aside or e.doubtful and 2 * e.length < elements[0].length)


def lines(page: str) -> list[Line]:
    """The lines of a page that hold text outside menus, adverts and the like."""
    elements, pieces = _parse(page)
    _leave_out(elements, pieces)
    out, parts, length, inside = [], [], 0, elements[0]
    for piece in pieces:
        if piece is None:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                out.append(Line(text, len(text) if inside.body else length, inside.prose or inside.body, inside.body))
            parts, length = [], 0
        elif piece[0].state == _KEPT:
            parts.append(piece[1])
            if piece[1].strip():
                inside = piece[0]
                length += 0 if piece[2] else len(piece[1].strip())
    return out


def edges(found: list[Line]) -> tuple[int, int]:
    """First line of the text and the line after its last.

    The text surges at the first window, and dives after the last, that holds ``LEAST_PART`` of what the
    fullest one holds; within these two, lines that hold less than half of that stay outside. Prose beyond
    them belongs to the text as well, unless it states rights.
    """
    lengths = [line.length for line in found]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    if not any(sums):
        return 0, 0
    least = LEAST_PART * max(sums)
    high = [i for i, total in enumerate(sums) if total >= least]
    full = [i for i, length in enumerate(lengths) if 2 * length >= least]
    prose = [i for i, line in enumerate(found) if line.prose and line.length and (line.body or not _RIGHTS.match(line.text))]
    surge = next((i for i in full if i >= high[0]), high[0])
    dive = next((i for i in reversed(full) if i < high[-1] + WINDOW), high[-1])
    return min([surge, *prose[:1]]), max([dive, *prose[-1:]]) + 1


def main_text(page: str | None) -> str:
    """The lines of the article, joined by line feeds; empty for NULL and for pages without text."""
    found = lines(page or "")
    found = [line for line in found if line.body] or found
    first, end = edges(found)
    return "\n".join(line.text for line in found[first:end])


def _extract(column: pa.Array) -> list[pa.Array]:
    return [pa.array([main_text(page.as_py()) for page in column], pa.string())]


def extract(pages: DataFrame, markup: str = "html") -> DataFrame:
    """Main text of every page: ``row`` (the input row) and ``text``.

    NULL and empty pages have an empty text; repeated rows each get theirs.
    """
    return appended(pages, "text string", _extract, markup).select("row", "found.text")
