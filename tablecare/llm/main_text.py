"""Main text of web pages by tag-path ratios.

Each run of text has the path of its open elements. For every path of a page, the
mean text length and the mean punctuation of its runs are smoothed over the paths
next to it and fused into one ratio: prose paths score high, menus and captions
low. An article or main element is the article as a whole. Elsewhere it is the
smallest element that holds every block on a path above a threshold, every heading
and every sentence; its other blocks belong to it. Elements that are never article
text by their tag or by a word of their class, id or role are left out before,
unless the article itself stands in them: layout wrappers have such names too. Inside
an article some of these words can be its subject (a section "related-work"), so there
the ratios decide: such an element goes only if none of its paths reads like prose.
"""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function

#: Elements whose text is never part of an article.
SKIPPED = frozenset("""head script style noscript template svg math iframe object canvas audio video
    nav header footer aside form button select textarea label fieldset menu dialog""".split())
#: Words of class, id or role that mark menus, notices, adverts and comments.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice\w*|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|comments?|commentlist|disqus|replies|reply|respond|sidebar|widget\w*|menu\w*|"
    r"nav\w*|breadcrumbs?|pagination|pager|footer|header|masthead|social|share|sharing|related|recommended|tags|search|"
    r"toolbar|skip|copyright|legal|disclaimer|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: Those of them that no part of an article is called after.
_NEVER_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|"
    r"login|comments?|commentlist|disqus|replies|respond|sidebar|widget\w*|breadcrumbs?|pagination|pager)(?:$|[\s_-])", re.I)
#: Comments can outweigh an article, so their size does not make them one.
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
#: Elements that a new one of the same group closes.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("ul ol dl table article section main div body blockquote td th".split())
_CLOSES_P = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6
    header hr main nav ol p pre section table ul""".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)", re.S | re.I)
_HEADER = re.compile(r"\b(?:header|masthead)\b", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
_SENTENCE = re.compile(r"[.!?…][\"'”’»)]*(?:\s|$)|[。！？]")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold the article or a title of it, whatever their names.
_ARTICLES = frozenset(["article", "main"])
_NEVER_NAMED = _HEADINGS | _ARTICLES | {"html", "body"}


class Block:
    """Text between block borders: its path, the elements around it, and its links."""

    __slots__ = ("path", "around", "parts", "linked")

    def __init__(self, path: tuple, around: tuple):
        self.path, self.around, self.parts, self.linked = path, around, [], 0


def blocks_of(html: str) -> tuple[list[Block], set[int]]:
    """The page's text blocks outside skipped elements, in page order.

    Also the numbers of elements inside an article whose name leaves open what they are.
    """
    out: list[Block] = []
    named: dict[int, str] = {}  # block elements with a name that marks other text
    open_names: set[int] = set()
    stack: list[tuple[str, int, bool]] = []  # tag, element number, skipped
    number, current, at = 0, None, 0

    def text(raw: str) -> None:
        nonlocal current
        if stack and stack[-1][2]:
            return
        if current is None:
            if not raw or raw.isspace():
                return
            holders = [(tag, n) for tag, n, _ in stack if tag not in INLINE]
            current = Block(tuple(tag for tag, _ in holders), tuple(n for _, n in holders))
            out.append(current)
        current.parts.append(raw)
        if any(tag == "a" for tag, _, _ in stack):
            current.linked += len(raw)

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text(html[at:m.start()])
        at = m.end()
        closing, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            if m[1] and m[1].lower() == "textarea":
                current = None
            continue
        tag = tag.lower()
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            current = None
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _CLOSES_P else set())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in closes:
                del stack[i:]
                break
            if stack[i][0] in _SCOPE:
                break
        if tag == "body":  # an unclosed head ends here
            stack = [s for s in stack if s[0] == "html"]
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)) if attributes else ""
        title = _article_header(tag, stack)
        skipped = (bool(stack) and stack[-1][2]) or (tag in SKIPPED and not title)
        number += 1
        if names and not skipped and not title and tag not in _NEVER_NAMED:
            if "header" in names.lower() and _in_article(stack):
                names = _HEADER.sub("", names)
            if SKIPPED_NAMES.search(names):
                if tag in INLINE:
                    skipped = True
                else:
                    named[number] = names
                    if _in_article(stack) and not _NEVER_ARTICLE.search(names):
                        open_names.add(number)
        stack.append((tag, number, skipped))
    text(html[at:])
    if named:
        wrappers = _wrappers(out, named)
        skip = named.keys() - wrappers - open_names
        out = [b for b in out if skip.isdisjoint(b.around)]
        open_names -= wrappers
    return out, open_names


def _wrappers(blocks: list[Block], named: dict[int, str]) -> set[int]:
    """The named elements around the page's largest article or main element.

    On pages without one, those that hold most of the text outside links. Articles in
    comments, and teasers next to a longer text, don't count.
    """
    articles: dict[int, int] = {}
    held: dict[int, int] = {}
    around: dict[int, tuple] = {}
    total = free = 0
    for b in blocks:
        size = max(0, sum(map(len, b.parts)) - b.linked)
        total += size
        free += size if named.keys().isdisjoint(b.around) else 0
        for i, (tag, n) in enumerate(zip(b.path, b.around)):
            if tag in ("article", "main"):
                articles[n] = articles.get(n, 0) + size
                around[n] = b.around[:i]
            elif n in named:
                held[n] = held.get(n, 0) + size
                if _COMMENTS.search(named[n]):
                    break
    largest = max(articles, key=articles.get, default=0)
    if largest and (named.keys().isdisjoint(around[largest]) or articles[largest] >= free):
        return set(around[largest])
    return {n for n, size in held.items() if 2 * size > total and not _COMMENTS.search(named[n])}


def _in_article(stack: list) -> bool:
    return any(t in ("article", "main") for t, _, _ in stack)


def _article_header(tag: str, stack: list) -> bool:
    """A header inside an article holds its title."""
    return tag == "header" and _in_article(stack)


def path_ratios(blocks: list[Block], texts: list[str]) -> dict[tuple, float]:
    """Fused and smoothed ratio of each tag path: text length times punctuation."""
    totals: dict[tuple, list[float]] = {}
    for block, text in zip(blocks, texts):
        t = totals.setdefault(block.path, [0, 0, 0])
        t[0] += 1
        t[1] += max(0, len(text) - block.linked)
        t[2] += len(_PUNCTUATION.findall(text))
    lengths = np.array([t[1] / t[0] for t in totals.values()])
    marks = np.array([t[2] / t[0] for t in totals.values()])

    def smooth(x: np.ndarray) -> np.ndarray:
        padded = np.pad(x, 1, mode="edge")
        return 0.1 * padded[:-2] + 0.8 * x + 0.1 * padded[2:]

    return dict(zip(totals, smooth(lengths) * (1 + smooth(marks))))


def main_text(html: str) -> str:
    """The article's blocks, one to a line; empty if the page has no text of its own."""
    blocks, open_names = blocks_of(html)
    texts = [" ".join(unescape("".join(b.parts)).split()) for b in blocks]
    both = [(b, t) for b, t in zip(blocks, texts) if t]
    if not both:
        return ""
    blocks, texts = map(list, zip(*both))
    ratios = path_ratios(blocks, texts)
    values = np.array(list(ratios.values()))
    threshold = min(values.max(), values.std())
    if open_names:
        prose = {n for b in blocks if ratios[b.path] >= threshold for n in b.around}
        dropped = open_names - prose
        both = [(b, t) for b, t in both if dropped.isdisjoint(b.around)]
    articles = [(b, t) for b, t in both if not _ARTICLES.isdisjoint(b.path)]
    if articles:
        return "\n".join(t for _, t in articles)
    content = [b.around for b, t in both if ratios[b.path] >= threshold or _prose(b, t)]
    # The elements around all content; a single paragraph stands for the element around it.
    shared = os.path.commonprefix(content)
    if len(content) == 1 and len(shared) > 1:
        shared = shared[:-1]
    return "\n".join(t for b, t in both if b.around[:len(shared)] == shared and not _link_list(b, t))


def _prose(block: Block, text: str) -> bool:
    """A heading or a sentence that is not mostly links."""
    return block.linked < 0.5 * len(text) and (
        not _HEADINGS.isdisjoint(block.path) or bool(_SENTENCE.search(text)))


def _link_list(block: Block, text: str) -> bool:
    """A list item that is nothing but a link belongs to a menu."""
    return "li" in block.path and block.linked >= 0.9 * len(text)


def extract_main_text(html: Column | str) -> Column:
    """The main text of an html column; empty for NULL, empty and textless pages."""
    @text_function("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) if page else "" for page in column.to_pylist()], pa.string())

    return extract(html)
