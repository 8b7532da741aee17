"""Main text of web pages by the maximum-scoring subsequence of their words and tags.

Words score for the text and tags against it, with weights learned from pages whose markup names
their main part (``article`` or ``main``). One linear scan finds the run of words and tags with
the largest sum; its text, without boilerplate elements inside it, is the page's main text.

The names of elements and their classes only hint at boilerplate. An element with such a name is
kept if the page has hardly any prose outside such elements, as when a form or a wrapper holds the
whole page, and one named after links to other pages is kept if less than half of it is links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>"
    r"|<[!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
_MAIN = frozenset(("article", "main"))
_SECTIONS = frozenset(("", "article", "body", "center", "div", "main", "section", "td"))  # elements that hold paragraphs
#: Elements that rarely hold main text, and words in class, id and role that mark such parts.
_ASIDE = frozenset("nav footer aside form button head menu dialog".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup sidebar sponsor sponsored subscribe toolbar".split())
#: Words that mark collections of links, but also sections of a text.
_LINK_WORDS = frozenset("promo related replies respond search share sharing social widget".split())
_INLINE = frozenset(("a", "span"))
_PLAIN = 1.0  # weight of a word, and minus that of a tag, that training has not seen
_LINK = -1.0  # weight of a word in a link outside named parts
#: An element that hints at boilerplate is kept if it has this many words of prose and the rest of the page
#: less than this share of them.
KEEP_WORDS, KEEP_SHARE = 30, 0.05


@dataclass
class _Element:
    tag: str
    parent: int
    hint: bool = False  # its name hints at boilerplate
    link_hint: bool = False  # or at links
    words: int = 0
    links: int = 0


def _hints(tag: str, attributes: str, within_main: bool) -> tuple[bool, bool]:
    names = {word for m in _NAMES.finditer(attributes)
             for word in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower())}
    if tag in ("body", "html"):
        return False, False
    return (tag in _ASIDE or (tag == "header" and not within_main) or not names.isdisjoint(_ASIDE_WORDS),
            not names.isdisjoint(_LINK_WORDS))


def _parse(page: str) -> tuple[list[_Element], list[tuple[int, str, str, bool]]]:
    """Elements of a page, parents first, and its texts and tags: (element, tag, text, breaks a block)."""
    elements, parts, stack, end = [_Element("", -1)], [], [0], 0

    def add_text(text: str) -> None:
        element = elements[stack[-1]]
        element.words += len(text.split())
        if any(elements[i].tag == "a" for i in stack[-3:]):
            element.links += len(text.split())
        parts.append((stack[-1], "", text, False))

    for match in _TOKEN.finditer(page):
        if match.start() > end:
            add_text(page[end:match.start()])
        end = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if match["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if tag in _BLOCKS:  # a new block ends an open paragraph
                depth = len(stack) - 1
                while elements[stack[depth]].tag in _INLINE:
                    depth -= 1
                if elements[stack[depth]].tag == "p":
                    del stack[depth:]
            if tag not in _VOID and not match["attributes"].endswith("/") and tag in _BLOCKS | _ASIDE | _INLINE:
                within_main = any(elements[i].tag in _MAIN for i in stack)
                elements.append(_Element(tag, stack[-1], *_hints(tag, match["attributes"], within_main)))
                stack.append(len(elements) - 1)
        parts.append((stack[-1], f"<{match['close']}{tag}>", "", tag in _BLOCKS))
    if end < len(page):
        add_text(page[end:])
    return elements, parts


def _boilerplate(elements: list[_Element]) -> list[bool]:
    """Whether each element is boilerplate or within it."""
    words, links = [e.words for e in elements], [e.links for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
        links[elements[i].parent] += links[i]
    aside = [e.hint or (e.link_hint and 2 * links[i] >= words[i]) for i, e in enumerate(elements)]
    while True:
        within, outer, prose, named = aside.copy(), [], 0, False
        for i, e in enumerate(elements):
            if i and within[e.parent]:
                within[i] = True
            elif aside[i]:
                outer.append(i)
            else:
                prose += e.words - e.links
                named |= e.tag in _MAIN and words[i] > 0
        largest = max(outer, key=lambda i: words[i] - links[i], default=0)
        held = words[largest] - links[largest]
        if named or not outer or held < KEEP_WORDS or prose >= KEEP_SHARE * held:
            return within
        aside[largest] = False


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Texts and tags of a page in order: (name, text, boilerplate, breaks a block).

    The name of a text is the place it stands in (``article``, ``main``, ``aside``, ``link``, ``text``, or
    ``skipped`` for boilerplate within a main part); the name of a tag is its own, and its text is empty.
    """
    elements, parts = _parse(page)
    aside = _boilerplate(elements)
    places = ["text"]
    for i, e in enumerate(elements[1:], 1):
        above = places[e.parent]
        if aside[i]:
            place = above if aside[e.parent] else "skipped" if above in _MAIN else "aside"
        else:
            place = e.tag if e.tag in _MAIN else "link" if e.tag == "a" and above == "text" else above
        places.append(place)
    for i, tag, text, breaks in parts:
        yield tag or places[i], text, aside[i], breaks


def count_labels(page: str) -> Counter:
    """Words and tags of a page whose markup names its main part: how many are inside and outside."""
    found: Counter = Counter()
    inside = False  # a tag counts where the text before it stands
    for name, text, _, _ in tokens(page):
        inside = name in _MAIN if text else inside
        found[name, inside] += len(text.split()) if text else 1
    return found


def fit_weights(pages: DataFrame, max_pages: int = 2_000) -> dict[str, float]:
    """Log odds of being main text, for words by the place they stand in and for tags by name.

    Learned from up to ``max_pages`` pages with an ``article`` or ``main`` element, drawn by a hash
    of the id. Words weigh at least 0.1 in the main part and tags at most -0.1 anywhere.
    """
    ids = pages.filter(F.lower("html").rlike("<(article|main)[ >]")).select("page_id").distinct().orderBy(
        F.xxhash64("page_id"), "page_id").limit(max_pages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for page in batch.column("html").to_pylist():
                found.update(count_labels(page or ""))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.bool_()),
                 pa.array(found.values(), pa.int64())], ["name", "inside", "n"])

    rows = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").select("html").mapInArrow(
        count, "name string, inside boolean, n long").groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()
    weights = {}
    for name, inside, n in rows:
        odds = max(-4.0, min(4.0, log((inside + 1) / (n - inside + 1))))
        if name in _MAIN:
            weights[name] = max(0.1, odds)
        elif name == "aside":
            weights[name] = min(-0.1, odds)
        elif name.startswith("<"):
            weights[name] = min(-0.1, odds / 4)
    return weights


def _enclosed(parts: list[tuple[str, str, bool, bool]]) -> list[bool]:
    """Whether each part of a page is boilerplate with text of the same section before and after it."""
    stack: list[tuple[str, int]] = [("", 0)]
    sections, last, begun = [0] * len(parts), {}, [False] * len(parts)
    closing = ""  # the tag that ends the boilerplate element before it
    for i, (name, text, aside, _) in enumerate(parts):
        if aside:
            sections[i], begun[i] = stack[-1][1], stack[-1][1] in last
            closing = closing or f"</{name[1:]}"
            continue
        ended, closing = name == closing, ""
        if ended:
            continue
        if text.strip():
            last[stack[-1][1]] = i
        elif name.startswith("</"):
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name[2:-1]), 0)
            if depth:
                del stack[depth:]
        elif name[1:-1] in _SECTIONS - {""}:
            stack.append((name[1:-1], i + 1))
    return [b and last[s] > i for i, (b, s) in enumerate(zip(begun, sections))]


def extract(page: str, weights: dict[str, float]) -> str:
    """Main text of one page: blocks joined by an empty line, each with single spaces."""
    parts = list(tokens(page))
    labelled = any(name in _MAIN for name, *_ in parts)
    inner = [False] * len(parts) if labelled else _enclosed(parts)
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text, aside, _) in enumerate(parts):
        if inner[i]:
            continue
        if text:
            plain = 0.0 if name == "skipped" else -_PLAIN if aside else _LINK if name == "link" else _PLAIN
            total += weights.get(name, plain) * len(text.split())
        else:
            total += weights.get(name, -0.1)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    for name, text, aside, breaks in parts[slice(*span)]:
        if breaks:
            blocks.append([])
        elif name == "<br>" or name in ("<td>", "<th>"):
            blocks[-1].append(" ")
        elif not aside:
            blocks[-1].append(text)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def main_text(page: Column | str, weights: dict[str, float]) -> Column:
    """Main text of a column of whole HTML pages; empty for null pages and pages without any."""
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(x.as_py() or "", weights) for x in pages], pa.string())

    return text(page)
