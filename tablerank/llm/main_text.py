"""Separate the article of a web page from the menus, notices and comments around it.

A page is read as a list of text blocks.  A linear classifier says how much
each block looks like part of the article.  Blocks that follow each other, and
blocks under one element, are held together by edges, weaker ones the further
apart they lie in the document tree.  A minimum cut then finds the labels that
agree best with both.
"""

from __future__ import annotations

import html
import math
import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.llm import cuts, texts
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], cuts, texts):
    ship_by_value(_module)

#: How much each feature speaks for the article, in hundredths.
WEIGHTS = {
    "any": -80,
    "length": 60,  # times the logarithm of the characters outside links, at most 6
    "sentence": 60,
    "heading": 150,
    "links": -400,  # times the share of characters in links
    "site": -150,  # words of notices and imprints
    "article": 500,
    "content": 250,
    "aside": -2500,
}
#: What it costs to label two blocks differently that follow each other, or that lie under one element.
NEXT_COST = 160
SIBLING_COST = 60
#: Steps in the document tree after which two blocks count as far apart.
FAR = 6

#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and roles that never hold the article.
ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav noscript object select svg template video".split()
)
ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in classes and ids of elements around the article.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie"
    " cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification"
    " overlay pager pagination popup promo promoted promotion recommended related search share sharing sidebar signup"
    " social sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment commentlist comments discussion disqus replies reply respond".split())
CONTENT_WORDS = frozenset("article body content entry post story text".split())
#: Classes that say what a page has, not what the element is.
_STATE = re.compile(r"(?:has|hide|is|no|show|with|without)[-_]")
_SITE_WORDS = re.compile(r"©|\b(?:all rights reserved|cookies?|privacy policy|newsletter|subscribe|sign up|log in)\b", re.I)
_SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")

_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}
#: An open element of the same name that a new one closes, and those that protect it.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
_CELLS = frozenset("caption table td th".split())


class Element:
    """An element of the page; ``kind`` is what its tag, role, classes and id say.

    ``owner`` is the element that the text in it belongs to: itself, or the one that an inline element stands in.
    """

    __slots__ = ("tag", "parent", "kind", "block", "owner", "characters", "has_article", "last")

    def __init__(self, tag: str, parent: Element | None, kind: str, block: bool):
        self.tag, self.parent, self.kind, self.block = tag, parent, kind, block
        self.owner = self if block or parent is None else parent
        self.characters = 0
        self.has_article = False
        self.last = -1


class Block:
    __slots__ = ("text", "linked", "element", "heading")

    def __init__(self, text: str, linked: int, element: Element, heading: bool):
        self.text, self.linked, self.element, self.heading = text, linked, element, heading


def element_kind(tag: str, attributes: str) -> str:
    """``aside``, ``comments``, ``form``, ``header``, ``article``, ``content`` or nothing.

    ``aside`` and ``comments`` are firm; ``form`` and ``named`` (an aside by its classes) may be mistaken.
    """
    if tag in ASIDE_TAGS:
        return "aside"
    names: list[str] = []
    role = ""
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return "aside"
        if name == "role":
            role = value.lower()
        elif name in ("class", "id"):
            names += value.split()
    if tag in ("body", "html"):
        return ""
    if role in ASIDE_ROLES:
        return "aside"
    words = {w.lower() for n in names if not _STATE.match(n) for w in _WORDS.findall(n)}
    if words & COMMENT_WORDS:
        return "comments"
    if tag == "main" or role == "main":
        return "article"
    if words & ASIDE_WORDS:
        return "named"
    if tag == "form":
        return "form"
    if tag == "article":
        return "article"
    if tag == "header" or "header" in words:
        return "" if words & CONTENT_WORDS else "header"
    return "content" if words & CONTENT_WORDS and tag not in INLINE else ""


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, as a browser finds them where end tags are missing."""
    root = Element("", None, "", True)
    stack = [root]
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    opened: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            element = stack[-1].owner
            blocks.append(Block(text, len(" ".join("".join(linked).split())), element, element.tag in HEADINGS))
        linked.clear()

    def close(place: int) -> None:
        if any(e.block for e in stack[place:]):
            flush()
        opened.subtract(e.tag for e in stack[place:])
        del stack[place:]

    def find(tags: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> int:
        if not any(opened[t] for t in tags):
            return 0
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag in tags:
                return place
            if stack[place].tag in limits:
                break
        return 0

    at = 0
    links = 0
    for token in iter(lambda: _TOKEN.search(page, at), None):
        if token.start() > at:
            data = html.unescape(page[at : token.start()])
            parts.append(data)
            if links:
                linked.append(data)
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if token["end"] or token["end2"]:
            if tag == "a":
                links = 0
            if tag in INLINE:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].block or stack[i].tag == tag), 0)
                if place and stack[place].tag == tag:
                    close(place)
            elif place := find({tag}, _CELLS if tag not in _CELLS else frozenset()):
                close(place)
            else:
                flush()
            continue
        if tag in RAW:
            end = _RAW_ENDS[tag].search(page, at)
            at = end.start() if end else len(page)
            if tag not in ("script", "style"):
                flush()
            continue
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                flush()
            continue
        kind = element_kind(tag, token["attributes"] or token["attributes2"] or "")
        block = tag not in INLINE or kind in ("aside", "comments", "named")
        if tag == "a":
            links = 1
        if block:
            flush()
            if tag not in INLINE and (place := find({"p"}, _CELLS)):
                close(place)
            if tag in HEADINGS and stack[-1].tag in HEADINGS:
                close(len(stack) - 1)
            if tag in _CLOSES:
                tags, limits = _CLOSES[tag]
                while place := find(tags, limits):
                    close(place)
        stack.append(Element(tag, stack[-1].owner, kind, block))
        opened[tag] += 1
    rest = html.unescape(page[at:])
    parts.append(rest)
    if links:
        linked.append(rest)
    flush()
    return blocks


def _distance(a: Element | None, b: Element | None) -> int:
    """Steps between two elements in the document tree, at most ``FAR``."""
    above = {}
    for steps in range(FAR):
        if a is not None:
            above.setdefault(id(a), steps)
            a = a.parent
    for steps in range(FAR):
        if b is None:
            break
        if id(b) in above:
            return min(FAR, above[id(b)] + steps)
        b = b.parent
    return FAR


def _places(blocks: list[Block]) -> list[set[str]]:
    """What the elements around each block say about it: ``article``, ``content`` or ``aside``."""
    total = sum(len(b.text) for b in blocks)
    order: dict[int, Element] = {}
    for block in blocks:
        element, path = block.element, []
        while element is not None and id(element) not in order:
            path.append(element)
            element = element.parent
        order.update((id(e), e) for e in reversed(path))
        block.element.characters += len(block.text)
        block.element.has_article |= block.heading
    for element in reversed(order.values()):  # children before their parents
        if element.parent is not None:
            element.parent.characters += element.characters
            element.parent.has_article |= element.has_article or element.kind == "article"
    said: dict[int, set[str]] = {}
    for element in order.values():
        around = said[id(element.parent)] if element.parent is not None else set()
        kind = element.kind
        if kind in ("named", "form") and element.has_article and 3 * element.characters > 2 * total:
            kind = ""  # an element around the whole page isn't beside it
        if kind == "header" and "article" in around:
            kind = ""
        if kind in ("article", "content"):
            around = around | {kind}
        elif kind:
            around = around | {"aside"}
        said[id(element)] = around
    return [said[id(b.element)] for b in blocks]


def main_text(page: str | None, weights: Mapping[str, int] = WEIGHTS) -> str:
    """The article of a page, its blocks separated by an empty line; empty if there is none."""
    blocks = read_blocks(page or "")
    gains = []
    for block, around in zip(blocks, _places(blocks), strict=True):
        size = len(block.text)
        free = max(size - block.linked, 0)
        gain = weights["any"] + weights["length"] * min(math.log1p(free / 10), 6) + weights["links"] * block.linked / size
        gain += weights["sentence"] * bool(_SENTENCE_END.search(block.text[-20:])) + weights["heading"] * block.heading
        if "article" not in around and size < 500 and _SITE_WORDS.search(block.text):
            gain += weights["site"]
        gains.append(round(gain + sum(weights[a] for a in around)))
    edges = []
    for i in range(1, len(blocks)):
        before, element = blocks[i - 1].element, blocks[i].element
        edges.append((i - 1, i, round(NEXT_COST / (1 + _distance(before, element)))))
    for i, block in enumerate(blocks):
        group = block.element.parent or block.element
        if group.last >= 0:
            edges.append((group.last, i, SIBLING_COST))
        group.last = i
    labels = cuts.best_labels(gains, edges)
    return "\n\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label)


def main_texts(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page, and ``n_chars``, its length, in place of ``column``.

    The article keeps all its headings, paragraphs, lists, tables and captions.
    Character references are decoded and white space within a block is one
    space.  A null or empty page, and one without an article, has an empty text.
    Columns called ``text`` or ``n_chars`` before are replaced; repeated rows
    stay.
    """
    kept = [c for c in pages.columns if c not in (column, "text", "n_chars")]

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches, column=column):
            found = pa.array([main_text(p) for p in batch.column(column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, column).mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
