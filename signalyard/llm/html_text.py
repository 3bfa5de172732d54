"""The main text of web pages, told from boilerplate by a style tree per site.

All pages of a host are merged into one tree of branches (paths of block elements). A branch
whose contents and child elements vary over the host's pages is important; one that says the same
everywhere is boilerplate. Importance is entropy, relative to the most that so many pages can
have. On each page, branches of low importance are removed.

Two things need no statistics: elements that declare themselves as menus, adverts and the like go
even if they vary, and what stands in an article or main element stays even if many pages share it.
A page's only articles also stay within an element that just its class or id declares, as such names
often mean the layout. The branches outside are scored on every page, with or without an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.staging import staged
from signalyard.session import load_table

#: Least importance, from 0 to 1, of a branch that stays, and the distinct pages needed to tell.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 5

_OTHER_MARKUP = r"<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)"
_NAME = r"<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
_TAG = re.compile(rf"""{_NAME}(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+[^>]*+)(?P<end>>|\Z)|{_OTHER_MARKUP}""", re.DOTALL)
#: For pages in which a quote is never closed: a tag ends at the next ">", in quotes or not.
_UNQUOTED_TAG = re.compile(rf"{_NAME}(?P<attributes>[^>]*+)(?P<end>>|\Z)|{_OTHER_MARKUP}", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_HOST = r"^\w[\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose content is never text of the page; they end at their own end tag only.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a block of their own.
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
#: Elements that an opening tag of the key ends, if they are open within the innermost container.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
CONTAINERS = {"ul", "ol", "dl", "menu", "table", "article", "main", "section", "div", "body", "td", "th"}
CONTENT = {"article", "main"}
BOILERPLATE = {
    "aside", "button", "dialog", "footer", "head", "input", "menu", "nav", "noscript", "search", "select",
    "svg", "template", "canvas", "audio", "video", "object", "label", "option", "datalist",
}
#: Elements that may stand around a whole page; within content, text right inside them is a caption.
FORMS = {"fieldset", "form"}
BOILERPLATE_ROLES = {
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search",
}
#: Class and id names that mark an element as boilerplate, alone or joined with each other and with QUALIFIERS.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "pagination", "popup",
    "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
#: Words that leave the meaning of a name as it is. Alone they say nothing.
QUALIFIERS = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "global", "icons", "inner", "item", "items",
    "left", "links", "list", "main", "mobile", "notice", "post", "posts", "primary", "right", "secondary", "section", "site", "slot",
    "stories", "thread", "top", "unit", "widget", "wrapper",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: How firmly an element is left out: articles inside may still count, or nothing does.
DROPPED, GONE = 1, 2


class Block(NamedTuple):
    """A text with the branch it stands in. Branches are numbered by hashes of their elements."""

    branch: int
    above: int
    in_content: bool
    text: str


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _named(value: str, names: set[str]) -> bool:
    """Whether a whole name of a class or id attribute is made of ``names``, and not just a part of it."""
    told = (set(_WORDS.findall(name)) for name in value.split())
    return any(words & names and words <= names | QUALIFIERS for words in told)


def _declared(name: str, attributes: list[tuple[str, str]], in_content: bool) -> int:
    """DROPPED or GONE if an element declares itself as something other than the page's text, else 0."""
    if name == "template":
        return GONE
    found = GONE if name in BOILERPLATE or name == "header" and not in_content else 0
    for attribute, value in attributes:
        if attribute == "hidden":
            return GONE
        if attribute == "aria-hidden" and value == "true" or attribute == "role" and value in BOILERPLATE_ROLES:
            return GONE
        if attribute not in ("class", "id") or name in ("html", "body"):
            continue
        if name in CONTENT:
            if {"comment", "reply"} & set(value.split()):
                return GONE
        elif attribute == "id" and (name in HEADINGS or name == "section" and in_content):
            continue  # a link target, named after the words of a heading
        elif _named(value, COMMENT_NAMES):
            return GONE
        elif _named(value, BOILERPLATE_NAMES if in_content else BOILERPLATE_NAMES | {"header"}):
            found = max(found, DROPPED)
    return found


@dataclass
class _Element:
    name: str
    branch: int
    above: int
    in_content: bool
    dropped: int = 0
    caption: bool = False
    #: Within an article or main element that stands in a dropped one.
    held: bool = False

    @property
    def silent(self) -> bool:
        return bool(self.dropped) or self.caption


class _Page:
    """Elements open at one point of a page, and the text gathered since the last block ended."""

    def __init__(self) -> None:
        self.open = [_Element("", 0, 0, False)]
        self.names = Counter[str]()
        self.parts: list[str] = []
        self.found: list[Block] = []
        self.held: list[bool] = []

    def end_block(self) -> None:
        said = _SPACE.sub(" ", unescape("".join(self.parts))).strip()
        self.parts.clear()
        if said:
            last = self.open[-1]
            self.found.append(Block(last.branch, last.above, last.in_content, said))
            self.held.append(last.held)

    def close(self, at: int) -> None:
        """End the open elements from place ``at`` on."""
        for element in self.open[at:]:
            self.names[element.name] -= 1
        del self.open[at:]

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK:
            self.end_block()
            block = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].name in BLOCK), 0)
            if self.open[block].name in ("p", "head"):
                self.close(block)
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].name in ENDED_BY.get(name, ()):
                    self.close(i)
                elif self.open[i].name in CONTAINERS:
                    break
        if name in VOID:
            return
        above = self.open[-1]
        pairs = [(k.lower(), v.strip("\"'").lower()) for k, v in _ATTRIBUTE.findall(attributes)] if attributes else []
        branch = above.branch, above.above
        if name in BLOCK:
            branch = _hash(str(above.branch), name, *(v for k, v in pairs if k in ("class", "id"))), above.branch
        declared = _declared(name, pairs, above.in_content)
        dropped, held = max(above.dropped, declared), above.held
        if name in CONTENT and dropped == DROPPED and not declared:
            dropped, held = 0, True
        caption = above.in_content if name in FORMS else above.caption and name not in BLOCK
        self.names[name] += 1
        self.open.append(_Element(name, *branch, above.in_content or name in CONTENT, dropped, caption, held))

    def end(self, name: str) -> None:
        if name in BLOCK:
            self.end_block()
        if not self.names[name]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == name:
                return self.close(at)
            if name not in BLOCK and self.open[at].name in BLOCK:
                return  # an inline element ends within its block

    def told(self) -> list[Block]:
        """The blocks found. Articles in dropped elements count if the page has no others."""
        rest = [b for b, held in zip(self.found, self.held, strict=True) if not held]
        return rest if any(b.in_content for b in rest) else self.found


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page that no element declares as boilerplate."""
    page, at, pattern, last = _Page(), 0, _TAG, html.rfind(">")
    while tag := pattern.search(html, at):
        if tag["name"] and not tag["end"]:
            if tag.start() > last:
                break  # what no tag can end is text
            pattern = _UNQUOTED_TAG
            continue
        if not page.open[-1].silent:
            page.parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if tag["close"]:
            page.end(name)
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name:
            if name == "br":
                page.parts.append(" ")
            page.start(name, tag["attributes"])
    if not page.open[-1].silent:
        page.parts.append(html[at:])
    page.end_block()
    return page.told()


def main_blocks(html: str, removed: Collection[int] = ()) -> list[Block]:
    """The blocks of article and main elements, and those outside whose branch isn't ``removed``."""
    return [b for b in blocks(html) if b.in_content or b.branch not in removed]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each undeclared branch outside article and main elements, hashes of its contents, of the blocks next to it, and of the page."""
    names = ["host", "branch", "content", "presentation", "page"]
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found = blocks(html or "")
            texts: dict[int, list[str]] = {}
            beside: dict[int, list[str]] = {}
            for block in found:
                beside.setdefault(block.above, []).append(str(block.branch))
                if not block.in_content:
                    texts.setdefault(block.branch, []).append(block.text)
            if not texts:
                continue
            above = {b.branch: b.above for b in found}
            shapes = {parent: _hash(*branches) for parent, branches in beside.items()}
            page = _hash(*(b.text for b in found))
            rows += [(host, b, _hash(*said), shapes[above[b]], page) for b, said in texts.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = [pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def boilerplate_branches(pages: DataFrame) -> DataFrame:
    """``(host, branch)`` of low importance, from ``pages(host, html)``.

    Copies of a page count once, so that what many copies share isn't taken for boilerplate.
    """
    nodes = pages.mapInArrow(_nodes, "host string, branch long, content long, presentation long, page long").distinct()
    told = nodes.select("host", "branch", F.expr("stack(2, 0, content, 1, presentation) as (kind, value)"))
    counts = told.groupBy("host", "branch", "kind", "value").count()
    total = F.sum("count")
    entropy = F.log(total) - F.sum(F.col("count") * F.log("count")) / total
    scored = counts.groupBy("host", "branch", "kind").agg(total.alias("pages"), (entropy / F.log(total + 1)).alias("importance"))
    return (
        scored.groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.avg("importance").alias("importance"))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)).select("host", "branch")
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, removed in zip(batch.column("html").to_pylist(), batch.column("removed").to_pylist(), strict=True):
            texts.append("\n\n".join(b.text for b in main_blocks(html or "", set(removed or ()))))
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])


def page_texts(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``page``, a struct of the columns ``keep`` (default: all) of ``pages(url, html, ...)``, with its main ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line. A null html, or one without main text, gives an empty text. Pages
    without a host in their url count as one site. Repeated rows each return a row.
    """
    rows = pages.select(
        F.struct(*[pages[f"`{c}`"] for c in keep or pages.columns]).alias("page"),
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
        F.col("html").cast("string").alias("html"),
    )
    branches = staged(boilerplate_branches(rows.select("host", "html")), "boilerplate")
    removed = branches.groupBy("host").agg(F.collect_list("branch").alias("removed"))
    kind = rows.schema["page"].dataType.simpleString()
    return rows.join(removed, "host", "left").select("page", "html", "removed").mapInArrow(_texts, f"page {kind}, text string")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_texts(load_table(spark, data_dir, "pages"), ["page_id", "url"])
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
