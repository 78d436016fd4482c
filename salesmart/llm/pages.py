"""Main text of web pages, without the templates that their sites repeat.

Every page is read into element subtrees, each with a hash of its tags and
text. Spark counts the hashes per host; a subtree found in a good part of a
host's different texts is template and goes, whatever its markup calls it.
Elements whose tag, role or class says that they are no content go as well, also
on hosts with a single page; a class or id alone does not drop what lies around an
article, since layouts are named after their side parts, and a form that holds a
page's heading, menu or article is wrapped around the page and stays. Pages with
the same text count once, so articles that a site publishes at many addresses keep
their text. Paragraphs and headings of an article are never counted as template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir

#: A subtree is template when at least so many different pages and this share of its host's different pages have it.
MIN_PAGES = 5
MIN_SHARE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^'\">]+|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
NO_CONTENT = RAW | frozenset(
    "head nav footer aside button select option menu dialog svg canvas object audio video".split()
)
CONTENT = frozenset("article main".split())
#: Parts of a page; a form that holds one is wrapped around the page and no form to fill in.
PAGE_PARTS = CONTENT | frozenset("h1 nav header footer aside".split())
#: Text blocks of an article, which end at the next block.
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote dt dd li td th tr figure figcaption".split())
#: Words in class, id and role that name parts other than the article.
NO_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice alert sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus respond share sharing "
    "social newsletter subscribe subscription signup login search related recommended footer popup modal overlay "
    "contentinfo complementary dialog pagination pager toolbar".split()
)
#: Those of them that name lists below an article, whose entries are often articles themselves.
LIST_NAMES = frozenset("comment comments disqus respond related recommended".split())
#: What an element's tag and attributes say: it stays, its class or id names no content, it is no content.
KEPT, NAMED, GONE = range(3)
_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


def _judge(tag: str, attributes: str, in_content: bool, after_article: bool) -> int:
    if tag in NO_CONTENT or (tag == "header" and not in_content):
        return GONE
    verdict = NAMED if tag == "form" else KEPT
    if not attributes or tag in ("html", "body") or tag in CONTENT:
        return verdict
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = value.strip("\"'")
        if name in ("class", "id", "role"):
            words = {w.lower() for w in _NAME.findall(value)}
            if words & NO_CONTENT_NAMES or (not in_content and "header" in words):
                if name == "role" or (after_article and _names_a_list(value)):
                    return GONE
                verdict = NAMED
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return GONE
        elif name == "style" and "display:none" in value.replace(" ", "").lower():
            return GONE
    return verdict


def _names_a_list(value: str) -> bool:
    """Whether a name begins with such a word, as in ``comments-area`` but not in ``has-comments``."""
    return any(first.group().lower() in LIST_NAMES for name in value.split() if (first := _NAME.search(name)))


class Page:
    """Pieces of text in page order, which of them are content, and the subtrees that may be template."""

    def __init__(self, html: str):
        # Where elements begin that hold an article in spite of their names; found while reading, so it is read again.
        self._around: set[int] = set()
        known = -1
        while known < len(self._around):
            known = len(self._around)
            self.pieces: list[str] = []
            self.content: list[bool] = []
            self.subtrees: list[tuple[int, int, int]] = []
            self.has_content_element = False
            self._sums = [0]
            self._read(html)

    def _add(self, piece: str, content: bool) -> None:
        self.pieces.append(piece)
        self.content.append(content)
        value = int.from_bytes(blake2b(piece.encode("utf-8", "replace"), digest_size=7).digest(), "little")
        self._sums.append((self._sums[-1] * _BASE + value + 1) % _MODULUS)

    def _close(self, stack: list[tuple]) -> str:
        """Closes the innermost open element and returns its tag."""
        node = stack.pop()
        self._open[node[0]] -= 1
        if self._blocks and self._blocks[-1] == len(stack):
            self._blocks.pop()
        tag, start, dropped, in_content = node[:4]
        if not dropped and not (in_content and tag in PARAGRAPH) and tag not in INLINE and tag not in ("html", "body"):
            end = len(self.pieces)
            if end > start and tag not in CONTENT:
                value = (self._sums[end] - self._sums[start] * pow(_BASE, end - start, _MODULUS)) % _MODULUS
                self.subtrees.append((value, start, end))
        return tag

    def _read(self, html: str) -> None:
        stack: list[tuple] = []
        # How many elements of each tag are open, and where in the stack blocks are.
        self._open: Counter[str] = Counter()
        self._blocks: list[int] = []
        at = 0
        dropped = in_content = after_article = False
        while True:
            token = _TOKEN.search(html, at)
            if (text := html[at:token.start() if token else len(html)]) and not dropped:
                self._add(unescape(text), in_content)
            if not token:
                break
            at = token.end()
            closing, tag, attributes = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag not in INLINE and not dropped:
                self._add(" ", in_content)
            if closing:
                while self._open[tag] and self._close(stack) != tag:
                    pass
            elif tag not in VOID:
                if tag not in INLINE:
                    self._end_paragraph(stack, tag)
                inside = stack[-1] if stack else ("", 0, False, False)
                verdict = _judge(tag, attributes, inside[3], after_article)
                if verdict == NAMED and at in self._around:
                    verdict = KEPT
                gone = inside[2] or verdict != KEPT
                if tag in PAGE_PARTS and inside[2] and all(node[4] != GONE for node in stack):
                    wrapping = (node for node in stack if node[4] == NAMED and (tag in CONTENT or node[0] == "form"))
                    self._around.update(node[5] for node in wrapping)
                after_article |= tag == "article" and not gone
                content = inside[3] or (tag in CONTENT and not gone)
                self.has_content_element |= content
                if not attributes.endswith("/") or tag in NO_CONTENT:
                    if tag not in INLINE:
                        self._blocks.append(len(stack))
                    self._open[tag] += 1
                    stack.append((tag, len(self.pieces), gone, content, verdict, at))
                if tag in RAW:
                    end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                    at = end.start() if end else len(html)
            dropped, in_content = stack[-1][2:4] if stack else (False, False)
        while stack:
            self._close(stack)

    def _end_paragraph(self, stack: list[tuple], tag: str) -> None:
        """A new block ends an open paragraph, and a list item or cell the one before it."""
        if not self._blocks:
            return
        nearest = self._blocks[-1]
        open_tag = stack[nearest][0]
        if open_tag == "p" or (open_tag == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option")):
            while len(stack) > nearest:
                self._close(stack)

    def text(self, templates: set[int]) -> str:
        """The content's text: white space collapsed, blocks joined by one space."""
        keep = list(self.content) if self.has_content_element else [True] * len(self.pieces)
        for value, start, end in self.subtrees:
            if value in templates:
                keep[start:end] = [False] * (end - start)
        return " ".join("".join(p if k else " " for p, k in zip(self.pieces, keep)).split())


def _subtree_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, texts, hashes = [], [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = Page(html.as_py() or "")
            found = {0} | {value for value, _, _ in page.subtrees}
            text = blake2b(page.text(set()).encode("utf-8", "replace"), digest_size=8).digest()
            hosts += [host] * len(found)
            texts += [int.from_bytes(text, "little", signed=True)] * len(found)
            hashes += found
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(texts, pa.int64()), pa.array(hashes, pa.int64())],
            names=["host", "content", "subtree"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            Page(html.as_py() or "").text(set(templates.as_py() or ()))
            for html, templates in zip(batch.column(1), batch.column(2))
        ]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per host with template: host and the hashes of its template subtrees.

    A subtree counts once for all pages of the same text. With ``min_share`` s a host has at most 1/s
    times as many template subtrees as an average page of it has subtrees.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    found = pages.select(_host().alias("host"), F.col("html").cast("string")).mapInArrow(
        _subtree_hashes, "host string, content long, subtree long"
    )
    counts = found.distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    # Read twice below, and far smaller than the pages that it is counted from.
    counts = counts.checkpoint()
    sizes = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))
    frequent = counts.where("subtree <> 0").join(sizes, "host").where(F.col("n") >= F.col("pages") * min_share)
    return frequent.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column text in place of html (and of any text it had).

    Needs url and html. Pages without a readable host form one site. Null or
    empty html, and pages without content, give an empty text; repeated rows
    are kept; an empty table gives no rows.
    """
    names = [c for c in pages.columns if c not in ("html", "text")]
    left = pages.select(F.struct(*names).alias("row"), _host().alias("host"), F.col("html").cast("string"))
    joined = left.join(site_templates(pages), "host", "left").select("row", "html", "templates")
    schema = joined.select("row", F.col("html").alias("text")).schema
    return joined.mapInArrow(_extract, schema).select("row.*", "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
