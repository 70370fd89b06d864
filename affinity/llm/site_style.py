"""The main text of web pages, told from boilerplate by what the pages of a site have in common.

Every page is read as a tree of elements. Elements that are no part of an article by their markup (menus,
headers, footers, forms, adverts, comments and so on) are left out, unless they hold the article or most of the text. The trees of one host are then merged: an
element's position in the tree collects, over all pages, the arrangements of its children and its texts. If
these hardly differ from page to page, their entropy is low, and so is the importance of that branch of the
site's style tree; low branches are removed from each page. So is a single text that most pages with its branch
repeat, even if the other texts of the branch differ.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import drop_clashing, map_arrow, slices
from affinity.llm.url_templates import url_host
from affinity.session import written

#: A branch is judged once so many pages have it, and removed if its importance (0 to 1) is below the limit.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.1
#: In a judged branch, a text goes if more than this share of the branch's pages have it.
MAX_SHARED = 0.5
#: Share of the contents in an element's importance; the rest is the arrangement of its children.
CONTENT_WEIGHT = 0.9

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|[!?/][^>]*>?)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object", "audio", "video",
                "canvas", "head"}
_BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar",
    "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Of these, names of what readers wrote or of links to other articles, which may themselves be marked as articles.
_REPLY_WORDS = {"comment", "comments", "disqus", "related"}
#: Elements that hold the page or its article: they aren't judged by their names.
_CONTENT = {"html", "body", "main", "article"}
#: A new element of the first kind ends an open one of the second, up to the next element that can hold both.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}


def _number(*parts: str | int) -> int:
    text = "\0".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


class _Element:
    """An open or closed element. ``branch`` stands for its own name and those of all elements around it."""

    __slots__ = ("tag", "parent", "branch", "names", "in_article", "children", "last_child", "size", "paragraphs", "articles", "gone")

    def __init__(self, tag: str, parent: _Element | None, branch: int, names: str, in_article: bool):
        self.tag, self.parent, self.branch, self.names, self.in_article = tag, parent, branch, names, in_article
        self.children, self.last_child = 0, ""
        self.size = self.paragraphs = self.articles = 0
        self.gone = False


def _words(names: str) -> set[str]:
    return _BOILERPLATE_WORDS.intersection(re.split(r"[^a-z]+", names.lower())) if names else set()


def _mark_boilerplate(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> None:
    """Set ``gone`` on elements that are no part of the page's article, and on all that lie in them.

    Menus, footers and the like go by their tag. Elements with telling names go too, unless they hold an article, or most
    of the page's text in paragraphs. Comments and related links may consist of articles themselves; they go whenever
    the page has another one.
    """
    replies = {e for e in elements if e.tag not in _CONTENT and _words(e.names) & _REPLY_WORDS}
    in_replies: set[_Element] = set()
    for e in elements:
        if e in replies or e.parent in in_replies:
            in_replies.add(e)
    for e in reversed(elements):
        e.articles += e.tag in ("article", "main") and e not in in_replies
        e.paragraphs += e.tag == "p"
        if e.parent:
            e.parent.articles += e.articles
            e.parent.paragraphs += e.paragraphs
    for e in elements:
        by_tag = e.tag in _BOILERPLATE and not (e.tag == "form" and e.articles) or e.tag == "header" and not e.in_article
        e.gone = by_tag or bool(e.parent and e.parent.gone)
    for e, text in blocks:
        e.size += 0 if e.gone else len(text)
    for e in reversed(elements):
        if e.parent:
            e.parent.size += e.size
    page = elements[0]
    article_left = any(e.tag in ("article", "main") and not e.gone and e not in in_replies for e in elements)
    for e in elements:
        if e.parent and e.parent.gone:
            e.gone = True
        elif not e.gone and e.tag not in _CONTENT and _words(e.names):
            most = 2 * e.size > page.size and e.paragraphs > 0
            e.gone = article_left or not most if e in replies else not (e.articles or most)


def page_blocks(page: str) -> tuple[list[tuple[int, str]], dict[int, set[int]]]:
    """The text blocks of a page as (branch, text), and for each branch the arrangements of its children."""
    root = _Element("", None, 0, "", False)
    elements, stack, opened = [root], [root], Counter()
    blocks: list[tuple[_Element, str]] = []
    words: list[str] = []

    def end_block() -> None:
        if words:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                blocks.append((stack[-1], text))
            words.clear()

    def close() -> str:
        end_block()
        closed = stack.pop()
        opened[closed.tag] -= 1
        return closed.tag

    at = 0
    while found := _TAG.search(page, at):
        if found.start() > at:
            words.append(page[at:found.start()])
        at = found.end()
        if not (tag := found[2]):
            continue
        tag = tag.lower()
        if found[1]:
            if tag in ("br", "p") and tag != stack[-1].tag:
                end_block()
            if opened[tag]:
                while close() != tag:
                    pass
            continue
        if tag in _RAW:
            ending = re.compile(f"</{tag}", re.I).search(page, at)
            at = ending.start() if ending else len(page)
            continue
        if tag == "br":
            words.append(" ")
            continue
        if tag in _VOID:
            if tag == "hr":
                end_block()
            continue
        names = " ".join(filter(None, (n for m in _NAMES.findall(found[3]) for n in m))) if "=" in found[3] else ""
        if tag in _INLINE and not _words(names):
            continue
        end_block()
        # A paragraph ends where the next block begins, and a page's head where anything that is shown does.
        if stack[-1].tag == "head" or tag not in _INLINE and (stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ())):
            close()
        parent = stack[-1]
        name = re.sub(r"\d+", "0", f"{tag}.{names}" if names else tag)
        if parent.last_child != name:  # one more of the same is the same arrangement
            parent.children, parent.last_child = _number(parent.children, name), name
        stack.append(_Element(tag, parent, _number(parent.branch, name), names, bool(opened["article"] + opened["main"])))
        elements.append(stack[-1])
        opened[tag] += 1
    words.append(page[at:])
    end_block()
    _mark_boilerplate(elements, blocks)
    arrangements: dict[int, set[int]] = {}
    for e in elements:
        if not e.gone:
            arrangements.setdefault(e.branch, set()).add(e.children)
    return [(e.branch, text) for e, text in blocks if not e.gone], arrangements


def extract_text(df: DataFrame, url: str = "url", page: str = "html", text: str = "text", min_pages: int = MIN_PAGES,
                 min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Add the main text of every page: its blocks in page order, joined by one space.

    Character references are decoded and white space inside a block becomes one space. A null or empty page
    gives an empty text. Pages without a host form a site of their own. If every block of a page would be
    removed, its blocks stay. Pages of a host with the same blocks count as one when branches are judged; every row
    gets its text. An input column named like the output is replaced; an empty table gives an empty table.
    """
    rows = df.withColumn("_host", url_host(F.col(url))).withColumn("_page", F.coalesce(F.col(page), F.lit("")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_page"):
                made: list[tuple[str, int, int, bool, int, int]] = []
                for host, source in zip(part.column("_host").to_pylist(), part.column("_page").to_pylist()):
                    blocks, arrangements = page_blocks(source)
                    digest = _number(*(part for block in blocks for part in block))
                    nodes = {(branch, _number(branch, content)) for branch, content in blocks}
                    made += [(host, digest, branch, True, node, node) for branch, node in nodes]
                    made += [(host, digest, branch, False, 0, _number(*sorted(arrangements[branch])))
                             for branch in {branch for branch, _ in blocks}]
                columns = list(zip(*made)) or [()] * 6
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 names=["host", "page", "branch", "content", "node", "feature"])

    seen = map_arrow(rows.select("_host", "_page"), features,
                     "host string, page long, branch long, content boolean, node long, feature long")
    # Copies of a page count once, and with one arrangement of each branch even if theirs differ.
    distinct = seen.groupBy("host", "page", "branch", "content", "node").agg(F.min("feature").alias("feature"))
    pages = written(distinct.groupBy("host", "branch", "content", "feature").agg(F.count(F.lit(1)).alias("n")), "site_nodes")
    n, is_content = F.col("n"), F.col("content")
    branches = pages.groupBy("host", "branch").agg(
        F.sum(F.when(~is_content, n)).alias("pages"), F.sum(F.when(is_content, n)).alias("texts"),
        F.sum(F.when(~is_content, n * F.log(n))).alias("same_shape"), F.sum(F.when(is_content, n * F.log(n))).alias("same_text"))
    # Entropy to the base of the number of pages: 1 if every page has its own, 0 if all have the same.
    most = F.log("pages")
    importance = (CONTENT_WEIGHT * (1 - F.col("same_text") / (F.col("texts") * most))
                  + (1 - CONTENT_WEIGHT) * (1 - F.col("same_shape") / (F.col("pages") * most)))
    judged = branches.filter(F.col("pages") >= max(min_pages, 2))
    repeated = pages.filter(is_content & (n > MAX_SHARED * max(min_pages, 2))).join(judged, ["host", "branch"])
    low = written(judged.filter(importance < min_importance).select("host", "branch")
                  .union(repeated.filter(n > MAX_SHARED * F.col("pages")).select("host", "feature"))
                  .groupBy(F.col("host").alias("_site")).agg(F.collect_set("branch").alias("_low")), "low_branches")

    kept = drop_clashing(rows, [text]).drop("_page").withColumn("_page", F.coalesce(F.col(page), F.lit("")))
    carried = [c for c in kept.columns if c not in ("_host", "_page")]
    block = T.ArrayType(T.StructType([T.StructField("branch", T.LongType()), T.StructField("node", T.LongType()),
                                      T.StructField("text", T.StringType())]))
    schema = T.StructType([kept.schema[c] for c in carried] + [kept.schema["_host"], T.StructField("_blocks", block)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_page"):
                blocks = [[{"branch": branch, "node": _number(branch, content), "text": content}
                           for branch, content in page_blocks(source)[0]]
                          for source in part.column("_page").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carried), part.column("_host"),
                     pa.array(blocks, pa.list_(pa.struct([("branch", pa.int64()), ("node", pa.int64()), ("text", pa.string())])))],
                    names=schema.names)

    joined = map_arrow(kept, parse, schema).join(low, F.col("_host") == F.col("_site"), "left")
    important = F.filter("_blocks", lambda b: ~F.arrays_overlap("_low", F.array(b["branch"], b["node"])))
    chosen = F.when(F.col("_low").isNull() | (F.size(important) == 0), F.col("_blocks")).otherwise(important)
    return joined.select(*(F.col(f"`{c}`") for c in carried),
                         F.array_join(F.transform(chosen, lambda b: b["text"]), " ").alias(text))
