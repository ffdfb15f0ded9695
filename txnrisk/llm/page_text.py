"""The main text of web pages, without what a site repeats on every page.

Menus, notices and other furniture of a site are the same on many of its pages. Each part of a
page (an element with all it holds) gets a hash. Spark counts on how many different articles
of a host each hash occurs, and parts that recur across many of them are cut out. Headings,
list items and table cells may rightly recur, so they only go with a larger part around them.
Inside an article element, only what stands before or after all else is cut. Elements that
declare themselves as furniture, by tag, role or class, go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.html_tree import BLOCKS, Node, parse
from txnrisk.llm.rows import map_batches
from txnrisk.llm.shingles import small_batches
from txnrisk.sources.storage import run_dir, write_table

#: A part belongs to the site if it stands on at least so many different articles of the host ...
LEAST_ARTICLES = 4
#: ... and on at least this share of them.
LEAST_SHARE = 0.2
#: The share for parts inside an article element, which may rightly recur now and then.
LEAST_ARTICLE_SHARE = 0.8

_FURNITURE_TAGS = frozenset("""aside button canvas datalist dialog footer form head iframe input menu nav noframes noscript
object script select style svg template textarea title audio video""".split())
_FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids that mark furniture, and words that mark the article even beside those.
_FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe
subscription toolbar widget""".split())
_ARTICLE_NAMES = frozenset("article body content entry main post story text title".split())
_PERSISTENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Parts that hold an author's text. In an article, their names don't make them furniture.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
#: Parts that say too little by themselves to be told from an article's own.
_FRAGMENTS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option summary tbody td tfoot th thead tr".split())
_NAME_WORDS = re.compile(r"[a-z]+")


def is_furniture(node: Node, in_article: bool) -> bool:
    """Whether an element declares itself as something other than the article's text."""
    if node.tag in _FURNITURE_TAGS or node.role in _FURNITURE_ROLES or (node.tag == "header" and not in_article):
        return True
    if node.tag in ("html", "body", "main") or (in_article and node.tag in _PROSE):
        return False
    for name in node.names:
        words = _NAME_WORDS.findall(name)
        # "post-navigation" is navigation, but "post-header" holds the post's title.
        if _FURNITURE_NAMES.intersection(words) and (
                words[-1] in _FURNITURE_NAMES - {"header"} or _PERSISTENT_NAMES.intersection(words)
                or not _ARTICLE_NAMES.intersection(words)):
            return True
    return False


def part_hash(node: Node, in_article: bool) -> int:
    """A 64-bit hash of an element's tags and text, odd inside an article element; white space and attributes don't count."""
    state = blake2b(digest_size=8)
    stack: list = [node]
    while stack:
        item = stack.pop()
        if item is None:
            state.update(b"</>")
        elif isinstance(item, str):
            state.update(" ".join(item.split()).encode("utf-8", "replace") + b"\0")
        else:
            state.update(f"<{item.tag}>".encode("utf-8", "replace"))
            stack += [None, *reversed(item.children)]
    return int.from_bytes(state.digest(), "little", signed=True) & ~1 | in_article


def _may_wrap(node: Node) -> bool:
    """Whether an element marked as furniture may still stand around the article: a form, or one marked by its names only."""
    return node.tag == "form" or (node.tag not in _FURNITURE_TAGS and node.role not in _FURNITURE_ROLES)


def wrappers(root: Node) -> tuple[set[int], set[int]]:
    """Elements marked as furniture that hold the page's text all the same, by ``id``.

    First those with most of the text, such as a form around the whole page. Reader comments don't
    count as such. Then those with a ``main`` or a single ``article`` element; several are a list of teasers.
    """
    nodes, above, lengths, articles, marked = [root], [0], [0], [0], []
    for at, node in enumerate(nodes):  # grows on the way
        for child in node.children:
            if isinstance(child, str):
                lengths[at] += len(child)
                continue
            furniture = is_furniture(child, False)
            if furniture and not _may_wrap(child):
                continue
            if furniture:
                marked.append(len(nodes))
            nodes.append(child)
            above.append(at)
            lengths.append(0)
            articles.append(0)
            if child.tag in ("article", "main") and not furniture:
                articles[-1] = -1
    if not marked:
        return set(), set()
    for at in range(len(nodes) - 1, 0, -1):
        lengths[above[at]] += lengths[at]
        if articles[above[at]] >= 0:  # what an article holds doesn't count again
            articles[above[at]] += abs(articles[at])
    most = {id(nodes[at]) for at in marked if 2 * lengths[at] > lengths[0] and not any(
        _PERSISTENT_NAMES.intersection(_NAME_WORDS.findall(name)) for name in nodes[at].names)}
    return most, {id(nodes[at]) for at in marked if articles[at] == 1}


def main_element(root: Node) -> tuple[Node, set[int]]:
    """The article, and the marked elements in it that stay since they hold its text.

    It is the longest ``article`` element outside furniture, else ``main``, else the page.
    """
    kept, around_articles = wrappers(root)
    found: dict[str, list[Node]] = {"article": [], "main": []}
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag in found:
            found[node.tag].append(node)
        if node.tag != "article":
            stack += [c for c in node.children if isinstance(c, Node) and (id(c) in kept or not is_furniture(c, False))]
    for kind in ("article", "main"):
        if found[kind]:
            return max(found[kind], key=_text_length) if len(found[kind]) > 1 else found[kind][0], kept
    return root, kept | around_articles


def _text_length(node: Node) -> int:
    total, stack = 0, [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            total += len(item)
        else:
            stack += item.children
    return total


def _may_recur(node: Node) -> bool:
    return node.tag in BLOCKS and node.tag not in _FRAGMENTS and node.tag not in ("html", "body", "main", "article")


def _outer_parts(top: Node, kept: set[int], repeated: frozenset[int]) -> set[int]:
    """Repeated parts at either end of an article, by ``id``; the article's own text ends the search."""
    found: set[int] = set()
    for step in (1, -1):
        node: Node | None = top
        while node is not None:
            inner = None
            for child in node.children[::step]:
                if isinstance(child, str):
                    if child.strip():
                        break
                elif id(child) not in kept and is_furniture(child, True):
                    continue
                elif _may_recur(child) and part_hash(child, True) in repeated:
                    found.add(id(child))
                elif _text_length(child):
                    inner = child
                    break
            node = inner
    return found


def site_parts(html: str) -> tuple[int, set[int]]:
    """A hash that tells the page's article from others, and the hashes of parts that may be the site's."""
    top, kept = main_element(parse(html))
    in_article = top.tag == "article"
    parts, stack = set(), [top]
    while stack:
        node = stack.pop()
        for child in node.children:
            if isinstance(child, Node) and (id(child) in kept or not is_furniture(child, in_article)):
                if _may_recur(child):
                    parts.add(part_hash(child, in_article))
                stack.append(child)
    own = blake2b(_text_of(top, kept).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(own, "little", signed=True), parts


def main_text(html: str, repeated: frozenset[int] = frozenset()) -> str:
    """The article's text: one line per block, in page order, without furniture and repeated parts."""
    return _text_of(*main_element(parse(html)), repeated)


def _text_of(top: Node, kept: set[int], repeated: frozenset[int] = frozenset()) -> str:
    in_article = top.tag == "article"
    outer = _outer_parts(top, kept, repeated) if in_article and repeated else set()
    lines: list[str] = []
    pieces: list[str] = []

    def end_line() -> None:
        if line := " ".join("".join(pieces).split()):
            lines.append(line)
        pieces.clear()

    stack: list = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end_line()
        elif isinstance(item, str):
            pieces.append(item)
        elif item.tag in ("br", "wbr"):
            pieces.append(" " if item.tag == "br" else "")
        elif item is not top and ((id(item) not in kept and is_furniture(item, in_article)) or id(item) in outer or (
                repeated and not in_article and _may_recur(item) and part_hash(item, False) in repeated)):
            if item.tag in BLOCKS:
                end_line()
        elif item.tag in BLOCKS:
            end_line()
            stack += [None, *reversed(item.children)]
        else:
            stack += reversed(item.children)
    end_line()
    return "\n".join(lines)


def host_of(url: Column) -> Column:
    """The host part of a URL in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        hosts, articles, parts = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            article, found = site_parts(html.as_py() or "")
            for part in [0, *found]:
                hosts.append(host)
                articles.append(article)
                parts.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(articles, pa.int64()),
                                          pa.array(parts, pa.int64())], names=["host", "article", "part"])


def repeated_parts(pages: DataFrame) -> DataFrame:
    """Per ``host``, the hashes of parts that recur across many of its articles.

    Copies of one article count once, so an article that a site carries under many addresses
    isn't taken for furniture. Pages are combined per task before the shuffle.
    """
    parts = map_batches(
        pages.select(host_of(F.col("url")).alias("host"), "html"), _list_parts, "host string, article long, part long")
    spread = parts.distinct().groupBy("host", "part").agg(F.count(F.lit(1)).alias("articles"))
    spread = write_table(spread.where(F.col("articles") >= LEAST_ARTICLES), run_dir(pages.sparkSession, "site-parts"))
    hosts = spread.where("part = 0").select("host", F.col("articles").alias("all_articles"))
    return (spread.where("part <> 0").join(hosts, "host")
            .where(F.col("articles") >= F.col("all_articles") * F.when(F.col("part") % 2 == 0, LEAST_SHARE).otherwise(LEAST_ARTICLE_SHARE))
            .groupBy("host").agg(F.collect_list("part").alias("parts")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        texts = [main_text(html.as_py() or "", frozenset(parts.as_py() or ()))
                 for html, parts in zip(batch.column("html"), batch.column("parts"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Reads the whole ``html``; a null or empty page gives an empty text. Pages without a usable
    ``url`` count as one host of their own. Repeated rows give repeated result rows.
    """
    spark = pages.sparkSession
    repeated = write_table(repeated_parts(pages), run_dir(spark, "site-templates"))
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    return map_batches(hosted.join(repeated, "host", "left").select("page_id", "url", "html", "parts"), _extract,
                       "page_id long, url string, text string, n_chars long")
