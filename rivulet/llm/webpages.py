"""Main text of web pages: what a page's neighbour also says is not its own text.

A page is cut into lines, one for each block of its layout. The lines of every page are aligned, by
longest common subsequence, with those of the pages next to it in the order of URL paths on its host,
and what they share is deleted. The page's markup corrects this: elements that name another purpose,
such as navigation, adverts, forms and comments, go even if no other page has them, and a marked
article is deleted as a whole or not at all, since its text may quote what another page says too.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace
from rivulet.operators.ranking import row_positions

# A comment, an element's start or end tag, or a declaration. Quoted attribute values may hold ">".
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is text for the browser, up to their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never hold main text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "head"}
#: Elements that hold the main text.
ARTICLE = {"article", "main"}
#: Elements that do not start a line of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "img", "input", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
#: Words in a class, id or role that mark an element as something else than main text.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}

#: First words of class names that speak of a page's layout, such as "with-sidebar".
LAYOUT_WORDS = {"has", "with", "no", "without"}

#: Pages that share this part of their lines are versions of one text, which says nothing of its lines.
SAME_TEXT = 0.8

SPACES = " \t\n\f\r\v"
#: White space that is not a single space already.
UNEVEN = ["  ", *SPACES[1:]]
SPACE = re.compile(f"[{SPACES}]+")


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it holds no main text. The header of an article is part of it."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if "=" not in attributes or name in ("html", "body"):
        return False
    for found in ATTRIBUTE.findall(attributes):
        for value in "".join(found[1:]).split():
            words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)]
            if words and words[0] not in LAYOUT_WORDS and not ASIDE_NAMES.isdisjoint(words):
                return True
    return False


def after_raw(page: str, name: str, at: int) -> int:
    found = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
    return found.end() if found else len(page)


def page_articles(page: str) -> tuple[list[str], list[int]]:
    """The lines of a page that may be main text, and how many of them each marked article holds.

    Without a marked article these are all such lines, and there are no numbers."""
    lines: dict[bool, list[str]] = {True: [], False: []}
    sizes: list[int] = []
    text: list[str] = []
    articles = 0                       # articles that hold the current place
    seen = 0                           # lines of the articles before it
    aside, depth, inner = "", 0, 0     # name of the aside that holds it, elements of that name, articles in it
    at = 0

    def finish() -> None:
        line = html.unescape("".join(text))
        if any(space in line for space in UNEVEN):
            line = SPACE.sub(" ", line)
        line = line.strip(SPACES)
        if line:
            lines[articles > 0].append(line)
        text.clear()

    while at < len(page):
        tag = MARKUP.search(page, at)
        if not depth:
            text.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name, closing = (tag["name"] or "").lower(), bool(tag["end"])
        if not name:
            continue
        if name in RAW and not closing:
            at = after_raw(page, name, at)
        if depth:
            # Only elements of the aside's own name count, so that unclosed ones within do not extend it.
            if name == aside:
                depth += -1 if closing else 1
            elif name in ARTICLE and not closing:
                inner += 1
            elif name in ARTICLE and inner:
                inner -= 1
            elif name in ARTICLE and articles:
                depth, articles = 0, articles - 1
        elif name == "br":
            text.append(" ")
        else:
            is_open = not closing and name not in RAW and name not in VOID and not tag["attributes"].endswith("/")
            skipped = is_open and is_aside(name, tag["attributes"], articles > 0)
            if name not in INLINE or skipped:
                finish()
            if skipped:
                aside, depth, inner = name, 1, 0
            elif name in ARTICLE:
                articles = max(articles + (-1 if closing else 1), 0)
        if not articles and len(lines[True]) > seen:
            sizes.append(len(lines[True]) - seen)
            seen = len(lines[True])
    if not depth:
        finish()
    if len(lines[True]) > seen:
        sizes.append(len(lines[True]) - seen)
    return lines[bool(sizes)], sizes


def page_lines(page: str) -> tuple[list[str], bool]:
    """The lines of a page that may be main text, and whether they are those of marked articles."""
    lines, articles = page_articles(page)
    return lines, bool(articles)


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_articles(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("at", "page_id", "url")), pa.array([lines for lines, _ in found], pa.list_(pa.string())),
             pa.array([articles for _, articles in found], pa.list_(pa.int32()))], ["at", "page_id", "url", "lines", "articles"])


def shared_lines(a: list, b: list) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places: dict = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []      # the least place in b at which a common subsequence of each length ends
    chains: list[tuple] = []  # that subsequence's places in a, last first
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def shared_articles(articles: list[int], shared: set[int]) -> set[int]:
    """Places of the articles that have no line of their own, if another one has: lists of other
    stories are often marked as articles too."""
    ends = list(accumulate(articles))
    places = [set(range(end - size, end)) for size, end in zip(articles, ends)]
    without = [article for article in places if article <= shared]
    return set().union(*without) if len(without) < len(places) else set()


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page the places of lines that go, since a neighbour of another text has them too."""
    for batch in batches:
        out = []
        for articles, lines, *others in zip(*(batch.column(c).to_pylist() for c in ("articles", "hashes", "before", "after"))):
            shared: set[int] = set()
            for other in others:
                common = shared_lines(lines, other or [])
                if len(common) < SAME_TEXT * (len(lines) + len(other or []) - len(common)):
                    shared.update(common)
            out.append(sorted(shared_articles(articles, shared) if articles else shared))
        yield pa.RecordBatch.from_arrays([batch.column("at"), pa.array(out, pa.list_(pa.int32()))], ["at", "shared"])


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"^.*?://(.*)$", 1), F.lit(""))
    return F.lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def shared_with_neighbours(pages: DataFrame) -> DataFrame:
    """``at`` and the places ``shared`` of lines that go, since the page before or after it on its host has them too.

    Only hashes of lines are compared, of pages with marked articles and of those without one apart:
    they are built from different templates. Pages are numbered in the order of host and path over all
    tasks and meet their neighbours by number, so a host with very many pages is no single group.
    """
    host, path = url_parts(F.col("url"))
    lines = pages.select("at", (F.size("articles") > 0).alias("marked"), host.alias("host"), path.alias("path"), "articles",
                         F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
    placed = row_positions(lines, [F.col(c) for c in ("marked", "host", "path", "at")], name="place").drop("path")
    before, after = (placed.select("marked", "host", (F.col("place") + step).alias("place"), F.col("hashes").alias(name))
                     for name, step in (("before", 1), ("after", -1)))
    keys = ["marked", "host", "place"]
    return placed.join(before, keys, "left").join(after, keys, "left").select(
        "at", "articles", "hashes", "before", "after").mapInArrow(compare_neighbours, "at bigint, shared array<int>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``lines``, the main text of every row of ``pages`` (``page_id``, ``url``,
    ``html``) as an array of lines in page order.

    Character references are decoded and white space within a line is one space. A null or empty
    page has no lines. Pages without ``://`` in their URL are neighbours of one another. Repeated
    rows each give a row, other columns are ignored, and an empty table gives no rows.
    """
    work = Workspace(pages.sparkSession, "page-text")
    kind = pages.schema["page_id"].dataType.simpleString()
    read = work.stored(pages.select(F.monotonically_increasing_id().alias("at"), "page_id", "url", "html").mapInArrow(
        read_pages, f"at bigint, page_id {kind}, url string, lines array<string>, articles array<int>"), "lines")
    # Most pages with a marked article lose nothing: only the others' places meet the texts again.
    shared = work.stored(shared_with_neighbours(read.where("size(lines) > 0")).where("size(shared) > 0"), "shared")
    own = F.filter("lines", lambda line, i: ~F.array_contains("shared", i))
    return read.join(shared, "at", "left").select("page_id", "url", F.when(F.col("shared").isNull(), F.col("lines")).otherwise(own).alias("lines"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page as one string, and its length."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    text = F.array_join("lines", " ")
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
