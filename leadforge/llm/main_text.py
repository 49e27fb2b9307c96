"""The main text of web pages: the maximum-scoring run of words and tags.

Words score +1 and tags score negative.  The cost of a tag is learned from pages
that mark their own main content: tags that stand mostly outside it cost much, tags
mostly inside it next to nothing.  Within marked content itself, tags are free.  One
linear scan finds the contiguous region of the highest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.sources.tables import require_columns

ship_by_value(__name__)

# Elements whose text is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template svg nav header footer aside form button select textarea iframe object dialog menu".split()
)
# The same by whole names in a class, id or role.  A name of several parts counts if every part
# is listed: "site-footer" names a footer, but "with-sidebar" the element beside a sidebar.
_NAMES = (
    r"ads?|adsby[a-z]*|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|comments?|replies|disqus|sidebar|menu|nav[a-z]*|breadcrumbs?|"
    r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|footer|"
    r"search|login|complementary|contentinfo"
)
_PART = r"(?:site|page|main|global|primary|secondary|area|list|box|bar|links?|buttons?|icons?|form|widget|slot|unit|section|posts?|articles?|\d+)"


def _any_name(names: str) -> re.Pattern:
    return re.compile(rf"(?:^|\s)(?:{_PART}[_-]+)*(?:{names})(?:[_-]+(?:{names}|{_PART}))*(?:$|\s)", re.IGNORECASE)


DROPPED_NAMES = _any_name(_NAMES + "|header|masthead")
DROPPED_IN_ARTICLE = _any_name(_NAMES)  # an article's own header holds its title
# Elements that articles are made of; like inline ones, they never cost much.
CONTENT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tr td th caption hr".split())
# Elements that don't part a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Dropped elements that stand within a line of text.
IN_LINE = frozenset("button select object".split())
RAW = ("script", "style", "textarea", "title", "template", "noscript", "iframe", "svg")
MARKED = ("article", "main")  # elements by which pages mark their main content
HAS_MARKED = re.compile(r"<(?:article|main)[\s>]", re.IGNORECASE).search

# Attributes up to the end of a tag; only a quote after '=' can hold '>'.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+"""
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r")(?=[\s/>])" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(" + _ATTRIBUTES + r")>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

LIGHT, HEAVY, UNKNOWN = 0.01, 60.0, 1.0
CONTENT_LIMIT = 0.5


def _named_dropped(attributes: str, in_article: bool = False) -> bool:
    """Whether an element's class, id or role names something that no article contains."""
    names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes)) if attributes else ""
    return bool(names and (DROPPED_IN_ARTICLE if in_article else DROPPED_NAMES).search(names))


def _nests(name: str, rest: str) -> bool:
    """Whether a start tag opens an element that is tracked until its end."""
    return name not in VOID and name not in INLINE and name != "p" and not rest.endswith("/")


class Open:
    """The elements open at a place of a page, innermost last.  An end tag costs no more than what it closes."""

    def __init__(self):
        self.elements, self.count = [], Counter()

    def add(self, name: str, element: object) -> None:
        self.elements.append((name, element))
        self.count[name] += 1

    def close(self, name: str | None) -> list:
        """Elements that an end tag of this name closes, innermost first; all of them for None."""
        closed = []
        while self.elements and (name is None or self.count[name]):
            closed.append(self.elements.pop())
            self.count[closed[-1][0]] -= 1
            if closed[-1][0] == name:
                break
        return closed


def marked_content(page: str) -> tuple[set[int], int, int]:
    """Where the elements start that contain the page's marked content, and where that starts and ends.

    It is the longest article within a main element, else the longest main element, else the
    longest article.  Shorter ones don't count: comments and teasers are often marked as
    articles too.
    """
    if not HAS_MARKED(page):
        return set(), 0, 0
    open_, best = Open(), (0, 0, None, 0)

    def close(name: str | None, end: int) -> None:
        nonlocal best
        for kind, element in open_.close(name):
            if kind in MARKED:
                rank = 2 if kind == "article" and element[2] else 1 if kind == "main" else 0
                best = max(best, (rank, end - element[0], element, end), key=lambda x: x[:2])

    for piece in PIECE.finditer(page):
        _, closing, name, rest = piece.groups()
        name = name and name.lower()
        if name and closing:
            close(name, piece.start())
        elif name and _nests(name, rest):
            parent = open_.elements[-1][1] if open_.elements else None
            open_.add(name, (piece.start(), parent, name == "main" or bool(parent and parent[2])))
    close(None, len(page))
    around, element = set(), best[2]
    start = element[0] if element else 0
    while element:
        around.add(element[0])
        element = element[1]
    return around, start, best[3]


def events(page: str) -> Iterator[tuple[str, str]]:
    """("text", characters), ("tag", name), ("inner", name) or ("gap", name) in page order.

    An inner tag stands within the page's marked content.  A gap is a whole element that no
    article contains and that does not itself contain the marked content.  Unclosed elements
    of that kind end with their parent, a paragraph of that kind with the next block, and an
    inline element of that kind at the end of its line of text.
    """
    at, open_, hidden = 0, Open(), 0  # hidden: depth of the dropped element, from 1
    muted, aside = False, []  # in a dropped paragraph; the dropped inline element and those of its name in it
    around, first, last = marked_content(page)
    for piece in PIECE.finditer(page):
        if piece.start() > at and not hidden and not muted and not aside:
            yield "text", page[at : piece.start()]
        at = piece.end()
        raw, closing, name, rest = piece.groups()
        if name is None:
            continue
        name = name.lower()
        kind = "inner" if first < piece.start() < last else "tag"
        in_article = open_.count["article"] > 0
        muted = muted and name in INLINE or name == "p" and not closing and _named_dropped(rest, in_article)
        if name not in INLINE:
            aside = []
        elif aside:
            if name == aside[0]:
                aside = aside[1:] if closing else [*aside, name]
            continue
        elif not closing and name not in VOID and _named_dropped(rest, in_article):
            aside = [name]
            continue
        if closing:
            open_.close(name)
            if hidden and len(open_.elements) < hidden:
                hidden = 0
                yield "gap", name
            elif not hidden:
                yield kind, "/" + name
            continue
        if _nests(name, rest):
            own_header = name == "header" and in_article
            dropped = name in DROPPED and not own_header or _named_dropped(rest, in_article)
            open_.add(name, None)
            if not hidden and piece.start() not in around and name not in ("html", "body", *MARKED) and dropped:
                hidden = len(open_.elements)
                yield "gap", name
                continue
        if not hidden:
            yield kind, name
    if at < len(page) and not hidden and not muted and not aside:
        yield "text", page[at:]


def tag_counts(page: str) -> Counter:
    """How often each tag stands inside ("inner") and outside ("tag") a page's marked content."""
    return Counter((kind, what) for kind, what in events(page) if kind in ("inner", "tag"))


def tag_costs(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Cost of each tag from ``tag_counts`` over pages that mark their main content."""
    costs = {}
    for what in {what for _, what in counts}:
        odds = math.log((counts.get(("tag", what), 0) + 1) / (counts.get(("inner", what), 0) + 1))
        cost = min(HEAVY, LIGHT + 10 * max(0.0, odds))
        costs[what] = min(cost, CONTENT_LIMIT if what.lstrip("/") in INLINE | CONTENT else HEAVY)
    return costs


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The page's best region as text: one line of text per block, blocks parted by an empty line."""
    if not page:
        return ""
    seen = list(events(page))
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for k, (kind, what) in enumerate(seen):
        if kind == "text":
            total += len(what.split())
            if total > best:
                best, first, last = total, start, k + 1
        elif kind == "tag":
            total -= costs.get(what, LIGHT if what.lstrip("/") in INLINE | CONTENT else UNKNOWN)
            if total <= 0:
                total, start = 0.0, k + 1
    blocks, line = [], []
    for kind, what in [*seen[first:last], ("tag", "/")]:
        if kind == "text":
            line.append(what)
        elif what in ("br", "wbr"):
            line.append(" " if what == "br" else "")
        elif what.lstrip("/") not in INLINE and not (kind == "gap" and what in IN_LINE):
            if words := " ".join(html.unescape("".join(line)).split()):
                blocks.append(words)
            line = []
    return "\n\n".join(blocks)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = Counter()
        for page in batch.column(0):
            total += tag_counts(page.as_py())
        kinds, tags = zip(*total) if total else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(tags, pa.string()), pa.array(total.values(), pa.int64())], names=["kind", "tag", "n"])


def learned_costs(pages: DataFrame, labelled: int) -> dict[str, float]:
    """Tag costs from at most ``labelled`` of the pages that mark their main content, those with the least hashes."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).withColumn("place", F.xxhash64("url", "page_id"))
    # Only hashes are sorted; then the html of the chosen pages is read.
    places = marked.select("place").distinct().orderBy("place").limit(labelled)
    chosen = marked.select("html", "place").join(F.broadcast(places), "place").dropDuplicates(["place"]).select("html")
    counts = chosen.mapInArrow(_counted, "kind string, tag string, n long").groupBy("kind", "tag").agg(F.sum("n").alias("n"))
    return tag_costs({(r["kind"], r["tag"]): r["n"] for r in counts.toLocalIterator()})


def extract(pages: DataFrame, labelled: int = 1000) -> DataFrame:
    """page_id, url and the main text of every row of ``pages(page_id, url, html)``.

    Tag costs are learned from at most ``labelled`` pages that mark their main
    content (those with the smallest hashes).  Without such pages every tag has
    a standard cost.  A null or empty html, or one without words, gives an empty text.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    costs = learned_costs(rows, labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(p.as_py(), costs) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["page_id", "url", "text"])

    return rows.mapInArrow(run, "page_id long, url string, text string")
