"""Main text of web pages: the article, without what a site repeats around it.

The pages of a host lie together.  A suffix array over the words of all its pages
finds strings that distinct pages share; outside an article these are menus, notices
and the like.  Markup settles what repetition cannot: an ``article`` or ``main``
element holds the text, and elements such as ``nav`` or ``form`` never do.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.functions.joins import bounded_broadcast
from staffgauge.llm.suffixes import repeated_windows
from staffgauge.llm.text import SPACED, span_hashes, text_slices, word_spans

#: Attributes as browsers read them: a quote counts only where a value begins.
_ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
#: A comment, a raw element up to its end, or a tag with its name and attributes.  What never
#: ends goes on to the end of the page, so no part of a page is read again and again.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)"""
    rf"""|<(script|style|noscript|template|textarea|iframe|svg|title)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"""
    rf"""|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that stand inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold others, whose start and end tags are matched.
CONTAINERS = frozenset(
    "div section article main nav header footer aside form dialog menu button select fieldset ul ol dl"
    " table figure details span p".split()
)
#: Elements whose start ends an open paragraph.
AFTER_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split()
)
BOILERPLATE = frozenset("nav footer aside form dialog menu button select head".split())
#: Class, id and role names that mark what is not part of an article.  Only whole names
#: count: ``has-sidebar`` or ``comments-open`` tell of the page, not of the element.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner cookie cookies"
    " consent gdpr notice popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb"
    " breadcrumbs footer masthead comment comments respond disqus share sharing social related"
    " recommended login signup search contentinfo complementary".split()
)
#: What may follow such a name in that of an element that only holds it, as in ``ad-container``.
HOLDERS = frozenset("container wrapper box list section area block buttons links bar banner widget form slot".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
BODY = re.compile(r"""\b(?:role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articleBody\b)""", re.IGNORECASE)
SPACE = re.compile(r"\s+")
HOST = r"^(?i:[a-z][a-z0-9+.-]*:)?//([^/?#]*)"

#: Where text can stand, best first: in the page's article; in an article that is marked
#: or in a marked element, such as a comment or a teaser; open to doubt; in a marked
#: element; in one that never holds the text.  A page keeps the best of the first three.
ARTICLE, SECOND, OPEN, MARKED, OUTSIDE = range(5)


def _marked(attributes: str) -> bool:
    names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split()
    parts = (re.split("[-_]+", name) for name in names)
    return not MARKS.isdisjoint(names) or any(len(x) == 2 and x[0] in MARKS and x[1] in HOLDERS for x in parts)


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of text in page order, each with where it stands."""
    blocks: list[tuple[int, str]] = []
    line: list[str] = []
    stack: list[tuple[str, int]] = []  # open containers, and the place of text after each
    opened: Counter[str] = Counter()
    place, at = OPEN, 0

    def flush() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            blocks.append((place, text))
        line.clear()

    def close(name: str) -> int:
        """Close the innermost such element with all it holds; where text stands after it."""
        flush()
        last = ""
        while last != name:
            last, _ = stack.pop()
            opened[last] -= 1
        return stack[-1][1] if stack else OPEN

    for tag in MARKUP.finditer(page):
        line.append(page[at : tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if tag[1] or name and name not in INLINE:
            flush()
        if name in AFTER_PARAGRAPH and not tag[2] and stack and stack[-1][0] == "p":
            place = close("p")
        if name not in CONTAINERS and name not in BOILERPLATE:
            continue
        if tag[2]:
            if opened[name]:
                place = close(name)
            continue
        inside = place
        if place != OUTSIDE:
            if name == "main" or BODY.search(tag[4]):
                inside = ARTICLE
            elif name == "article":
                inside = SECOND if place in (SECOND, MARKED) or _marked(tag[4]) else ARTICLE
            elif name in BOILERPLATE or name == "header" and place == OPEN:
                inside = OUTSIDE
            elif _marked(tag[4]):
                inside = MARKED
        if inside != place:
            flush()
        place = inside
        stack.append((name, place))
        opened[name] += 1
    line.append(page[at:])
    flush()
    return blocks


def _best(page: tuple) -> int:
    return min((kind for kind, _ in page), default=OUTSIDE)


def _around(pages: list[tuple]) -> tuple[list[tuple[int, int, str]], np.ndarray, np.ndarray, np.ndarray]:
    """Text outside articles: blocks with their page and place, the first word of each, all words and their pages."""
    blocks = [(i, kind, text) for i, page in enumerate(pages) for kind, text in page if kind > SECOND]
    for _, text, offsets in text_slices(pa.array([x[2] for x in blocks], pa.string()), 1 << 62):
        starts, ends, first = word_spans(text, offsets, SPACED)
        return blocks, first, span_hashes(text, starts, ends), np.repeat([x[0] for x in blocks], np.diff(first))
    return [], np.zeros(1, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)


def _strings(words: np.ndarray, owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each string of ``least`` words of one page begins, and its hash."""
    starts = np.arange(max(len(words) - least + 1, 0))
    starts = starts[owners[starts] == owners[starts + least - 1]]
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(least):
        hashes = (hashes ^ words[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return starts, hashes.view(np.int64)


def _host_texts(pages: list[str | None], least: int, elsewhere: list[list[int] | None] | None = None) -> list[str]:
    """Main texts of pages of one host.  Equal pages count as one, so that they do not erase each other.

    ``elsewhere`` has the hashes of each page's strings that further pages of the host share.
    """
    every = [tuple(page_blocks(x or "")) for x in pages]
    blocks = list(dict.fromkeys(every))
    best = [_best(page) for page in blocks]
    kept: list[list[str]] = [
        [t for kind, t in page if kind == top <= SECOND] for page, top in zip(blocks, best, strict=True)
    ]
    settled = [bool(x) for x in kept]
    around, first, words, owners = _around(blocks)
    shared = repeated_windows(words, owners, least)
    known = dict(zip(every, elsewhere or (), strict=False))
    if any(known.values()):
        starts, hashes = _strings(words, owners, least)
        for page, strings in enumerate(map(known.get, blocks)):
            low, high = np.searchsorted(owners[starts], [page, page + 1])
            found = starts[low:high][np.isin(hashes[low:high], strings or [])]
            shared[(found[:, None] + np.arange(least)).ravel()] = True
    for k, (page, kind, block) in enumerate(around):
        if kind == OPEN and not settled[page]:
            if not shared[first[k] : first[k + 1]].all():
                kept[page].append(block)
    texts = dict(zip(blocks, map(" ".join, kept), strict=True))
    return [texts[x] for x in every]


def _shared_strings(pages: DataFrame, least: int) -> DataFrame | None:
    """For pages without an article, hashes of their strings that differing pages of the host have too.

    One row for each host and ``copy``, the hash of a page; none at all if every page has an article.
    """

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)
            hosts = {host for host, page in rows if _best(tuple(page_blocks(page or ""))) == OPEN}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(hosts), pa.string())], ["host"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, copy, page in zip(*(batch.column(x).to_pylist() for x in ("host", "copy", "html")), strict=True):
                blocks = tuple(page_blocks(page or ""))
                _, _, words, owners = _around([blocks])
                found = np.unique(_strings(words, owners, least)[1])
                content = int.from_bytes(hashlib.blake2b(repr(blocks).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                columns = [[host] * len(found), [copy] * len(found), [content] * len(found), found, [_best(blocks) == OPEN] * len(found)]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["host", "copy", "content", "string", "open"])

    hosts = bounded_broadcast(pages.select("host", "html").mapInArrow(undecided, "host string").distinct())
    if hosts.isEmpty():
        return None
    among = pages.join(hosts, "host", "left_semi").select("host", "copy", "html")
    found = among.mapInArrow(strings, "host string, copy long, content long, string long, open boolean")
    several = found.groupBy("host", "string").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    own = found.where("open").join(several.select("host", "string"), ["host", "string"])
    return own.groupBy("host", "copy").agg(F.collect_set("string").alias("elsewhere"))


def main_texts(pages: DataFrame, least: int = 5, host_bytes: int = 8 << 20) -> DataFrame:
    """The main text of each whole page: ``page_id``, ``url``, ``text``, ``n_chars``.

    One row for each row of ``pages``, of which ``page_id``, ``url`` and ``html`` are
    read.  Where a page has no article, blocks that lie wholly in strings of ``least`` or more words
    that differing pages of its host share are removed, and the rest is kept.  A host of up to
    ``host_bytes`` is compared in one group.  A larger one spreads over many groups and tasks; strings that
    its groups share with each other are found by a join.  A null page, or one without text, gives an empty
    text; pages without a URL count as one host.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        host, size = None, 0

        def finished() -> pa.RecordBatch:
            texts = _host_texts([x[2] for x in group], least, [x[3] for x in group])
            rows = [
                pa.array([x[0] for x in group], pa.int64()),
                pa.array([x[1] for x in group], pa.string()),
                pa.array(texts, pa.string()),
                pa.array([len(x) for x in texts], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(rows, ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            columns = (batch.column(x).to_pylist() for x in ("host", "page_id", "url", "html", "elsewhere"))
            for own, *row in zip(*columns, strict=True):
                if group and (own != host or size >= host_bytes):
                    yield finished()
                    group, size = [], 0
                host = own
                group.append(tuple(row))
                size += len(row[2] or "")
        if group:
            yield finished()

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    pages = pages.select(host.alias("host"), "page_id", "url", "html")
    sizes = pages.groupBy("host").agg(F.sum(F.length("html")).alias("size"))
    large = bounded_broadcast(sizes.where(F.col("size") > host_bytes).select("host", F.lit(True).alias("large")))
    pages = pages.join(large, "host", "left").withColumn("copy", F.xxhash64("html"))
    elsewhere = _shared_strings(pages.where("large"), least)
    if elsewhere is None:
        pages = pages.withColumn("elsewhere", F.lit(None).cast("array<long>"))
    else:
        pages = pages.join(elsewhere, ["host", "copy"], "left")
    dealt = (
        pages.select("host", F.when(F.col("large"), F.col("page_id")).alias("part"), "page_id", "url", "html", "elsewhere")
        .repartitionByRange("host", "part")
        .sortWithinPartitions("host", "page_id")
    )
    return dealt.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def run_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(spark.read.parquet(f"{tables}/pages.parquet"))
