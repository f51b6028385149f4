"""Main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages of a host are ordered by URL path and each is aligned with the neighbour whose path is
most alike. Lines that both pages have, by longest common subsequence, belong to the site and
are deleted. If a page marks its article, what stands around the article is compared by the place
that it fills in the page, not by its words: menus, adverts and footers differ from page to page,
but their places are the site's. Within marked articles shared passages stay.

Copies of one page share their article too, so neighbours that are nearly equal form a run, and
each page is compared with the fullest page of the run before or after. Elements that never hold an
article, such as ``nav``, go even if no neighbour has them.
"""

from __future__ import annotations

import html
import json
import math
import os.path
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from skilltide.llm.textscan import list_array
from skilltide.sources.layers import materialize

SITE, OPEN, ARTICLE = 0, 1, 2

# Share of the shorter page's text that two copies of a page have in common, if their paths are
# the same and if not. Different pages under long menus can come close to it.
SAME_PATH, OTHER_PATH = 0.95, 0.99

# A line is kept as a hash whose lowest bits hold the length of its text.
_LENGTH = 0xFFFF

# A tag ends before the next "<", so that tags left open cost no more than others.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+|[^<>]*+)>",
    re.IGNORECASE | re.DOTALL,
)
# Elements that hold blocks; the others that part blocks; and those that never hold the article.
CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table dialog menu head".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr caption blockquote pre figure figcaption address hr details summary fieldset".split())
FURNITURE = set("nav footer aside dialog menu head button select".split())
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Words in a class, id or role that mark furniture.
FURNITURE_NAMES = set(
    """ad ads adv advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu breadcrumb breadcrumbs
    header masthead footer sidebar aside widget related share sharing social cookie cookies consent notice alert popup modal
    newsletter subscribe signup login search form comment comments reply replies discussion disqus""".split()
)
# Words that say nothing of what is inside. A name with any other word, such as has-sidebar, is no mark.
PLAIN_NAMES = set("area bar bottom box container item left links list main right section site slot top wrapper".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element never holds the article. A form outside an article may be around the whole page.

    Headings and sections often get their id from their own words, so that it tells nothing of them.
    """
    if tag in FURNITURE or (tag == "header" and not in_article) or (tag == "form" and in_article):
        return True
    if "=" not in attributes or tag == "main":
        return False
    for kind, *values in _NAMED.findall(attributes):
        if kind.lower() == "id" and (tag not in CONTAINERS or tag in ("section", "article")):
            continue
        for name in "".join(values).lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | PLAIN_NAMES:
                return True
    return False


def _slot(parent: int, tag: str, attributes: str) -> int:
    """The place of an element in its page: its own kind and class within its parent's place."""
    own = " ".join("".join(v) for kind, *v in _NAMED.findall(attributes) if kind.lower() == "class") if "=" in attributes else ""
    return xxhash.xxh3_64_intdigest(f"{parent} {tag} {own}")


def text_blocks(page: str | None) -> list[tuple[str, int, int]]:
    """The text blocks of a page in order: text, where it stands, and the place that it fills.

    The second is ``SITE``, ``OPEN`` or ``ARTICLE``. Character references are decoded and white space
    inside a block becomes one space. Unclosed and unopened elements are tolerated. A name or a form
    can make an element around the article look like furniture, so of all article elements those
    inside the fewest such elements count.
    """
    page = page or ""
    found: list[tuple[str, int, int, float]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, float, int]] = [("", OPEN, 0, 0)]
    opened: Counter[str] = Counter()
    block, slot = OPEN, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, block, slot, stack[-1][2]))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in ("br", "td", "th", "img"):
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        _, where, depth, place = stack[-1]
        if tag in CONTAINERS:
            if token[2]:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag == "body":
                stack, opened = [("", OPEN, 0, 0), ("body", OPEN, 0, _slot(0, tag, ""))], Counter(["body"])
            else:
                opened[tag] += 1
                own = _slot(place, tag, token[4])
                if _is_furniture(tag, token[4], where == ARTICLE):
                    stack.append((tag, SITE, math.inf if tag in FURNITURE or tag == "header" else depth + 1, own))
                else:
                    article = tag in ("article", "main") and depth < math.inf
                    stack.append((tag, ARTICLE if article else where, depth, own))
            block, slot = stack[-1][1], stack[-1][3]
        else:
            named = not token[2] and where != SITE and _is_furniture(tag, token[4], where == ARTICLE)
            block, slot = SITE if named else where, place if token[2] else _slot(place, tag, token[4])
    parts.append(page[at:])
    close_block()
    least = min((depth for _, where, _, depth in found if where == ARTICLE), default=0)
    return [(text, SITE if where == ARTICLE and depth > least else where, slot) for text, where, slot, depth in found]


def _common_lengths(own: list[int], other: list[int]) -> list[int]:
    """Length of the longest common subsequence of ``own`` and each beginning of ``other``.

    A bit for each line of ``other`` turns all of a row's steps into a few operations on whole numbers.
    """
    places: defaultdict[int, int] = defaultdict(int)
    for i, line in enumerate(other):
        places[line] |= 1 << i
    every = (1 << len(other)) - 1
    rows = every
    for line in own:
        same = rows & places.get(line, 0)
        rows = (rows + same | rows - same) & every
    bits = np.unpackbits(np.frombuffer(rows.to_bytes(len(other) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
    return [0, *accumulate((1 - bits[: len(other)].astype(int)).tolist())]


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of the lines that a longest common subsequence with ``other`` holds.

    Both are halved until one line is left, so memory stays in proportion to the lines (Hirschberg).
    """
    found, parts = [], [(0, len(own), 0, len(other))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and own[a] == other[c]:
            found.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and own[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            found.append(b)
        if a == b or c == d:
            continue
        if b - a == 1:
            found += [a] if own[a] in other[c:d] else []
            continue
        middle = (a + b) // 2
        before = _common_lengths(own[a:middle], other[c:d])
        after = _common_lengths(own[middle:b][::-1], other[c:d][::-1])[::-1]
        cut = c + max(range(d - c + 1), key=lambda i: before[i] + after[i])
        parts += [(a, middle, c, cut), (middle, b, cut, d)]
    return sorted(found)


def are_copies(path: str, lines: list[int], other_path: str, other: list[int]) -> bool:
    """Whether two pages of a host are one: stored twice, slightly changed, or in a print version."""
    length = lambda page: sum(line & _LENGTH for line in page)
    shorter = min(length(lines), length(other))
    if not shorter or lines == other:
        return shorter > 0
    shared = length(lines[i] for i in shared_lines(lines, other))
    return shared >= shorter * (SAME_PATH if path == other_path else OTHER_PATH)


def line_keys(blocks: list[tuple[str, int, int]]) -> list[int]:
    """What each block is compared by: its text, or its place if it stands around a marked article.

    Places count nothing towards the length that copies of a page share.
    """
    marked = any(where == ARTICLE for _, where, _ in blocks)
    by_text = lambda text: xxhash.xxh3_64_intdigest(text) & ~_LENGTH | min(len(text), _LENGTH)
    return [slot & ~_LENGTH if marked and where != ARTICLE else by_text(text) for text, where, slot in blocks]


def _page_lines(pages: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            lines = [line_keys(text_blocks(p.as_py())) for p in batch.column("_html")]
            flat = np.array([x for page in lines for x in page], dtype=np.uint64).view(np.int64)
            rows = batch.select(["row", "host", "path"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, list_array(flat, np.cumsum([0, *map(len, lines)]))], ["row", "host", "path", "lines"]
            )

    return pages.select("row", "host", "path", "_html").mapInArrow(run, "row long, host string, path string, lines array<long>")


def _runs(ordered: DataFrame) -> DataFrame:
    """Number the runs of copies in sorted pages, within each partition and from 0."""

    def run(batches):
        number, before = 0, None
        for batch in batches:
            numbers = []
            for page in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "lines")), strict=True):
                number += before is not None and not _same_run(before, page)
                numbers.append(number)
                before = page
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], [*batch.schema.names, "run"])

    return ordered.mapInArrow(run, "row long, host string, path string, lines array<long>, run long")


def _same_run(before: tuple, page: tuple) -> bool:
    return before[0] == page[0] and are_copies(*before[1:], *page[1:])


def _neighbours(lines: DataFrame) -> DataFrame:
    """Each page with the lines and paths of the different pages before and after it on its host.

    Pages are sorted across the cluster by range, so a host of any size spreads over many tasks.
    Only the first and last page of each partition are needed to number the runs throughout.
    """
    ordered = lines.repartitionByRange("host", "path", "row").sortWithinPartitions("host", "path", "row")
    place = F.monotonically_increasing_id()
    ordered = materialize(_runs(ordered).select("*", F.shiftright(place, 33).alias("part"), place.alias("at")), "ordered-pages")
    page = F.struct("host", "path", "lines")
    ends = ordered.groupBy("part").agg(F.min_by(page, "at").alias("first"), F.max_by(page, "at").alias("last"), F.max("run").alias("run"))
    starts, next_run, before = [], 0, None
    for end in ends.orderBy("part").toLocalIterator():
        start = next_run - (before is not None and _same_run(before, end["first"]))
        starts.append((end["part"], start))
        next_run, before = start + end["run"] + 1, end["last"]
    starts = lines.sparkSession.createDataFrame(starts, "part long, start long")
    numbered = ordered.join(F.broadcast(starts), "part").withColumn("run", F.col("run") + F.col("start")).drop("part", "start")
    fullest = F.max_by(F.struct("path", "lines"), F.struct(F.size("lines"), "at")).alias("page")
    runs = numbered.groupBy("host", "run").agg(fullest)
    out = numbered.drop("at")
    for side, step in (("before", 1), ("after", -1)):
        other = runs.select(
            (F.col("run") + step).alias("run"), "host", F.col("page.path").alias(f"{side}_path"), F.col("page.lines").alias(f"{side}_lines")
        )
        out = out.join(other, ["run", "host"], "left")
    return out


def _site_lines(neighbours: DataFrame) -> DataFrame:
    """``row`` and the places of the lines that the page shares with its nearest neighbour."""
    columns = ["path", "lines", "before_path", "before_lines", "after_path", "after_lines"]

    def nearest(path, lines, before_path, before_lines, after_path, after_lines) -> list[int]:
        near = lambda other: -1 if other is None else len(os.path.commonprefix([path, other]))
        other = before_lines if near(before_path) >= near(after_path) else after_lines
        return shared_lines(lines, other or [])

    def run(batches):
        for batch in batches:
            found = [nearest(*r) for r in zip(*(batch.column(c).to_pylist() for c in columns), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.int32()))], ["row", "shared"])

    return neighbours.select("row", *columns).mapInArrow(run, "row long, shared array<int>")


def _packed_texts(pages: DataFrame) -> DataFrame:
    """Each page's blocks but for certain furniture, compressed, instead of its html."""

    def run(batches):
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = []
            for source in batch.column("_html"):
                blocks = enumerate(text_blocks(source.as_py()))
                packed.append(pack(json.dumps([(i, where, t) for i, (t, where, _) in blocks if where != SITE]).encode()))
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("row"), pa.array(packed, pa.binary())], ["page", "row", "blocks"])

    return pages.mapInArrow(run, StructType([pages.schema["page"], pages.schema["row"]]).add("blocks", BinaryType()))


def main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """The pages with column ``text`` instead of ``page``: the main text's blocks, an empty line apart.

    Null and empty pages give an empty text, as do pages that hold furniture only. Pages with a
    null or odd URL share one nameless host. All other input columns but an old ``text`` are kept, and
    repeated rows each get their text. Pages of any length are read whole, in time that grows with
    their length. An empty table gives no rows.
    """
    if text in (url, page):
        raise ValueError("text must be a new column")
    group = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)([^?#]*)", i)
    row = F.xxhash64(F.coalesce(url, F.lit("")), F.coalesce(page, F.lit(""))).alias("row")
    keyed = pages.select(row, F.lower(group(1)).alias("host"), group(2).alias("path"), F.col(page).alias("_html"))
    shared = _site_lines(_neighbours(_page_lines(keyed).dropDuplicates(["row"])))
    # The second reading of the pages costs less than storing or moving their texts twice.
    kept = pages.select(F.struct(*[f"`{c}`" for c in pages.drop(page, text).columns]).alias("page"), row, F.col(page).alias("_html"))
    joined = _packed_texts(kept).join(shared, "row", "left").select("page", "blocks", "shared")

    def run(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = []
            for packed, gone in zip(batch.column("blocks"), batch.column("shared").to_pylist(), strict=True):
                site = set(gone or ())
                blocks = json.loads(unpack(packed.as_buffer()))
                texts.append("\n\n".join(t for i, where, t in blocks if where == ARTICLE or i not in site))
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    found = joined.mapInArrow(run, StructType([joined.schema["page"]]).add("text", StringType(), False))
    return found.select("page.*", F.col("text").alias(text))
