"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of a site share their frame: menus, notices, footers. Pages are ordered by
host and URL path, and each is paired with the neighbour whose path agrees with
its own for longest. Lines that the two have in common, found by aligning them
(longest common subsequence), belong to the frame and are deleted. A page's own
markup then corrects this where it is explicit: text inside its article element
stays even if a neighbour repeats it, and text in navigation, forms, adverts and
the like goes even if only this page has it. All other lines are left to the
comparison; without a neighbour to compare with, a page that marks its article
keeps only that.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import ship_package

_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
#: Attributes up to the end of a tag. Nothing is tried twice, so time grows with the length alone.
_ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++))?""")
#: Elements whose content is never shown as text.
_HIDDEN = frozenset("script style noscript template svg math iframe object canvas head title textarea".split())
#: Elements that hold a page's frame or its controls.
_FRAME = frozenset("nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark a frame, an advert or readers' comments.
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Words that say how a frame is built, as in class="comment-list".
_BUILT = frozenset("area bar block box container inner item items links list outer panel section slot wrap wrapper".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))

#: A line of text with whether it is in the frame and whether in an article.
Line = tuple[str, bool, bool]


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of every tag and comment, and a tag's slash, name and attributes.

    ``<`` before anything else is text. Where quotes don't close, they count as
    ordinary characters from there on.
    """
    at, last, quotes = page.find("<"), page.rfind(">"), True
    while at >= 0:
        end, closing, name, attributes = at + 1, "", "", ""
        first = page[at + 1:at + 2]
        if page.startswith("<!--", at):
            end = page.find("-->", at)
            end = end + 3 if end >= 0 else len(page)
        elif first and (first in "!?/" or first.isascii() and first.isalpha()):
            if at > last:
                if page.find("<", at + 1) < 0:  # cut off in the middle of a tag
                    end = len(page)
            elif named := _NAME.match(page, at + 1):
                closing, name = named[1], named[2].lower()
                found = _ATTRIBUTES.match(page, named.end()) if quotes else None
                quotes = found is not None
                end = found.end() if found else page.find(">", named.end()) + 1
                attributes = page[named.end():end - 1]
            else:
                end = page.find(">", at) + 1
        if end > at + 1:
            yield at, end, closing, name, attributes
        at = page.find("<", end)


def page_lines(page: str | None) -> list[Line]:
    """Blocks of text of a page in order, without markup, hidden text and comments."""
    page = page or ""
    lines: list[Line] = []
    parts: list[str] = []
    # Open elements that matter here: name, and whether they are in a frame and in an article.
    opened: list[tuple[str, bool, bool]] = [("", False, False)]
    number: Counter = Counter()
    at = 0
    unended: set[str] = set()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, *opened[-1][1:]))
        parts.clear()

    for start, end, closing, name, attributes in _tags(page):
        if start < at:
            continue
        parts.append(page[at:start])
        at = end
        if not name:
            continue
        alone = attributes.endswith("/")
        if name in _HIDDEN and not closing and not alone:
            # Markup inside is text to a browser: go on behind the end tag.
            hidden = None if name in unended else re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if hidden is None:
                unended.add(name)
                if name in ("head", "title"):
                    continue
            end_line()
            at = hidden.end() if hidden else len(page)
            continue
        framed = not closing and _is_frame(name, attributes)
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
                continue
            if not framed and opened[-1][0] != name:
                continue
        end_line()
        if closing:
            if number[name]:
                left = ""
                while left != name:
                    left = opened.pop()[0]
                    number[left] -= 1
        elif name not in _VOID and not alone and (framed or name not in ("p", "li", "td", "tr", "th", "dt", "dd", "option")):
            _, frame, article = opened[-1]
            opened.append((name, frame or framed or name == "header" and not article, article or name in _MAIN))
            number[name] += 1
    parts.append(page[at:])
    end_line()
    return lines


def _frame_name(value: str) -> bool:
    """Whether a class, id or role names a frame: ``site-ad`` and ``comment-list``, not ``related-work``."""
    words = re.split(r"[^a-z]+", value)
    while len(words) > 1 and (words[-1] in _BUILT or not words[-1]):
        words.pop()
    return words[-1] in _FRAME_WORDS


def _is_frame(name: str, attributes: str) -> bool:
    if name in _FRAME:
        return True
    if name in ("main", "body", "html") or "=" not in attributes:
        return False
    named = " ".join(found[2].strip("\"'") for found in _ATTRIBUTE.finditer(attributes)
                     if found[2] and found[1].lower() in ("class", "id", "role")).lower().split()
    # Comments and teasers can be articles. There only whole names count.
    return any(map(_FRAME_WORDS.__contains__ if name == "article" else _frame_name, named))


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Equal beginnings and ends are matched first, lines that the other page lacks
    are left out, and the rest is aligned in a table of bits, one row at a time.
    """
    found = set()
    start, end_a, end_b = 0, len(a), len(b)
    while start < min(end_a, end_b) and a[start] == b[start]:
        found.add(start)
        start += 1
    while min(end_a, end_b) > start and a[end_a - 1] == b[end_b - 1]:
        end_a, end_b = end_a - 1, end_b - 1
        found.add(end_a)
    both = set(a[start:end_a]) & set(b[start:end_b])
    mine = [i for i in range(start, end_a) if a[i] in both]
    other = [x for x in b[start:end_b] if x in both]
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    # Bit j of a row is clear where the common length grows at other[j].
    full = (1 << len(other)) - 1
    rows = [full]
    for i in mine:
        row = rows[-1]
        match = row & places[a[i]]
        rows.append(((row + match) | (row - match)) & full)
    j = len(other)
    for k in range(len(mine), 0, -1):
        low = (1 << j) - 1
        if j and (~rows[k] & low).bit_count() > (~rows[k - 1] & low).bit_count():
            found.add(mine[k - 1])
            # Its partner is the last place up to which the length has grown.
            j = (~rows[k] & low).bit_length() - 1
    return found


def _closeness(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """The lines of a page that are its own, joined by empty lines."""
    texts = [line for line, _, _ in lines]
    shared = shared_lines(texts, [line for line, _, _ in neighbour]) if neighbour else set()
    marked = not neighbour and any(article and not frame for _, frame, article in lines)
    return "\n\n".join(text for i, (text, frame, article) in enumerate(lines)
                       if not frame and (article or not marked and i not in shared))


def _placed(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with host and path, dealt into parts that follow
    each other in the order of host and path.

    The last page of a part is also in the next one and the first in the one before,
    there marked as not its ``own``, so every page has its neighbours at hand
    however the table is cut. Only the parts' first and last keys reach the driver.
    """
    url = F.coalesce("url", F.lit(""))
    site = r"^[a-zA-Z][a-zA-Z0-9+.-]*://"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, site + "([^/?#:]*)", 1)), r"^www\.", "")
    path = F.regexp_extract(url, site + "[^/?#]*([^#]*)", 1)
    number = F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0")
    keyed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path")) \
        .withColumn("key", F.concat_ws("\0", "host", "path", number))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = (keyed.select("key").repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id())
            .groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect())
    firsts, lasts = sorted(r["first"] for r in ends), sorted(r["last"] for r in ends)

    @F.pandas_udf("array<int>")
    def parts_of(keys: pd.Series) -> pd.Series:
        def found(key: str) -> list[int]:
            own = max(bisect_right(firsts, key) - 1, 0)
            return [own, *([own + 1] if key == lasts[own] and own + 1 < len(firsts) else []), *([own - 1] if key == firsts[own] and own else [])]
        return keys.map(found)

    spread = keyed.withColumn("parts", parts_of("key")).select("*", F.posexplode("parts").alias("copy", "part"))
    return (spread.select("part", "key", (F.col("copy") == 0).alias("own"), "page_id", "url", "host", "path", "html")
            .repartition("part").sortWithinPartitions("part", "key").drop("key"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    Pages are sorted by host and path, query included, over the whole table, so
    pages of a large host are spread over many tasks. The text does not depend on
    how. Null and empty pages have an empty text, and an empty table gives no rows.
    Pages without a neighbour on their host are judged by markup alone, as are
    repeated rows with equal URLs, which would otherwise delete each other's text.
    """
    ship_package(pages.sparkSession)
    kind = pages.schema["page_id"].dataType.simpleString()
    names = ["page_id", "url", "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = held = None
        part_before = None
        made: list[tuple] = []
        for batch in batches:
            id_type = batch.schema.field("page_id").type

            def ready() -> pa.RecordBatch:
                types = [id_type, pa.string(), pa.string(), pa.int64()]
                return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), types)], names=names)

            for start in range(0, batch.num_rows, 64):
                for part, own, page_id, url, host, path, page in zip(*[c.to_pylist() for c in batch.slice(start, 64).columns]):
                    now = _Page(own, page_id, url, host, path, page_lines(page))
                    if part != part_before:
                        made += _row(held, before, None)
                        before, held, part_before = None, now, part
                    else:
                        made += _row(held, before, now)
                        before, held = held, now
                if made:
                    yield ready()
                    made = []
        made += _row(held, before, None)
        if made:
            yield ready()

    return _placed(pages).mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


class _Page(NamedTuple):
    own: bool
    page_id: object
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _row(page: _Page | None, before: _Page | None, after: _Page | None) -> list[tuple]:
    """The result for a page between its neighbours; none for a page of another part."""
    if page is None or not page.own:
        return []
    near = [other for other in (before, after) if other and page.host and other.host == page.host and other.path != page.path]
    best = max(near, key=lambda other: _closeness(page.path, other.path), default=None)
    text = main_text(page.lines, best.lines if best else None)
    return [(page.page_id, page.url, text, len(text))]
