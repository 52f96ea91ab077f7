"""Main text of web pages: differencing against the nearest URL, corrected by page structure.

A page is cut into lines, one per block element. Menus, headers, footers,
sidebars, notices, adverts, forms and comments go by their element or class
name, but not what is wrapped around the article. Where the page marks its
article, only the lines inside it are left.
The lines left of every page are aligned with those of the page whose URL is nearest
on the same host, by longest common subsequence. The shared ones belong to the
site, not to the page, and go. Prose in a marked article stays even so, as
articles quote and copy each other; lines made of links alone don't.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.llm.url_filter import url_host, url_path
from orebody.operators.index import with_dense_index

#: A comment, a raw element with its content (both may lack their end), or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that never hold main text.
ASIDE = frozenset("nav header footer aside form menu button select dialog head".split())
#: Words of class, id and role attributes that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted related reply replies respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words of names that tell what a page has or allows, as in ``has-sidebar`` or ``comments-open``, and not what an element is.
STATE_WORDS = frozenset("closed disabled enabled has hide is no off on open show with without".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A letter or digit that isn't part of a character reference.
LETTER = re.compile(r"(?:&#?\w+;|\W)*+\w")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _aside_rank(name: str, rest: str, in_main: bool) -> int:
    """How surely an element is an aside: 2 by its element or a whole class name, 1 by a word in one or as a form, or 0.

    Inside an article a word in a name counts as much as a whole one, unless the name tells a state; its header holds the headline.
    """
    if name in MAIN or in_main and name == "header":
        return 0
    if name in ASIDE:
        return 1 if name == "form" else 2
    if name in VOID or name in ("body", "html") or "=" not in rest:
        return 0
    names = {x for groups in NAMED.findall(rest) for x in "".join(groups).lower().split()}
    if in_main:
        words = [{w for w in re.split(r"[^a-z]+", x) if w} for x in names]
        return 2 * any(w & (ASIDE_WORDS - {"header"}) and not w & STATE_WORDS for w in words)
    if not names.isdisjoint(ASIDE_WORDS):
        return 2
    return int(not {w for x in names for w in re.split(r"[^a-z]+", x)}.isdisjoint(ASIDE_WORDS))


def _element_ends(tags: list[re.Match]) -> dict[int, int]:
    """The place of each start tag's end tag; elements that are never closed are left out."""
    opened: defaultdict[str, list[int]] = defaultdict(list)
    ends = {}
    for i, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        if name and not tag["end"]:
            opened[name].append(i)
        elif name and opened[name]:
            ends[opened[name].pop()] = i
    return ends


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """A page's candidate lines and whether they come from a marked article."""
    lines, marked = _judged_lines(page)
    return [line for line, _ in lines], marked


def _judged_lines(page: str | None) -> tuple[list[tuple[str, bool]], bool]:
    """A page's candidate lines, each with whether it has more than links, and whether they come from a marked article.

    White space inside a line is one space; empty lines are left out. An
    element that is never closed ends where the article begins. Comments and
    teasers can be articles too: those inside an element that surely is an
    aside only count where the page has no other article.
    """
    page = page or ""
    tags = list(MARKUP.finditer(page))
    ends = _element_ends(tags)
    starts = {kind: [i for i, t in enumerate(tags) if not t["end"] and (t["name"] or "").lower() == kind] for kind in MAIN}
    lines, marked = _cut(page, tags, ends, starts, wraps_below=2)
    if not marked and any(starts.values()):
        inside, found = _cut(page, tags, ends, starts, wraps_below=3)
        return (inside, True) if found else (lines, False)
    return lines, marked


def _cut(page: str, tags: list[re.Match], ends: dict[int, int], starts: dict[str, list[int]], wraps_below: int) -> tuple[list[tuple[str, bool]], bool]:
    """Lines outside asides. One that holds ``main``, or an article while its rank is below ``wraps_below``, is no aside."""
    lines: dict[bool, list[tuple[str, bool]]] = {True: [], False: []}
    parts: list[str] = []
    aside, until, main, at = False, None, 0, 0
    link = prose = False

    def add(text: str) -> None:
        nonlocal prose
        parts.append(text)
        prose = prose or not link and LETTER.match(text) is not None

    def close() -> None:
        nonlocal link, prose
        if line := " ".join(entities.unescape("".join(parts)).split()):
            lines[main > 0].append((line, prose))
        parts.clear()
        link = prose = False

    def holds(kind: str, i: int) -> bool:
        k = bisect_left(starts[kind], i)
        return k < len(starts[kind]) and starts[kind][k] < ends.get(i, 0)

    for i, tag in enumerate(tags):
        if not aside:
            add(page[at : tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if aside:
            if i == until:
                aside = False
            elif until is None and name in MAIN and not tag["end"]:
                aside, main = False, main + 1
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link = not tag["end"] and "href" in tag["rest"].lower()
        elif name not in INLINE:
            close()
        rank = 0 if tag["end"] else _aside_rank(name, tag["rest"], main > 0)
        if rank and not holds("main", i) and not (rank < wraps_below and holds("article", i)):
            aside, until = True, ends.get(i)
        elif name in MAIN:
            main = max(0, main + (-1 if tag["end"] else 1))
    if not aside:
        add(page[at:])
    close()
    return (lines[True], True) if lines[True] else (lines[False], False)


def shared_lines(own: list[Hashable], other: list[Hashable]) -> set[int]:
    """Places in ``own`` of the longest common subsequence with ``other``.

    The n-th copy of a line only matches the other page's n-th copy, so pages
    of many equal lines stay cheap.
    """

    def numbered(lines: list[Hashable]) -> list[tuple[Hashable, int]]:
        seen: Counter[Hashable] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    where = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []
    ends_at: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(own)):
        if (j := where.get(line)) is not None:
            k = bisect_left(ends, j)
            before[i] = ends_at[k - 1] if k else None
            ends[k : k + 1], ends_at[k : k + 1] = [j], [i]
    found, i = set(), ends_at[-1] if ends_at else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def _common_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def site_lines(path: str, lines: list[int], near: list[tuple[str | None, list[int] | None]]) -> list[int]:
    """Places of the lines shared with the neighbour of the nearest path.

    A neighbour with just the same lines is a copy of the page and tells
    nothing about the site, so the other one is taken.
    """
    others = [(p, list(x)) for p, x in near if p is not None and x is not None and list(x) != lines]
    return sorted(shared_lines(lines, max(others, key=lambda o: _common_start(path, o[0]))[1])) if others else []


def _digest(text: str, size: int) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=size).digest()


def _page_key(host: str, path: str, lines: list[tuple[str, bool]]) -> bytes:
    """Pages of one URL and the same lines are one page, however often it comes."""
    return _digest("\n".join([host, path, *(line for line, _ in lines)]), 16)


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with a digest for each line, so that texts needn't move to be compared."""
    for batch in batches:
        parsed = [_judged_lines(h)[0] for h in batch.pop("html")]
        keys = [_page_key(*row) for row in zip(batch["host"], batch["path"], parsed, strict=True)]
        yield batch.assign(page=keys, lines=[[int.from_bytes(_digest(x, 8), "big", signed=True) for x, _ in lines] for lines in parsed])


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [_judged_lines(h) for h in batch.pop("html")]
        keys = [_page_key(*row) for row in zip(batch.pop("host"), batch.pop("path"), (x for x, _ in parsed), strict=True)]
        doubtful = [[i for i, (_, prose) in enumerate(lines) if not (marked and prose)] for lines, marked in parsed]
        yield batch.assign(page=keys, lines=[[x for x, _ in lines] for lines, _ in parsed], doubtful=doubtful)


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shared = [site_lines(r.path, list(r.lines), [(r.path_before, r.before), (r.path_after, r.after)]) for r in batch.itertuples()]
        yield batch[["page"]].assign(shared=shared)


def lines_of_site(rows: DataFrame) -> DataFrame:
    """``page, shared``: for each distinct page of (host, path, html), the places of its lines that the nearest page has too."""
    outlines = rows.select("host", "path", "html").mapInPandas(_outline, "host string, path string, page binary, lines array<bigint>")
    distinct = outlines.dropDuplicates(["page"])
    sorted_pages = with_dense_index(distinct.withColumn("at", F.struct("host", "path", "page")), "at", "place").drop("at")

    def neighbour(step: int, name: str) -> DataFrame:
        return sorted_pages.select(
            (F.col("place") + step).alias("place"),
            F.col("host").alias(f"host_{name}"),
            F.col("path").alias(f"path_{name}"),
            F.col("lines").alias(name),
        )

    def same_host(name: str, column: str) -> F.Column:
        return F.when(F.col(f"host_{name}") == F.col("host"), F.col(column)).alias(column)

    beside = sorted_pages.join(neighbour(1, "before"), "place", "left").join(neighbour(-1, "after"), "place", "left")
    columns = [same_host(n, c) for n in ("before", "after") for c in (f"path_{n}", n)]
    return beside.select("page", "path", "lines", *columns).mapInPandas(_difference, "page binary, shared array<int>")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of each page: ``page_id, url, text, n_shared``; lines are joined by one space.

    ``n_shared`` counts the lines, kept or not, that the page of the nearest URL has too.
    A null or empty page, or one without main text, gives an empty text. Pages
    without a URL count as one host. Repeated keys and rows are kept as they
    are. An empty table gives an empty one.
    """
    rows = pages.select(
        F.col(key).cast("bigint").alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(url_host(F.col(url)), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(url)), F.lit("")).alias("path"),
        F.col(html).alias("html"),
    )
    parsed = rows.mapInPandas(_parse, "page_id bigint, url string, page binary, lines array<string>, doubtful array<int>")
    gone = F.array_intersect("doubtful", "shared")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    kept = F.when(F.size(gone) == 0, F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i)))
    return parsed.join(lines_of_site(rows), "page").select(
        "page_id", "url", F.concat_ws(" ", kept).alias("text"), F.size("shared").cast("bigint").alias("n_shared")
    )
