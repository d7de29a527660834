"""Main text of web pages by structure and by nearest-URL page differencing.

A page is cut into text blocks, and markup that says what a part is for (menus, footers, adverts, forms,
comments and so on) removes that part. Where a page marks its article, the article's blocks are its text.
Elsewhere templates give themselves away by repetition: pages are put in order of host and path, each is
aligned with its nearest neighbour by the longest common subsequence of their blocks, and shared blocks
go. A page that shares most blocks is a copy of its neighbour or has a long template. Then only blocks that a
second page has too go, and none if hardly any text would be left.

Pages are dealt out by ranges of host and path, so a host with very many pages is spread over many tasks. The two pages
on either side of a range come along, so the text of a page does not depend on where ranges end.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.web_archive import url_key

COPY_SHARE = 0.7
LEAST_OWN_TEXT = 0.1
# Quotes group characters only at the start of a value.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.S | re.I,
)
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("nav footer aside form menu dialog button header".split())
_ROLES = re.compile(
    r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)
# A name tells that a part is not content if it consists of a purpose and words that say nothing: related-posts, not related-work.
_PURPOSE = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|notices?|gdpr|popup|modal|newsletter|subscribe"
    r"|comments?|replies|respond|disqus|side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|site-?header|share|sharing|social"
    r"|related|recommend\w*|complementary|contentinfo|search|login)"
)
_FILLER = (
    r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|wrap|wrapper|container|box|block|section|area|widget|bar|list"
    r"|items?|links?|buttons?|icons?|form|inner|outer|slot|unit|signup|posts?|articles?|stories|media|reader|user|\d+)"
)
_PURPOSES = re.compile(rf"(?:^|\s)(?:{_FILLER}[_-]+)*{_PURPOSE}(?:[_-]+(?:{_PURPOSE}|{_FILLER}))*(?:$|\s)", re.I)
_MAIN = re.compile(r"(?:^|\s)main(?:$|\s)", re.I)


@dataclass
class Block:
    text: str
    in_article: bool


def _content_place(tokens: list[re.Match]) -> tuple[int, bool]:
    """Position of the main element, or of the first article that is not short beside the longest, and whether it is a main.

    The position is -1 if there is neither.
    """
    opened: list[int] = []
    lengths: dict[int, int] = {}
    for i, token in enumerate(tokens):
        tag = (token[3] or "").lower()
        if tag == "main" and not token[2]:
            return i, True
        if tag == "article":
            if not token[2]:
                opened.append(i)
            elif opened:
                start = opened.pop()
                lengths[start] = token.start() - tokens[start].end()
    least = max(lengths.values(), default=0) / 4
    return min((i for i, length in lengths.items() if length >= least), default=-1), False


def _around(tokens: list[re.Match], place: int) -> set[int]:
    """Positions of the element at ``place`` and of those that hold it."""
    opened: dict[str, list[int]] = {}
    for i, token in enumerate(tokens[: place + 1]):
        tag = (token[3] or "").lower()
        if not token[2]:
            opened.setdefault(tag, []).append(i)
        elif opened.get(tag):
            opened[tag].pop()
    return {i for starts in opened.values() for i in starts}


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without the parts whose markup says they are not content."""
    blocks: list[Block] = []
    pieces: list[str] = []
    article = 0  # depth of open article elements
    skipped: list | None = None  # [tag, depth] of the part being left out
    mains: Counter = Counter()
    marked = False  # whether an article was opened
    end = 0

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, article > 0))
            pieces.clear()

    tokens = list(_TOKENS.finditer(page))
    place, is_main = _content_place(tokens)
    around = _around(tokens, place)
    last_end = {token[3].lower(): i for i, token in enumerate(tokens) if token[2]}
    for i, token in enumerate(tokens):
        if skipped is None and token.start() > end:
            pieces.append(page[end : token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if skipped is not None:
            if tag == skipped[0]:
                skipped[1] += -1 if closing else 1
                if skipped[1] == 0:
                    skipped = None
            continue
        if tag in _BLOCK:
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if closing:
            if mains[tag]:
                mains[tag] -= 1
                article -= 1
            continue
        if tag in _VOID or token[4].endswith("/"):
            continue
        said = " ".join(a or b or c for a, b, c in _ROLES.findall(token[4])) if token[4] else ""
        # A header inside an article holds its title.
        unwanted = (tag in _ASIDE and not (tag == "header" and article)) or (said and tag not in ("html", "body") and _PURPOSES.search(said))
        # A name such as has-sidebar can belong to a wrapper around the content. Articles after the first can be comments.
        if unwanted and not ((is_main or not marked) and i in around):
            if last_end.get(tag, -1) > i:  # one that is never closed can't be told from what follows
                close_block()
                skipped = [tag, 1]
        elif tag in ("article", "main") or (said and _MAIN.search(said)):
            mains[tag] += 1
            article += 1
            marked = True
    if skipped is None:
        pieces.append(page[end:])
    close_block()
    return blocks


def shared_blocks(ours: list[str], theirs: list[str]) -> set[int]:
    """Positions in ``ours`` of a longest common subsequence; the k-th repeat of a text matches only the k-th."""

    def numbered(texts: list[str]) -> Iterator[tuple[str, int]]:
        seen: Counter = Counter()
        for t in texts:
            seen[t] += 1
            yield t, seen[t]

    places = {t: i for i, t in enumerate(numbered(theirs))}
    ends: list[int] = []  # smallest end in theirs of a common subsequence of each length
    tips: list[int] = []
    before: dict[int, int] = {}
    for i, t in enumerate(numbered(ours)):
        if (j := places.get(t)) is not None:
            k = bisect_left(ends, j)
            ends[k : k + 1], tips[k : k + 1] = [j], [i]
            before[i] = tips[k - 1] if k else -1
    out, i = set(), tips[-1] if tips else -1
    while i >= 0:
        out.add(i)
        i = before[i]
    return out


def main_text(blocks: list[Block], near: list[list[Block]]) -> str:
    """The text of a page, given the blocks of up to two pages with the nearest URLs, the nearest first."""
    own = [b.text for b in blocks if b.in_article]
    if not own:
        own = [b.text for b in blocks]
        shared, *further = [shared_blocks(own, [b.text for b in page]) for page in near] or [set()]
        if len(shared) >= COPY_SHARE * len(own):
            shared = shared & further[0] if further else set()
            if sum(len(t) for i, t in enumerate(own) if i not in shared) < LEAST_OWN_TEXT * sum(map(len, own)):
                shared = set()
        own = [t for i, t in enumerate(own) if i not in shared]
    return "\n".join(own)


def _common(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first two and the last two places of a sorted range."""
    first, last = [], deque(maxlen=2)
    for batch in batches:
        for row in zip(batch["key"].to_pylist(), batch["id"].to_pylist()):
            if not last or row != last[-1]:
                if len(first) < 2:
                    first.append(row)
                last.append(row)
    if first:
        rows = sorted({*first, *last})
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int64()), pa.array([r == first[0] for r in rows])],
            ["key", "id", "is_first"],
        )


def _ranges(places: DataFrame) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Where each range of pages begins, and the first and last place that it needs: itself and two places on either side.

    Only four places a range come to the driver.
    """
    # Places are tiny beside their pages: as many ranges as tasks that read the pages, whatever the places themselves would need.
    tasks = (places.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0) + 1
    parts = max(tasks, int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = places.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
    edges = sorted(tuple(r) for r in ordered.mapInArrow(_edges, "key string, id bigint, is_first boolean").collect())
    starts = [i for i, edge in enumerate(edges) if edge[2]]
    at = [edge[:2] for edge in edges]
    lasts = [at[min(i + 1, len(at) - 1)] for i in starts[1:]] + at[-1:]
    return [at[i] for i in starts], [at[max(i - 2, 0)] for i in starts], lasts


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams the pages of a range in URL order, holding the two before and the two after."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for key, page_id, url, page, own in zip(*(batch[c] for c in ("key", "page_id", "url", "html", "own"))):
                yield key.as_py(), page_id.as_py(), url.as_py(), text_blocks(page.as_py() or ""), own.as_py()
        yield from (None, None)

    def texts() -> Iterator[tuple]:
        held: deque = deque([None] * 4, 5)
        for row in rows():
            held.append(row)
            if (page := held[2]) is not None and page[4]:
                host = page[0].partition(")")[0]
                near = [(-_common(page[0], held[k][0]), abs(k - 2), k) for k in (0, 1, 3, 4) if held[k] and held[k][0].partition(")")[0] == host]
                yield page[1], page[2], main_text(page[3], [held[k][3] for *_, k in sorted(near)[:2]])

    for done in batched(texts(), 1000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` for every row of ``pages`` (with ``html``; other columns ignored).

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by a line break. Null and empty pages, and pages without content, have an empty text.
    """
    page_id = F.col("page_id").cast("bigint")
    place = [F.coalesce(url_key("url"), F.lit("")).alias("key"), F.coalesce(page_id, F.lit(-(1 << 63))).alias("id")]
    starts, firsts, lasts = _ranges(pages.select(*place))

    @F.pandas_udf("array<struct<range: int, own: boolean>>")
    def ranges_of(keys: pd.Series, ids: pd.Series) -> pd.Series:
        out = []
        for at in zip(keys, ids):
            own = bisect_right(starts, at) - 1
            out.append([{"range": k, "own": k == own} for k in range(bisect_left(lasts, at), bisect_right(firsts, at))])
        return pd.Series(out)

    dealt = (
        pages.select(*place, page_id.alias("page_id"), "url", "html")
        .withColumn("ranges", ranges_of("key", "id"))
        .select("*", F.inline("ranges"))
        .drop("ranges")
        .repartitionById(max(len(starts), 1), F.col("range"))
        .sortWithinPartitions("key", "id", F.xxhash64("url", "html"))
    )
    return dealt.select("key", "page_id", "url", "html", "own").mapInArrow(_extract, "page_id bigint, url string, text string")
