"""Main text of web pages by minimum cut.

A page is read into blocks of text with the elements around them. A classifier turns a block's wording into
odds for content against boilerplate; markup that names its purpose (``article``, ``nav``, a class such as
``comments``) adds to them. These odds are the block's capacities to the two terminals of a graph. Edges
between neighbouring blocks, and between blocks of the same parent, make it costly to label them
differently. The minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is never shown as part of a page.
UNSEEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<more2>[^>]*)>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset("article main".split())
BOILERPLATE = frozenset("nav footer aside form menu button dialog".split())
#: Words in a class, id or role that name boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form "
    "login menu nav navbar navigation newsletter notice pagination popup promo promotion related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
MARKUP_ODDS = 6.0
NEIGHBOUR = 0.5
SAME_PARENT = 1.0
SAMPLE_PAGES = 2_000
#: Elements nested deeper than this count as children of the one at this depth, as in browsers.
MAX_DEPTH = 512


@dataclass
class Block:
    text: str
    parent: int
    purpose: int  # 1 in content markup, -1 in boilerplate markup, 0 unknown
    linked: int = 0  # characters inside links


@dataclass
class Element:
    tag: str
    outer: int  # number of the element around it
    named: bool  # has a name of boilerplate


def _named(attributes: str) -> bool:
    return any(w in BOILERPLATE_NAMES for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower()))


def _purposes(elements: list[Element], sizes: list[int]) -> list[int]:
    """What the markup says of each element: 1 content, -1 boilerplate, 0 unknown. ``sizes``: characters directly in it.

    An article or main that holds a large part of what such elements hold is content wherever it stands, and names
    such as ``with-comments`` say nothing on the elements around it. Short ones beside it, such as teasers of related
    pages, are judged by their wording; articles inside an article, which are comments on it, follow what is around them. On pages without
    article or main, names count for nothing on an element around nearly all text.
    """
    n = len(elements)
    article, shut, held = [0] * n, [False] * n, {}
    for i, e in enumerate(elements[1:], 1):
        around = article[e.outer]
        article[i] = i if e.tag in CONTENT and elements[around].tag != "article" else around
        shut[i] = shut[e.outer] or e.tag == "header" or e.tag in BOILERPLATE and e.tag != "form"
        if article[i] and sizes[i]:
            held[article[i]] = held.get(article[i], 0) + sizes[i]
    plain = {i: size for i, size in held.items() if not elements[i].named and not shut[i]}
    if any(elements[i].tag == "article" for i in plain):
        held = plain
    most = max(held.values(), default=0)
    chosen = {i for i, size in held.items() if 2 * size >= most}
    holds, inside = [i in chosen for i in range(n)], [0 if out else size for out, size in zip(shut, sizes)]
    for i in range(n - 1, 0, -1):
        holds[elements[i].outer] |= holds[i]
        inside[elements[i].outer] += inside[i]
    purposes = [0] * n
    for i, e in enumerate(elements[1:], 1):
        outer = purposes[e.outer]
        frame = holds[i] or e.tag in ("html", "head", "body") or not chosen and 10 * inside[i] >= 9 * inside[0] > 0
        if i in chosen:
            purposes[i] = 1
        elif (outer < 0 or e.tag in BOILERPLATE and not (frame and e.tag == "form") or e.named and not frame
              or e.tag == "header" and outer == 0):
            purposes[i] = -1
        elif e.tag == "article" and article[i] == i and any(elements[c].tag == "article" for c in chosen):
            purposes[i] = 0  # a teaser or a short part of the content: its wording decides
        else:
            purposes[i] = 1 if e.tag in CONTENT else outer
    return purposes


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, white space collapsed and character references decoded."""
    page, blocks, pieces, linked = page or "", [], [], 0
    stack, done, elements, within = [("", 0)], 0, [Element("", 0, False)], []  # stack: tag, element number

    def flush() -> None:
        nonlocal pieces, linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            owner = next(e for e in reversed(stack) if e[0] not in INLINE)
            parent = stack[max(stack.index(owner) - (owner[0] in ("p", "li", "h1", "h2", "h3", "h4")), 0)]
            blocks.append(Block(text, parent[1], 0, min(linked, len(text))))
            within.append(stack[-1][1])
        pieces, linked = [], 0

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) if any(e[0] == "a" for e in stack[-4:]) else 0

    # As in browsers, a tag that never ends takes the rest of the page. It also keeps reading linear.
    for m in _TOKEN.finditer(page + ">"):
        take(page[done:m.start()])
        done = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            flush()
        if m["close"] or m["close2"]:
            if (at := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)):
                if tag not in INLINE or all(e[0] in INLINE for e in stack[at:]):
                    del stack[at:]
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends open paragraphs and stray inline elements
                while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    stack.pop()
            elements.append(Element(tag, stack[-1][1], _named(m["more"] or m["more2"] or "")))
            if len(stack) < MAX_DEPTH:
                stack.append((tag, len(elements) - 1))
    take(page[done:])
    flush()
    sizes = [0] * len(elements)
    for block, i in zip(blocks, within):
        sizes[i] += len(block.text)
    purposes = _purposes(elements, sizes)
    for block, i in zip(blocks, within):
        block.purpose = purposes[i]
    return blocks


def traits(block: Block) -> list[str]:
    """What the classifier sees of a block: its length, its share of links, and how it ends."""
    return [f"words {min(len(block.text.split()).bit_length(), 7)}", f"links {4 * block.linked // len(block.text)}",
            f"sentence {block.text[-1] in '.!?…”'}"]


def learn_odds(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log odds of each trait for content against boilerplate.

    Blocks inside markup that names its purpose are the examples, from about ``sample`` pages chosen by hash.
    """
    share = -(-pages.count() // sample) or 1

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def examples(column: pa.Array) -> pa.Array:
        return pa.array([[f"{b.purpose} {t}" for b in page_blocks(p) if b.purpose for t in traits(b)]
                         for p in column.to_pylist()], pa.list_(pa.string()))

    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0)
    counts = dict(chosen.select(F.explode(examples("html")).alias("t")).groupBy("t").count().collect())
    total = {p: sum(n for t, n in counts.items() if t.startswith(f"{p} words")) for p in (1, -1)}
    rate = lambda p, t: (counts.get(f"{p} {t}", 0) + 1) / (total[p] + 8)
    return {t: math.log(rate(1, t) / rate(-1, t)) for t in {k.split(" ", 1)[1] for k in counts}}


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) with the least sum of odds given up and of edges between different labels."""
    n = len(odds)
    source, sink, heads, room, out = n, n + 1, [], [], [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            out[x].append(len(heads))
            heads.append(y)
            room.append(c)

    for i, odd in enumerate(odds):
        connect(source, i, odd, 0) if odd > 0 else connect(i, sink, -odd, 0)
    for a, b, c in edges:
        connect(a, b, c, c)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] > 1e-9 and heads[e] not in level:
                    level[heads[e]] = level[x] + 1
                    queue.append(heads[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried, path = [0] * (n + 2), []
        while True:  # all shortest paths of this round
            x = heads[path[-1]] if path else source
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[:next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
            elif tried[x] < len(out[x]):
                e = out[x][tried[x]]
                if room[e] > 1e-9 and level.get(heads[e]) == level[x] + 1:
                    path.append(e)
                else:
                    tried[x] += 1
            elif path:
                tried[heads[path.pop() ^ 1]] += 1
            else:
                break


def main_text(page: str | None, odds: dict[str, float]) -> str:
    """The content blocks of a page, joined by empty lines."""
    blocks, last, edges = page_blocks(page), {}, []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    costs = [MARKUP_ODDS * b.purpose + max(-3.0, min(3.0, sum(odds.get(t, 0.0) for t in traits(b)))) for b in blocks]
    return "\n\n".join(b.text for b, content in zip(blocks, minimum_cut(costs, edges)) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text.

    ``pages`` needs page_id, url and html; further columns are ignored. A null or empty page, and one without
    content, has an empty text. Repeated rows are read each for itself; an empty table gives an empty result.
    """
    odds = learn_odds(pages)

    @F.arrow_udf(T.StringType())
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p, odds) for p in column.to_pylist()], pa.string())

    return pages.select("page_id", "url", extracted("html").alias("text"))
