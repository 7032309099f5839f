"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  A classifier gives each block a cost for
either label, from its containers, links and length; these costs are the
capacities of its edges to the two terminals.  Blocks that follow one another
or share a container are joined by smoothness edges.  The cheapest cut through
this graph labels the blocks, so that a short sentence goes with the paragraphs
around it and a long notice with the sidebar that it stands in.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|iframe|textarea|select|button"
#: Elements that run on within a line; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks, and whose nesting is followed.
CONTAINERS = frozenset("article aside blockquote body center dd details dialog div dl fieldset figure footer form "
                       "header li main menu nav ol section table tbody td th tr ul".split())
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(["nav", "aside", "footer", "form", "header", "menu", "dialog"])
CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer header menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promoted related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())

#: First words of class names that tell how a wrapper looks, not what it holds: ``with-sidebar``.
LOOKS = frozenset("with has no is without show hide overflow".split())

#: What a container's tag and its names say about the blocks in it, at most MOST in all.
BY_TAG, BY_NAME, MOST = 3.0, 2.0, 4.0
#: Text that is never seen is never content.
HIDDEN_KIND = -100.0
#: Flows below this are rounding errors.
TINY = 1e-9
#: Smoothness between neighbours in one container, across containers, and to the last block of a container.
NEXT, ACROSS, SAME_PARENT = 1.0, 0.2, 0.5

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"""\shidden(?=[\s/]|$)|\shidden\s*=\s*["']?(?!["']?false)|aria-hidden\s*=\s*["']?true""", re.I)
_UNDISPLAYED = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*|'[^']*)display\s*:\s*none""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_PARTS = re.compile(r"[a-z]+")

Batches = Iterator[pa.RecordBatch]


@dataclass
class Block:
    """A run of text without a break: its container, the container's kind and the share of link text."""

    text: str
    parent: int
    kind: float
    linked: float
    heading: bool


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text``, the article in ``html``, which replaces such a column.

    White space within a block becomes one space, and so do the breaks between
    blocks.  A null or empty page has an empty text.
    """
    rest = pages.drop("main_text")
    out = T.StructType([*rest.schema, T.StructField("main_text", T.StringType())])
    return rest.mapInArrow(_extraction, out)


def _extraction(batches: Batches) -> Batches:
    for batch in batches:
        html = batch.column(batch.schema.names.index("html")).to_pylist()
        text = pa.array([main_text(x or "") for x in html], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "main_text"])


def main_text(html: str) -> str:
    """The text of the blocks on the content side of the cut."""
    found = blocks_of(html)
    return " ".join(block.text for block, keep in zip(found, content_side(found), strict=True) if keep)


def blocks_of(html: str) -> list[Block]:
    found: list[Block] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    parts: list[str] = []
    count, linked, in_link, heading, at = 0, 0, False, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, parent, kind = stack[-1]
            found.append(Block(text, parent, kind, min(1.0, linked / len(text)), heading))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            if in_link:
                linked += token.start() - at
        at = token.end()
        if not token[3]:
            continue
        tag, ending = token[3].lower(), bool(token[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not ending
            continue
        close()
        if tag[0] == "h" and tag[1:].isdigit():
            heading = not ending
        elif tag not in CONTAINERS:
            continue
        elif not ending:
            count += 1
            if not token[4].endswith("/"):
                stack.append((tag, count, _kind(tag, token[4], stack[-1][2])))
        elif any(tag == x[0] for x in stack):
            while stack.pop()[0] != tag:
                pass
    parts.append(html[at:])
    close()
    return found


def _unseen(attributes: str) -> bool:
    return ("hidden" in attributes.lower() and bool(
        _UNSEEN.search(" " + _QUOTED.sub(lambda m: m[0] if m[0][1:-1].lower() in ("true", "false") else '""', attributes)))
        or bool(_UNDISPLAYED.search(attributes)))


def _named(attributes: str) -> float:
    """What the names of a container say: 1 for content, -1 for boilerplate, else 0.

    A name counts by its first or last word, as in ``site-footer`` and ``footer-links``.
    """
    found = set()
    for name in " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split():
        parts = _PARTS.findall(name)
        if parts and parts[0] not in LOOKS:
            found |= {parts[0], parts[-1]}
    return -1.0 if found & BOILERPLATE_NAMES else 1.0 if found & CONTENT_NAMES else 0.0


def _kind(tag: str, attributes: str, outer: float) -> float:
    """How much speaks for content (or, below 0, against it) inside a container.

    Hidden text stays so all the way down.  Elsewhere a container adds to what is around it,
    so that an article holds its own in a wrapper named after its sidebar, and a list of
    links in an article does not become a menu.
    """
    if outer == HIDDEN_KIND or attributes and _unseen(attributes):
        return HIDDEN_KIND
    named = _named(attributes) if attributes and tag != "body" else 0.0
    own = BY_NAME * named
    if tag in CONTENT_TAGS:
        # An article named a comment or an advert is one; other names only describe it.
        own += BY_TAG if named >= 0 or tag == "main" else -BY_TAG
        if outer < 0 and named >= 0:
            outer /= 2
    elif tag in BOILERPLATE_TAGS and not (tag == "header" and outer > 0):
        own -= 2 * BY_TAG  # the header of an article holds its title
    elif named < 0:
        own -= max(0.0, outer)
    return max(-MOST, min(MOST, outer + own))


def leaning(block: Block) -> float:
    """How much dearer it is to call a block boilerplate than content."""
    own = min(len(block.text), 200) / 100 - 0.6 - 3 * block.linked
    own += 0.5 * (block.text[-1] in ".!?:;\"”»") + 0.8 * block.heading
    return block.kind + own


def content_side(blocks: list[Block]) -> list[bool]:
    """Whether each block is on the content side of the minimum cut."""
    spare = [leaning(block) for block in blocks]  # what is left of the edge to the nearer terminal
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        near = [(last[block.parent], SAME_PARENT)] if block.parent in last else []
        if i:
            near.append((i - 1, NEXT if blocks[i - 1].parent == block.parent else ACROSS))
        for j, weight in near:
            edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + weight
        last[block.parent] = i
    while (distance := _distances(spare, edges)) is not None:
        _push(spare, edges, distance)
    reached = _reached([i for i, x in enumerate(spare) if x > TINY], edges)
    return [i in reached for i in range(len(blocks))]


def _reached(start: list[int], edges: list[dict[int, float]]) -> dict[int, int]:
    """The blocks that flow can still reach, with their distance from the source's."""
    distance, queue = dict.fromkeys(start, 0), deque(start)
    while queue:
        i = queue.popleft()
        for j, room in edges[i].items():
            if room > TINY and j not in distance:
                distance[j] = distance[i] + 1
                queue.append(j)
    return distance


def _distances(spare: list[float], edges: list[dict[int, float]]) -> dict[int, int] | None:
    """Distances from the source, or None if no way to the sink is left."""
    distance = _reached([i for i, x in enumerate(spare) if x > TINY], edges)
    return distance if any(spare[i] < -TINY for i in distance) else None


def _push(spare: list[float], edges: list[dict[int, float]], distance: dict[int, int]) -> None:
    """Fill all shortest ways to the sink; each edge that leads nowhere is tried once."""
    onward = {i: [j for j in edges[i] if distance.get(j) == distance[i] + 1] for i in distance}
    for source in [i for i, x in enumerate(spare) if x > TINY]:
        path = [source]
        while spare[source] > TINY and path:
            here = path[-1]
            if spare[here] < -TINY:
                steps = [*zip(path, path[1:])]
                flow = min(spare[source], -spare[here], *(edges[i][j] for i, j in steps))
                spare[source] -= flow
                spare[here] += flow
                for i, j in steps:
                    edges[i][j] -= flow
                    edges[j][i] += flow
                full = next((k for k, (i, j) in enumerate(steps) if edges[i][j] <= TINY), len(path) - 1)
                path = path[:full + 1]
            elif onward[here] and edges[here][onward[here][-1]] > TINY:
                path.append(onward[here][-1])
            elif onward[here]:
                onward[here].pop()
            else:
                path.pop()
                if path:
                    onward[path[-1]].pop()
