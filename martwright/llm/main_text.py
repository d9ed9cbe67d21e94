"""Main-text extraction from web pages by a minimum cut.

A page becomes a row of text blocks. A weighted score of each block's words,
links and containers gives the cost of calling it content or boilerplate: the
terminal capacities. Neighbouring blocks, and blocks under one container, are
tied by smoothness edges. The minimum cut is the cheapest labelling. Nodes
whose own preference outweighs all their edges are labelled at once, which
changes no minimum; max-flow settles the rest.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Costs in tenths: what calling the block boilerplate (positive) or content (negative) costs.
BASE, SHORT, LONG, LINKS, INSIDE_MAIN, INSIDE_EXTRA, INSIDE_UNSURE, HIDDEN = 5, -3, 15, -35, 40, -90, -45, -1000
# Smoothness edges in tenths: between neighbours, and between a block and its container.
NEIGHBOURS, CONTAINER = 6, 4

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("hr".split())
DROPPED_TAGS = "script style noscript template textarea svg iframe object canvas audio video annotation annotation-xml title".split()
EXTRA_TAGS = frozenset("nav footer aside form menu select dialog search".split())
MAIN_TAGS = frozenset(["article", "main"])
EXTRA_WORDS = frozenset(
    "ad ads adsense adverts advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup privacy promo promoted promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
# Extra words that as often name a part of an article, and those that can be the topic of a section of one.
UNSURE_WORDS = frozenset("alert disclaimer discussion notice notices".split())
TOPIC_WORDS = UNSURE_WORDS | frozenset(
    "ads advertisement banner consent cookie cookies copyright form navigation notification notifications privacy promotion recommended related search share sharing social subscription".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<drop>" + "|".join(DROPPED_TAGS) + r")(?=[\s/>])[^>]*+(?:(?<=/)>|>.*?(?:</(?P=drop)\s*+>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*+>|<[!?][^>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_WORD = re.compile(r"[a-z]+")


class _Container:
    """An open element: where its blocks hang, and what its ancestors and attributes say of them."""

    __slots__ = ("tag", "number", "main", "extra", "unsure", "hidden")

    def __init__(self, tag: str, attrs: str, number: int, parent: _Container | None):
        self.tag, self.number = tag, number
        self.main, self.extra, self.unsure, self.hidden = (parent.main, parent.extra, parent.unsure, parent.hidden) if parent else (False, False, False, False)
        if tag in EXTRA_TAGS or tag == "header" and not self.main:
            self.extra = True
        if tag == "head":
            self.hidden = True
        if attrs and tag not in ("html", "body"):
            named = [(m[1].lower(), set(_WORD.findall((m[2] or m[3] or m[4] or "").lower()))) for m in _ATTRIBUTE.finditer(attrs)]
            said = {w for _, words in named for w in words}
            unsure = bool(said & EXTRA_WORDS) and self._unsure(tag, named, said)
            if not said & MAIN_WORDS and said & EXTRA_WORDS:
                self.unsure, self.extra = self.unsure or unsure and self.main, self.extra or not unsure
            elif not unsure and ("comment" in said or "comments" in said):
                self.extra = True
            elif said & MAIN_WORDS:
                self.main = True
            self.hidden = self.hidden or bool(_HIDDEN.search(attrs))
        self.main = self.main or tag in MAIN_TAGS

    def _unsure(self, tag: str, named: list[tuple[str, set[str]]], said: set[str]) -> bool:
        """Whether the extra words can come from what the element's text is about: a heading's id, or one word inside an article."""
        by_role = {w for name, words in named if name != "id" for w in words} & EXTRA_WORDS
        if tag in HEADINGS:
            return not by_role
        topics = TOPIC_WORDS if not by_role and (tag == "section" or "section" in said) else UNSURE_WORDS
        return self.main and len(said & EXTRA_WORDS) == 1 and said & EXTRA_WORDS <= topics


def blocks(html: str) -> tuple[list[str], list[int], list[int]]:
    """Per text block in page order: its text, its score and the number of its container."""
    texts, scores, parents = [], [], []
    stack, made = [_Container("", "", 0, None)], 1
    parts: list[str] = []
    linked = in_link = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            top, words = stack[-1], text.count(" ") + 1
            score = BASE + (LONG if words >= 15 else SHORT if words < 5 else 0)
            score += INSIDE_MAIN * top.main + INSIDE_EXTRA * top.extra + INSIDE_UNSURE * top.unsure + HIDDEN * top.hidden
            texts.append(text)
            scores.append(score + (LINKS if 2 * linked > len(text) else 0))
            parents.append(top.number if top.tag not in ("p", "li") or len(stack) < 2 else stack[-2].number)
        linked = 0

    def text_part(raw: str) -> None:
        nonlocal linked
        part = unescape(raw) if "&" in raw else raw
        parts.append(part)
        if in_link:
            linked += len(part)

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            text_part(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = 0 if m["end"] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            if m["end"]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        del stack[i:]
                        break
            elif tag not in VOID_TAGS:
                if stack[-1].tag == "p" or stack[-1].tag == tag == "li":
                    stack.pop()
                stack.append(_Container(tag, m["attrs"], made, stack[-1]))
                made += 1
    if at < len(html):
        text_part(html[at:])
    close()
    return texts, scores, parents


def _max_flow_side(nodes: list[int], own: list[int], edges: dict[int, dict[int, int]]) -> set[int]:
    """Nodes on the source's side of a minimum cut; own: capacity from the source (+) or to the sink (-)."""
    source, sink = -1, -2
    left: dict[int, dict[int, int]] = {source: {}, sink: {}} | {v: dict(edges[v]) for v in nodes}
    for v in nodes:
        a, b = (source, v) if own[v] > 0 else (v, sink)
        left[a][b], left[b][a] = abs(own[v]), 0
    while True:
        depth, queue = {source: 0}, deque([source])
        while queue:
            v = queue.popleft()
            for w, room in left[v].items():
                if room > 0 and w not in depth:
                    depth[w] = depth[v] + 1
                    queue.append(w)
        if sink not in depth:
            return set(depth) - {source}
        todo = {v: list(left[v]) for v in depth}
        path = [source]
        while path:  # a blocking flow: a dead end or a full edge is never tried again
            v = path[-1]
            if v == sink:
                steps = list(zip(path, path[1:]))
                room = min(left[a][b] for a, b in steps)
                for a, b in steps:
                    left[a][b] -= room
                    left[b][a] += room
                path = path[: 1 + next(i for i, (a, b) in enumerate(steps) if not left[a][b])]
            elif not todo[v]:
                path.pop()
                if path:
                    todo[path[-1]].pop()
            elif left[v][todo[v][-1]] > 0 and depth.get(todo[v][-1]) == depth[v] + 1:
                path.append(todo[v][-1])
            else:
                todo[v].pop()


def minimum_cut(scores: list[int], parents: list[int]) -> list[bool]:
    """For each block, whether the cheapest labelling calls it content."""
    n = len(scores)
    own = list(scores)
    edges: dict[int, dict[int, int]] = {v: {} for v in range(n)}

    def tie(a: int, b: int, capacity: int) -> None:
        edges[a][b] = edges[a].get(b, 0) + capacity
        edges[b][a] = edges[b].get(a, 0) + capacity

    for v in range(1, n):
        tie(v - 1, v, NEIGHBOURS)
    containers: dict[int, int] = {}
    for v, parent in enumerate(parents):
        if parent not in containers:
            containers[parent] = len(own)
            edges[len(own)] = {}
            own.append(0)
        tie(v, containers[parent], CONTAINER)
    label: dict[int, bool] = {}
    queue = list(range(len(own)))
    while queue:
        v = queue.pop()
        if v in label or abs(own[v]) < sum(edges[v].values()) or not own[v] and edges[v]:
            continue
        label[v] = own[v] >= 0
        for w, capacity in edges.pop(v).items():
            own[w] += capacity if label[v] else -capacity
            del edges[w][v]
            queue.append(w)
    if edges:
        side = _max_flow_side(list(edges), own, edges)
        label |= {v: v in side for v in edges}
    return [label[v] for v in range(n)]


def extract(html: str | None) -> str:
    """The page's main text, its blocks joined by line feeds; empty for NULL and for pages without content."""
    texts, scores, parents = blocks(html or "")
    return "\n".join(t for t, keep in zip(texts, minimum_cut(scores, parents)) if keep)


def main_text(html: Column) -> Column:
    """The main text of each page, as ``extract`` gives it. Needs no shuffle."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return run(html)
