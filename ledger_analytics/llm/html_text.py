"""The main text of web pages, without menus, notices, comments and other boilerplate.

A page is cut into blocks of text.  A classifier gives each block a cost of being
called content and of being called boilerplate; blocks that follow each other or
lie close in the element tree pay for being told apart.  The cheapest labelling
is a minimum cut between content and boilerplate, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import map_rows

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea"}
# Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
CLOSES_P = BLOCK - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "dd", "dt"}
# Elements that end an open element of their own kind in the same list or table.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
# Element names and words of class, id and role that tell what a part of a page is for.
BOILERPLATE = set("""nav menu navbar navigation header footer aside sidebar ad ads advert advertisement promo promotion sponsor
sponsored banner cookie cookies consent notice notices gdpr popup modal newsletter subscribe signup login search form share
sharing social related recommended breadcrumb breadcrumbs pagination pager comment comments comentarios disqus reply replies
respond widget toolbar copyright legal button dialog contentinfo complementary alert disclaimer""".split())
# Those words that name readers' comments, however much of the page these take.
COMMENTS = set("comment comments comentarios disqus reply replies respond".split())
# What a class says by other words of BOILERPLATE; it may describe the layout of a part that holds the article.
DOUBTFUL = -0.5
PARTS = {"div", "section", "td", "center"}
CONTENT = set("article main content post entry story body-text article-body post-content entry-content main-content".split())

# Bounds of the pages that train the classifier on the driver.
MAX_TRAINING_PAGES = 500
MAX_TRAINING_CHARS = 50_000
# Weights of the features below where no page can teach them.
PRIOR = np.array([-1.0, -3.0, 3.0, -2.0, 0.4, 0.8])
ADJACENT, SAME_PARENT = 0.6, 0.4


class Blocks(HTMLParser):
    """Text blocks of a page with the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements as (tag, purpose, number); purpose: 1 content, -1 or DOUBTFUL boilerplate, 0 unknown.
        self.open: list[tuple[str, float, int]] = []
        self.blocks: list[tuple[str, int, list[tuple[str, float, int]]]] = []
        self.text: list[str] = []
        self.linked = self.links = self.hidden = self.elements = 0

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, list(self.open)))
        self.text, self.linked = [], 0

    def close_to(self, at: int):
        for tag, _, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def end_head(self):
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK:
            self.end_block()
            ends = ({"p"} if tag in CLOSES_P else set()) | SIBLINGS.get(tag, set())
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ends:
                    self.close_to(at)
                    if tag not in SIBLINGS:
                        break
                elif self.open[at][0] in LISTS or self.open[at][0] in ("div", "section", "article"):
                    break
        if tag in VOID:
            return
        names = {tag}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names |= {value.lower(), *re.split(r"[\s_-]+", value.lower())}
        # The name of the element itself outweighs its class.
        if tag in CONTENT or names & CONTENT and not names & BOILERPLATE:
            purpose = 1
        elif names & BOILERPLATE:
            purpose = -1 if tag in BOILERPLATE or names & COMMENTS else DOUBTFUL
        else:
            purpose = 0
        self.elements += 1
        self.open.append((tag, purpose, self.elements))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                break

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * bool(self.links)


def blocks_of(html: str) -> list[tuple[str, int, list[tuple[str, float, int]]]]:
    """(text, linked characters, open elements) of each block in page order."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def purpose_of(path: list[tuple[str, float, int]]) -> float:
    """Purpose of the nearest element that has one."""
    return next((p for _, p, _ in reversed(path) if p), 0)


def with_main_part(blocks: list[tuple[str, int, list]]) -> list[tuple[str, int, list]]:
    """``blocks`` of a page that marks no content, with its main part marked.

    That is the innermost part with several blocks and more than half of the text
    outside links.  Doubtful marks on elements that hold so much are ignored.
    """
    if any(purpose_of(path) > 0 for _, _, path in blocks):
        return blocks
    plain, several, main = Counter(), Counter(), 0
    for text, linked, path in blocks:
        for _, _, number in path:
            plain[number] += len(text) - linked
            several[number] += 1
    half = sum(len(text) - linked for text, linked, _ in blocks) / 2
    for _, _, path in blocks:
        for tag, purpose, number in path:
            if purpose == -1:
                break
            if tag in PARTS and several[number] > 1 and plain[number] > half:
                main = max(main, number)
    return [(text, linked, [(tag, 1 if number == main else 0 if purpose == DOUBTFUL and plain[number] > half else purpose, number)
                            for tag, purpose, number in path]) for text, linked, path in blocks]


def features(block) -> list[float]:
    """Bias, boilerplate part, content part, link share, length, full sentence."""
    text, linked, path = block
    purpose = purpose_of(path)
    return [1.0, float(purpose < 0), float(purpose > 0), min(1.0, linked / len(text)),
            min(len(text), 2_000) ** 0.5 / 10, float(text[-1] in ".!?:\"'”»)")]


def train_costs(pages: list[str], steps: int = 200) -> np.ndarray:
    """Weights of a logistic regression on the blocks of pages that mark their article.

    In these pages the text of <article> or <main> is content, unless a nearer
    part has another purpose, and all other text is boilerplate.  The weights
    stay near PRIOR as far as the pages say nothing.
    """
    rows, labels = [], []
    for html in pages:
        blocks = blocks_of(html)
        if any(tag in ("article", "main") for _, _, path in blocks for tag, _, _ in path):
            rows += map(features, blocks)
            labels += [purpose_of(path) > 0 for _, _, path in blocks]
    weights = PRIOR.copy()
    if rows:
        x, y = np.array(rows), np.array(labels, float)
        for _ in range(steps):
            error = 1 / (1 + np.exp(-x @ weights)) - y
            weights -= 0.5 * (x.T @ error / len(y) + 0.01 * (weights - PRIOR))
    return weights


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of the cheapest cut.

    Positive scores tie a node to the content end, negative ones to the other.
    """
    source, sink = len(scores), len(scores) + 1
    to, room, links = [], [], [[] for _ in range(len(scores) + 2)]

    def connect(a: int, b: int, there: float, back: float):
        links[a].append(len(to))
        links[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, score in enumerate(scores):
        connect(source, node, score, 0.0) if score > 0 else connect(node, sink, -score, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in links[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [node in level for node in range(len(scores))]
        # Push flow along shortest paths until none is left.
        tried, path = [0] * len(links), []
        while True:
            node = to[path[-1]] if path else source
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[:next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
                continue
            while tried[node] < len(links[node]):
                e = links[node][tried[node]]
                if room[e] > 1e-9 and level.get(to[e]) == level[node] + 1:
                    path.append(e)
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                tried[to[path.pop() ^ 1]] += 1


def main_text(html: str, weights: np.ndarray) -> str:
    """The content blocks of a page, joined by one space."""
    blocks = with_main_part(blocks_of(html))
    scores = [float(weights @ features(block)) for block in blocks]
    edges, last = [], {}
    for at, (_, _, path) in enumerate(blocks):
        if at:
            before = blocks[at - 1][2]
            shared = sum(a == b for a, b in zip(path, before))
            edges.append((at - 1, at, ADJACENT * shared / max(len(path), len(before), 1)))
        parent = path[-2][2] if len(path) > 1 else 0
        if last.get(parent, at - 1) != at - 1:
            edges.append((last[parent], at, SAME_PARENT))
        last[parent] = at
    return " ".join(block[0] for block, keep in zip(blocks, minimum_cut(scores, edges)) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 max_training_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; null or empty html gives an empty text.

    The classifier learns from up to ``max_training_pages`` pages of at most
    50,000 characters, chosen by a hash of the url.  White space within a block becomes one space.
    """
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).alias("html"))
    chosen = rows.select("url").where("url is not null").distinct().orderBy(F.xxhash64("url"), "url").limit(
        max_training_pages)
    sample = rows.join(F.broadcast(chosen), "url", "left_semi").where(F.length("html") <= MAX_TRAINING_CHARS)
    weights = train_costs([r.html for r in sample.select("html").limit(max_training_pages).toLocalIterator()])
    return map_rows(rows, "page_id long, url string, text string",
                    lambda: lambda page, url, html: (page, url, main_text(html, weights)))
