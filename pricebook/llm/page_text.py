"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text with their place in the document tree. A
classifier gives each block a cost for being called content and one for being
called boilerplate; these are the capacities of its edges to the two terminals
of a graph. Neighbouring blocks, and blocks under the same parent, are joined
by smoothness edges. The minimum cut separates content from boilerplate at the
least total cost.

The classifier is a logistic regression over a block's text, links, kind of
element and place. It is fitted on a bounded sample of the pages themselves,
whose semantic elements and class names tell content from boilerplate. Those
names are labels to learn from and nothing else, so pages without any are
judged as well. The same sample decides how strong the smoothness edges are.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?:class|id|role|hidden|aria-hidden)\s*=?\s*("[^"]*"|'[^']*'|[^\s>]*)""", re.I)
SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "select", "textarea", "button"}
RAW_TEXT = {"script", "style", "textarea", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "img", "wbr",
}
CLOSES_PARAGRAPH = {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "footer", "header", "nav", "aside", "form", "pre", "blockquote"}
BOILERPLATE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
CONTENT_ELEMENTS = {"article", "main"}
BOILERPLATE_NAME = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|cookie\w*|consent|footer|header|masthead|menu|nav\w*|newsletter|notice|"
    r"popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|hidden|true|complementary)\b",
    re.I,
)
FEATURES = 17
# Strengths of smoothness edges to choose from, in parts of a typical classifier cost; the first of equally good ones is taken.
STRENGTHS = (0.8, 0.4, 0.2, 0.1)
# Neighbours under different parents are joined this much weaker than those under the same one.
APART = 0.25


@dataclass
class Block:
    text: str
    parent: int
    linked: int
    element: str
    depth: int
    in_content: bool
    in_boilerplate: bool


def read_blocks(page: str) -> list[Block]:
    """Blocks of visible text in page order, white space folded and character references decoded."""
    blocks: list[Block] = []
    # Open elements: (name, number, silent, in content, in boilerplate)
    stack = [("", 0, False, False, False)]
    parts: list[str] = []
    linked = numbered = at = links_open = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, number, _, content, boilerplate = stack[-1]
                outer = next((e for e in reversed(stack) if e[0] not in INLINE), stack[0])
                parent = stack[max(0, stack.index(outer) - 1)][1]
                blocks.append(Block(text, parent, min(linked, len(text)), outer[0], len(stack), content, boilerplate))
            parts.clear()
        linked = 0

    position, end = 0, len(page)
    while position < end:
        tag = TAG.search(page, position)
        stop = tag.start() if tag else end
        if stop > position and not stack[-1][2]:
            parts.append(page[position:stop])
            linked += (stop - position) * (links_open > 0)
        if not tag:
            break
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            if any(e[0] == name for e in stack):
                while stack[-1][0] != name:
                    stack.pop()
                stack.pop()
        elif name not in VOID and not tag[3].endswith("/"):
            if name in CLOSES_PARAGRAPH and any(e[0] == "p" for e in stack):
                while stack.pop()[0] != "p":
                    pass
            _, _, silent, content, boilerplate = stack[-1]
            names = " ".join(NAMED.findall(tag[3])) if tag[3] else ""
            numbered += 1
            stack.append(
                (
                    name,
                    numbered,
                    silent or name in SILENT,
                    content or name in CONTENT_ELEMENTS,
                    (boilerplate and name not in CONTENT_ELEMENTS)
                    or (name in BOILERPLATE_ELEMENTS)
                    or bool(names and name not in ("html", "body") and BOILERPLATE_NAME.search(names.replace("_", " "))),
                )
            )
            if name in RAW_TEXT:  # its text is not markup
                closing = re.compile(rf"</{name}\b", re.I).search(page, position)
                position = closing.start() if closing else end
        links_open = sum(e[0] == "a" for e in stack) if name == "a" else links_open
    close_block()
    return blocks


HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass(frozen=True)
class PageModel:
    """Weights of the block classifier and the capacity of a smoothness edge."""

    weights: np.ndarray
    smoothness: float


def block_features(blocks: list[Block]) -> np.ndarray:
    """Text, links, element, place and neighbours of each block; semantic elements and names are not looked at."""
    n = len(blocks)
    lengths = np.array([len(b.text) for b in blocks], float)
    size = np.minimum(np.log1p(lengths) / 5, 1.5)
    linked = np.array([b.linked for b in blocks]) / lengths
    under = {}
    for block, length in zip(blocks, lengths):
        under[block.parent] = under.get(block.parent, 0.0) + length
    headings = [i for i, b in enumerate(blocks) if b.element in HEADINGS]
    place = np.arange(n)
    around = lambda values: (np.append(0.0, values[:-1]), np.append(values[1:], 0.0))
    return np.column_stack(
        [
            np.ones(n),
            size,
            linked,
            [b.text[-1] in ".!?:…" for b in blocks],
            [b.element in HEADINGS for b in blocks],
            [b.element == "p" for b in blocks],
            [b.element in ("li", "td", "th", "dt", "dd") for b in blocks],
            ["©" in b.text or "(c)" in b.text.lower() for b in blocks],
            place < (headings[0] if headings else 0),
            place == n - 1,
            place / n,
            [min(b.depth / 10, 1.5) for b in blocks],
            [under[b.parent] / lengths.sum() for b in blocks],
            *around(size),
            *around(linked),
        ]
    ).astype(float)


def fit_weights(rows: np.ndarray, labels: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Logistic regression by gradient steps, both labels weighing alike."""
    share = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-(rows @ weights)))
        weights += 3.0 * (rows.T @ (share * (labels - odds)) - 0.0002 * weights)
    return weights


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: nodes on the source side, scores being capacities from the source (positive) or to the sink.

    Finds augmenting paths level by level, as the maximum flow needs few.
    """
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, score in enumerate(scores):
        connect(source, i, score, 0.0) if score > 0 else connect(i, sink, -score, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        came = {source: -1}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for edge in out[a]:
                if room[edge] > 1e-9 and to[edge] not in came:
                    came[to[edge]] = edge
                    queue.append(to[edge])
        if sink not in came:
            return [i in came for i in range(n)]
        path, a = [], sink
        while a != source:
            path.append(came[a])
            a = to[came[a] ^ 1]
        flow = min(room[edge] for edge in path)
        for edge in path:
            room[edge] -= flow
            room[edge ^ 1] += flow


def label_blocks(features: np.ndarray, parents: list[int], model: PageModel) -> list[bool]:
    """Which blocks of a page are content, by the minimum cut."""
    scores = np.clip(features @ model.weights, -20, 20).tolist()
    if len({score > 0 for score in scores}) < 2:
        return [score > 0 for score in scores]
    edges, last_under = [], {}
    for i, parent in enumerate(parents):
        if i:
            edges.append((i - 1, i, model.smoothness * (1.0 if parent == parents[i - 1] else APART)))
        if last_under.get(parent, i - 1) != i - 1:
            edges.append((last_under[parent], i, model.smoothness))
        last_under[parent] = i
    return content_side(scores, edges)


def main_text(page: str, model: PageModel) -> str:
    """Content blocks of a page, joined by empty lines."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    labels = label_blocks(block_features(blocks), [b.parent for b in blocks], model)
    return "\n\n".join(block.text for block, content in zip(blocks, labels) if content)


def fit_page_model(pages: DataFrame, max_pages: int = 300) -> PageModel:
    """Fit the block classifier on at most ``max_pages`` pages, picked by a hash of their id.

    Blocks inside article or main elements, and outside menus, adverts and the like, are content. Where the sample
    has no such elements, long blocks with few links are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_blocks(page.as_py()) for page in batch.column(0)]
            found = [blocks for blocks in found if blocks]
            columns = [
                pa.array([block_features(blocks).ravel() for blocks in found], pa.list_(pa.float64())),
                pa.array([[b.parent for b in blocks] for blocks in found], pa.list_(pa.int64())),
                pa.array([[b.in_content and not b.in_boilerplate for b in blocks] for blocks in found], pa.list_(pa.bool_())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["features", "parents", "content"])

    sample = pages.where("html is not null").orderBy(F.xxhash64("page_id", "html")).limit(max_pages).select("html")
    found = sorted(map(tuple, sample.mapInArrow(run, "features array<double>, parents array<long>, content array<boolean>").collect()))
    features = [np.array(row[0]).reshape(-1, FEATURES) for row in found]
    rows = np.concatenate(features) if found else np.zeros((0, FEATURES))
    labels = np.array([content for row in found for content in row[2]], bool)
    if not labels.any():
        labels = (rows[:, 1] > 0.9) & (rows[:, 2] < 0.3)
    if len(set(labels.tolist())) < 2:
        return PageModel(np.eye(FEATURES)[0], 0.0)
    weights = fit_weights(rows, labels)
    typical = float(np.median(np.abs(rows @ weights)))

    def wrong(model: PageModel) -> int:
        cut = [label for page, row in zip(features, found) for label in label_blocks(page, row[1], model)]
        return int((np.array(cut) != labels).sum())

    return min((PageModel(weights, part * typical) for part in STRENGTHS), key=wrong)


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page, empty when there is none.

    A null or empty page gives an empty text; repeated rows each give a row;
    other columns are ignored. Every page is labelled on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", model) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string, n_chars long")
